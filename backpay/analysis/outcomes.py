"""Case outcomes by reason, state, violation category and classification method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    negative,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from backpay.functions.conditions import is_true
from backpay.functions.numbers import total
from backpay.operators.enrich import case_duration, is_documented_win
from backpay.operators.quantiles import median
from backpay.operators.summaries import summarize
from backpay.schema import DURATION_COLUMN, OWED_COLUMN, REASON_COLUMN, WON_COLUMN


def count_reasons(tally: DataFrame) -> DataFrame:
    """Count decided cases per reason, ranked by descending frequency."""
    counts = (
        tally.dropna(subset=WON_COLUMN)
        .groupBy(REASON_COLUMN, WON_COLUMN)
        .agg(F.sum("n").alias("count"))
    )
    # There is at most one entry per rule, so the collected array stays small.
    entry = struct(negative("count").alias("order"), REASON_COLUMN, WON_COLUMN, "count")
    ranked = counts.agg(sort_array(collect_list(entry)).alias("entries"))
    return ranked.select(posexplode("entries").alias("position", "entry")).select(
        col("entry")[REASON_COLUMN].alias("reason"),
        col("entry")[WON_COLUMN].alias("won"),
        col("entry")["count"].alias("total_cases"),
        (col("position") + 1).alias("sort_no"),
    )


def _aggregate_wins(cases: DataFrame, group_cols: list[str]) -> DataFrame:
    metrics = {
        "total_cases": count("*"),
        "won_cases": count_if(WON_COLUMN),
        "total_amount": total(col("won_amount")),
        "median_amount": median("won_amount"),
    }
    won_amount = when(col(WON_COLUMN), col(OWED_COLUMN)).alias("won_amount")
    return summarize(
        cases.select(*group_cols, WON_COLUMN, won_amount), group_cols, metrics
    )


def wins_by_state(cases: DataFrame) -> DataFrame:
    """Compute each state's case count, wins, win rate, and total and median owed in won cases."""
    return _aggregate_wins(cases, ["state_name"]).select(
        "state_name",
        "total_cases",
        "won_cases",
        try_divide("won_cases", "total_cases").alias("win_rate"),
        "total_amount",
        "median_amount",
    )


def wins_by_category(enriched_violations: DataFrame) -> DataFrame:
    """Aggregate wins by state and violation category. A case counts once in each of its categories."""
    # The collected set is bounded by the number of distinct categories, however many rows a case has.
    cases = enriched_violations.groupBy("case_uuid").agg(
        min_by(struct("state_name", WON_COLUMN, OWED_COLUMN), "row_id").alias("first"),
        collect_set(coalesce("violation_category", lit("unspecified"))).alias(
            "categories"
        ),
    )
    case_categories = cases.select("first.*", explode("categories").alias("category"))
    return _aggregate_wins(case_categories, ["state_name", "category"])


def compare_methods(cases: DataFrame) -> DataFrame:
    """Compare each state's win counts and median durations under the standard and documented methods."""
    standard_win = is_true(col(WON_COLUMN))
    documented_win = col("documented_win")
    outcomes = cases.select(
        "state_name",
        WON_COLUMN,
        DURATION_COLUMN,
        is_documented_win().alias("documented_win"),
        case_duration(ends=("date_paid", "date_closed")).alias("documented_days"),
    )
    metrics = {
        "total_cases": count("*"),
        "won_standard": count_if(standard_win),
        "won_documented": count_if(documented_win),
        "changed_cases": count_if(standard_win != documented_win),
        "median_days_standard": median(DURATION_COLUMN),
        "median_days_documented": median("documented_days"),
    }
    return summarize(outcomes, ["state_name"], metrics)
