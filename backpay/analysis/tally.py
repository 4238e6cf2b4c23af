"""Single-pass pre-aggregation of cases that feeds all national tables without quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from backpay.analysis.cohorts import get_ledger_awards
from backpay.analysis.coverage import KEY_COLUMNS
from backpay.analysis.distributions import (
    DURATION_BINS,
    NATIONAL_AMOUNT_BINS,
    days_to_close,
)
from backpay.analysis.felony import THRESHOLD_COLUMN, with_thresholds
from backpay.functions.numbers import total
from backpay.schema import AMOUNT_COLUMNS, OWED_COLUMN, REASON_COLUMN, WON_COLUMN


def tally_cases(
    cases: DataFrame,
    ledger: DataFrame | None = None,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Aggregate counts and sums by state, outcome and reason (if present), giving a few rows per state.

    Awards from ``ledger`` are aggregated into a separate row flagged ``in_ledger``. If ``thresholds`` is
    given, rows that reach their state's threshold are also counted. Spark prunes unused aggregates.
    """
    df = cases.withColumns({"in_ledger": lit(False), "days": days_to_close()})
    if ledger is not None:
        awards = get_ledger_awards(ledger).withColumn("in_ledger", lit(True))
        df = df.unionByName(awards, allowMissingColumns=True)
    metrics = {
        "n": count("*"),
        **{f"n_{name}": count(name) for name in KEY_COLUMNS},
        "n_with_amounts": count(coalesce(*AMOUNT_COLUMNS)),
        "n_over_limit": count_if(
            col("case_status") == "amount exceeds statutory limit"
        ),
        "n_paid": count_if(col("amount_paid") > 0),
        "total_amount": total(col(OWED_COLUMN)),
        "total_paid": total(col("amount_paid")),
        "amount_counts": NATIONAL_AMOUNT_BINS.count(OWED_COLUMN),
        "duration_counts": DURATION_BINS.count("days"),
    }
    if thresholds is not None:
        df = with_thresholds(df, thresholds)
        metrics["n_reaching"] = count_if("reaches_threshold")
    group_cols = (
        name
        for name in (
            "state_name",
            "in_ledger",
            WON_COLUMN,
            REASON_COLUMN,
            THRESHOLD_COLUMN,
        )
        if name in df.columns
    )
    return df.groupBy(*group_cols).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
