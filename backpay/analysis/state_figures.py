"""Metrics for the state reports, computed for all states at once.

A state's *report cases* are its won cases, or all its cases if it has no wins. Its *amount rows*
are the same rows, except for Texas, where they come from the ledger.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from backpay.agencies import texas
from backpay.analysis.cohorts import get_ledger_awards
from backpay.analysis.distributions import DURATION_BINS, STATE_AMOUNT_BINS
from backpay.functions.conditions import first_match, is_true
from backpay.functions.numbers import exact_sum, total
from backpay.operators.quantiles import median
from backpay.operators.summaries import Metrics, summarize
from backpay.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    DURATION_COLUMN,
    OWED_COLUMN,
    WON_COLUMN,
)


class MetricGroup(NamedTuple):
    """Metrics to compute over the report cases and over the amount rows, plus the input columns they
    require in addition to ``AMOUNT_COLUMNS``."""

    of_cases: Metrics
    of_amounts: Metrics
    needs: tuple[str, ...] = ()


def _availability_metrics() -> MetricGroup:
    return MetricGroup(
        {"has_duration": count(DURATION_COLUMN) > 0},
        {
            "has_claimed": count("amount_claimed") > 0,
            "has_paid": count("amount_paid") > 0,
        },
        needs=(DURATION_COLUMN,),
    )


def _total_metrics() -> MetricGroup:
    first_date = coalesce(*map(F.min, ("date_opened", "date_closed", "date_paid")))
    return MetricGroup(
        {"first_date": first_date, "median_days": median(DURATION_COLUMN)},
        {"total_amount": total(col(OWED_COLUMN)), "median_amount": median(OWED_COLUMN)},
        needs=(*DATE_COLUMNS, DURATION_COLUMN, OWED_COLUMN),
    )


def _payment_metrics() -> MetricGroup:
    amount_paid = col("amount_paid")
    is_paid_in_full = (amount_paid != 0) & (
        amount_paid == coalesce("amount_assessed", "amount_claimed")
    )
    row_count_if_reported = when(count(amount_paid) > 0, count("*"))
    return MetricGroup(
        {},
        {
            "paid_share": count_if(amount_paid > 0) / row_count_if_reported,
            "paid_in_full_share": count_if(is_paid_in_full) / row_count_if_reported,
            "total_paid": exact_sum(amount_paid),
            "median_paid": median("amount_paid"),
        },
    )


def _histogram_metrics() -> MetricGroup:
    return MetricGroup(
        {"duration_counts": DURATION_BINS.count(DURATION_COLUMN)},
        {"amount_counts": STATE_AMOUNT_BINS.count(OWED_COLUMN)},
        needs=(DURATION_COLUMN, OWED_COLUMN),
    )


def _compute_metrics(
    cases: DataFrame,
    ledger: DataFrame,
    *metric_groups: MetricGroup,
    stored: bool = False
) -> DataFrame:
    """Compute the given metrics, returning one row per state with at least one case.

    Metrics are aggregated separately for a state's won cases, other cases and ledger rows, and the
    relevant group is selected afterwards. Filtering first would require a second pass over the cases.
    """
    case_metrics = {"no_wins": count_if(WON_COLUMN) == 0, "report_cases": count("*")}
    amount_metrics = {
        "amount_rows": count("*"),
        "amount_field": first_match((count(name) > 0, name) for name in AMOUNT_COLUMNS),
    }
    required_cols = dict.fromkeys(AMOUNT_COLUMNS)
    for metric_group in metric_groups:
        case_metrics |= metric_group.of_cases
        amount_metrics |= metric_group.of_amounts
        required_cols |= dict.fromkeys(metric_group.needs)

    combined = cases.withColumns(
        {"in_ledger": lit(False), WON_COLUMN: is_true(col(WON_COLUMN))}
    ).unionByName(
        get_ledger_awards(ledger).withColumns(
            {"in_ledger": lit(True), WON_COLUMN: lit(True)}
        ),
        allowMissingColumns=True,
    )
    group_cols = ["state_name", "in_ledger", WON_COLUMN]
    in_ledger = col("in_ledger")
    is_won = col(WON_COLUMN)
    is_amount_source = in_ledger == (col("state_name") == texas.STATE)
    return (
        summarize(
            combined.select(*group_cols, *required_cols),
            group_cols,
            case_metrics | amount_metrics,
            stored=stored,
        )
        .groupBy("state_name")
        .agg(
            max_by(struct(*case_metrics), when(~in_ledger, is_won)).alias("of_cases"),
            max_by(struct(*amount_metrics), when(is_amount_source, is_won)).alias(
                "of_amounts"
            ),
        )
        .dropna(subset="of_cases")
        .select("state_name", "of_cases.*", "of_amounts.*")
        .withColumn("has_amounts", isnotnull("amount_field"))
    )


def compute_all_figures(
    cases: DataFrame, ledger: DataFrame, stored: bool = False
) -> DataFrame:
    """Compute all report metrics for every state, including states without amounts.

    Set ``stored`` if ``cases`` is already materialized, to avoid materializing it again.
    """
    return _compute_metrics(
        cases,
        ledger,
        _availability_metrics(),
        _total_metrics(),
        _payment_metrics(),
        _histogram_metrics(),
        stored=stored,
    )


def compute_availability(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Determine which cases each state's report covers and which metrics its data supports."""
    return (
        _compute_metrics(cases, ledger, _availability_metrics())
        .fillna({"amount_rows": 0, "has_claimed": False, "has_paid": False})
        .select(
            "state_name",
            "no_wins",
            "report_cases",
            "amount_rows",
            "has_amounts",
            "has_claimed",
            "has_paid",
            "has_duration",
            "amount_field",
        )
    )


def compute_totals(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute case count, earliest date, total and median owed, and median duration per state with amounts."""
    return (
        _compute_metrics(cases, ledger, _total_metrics())
        .where("has_amounts")
        .withColumnRenamed("report_cases", "total_cases")
        .select(
            "state_name",
            "total_cases",
            "first_date",
            "total_amount",
            "median_amount",
            "median_days",
        )
    )


def compute_median_amounts(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute only the median amount owed for each state with amounts."""
    state_metrics = _compute_metrics(
        cases,
        ledger,
        MetricGroup({}, {"median_amount": median(OWED_COLUMN)}, needs=(OWED_COLUMN,)),
    )
    return state_metrics.where("has_amounts").select("state_name", "median_amount")


def payments(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute paid and paid-in-full rates and total and median paid; null for states reporting no payments."""
    state_metrics = _compute_metrics(cases, ledger, _payment_metrics()).where(
        "has_amounts"
    )
    return state_metrics.select(
        "state_name", "paid_share", "paid_in_full_share", "total_paid", "median_paid"
    )


def compute_histograms(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute amount and duration histograms for each state with amounts, one row per bin."""
    histograms = create_map(
        lit("amount"),
        STATE_AMOUNT_BINS.histogram(col("amount_counts")),
        lit("duration"),
        DURATION_BINS.histogram(col("duration_counts")),
    )
    return (
        _compute_metrics(cases, ledger, _histogram_metrics())
        .where("has_amounts")
        .select("state_name", explode(histograms).alias("measure", "bins"))
        .select("state_name", "measure", inline("bins"))
    )
