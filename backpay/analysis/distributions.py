"""Distributions of amounts owed and case durations."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, when

from backpay.analysis.cohorts import is_won_amount, get_ledger_awards, won
from backpay.functions.dates import elapsed_days
from backpay.functions.numbers import total
from backpay.operators.enrich import case_duration
from backpay.operators.quantiles import Quantile, build_sketches
from backpay.operators.summaries import (
    Bins,
    Metrics,
    describe,
    histogram,
    combine_summaries,
    summarize,
)
from backpay.schema import OWED_COLUMN

# Published histogram bins, in dollars and in days.
NATIONAL_AMOUNT_BINS = Bins(
    (
        0,
        100,
        500,
        1000,
        2500,
        5000,
        10000,
        50000,
        100000,
        500000,
        1000000,
        99999999999999,
    ),
    label="${lo:,} - ${hi:,}",
    last_label="${lo:,}+",
)
STATE_AMOUNT_BINS = Bins(
    (0, 100, 500, 1000, 2000, 5000, 10000, 999999),
    label="${lo:,}-${hi:,}",
    last_label="${lo:,}+",
)
DURATION_BINS = Bins(
    (0, 30, 60, 90, 180, 360, 720, 999999),
    label="{lo}-{hi} days",
    last_label="{lo}+ days",
)

_EXACT_DAYS = "exact_days"


def days_to_close() -> Column:
    """Return the number of whole days from ``date_opened`` to ``date_closed``."""
    return case_duration(ends=("date_closed",))


def _exact_days() -> Column:
    return elapsed_days(col("date_opened"), col("date_closed"))


def _amount_aggregates() -> Metrics:
    return {
        "n_amounts": count(OWED_COLUMN),
        "total_amount": total(col(OWED_COLUMN)),
        **describe(OWED_COLUMN, "amount"),
    }


def _duration_aggregates() -> Metrics:
    return {"n_cases": count("days"), **describe("days", "days")}


def _has_enough_cases() -> Column:
    return col("n_cases") >= 2


def describe_amounts(amounts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the count, total, mean, standard deviation, min, max and exact quartiles of the amount owed."""
    return summarize(
        amounts.select(*group_cols, OWED_COLUMN), group_cols, _amount_aggregates()
    )


def describe_durations(cases: DataFrame) -> DataFrame:
    """Compute summary statistics for the time to close won cases, in fractional days."""
    return summarize(
        won(cases).select(_exact_days().alias("days")), (), _duration_aggregates()
    )


def describe_durations_by_state(cases: DataFrame) -> DataFrame:
    """Summarize won-case durations in whole days, for states with enough values for a standard deviation."""
    durations = won(cases).select("state_name", days_to_close().alias("days"))
    return summarize(durations, ["state_name"], _duration_aggregates()).where(
        _has_enough_cases()
    )


def select_measures(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Select the amount owed and the duration (whole and fractional days) for won cases and ledger awards."""
    awards = get_ledger_awards(ledger).withColumn("in_ledger", lit(True))
    combined = (
        won(cases)
        .withColumn("in_ledger", lit(False))
        .unionByName(awards, allowMissingColumns=True)
    )
    return combined.select(
        "state_name",
        is_won_amount().alias("for_money"),
        when(is_won_amount(), col(OWED_COLUMN)).alias(OWED_COLUMN),
        days_to_close().alias("days"),
        _exact_days().alias(_EXACT_DAYS),
    )


def describe_states(measures: DataFrame, stored: bool = False) -> DataFrame:
    """Summarize ``measures`` per state, including the partial aggregates and sketches for ``describe_nation``.

    Set ``stored`` if the underlying cases are already materialized, to skip materializing ``measures``.
    """
    exact_day_metrics = {
        name: metric
        for name, metric in describe(_EXACT_DAYS, _EXACT_DAYS).items()
        if not isinstance(metric, Quantile)
    }
    metrics = {
        "has_amount_rows": bool_or("for_money"),
        **_amount_aggregates(),
        **_duration_aggregates(),
        **exact_day_metrics,
    }
    return summarize(
        measures,
        ["state_name"],
        metrics | build_sketches(OWED_COLUMN, _EXACT_DAYS),
        stored=stored,
    )


def describe_nation(measures: DataFrame, states: DataFrame) -> DataFrame:
    """Compute one row of national statistics from the materialized ``states`` and one pass over ``measures``."""
    metrics = describe(OWED_COLUMN, "amount") | describe(_EXACT_DAYS, "days")
    quartiles = summarize(
        measures,
        (),
        {
            name: metric
            for name, metric in metrics.items()
            if isinstance(metric, Quantile)
        },
        states,
    )
    coalesced = states.coalesce(1)
    duration_stats = combine_summaries(coalesced, "n_cases", _EXACT_DAYS).toDF(
        "n_cases", "mean_days", "stddev_days", "min_days", "max_days"
    )
    summaries = [
        combine_summaries(coalesced, "n_amounts", "amount"),
        coalesced.agg(total(col("total_amount")).alias("total_amount")),
        duration_stats,
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries, quartiles
    )
    return combined.agg(
        *(
            F.max(name).alias(name)
            for name in (*_amount_aggregates(), *_duration_aggregates())
        )
    )


def build_summary_tables(
    states: DataFrame, national_stats: DataFrame
) -> dict[str, DataFrame]:
    """Build the four published summary tables from the output of ``describe_states`` and ``describe_nation``."""
    return {
        "amount_summary": national_stats.select(*_amount_aggregates()),
        "amount_summary_by_state": states.where("has_amount_rows").select(
            "state_name", *_amount_aggregates()
        ),
        "duration_summary": national_stats.select(*_duration_aggregates()),
        "duration_summary_by_state": states.where(_has_enough_cases()).select(
            "state_name", *_duration_aggregates()
        ),
    }


def sketch_amounts(amounts: DataFrame) -> DataFrame:
    """Build a quantile sketch of the amount owed for each state."""
    return summarize(amounts, ["state_name"], build_sketches(OWED_COLUMN))


def amount_percentiles(
    amounts: DataFrame, sketches: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of the amount owed in one pass, per state and in a national ``total`` row."""

    def add_national_rows(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("nationwide", explode(lit([False, True])))
        return exploded.withColumn(
            "state_name", when(col("nationwide"), "total").otherwise(col("state_name"))
        )

    metrics = {
        f"p{percent}_amount": Quantile(OWED_COLUMN, percent / 100)
        for percent in percents
    }
    group_cols = ["nationwide", "state_name"]
    return summarize(
        add_national_rows(amounts), group_cols, metrics, add_national_rows(sketches)
    ).drop("nationwide")


def bin_amounts(amounts: DataFrame) -> DataFrame:
    """Build a histogram of cases by amount owed."""
    return histogram(amounts, OWED_COLUMN, NATIONAL_AMOUNT_BINS)


def bin_durations(cases: DataFrame) -> DataFrame:
    """Build a histogram of won cases by whole days to close."""
    return histogram(
        won(cases).withColumn("days", days_to_close()), "days", DURATION_BINS
    )


def build_histograms(tally: DataFrame) -> dict[str, DataFrame]:
    """Build the amount and duration histograms from the pre-aggregated bin counts in ``tally``."""
    amounts = tally.where(is_won_amount())
    return {
        "amount_histogram": histogram(
            amounts, "amount_counts", NATIONAL_AMOUNT_BINS, counted=True
        ),
        "duration_histogram": histogram(
            won(tally), "duration_counts", DURATION_BINS, counted=True
        ),
    }
