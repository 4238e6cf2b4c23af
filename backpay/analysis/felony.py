"""Comparison of amounts owed with each state's felony theft threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    try_divide,
)

from backpay.analysis.cohorts import is_amount_source, substitute_ledger
from backpay.functions.conditions import is_true
from backpay.functions.numbers import plain_number
from backpay.operators.joins import LookupTable
from backpay.operators.summaries import split_counts_by_flag
from backpay.schema import OWED_COLUMN

THRESHOLD_COLUMN = "felony_theft_threshold"


def parse_thresholds(thresholds: DataFrame) -> DataFrame:
    """Parse each state's threshold as a number, using the state's first row by ``line_no``."""
    return thresholds.groupBy("state_name").agg(
        plain_number(min_by(THRESHOLD_COLUMN, "line_no")).alias(THRESHOLD_COLUMN)
    )


def with_thresholds(amounts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's state threshold and a flag for whether the amount owed meets or exceeds it.

    The flag is false if the amount or the threshold is null.
    """
    joined = LookupTable(parse_thresholds(thresholds), ["state_name"]).attach_to(
        amounts
    )
    return joined.withColumn(
        "reaches_threshold", is_true(col(OWED_COLUMN) >= col(THRESHOLD_COLUMN))
    )


def flag_felonies(
    cases: DataFrame, ledger: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return all cases, regardless of outcome, with their state's threshold and whether they reach it."""
    flagged = with_thresholds(substitute_ledger(cases, ledger), thresholds)
    return flagged.select(
        "case_uuid", "state_name", OWED_COLUMN, THRESHOLD_COLUMN, "reaches_threshold"
    )


def count_by_state(tally: DataFrame) -> DataFrame:
    """Count each state's total cases and those at or above its threshold."""
    grouped = tally.where(is_amount_source()).groupBy("state_name", THRESHOLD_COLUMN)
    return grouped.agg(
        F.sum("n_reaching").alias("n_reaching"), F.sum("n").alias("total_cases")
    )


def find_states_without_threshold(counts: DataFrame) -> DataFrame:
    """Return the states with a null threshold and their case counts."""
    return counts.where(isnull(THRESHOLD_COLUMN)).select("state_name", "total_cases")


def national_share(counts: DataFrame) -> DataFrame:
    """Return national case counts, split by whether the threshold is reached."""
    return split_counts_by_flag(
        counts, "reaches_threshold", "n_reaching", "total_cases"
    )


def build_crosstab(counts: DataFrame) -> DataFrame:
    """Build the published crosstab, sorted by state with a ``total`` row last."""
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_reaching", "total_cases")
    )
    total_row = counts.agg(
        lit("total").alias("state_name"), *sums, lit(True).alias("is_total")
    )
    return (
        counts.unionByName(total_row, allowMissingColumns=True)
        .orderBy(asc_nulls_first("is_total"), "state_name")
        .select(
            "state_name",
            THRESHOLD_COLUMN,
            (col("total_cases") - col("n_reaching")).alias("n_below"),
            "n_reaching",
            "total_cases",
            try_divide("n_reaching", "total_cases").alias("share"),
        )
    )
