"""Completeness metrics for the key columns. Zeros and empty strings count as populated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from backpay.operators.enrich import has_award, replace_nans_with_null
from backpay.schema import AMOUNT_COLUMNS, WON_COLUMN

KEY_COLUMNS = ("case_status", *AMOUNT_COLUMNS, "date_opened", "date_closed")


def by_state(tally: DataFrame) -> DataFrame:
    """Compute each key column's non-null rate per state, for all cases and for won cases."""
    cohorts = when(col(WON_COLUMN), lit(["all", "won"])).when(
        ~col("in_ledger"), lit(["all"])
    )
    fill_rates = (
        (F.sum(f"n_{name}") / F.sum("n")).alias(f"cases_with_{name}")
        for name in KEY_COLUMNS
    )
    return (
        tally.withColumn("cohort", explode(cohorts))
        .groupBy("cohort", "state_name")
        .agg(F.sum("n").alias("total_cases"), *fill_rates)
    )


def national_coverage(tally: DataFrame) -> DataFrame:
    """Compute national non-null rates, one row per cohort and column. The rate is null for an empty cohort."""
    fill_rates = [
        struct(
            lit(cohort).alias("cohort"),
            lit(name).alias("column_name"),
            try_divide(
                *(
                    F.sum(when(in_cohort, col(count_col)))
                    for count_col in (f"n_{name}", "n")
                )
            ).alias("filled_share"),
        )
        for cohort, in_cohort in {
            "all": ~col("in_ledger"),
            "won": col(WON_COLUMN),
        }.items()
        for name in KEY_COLUMNS
    ]
    return tally.agg(array(*fill_rates).alias("shares")).select(inline("shares"))


def violation_coverage(violations: DataFrame) -> DataFrame:
    """Compute non-null rates over each state's violation rows and flag the states that report any award.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    return (
        replace_nans_with_null(violations)
        .groupBy("state_name")
        .agg(
            count("*").alias("total_rows"),
            *(
                (count(name) / count("*")).alias(f"share_{name}")
                for name in KEY_COLUMNS
            ),
            bool_or(has_award()).alias("reports_awards"),
        )
    )
