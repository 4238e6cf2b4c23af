"""Approximate aggregates from mergeable sketches. Each needs one scan and shuffles only the sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from backpay.functions.text import name_key
from backpay.schema import OWED_COLUMN

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With 2^14 HyperLogLog registers, the standard error of a distinct count is 0.8%.
_LOG2_REGISTERS = 14


def amount_quartiles(amounts: DataFrame) -> DataFrame:
    """Estimate quartiles of the amount owed per state and in a ``total`` row, within 0.02% rank error."""
    quartiles = percentile_approx(OWED_COLUMN, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    quartile_names = ("q1_amount", "median_amount", "q3_amount")
    return (
        amounts.dropna(subset=OWED_COLUMN)
        .rollup("state_name")
        .agg(
            count("*").alias("n_amounts"),
            *(quartiles[i].alias(name) for i, name in enumerate(quartile_names)),
        )
        .fillna({"state_name": "total"})
    )


def distinct_counts(violations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cases and employers, per state and in a ``total`` row."""
    distinct_cols = {
        "approx_cases": col("case_uuid"),
        "approx_employers": name_key(col("employer_name")),
    }
    # Hash the values first: HLL sketches ignore the empty string, which is a valid case ID.
    sketches = (
        hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _LOG2_REGISTERS
        ).alias(name)
        for name, column in distinct_cols.items()
    )
    state_sketches = violations.groupBy("state_name").agg(
        count("*").alias("n_rows"), *sketches
    )
    national_sketches = state_sketches.agg(
        lit("total"),
        coalesce(F.sum("n_rows"), lit(0)),
        *map(hll_union_agg, distinct_cols),
    )
    return state_sketches.union(national_sketches).withColumns(
        {name: hll_sketch_estimate(name) for name in distinct_cols}
    )
