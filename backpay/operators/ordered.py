"""Transformations that depend on row order.

To handle skew, these avoid sending a large group to a single task. They either use partial aggregation
before the shuffle, or split each group into blocks and exchange one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from backpay.functions.conditions import all_of
from backpay.operators.joins import HotKeys, join_materialized
from backpay.sources.storage import materialize
from backpay.sources.tables import named

_BLOCK_COLUMN = "_block"
BLOCK_ROWS = 10_000


def block_index(position: str) -> Column:
    """Return the block index for an integer position column."""
    return call_function("div", col(position), lit(BLOCK_ROWS))


def spans_blocks(df: DataFrame, position: str = "row_no") -> bool:
    """Return whether any position is beyond the first block. Parquet statistics usually avoid a full scan."""
    return not df.where(col(position) >= BLOCK_ROWS).isEmpty()


def _preceding_window(
    partition: Sequence[str], order: str, last: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*partition)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_id") -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``. Null keys compare equal.

    Spark applies a limit of one row per key in each task before the shuffle, so a hot key
    contributes one row per task. Unused columns are still pruned from the scan.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def concat_distinct(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order: str = "row_id",
    separator: str = ",",
) -> DataFrame:
    """Concatenate the distinct non-null values for each key, in order of first occurrence."""
    distinct_df = (
        df.dropna(subset=column).groupBy(*keys, column).agg(F.min(order).alias(order))
    )
    ordered_values = sort_array(collect_list(struct(order, column)))[column]
    return distinct_df.groupBy(*keys).agg(
        array_join(ordered_values, separator).alias(column)
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    order: str = "row_no",
    in_blocks: bool = True,
) -> DataFrame:
    """Fill nulls with the previous non-null value in each group. Leading nulls are preserved.

    ``order`` must be a zero-based integer position that is unique within a group. Rows are filled
    within each block and materialized. Remaining nulls then take the last non-null value from earlier
    blocks. ``in_blocks=False`` skips this overhead and is safe when ``spans_blocks`` returns false.
    """

    def build_fill_exprs(window: WindowSpec) -> dict[str, Column]:
        return {name: F.last(name, ignorenulls=True).over(window) for name in columns}

    if not in_blocks:
        return df.withColumns(build_fill_exprs(_preceding_window(by, order)))

    keys = [*by, _BLOCK_COLUMN]
    blocks_df = df.withColumn(_BLOCK_COLUMN, block_index(order))
    filled_df = materialize(
        blocks_df.withColumns(build_fill_exprs(_preceding_window(keys, order))),
        "filled-blocks",
    )
    last_values_df = filled_df.groupBy(*keys).agg(
        max_by(struct(*columns), order).alias("_last")
    )
    carryover_df = (
        last_values_df.select(*keys, "_last.*")
        .withColumns(build_fill_exprs(_preceding_window(by, _BLOCK_COLUMN, last=-1)))
        .dropna(how="all", subset=list(columns))
        .toDF(*(f"_carried_{name}" for name in (*keys, *columns)))
    )
    return (
        filled_df.join(
            carryover_df,
            all_of(equal_null(key, f"_carried_{key}") for key in keys),
            "left",
        )
        .withColumns({name: coalesce(name, f"_carried_{name}") for name in columns})
        .select(*df.columns)
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: str, name: str, block: Column
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``block`` and then ``order``.

    ``block`` must split a group into contiguous ranges that each fit in one task. The ``by`` columns
    must not be null.
    """
    keys = [*by, _BLOCK_COLUMN]
    blocks_df = df.withColumn(_BLOCK_COLUMN, block)
    offsets_df = (
        blocks_df.groupBy(*keys)
        .count()
        .select(
            *keys,
            F.sum("count")
            .over(_preceding_window(by, _BLOCK_COLUMN, last=-1))
            .alias("_offset"),
        )
        .dropna(subset="_offset")
    )
    return (
        blocks_df.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(order))
        )
        .join(offsets_df, keys, "left")
        .withColumn(name, coalesce("_offset", lit(0)) + col(name) - 1)
        .drop(_BLOCK_COLUMN, "_offset")
    )


def join_numbered(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Perform a many-to-many left join, numbering each left row's matches from 0.

    ``order`` is an integer position column in ``right``. Unmatched rows are numbered 0.
    """
    right = right.dropna(subset=keys)
    hot_keys = HotKeys(keys, left, right)
    if hot_keys:
        numbered_df = number_rows(right, keys, order, name, block_index(order))
    else:
        numbered_df = right.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
        )
    return hot_keys.join(left, numbered_df.drop(order)).withColumn(
        name, coalesce(name, lit(0)).cast("int")
    )


def number_sorted(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by columns of any type, such as strings.

    Rows are range-partitioned, then sorted and numbered within each partition. Range boundaries are
    sampled and can vary, so the numbered rows are materialized before computing partition offsets.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_columns = {
        _BLOCK_COLUMN: spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(position_columns), "sorted")
    return apply_run_offsets(materialized_df, by, [_BLOCK_COLUMN], name).drop(
        _BLOCK_COLUMN
    )


def apply_run_offsets(
    stored: DataFrame, by: Sequence[str], run_keys: Sequence[str], name: str
) -> DataFrame:
    """Convert the consecutive per-run numbers in column ``name`` to zero-based row numbers per group.

    A run is a contiguous batch of rows read or written by one task, identified and ordered by
    ``run_keys``. Only one summary row per run is sorted, which avoids sorting the full dataset.
    """
    keys = [*by, *run_keys]
    runs_df = stored.groupBy(*keys).agg(
        count("*").alias("_rows"), F.min(name).alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*run_keys)) - col(
        "_rows"
    )
    offsets_df = runs_df.select(*keys, (rows_before - col("_first")).alias("_offset"))
    joined_df = join_materialized(stored, materialize(offsets_df, "offsets"), keys)
    return joined_df.withColumn(name, col(name) + col("_offset")).select(
        *map(named, stored.columns)
    )
