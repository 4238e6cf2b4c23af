"""Count the units of a corpus, such as words, and sum their values per text.

The unit table grows with the corpus, so it stays distributed.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from backpay.llm.batches import Ragged, add_batch_columns, map_slices
from backpay.sources.storage import materialize

BROADCAST_UNITS = 1 << 20
_TALLY_BYTES_PER_TASK = 12 << 20
_ROWS_PER_BATCH = 1 << 17
_COUNT_COLUMNS = ["seen", "trained"]


class EncodedUnits(NamedTuple):
    """A dictionary-encoded batch of texts: the ``distinct`` units, and each text's indices into them (``numbers``)."""

    distinct: np.ndarray | pa.Array
    numbers: Ragged


UnitExtractor = Callable[[pa.Array], EncodedUnits]


def count_units(
    rows: DataFrame, extract_units: UnitExtractor, unit_type: str
) -> DataFrame:
    """Materialize each ``unit`` with its total count (``seen``) and its training count (``trained``).

    ``rows`` must have a ``text`` column and a ``trained`` column with that text's training weight.
    Each task pre-aggregates its counts before the shuffle.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        distinct, unit_ids = extract_units(batch["text"])
        weights = np.repeat(batch["trained"].to_numpy(), unit_ids.sizes)
        counts = np.bincount(unit_ids.values), np.bincount(
            unit_ids.values, weights
        ).astype(np.int64)
        return pa.table([distinct, *counts], ["unit", *_COUNT_COLUMNS])

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        by_unit = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
        return by_unit.aggregate(
            [(name, "sum") for name in _COUNT_COLUMNS]
        ).rename_columns(["unit", *_COUNT_COLUMNS])

    def count_partition(batches):
        partial_counts = []
        for batch in batches:
            partial_counts.append(count_batch(batch))
            if sum(table.nbytes for table in partial_counts) > _TALLY_BYTES_PER_TASK:
                partial_counts = [merge_counts(partial_counts)]
                if 2 * partial_counts[0].nbytes > _TALLY_BYTES_PER_TASK:
                    yield from partial_counts.pop().to_batches(_ROWS_PER_BATCH)
        if partial_counts:
            yield from merge_counts(partial_counts).to_batches(_ROWS_PER_BATCH)
        # Python workers are reused, and NumPy cannot use memory that Arrow's pool retains.
        pa.default_memory_pool().release_unused()

    texts_df = rows.select("text", "trained")
    partial_df = map_slices(
        texts_df,
        "text",
        count_partition,
        f"unit {unit_type}, seen bigint, trained bigint",
    )
    totals_df = partial_df.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return materialize(totals_df, "unit-counts")


def sum_unit_values(
    rows: DataFrame, extract_units: UnitExtractor, table: DataFrame
) -> DataFrame:
    """Replace ``text`` with the sum of each value column over the text's units.

    ``table`` must be materialized and hold every ``unit`` as a 64-bit integer, its ``seen`` count and its
    value columns. Frequent units are broadcast and looked up map-side. Only rare units go through a
    shuffle join, so the join has no hot keys and the texts are never shuffled.
    """
    value_columns = table.drop("unit", "seen").columns
    is_frequent = _is_frequent(table)
    frequent_table = table.where(is_frequent).select("unit", *value_columns).toArrow()
    lookup_broadcast = rows.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_table.columns]
    )

    def make_batch_fn():
        frequent_index = pd.Index(lookup_broadcast.value[0])
        values = lookup_broadcast.value[1:]

        def sum_frequent_values(texts: pa.Array) -> list:
            distinct, unit_ids = extract_units(texts)
            positions = frequent_index.get_indexer(distinct)
            is_matched = positions >= 0
            unit_values = np.zeros((len(values), len(positions)))
            unit_values[:, is_matched] = [
                column[positions[is_matched]] for column in values
            ]
            rare_ids = unit_ids.where(~is_matched.take(unit_ids.values))
            return [
                rare_ids.look_up(distinct).to_arrow(),
                *(unit_ids.look_up(row).sums() for row in unit_values),
            ]

        return sum_frequent_values

    schema = ", ".join(
        ["rare array<bigint>", *(f"{name} double" for name in value_columns)]
    )
    partial_df = add_batch_columns(
        rows, col("text"), make_batch_fn, schema, drop=["text"]
    )
    materialized_df = materialize(
        partial_df.withColumn("row_no", monotonically_increasing_id()), "partial-sums"
    )
    rare_sums_df = (
        materialized_df.select("row_no", explode("rare").alias("unit"))
        .join(table.where(~is_frequent), "unit")
        .groupBy("row_no")
        .agg(struct(*(F.sum(name).alias(name) for name in value_columns)).alias("rest"))
    )
    totals = {
        name: col(name) + coalesce(f"rest.{name}", lit(0)) for name in value_columns
    }
    return (
        materialized_df.join(rare_sums_df, "row_no", "left")
        .withColumns(totals)
        .drop("row_no", "rare", "rest")
    )


def _is_frequent(table: DataFrame) -> Column:
    """Return a threshold predicate on ``seen`` that selects at most ``BROADCAST_UNITS`` units."""
    frequency_bin = floor(8 * log2("seen"))
    histogram = sorted(table.groupBy(frequency_bin).count().collect(), reverse=True)
    within_limit = np.cumsum([size for _, size in histogram]) <= BROADCAST_UNITS
    return (
        frequency_bin >= histogram[within_limit.sum() - 1][0]
        if within_limit.any()
        else lit(False)
    )
