"""Left joins that handle skewed join keys by broadcasting or salting."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from backpay.functions.conditions import all_of
from backpay.sources.tables import create_literal_df, named

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 << 20

# A key is hot if it produces more output rows than this. Only the heaviest keys need salting: any key
# outside the top 1,000 produces less than 0.1% of the result.
HOT_ROWS = 10_000
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096
_STREAM_SALTS = 32


def has_at_most_rows(df: DataFrame, rows: int) -> bool:
    """Return whether ``df`` has at most ``rows`` rows, stopping the scan once the limit is exceeded."""
    # Dropping all columns before the offset lets Spark scan a few partitions at a time without a shuffle.
    return not df.select().offset(rows).take(1)


class LookupTable:
    """A lookup table with at most one row per key that is expected to be small, such as one row per state.

    It is computed once, and its size is checked on an executor before any values reach the driver. If it
    is small enough, every join broadcasts that snapshot; otherwise it falls back to salted shuffle joins.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        global_window = Window.partitionBy()
        can_broadcast = _fits_broadcast(
            count("*").over(global_window), F.sum(_row_bytes()).over(global_window)
        )
        row = when(can_broadcast, struct("*")).cast(table.schema.toNullable())
        snapshot = table.limit(BROADCAST_ROWS + 1).select(row.alias("row")).toArrow()
        self.is_small = snapshot["row"].null_count == 0
        self.table, self.keys = table, list(keys)
        if self.is_small:
            rows = snapshot.flatten().rename_columns(table.columns)
            self.table = table.sparkSession.createDataFrame(
                rows, table.schema.toNullable()
            )

    def attach_to(self, facts: DataFrame) -> DataFrame:
        """Left-join the lookup columns onto ``facts``; they are null for unmatched keys."""
        if self.is_small:
            return facts.join(broadcast(self.table), self.keys, "left")
        return _join_salted(facts, self.table, self.keys)


def join_materialized(
    facts: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a materialized table that has at most one row per key and grows with the data.

    Uses a broadcast join if the table is within the broadcast limits, and a salted shuffle join otherwise.
    """
    row_sizes = stored.select(_row_bytes().alias("bytes"))
    rows, size = (
        row_sizes.limit(BROADCAST_ROWS + 1).agg(count("*"), F.sum("bytes")).first()
    )
    if _fits_broadcast(rows, size or 0):
        return facts.join(broadcast(stored), list(keys), "left")
    return _join_salted(facts, stored, keys)


def _row_bytes() -> Column:
    return octet_length(struct("*").cast("string"))


def _fits_broadcast(rows: int | Column, size: int | Column) -> bool | Column:
    return (rows <= BROADCAST_ROWS) & (size <= BROADCAST_BYTES)


def _salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a salt that is stable across task retries. Hashing the partition ID also spreads duplicate rows."""
    row_hash = xxhash64(
        struct(*map(named, df.columns)).cast("string"), spark_partition_id()
    )
    return when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0)


def _join_salted(facts: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join with hot keys salted. A stream cannot be counted in advance, so all of its keys are salted."""
    if not facts.isStreaming:
        return HotKeys(keys, facts).join(facts, table)
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
    )
    salted_facts = facts.withColumn("_salt", _salt(facts, lit(_STREAM_SALTS)))
    return salted_facts.join(replicated_table, [*keys, "_salt"], "left").drop("_salt")


class HotKeys:
    """Skewed join keys that would overload a task, detected in a single pre-aggregated pass.

    Adaptive query execution alone is not enough, as it cannot split a skewed join when one side is an aggregate.
    Also pass ``right`` if its keys are not unique.
    """

    def __init__(
        self, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ):
        self.keys = list(keys)
        hot_keys = self._heaviest(left, right)
        rows = [
            json.loads(row_json)
            for (row_json,) in hot_keys.select(to_json(struct("*"))).collect()
        ]
        self._salts = (
            create_literal_df(left.sparkSession, rows, hot_keys.schema.toDDL())
            if rows
            else None
        )

    def __bool__(self) -> bool:
        return self._salts is not None

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Left-join on the keys, spreading each hot key across multiple tasks. Null keys never match.

        For a hot key, each side is split across its own salts and replicated across the other side's
        salts, so every pair of rows is joined exactly once.
        """
        if not self:
            return left.join(right, self.keys, "left")
        salt_columns = ["_left_salt", "_right_salt"]
        left = self._salted(left, own="left", other="right")
        right = self._salted(right.dropna(subset=self.keys), own="right", other="left")
        return (
            left.join(
                right.drop("_copied").withColumn("_matched", lit(True)),
                self.keys + salt_columns,
                "left",
            )
            .where(col("_matched") | ~col("_copied"))
            .drop("_matched", "_copied", *salt_columns)
        )

    def _heaviest(self, left: DataFrame, right: DataFrame | None) -> DataFrame:
        """Return the hot keys with the number of salts for each side."""
        key_rows = left.select(*self.keys, lit(True).alias("_is_left"))
        if right is not None:
            key_rows = key_rows.union(
                right.dropna(subset=self.keys).select(*self.keys, lit(False))
            )
        n_left = greatest(count_if("_is_left"), lit(1.0))
        n_right = greatest(count_if(~col("_is_left")), lit(1))

        def salt_count(rows: Column) -> Column:
            return least(ceil(rows / HOT_ROWS), lit(_MAX_SALTS))

        return (
            key_rows.groupBy(*self.keys)
            .agg(
                (n_left * n_right).alias("_yield"),
                salt_count(n_left * least(n_right, lit(HOT_ROWS))).alias("_left_salts"),
                salt_count(n_right).alias("_right_salts"),
            )
            .where(col("_yield") > HOT_ROWS)
            .orderBy(desc("_yield"))
            .limit(_MAX_HOT_KEYS)
        )

    def _salted(self, df: DataFrame, own: str, other: str) -> DataFrame:
        n_own_salts = coalesce(f"_{own}_salts", lit(1))
        n_other_salts = coalesce(f"_{other}_salts", lit(1))
        hot_keys = broadcast(
            self._salts.withColumnsRenamed({key: f"_hot_{key}" for key in self.keys})
        )
        return df.join(
            hot_keys,
            all_of(equal_null(key, f"_hot_{key}") for key in self.keys),
            "left",
        ).select(
            *map(named, df.columns),
            _salt(df, n_own_salts).alias(f"_{own}_salt"),
            explode(sequence(lit(0), n_other_salts - 1)).alias(f"_{other}_salt"),
            (n_other_salts > 1).alias("_copied"),
        )
