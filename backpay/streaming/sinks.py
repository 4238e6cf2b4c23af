"""Idempotent micro-batch sinks on plain Parquet, so that replaying a batch after a restart is safe."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from backpay.errors import DataQualityError, SettingsError
from backpay.sources.outputs import Outputs
from backpay.sources.storage import CompletionMarker, read_text, write_text

_PART = "part"

SEGMENTS_PER_MERGE = 8

# For aggregations with at most one row per US state and day. Use few partitions, as each commits its own files.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# For aggregations with one row per id. State is kept on executor disks, and each batch uploads only its changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


class StreamSpec(NamedTuple):
    """A streaming DataFrame, its ``foreachBatch`` writer, and the Spark config overrides for its state store."""

    rows: DataFrame
    write: Callable[[DataFrame, int], object]
    settings: Mapping[str, str] = {}


def run_streams(
    out: Outputs, streams: Mapping[str, StreamSpec], every: str | None
) -> None:
    """Run each named stream with its batch writer, resuming from its checkpoint.

    By default, this returns once all available files are processed. If ``every`` is set, such as
    ``1 minute``, it polls for new files at that interval until the queries are stopped.
    """
    active_queries: list[StreamingQuery] = []
    job_errors: list[Exception] = []

    def write_batch(stream: StreamSpec, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, capturing the job's own errors so they can be re-raised without Spark's wrapper."""
        try:
            stream.write(batch_df, batch_id)
        except (DataQualityError, SettingsError) as job_error:
            job_errors.append(job_error)
            raise
        except SparkRuntimeException as error:
            if error.getCondition() == "USER_RAISED_EXCEPTION":
                job_errors.append(
                    SettingsError(error.getMessageParameters()["errorMessage"])
                )
            raise

    try:
        for name, stream in streams.items():
            wrapped_stream = stream._replace(write=partial(write_batch, stream))
            active_queries.append(
                _start_query(wrapped_stream, out.path(f"_checkpoints/{name}"), every)
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    except StreamingQueryException as query_error:
        if job_errors:
            raise job_errors[0] from query_error
        raise
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    stream: StreamSpec, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.rows.writeStream.outputMode("update")
        .foreachBatch(stream.write)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the overrides can be reverted right afterwards.
    conf = stream.rows.sparkSession.conf
    with _start_lock:
        original_conf = {name: conf.get(name, None) for name in stream.settings}
        try:
            for name, value in stream.settings.items():
                conf.set(name, value)
            return writer.start(checkpointLocation=checkpoint_path)
        finally:
            for name, value in original_conf.items():
                conf.unset(name)
                if value is not None:
                    conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to multiple sinks, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def append_once(out: Outputs, name: str, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently by writing it to its own directory, which a replay overwrites."""
    out.table(f"{name}/batch={batch_id}", rows)


class MergingTable:
    """A keyed merge-on-read table whose write cost is roughly proportional to batch size, for any keys.

    ``combine`` reduces rows to one per key and must give the same result when reapplied to its own output.
    Each batch is stored as a segment, and reads combine the segments. Every 8th batch also compacts
    the previous 7, every 64th the previous 63, and so on, so readers open few segments and each row
    is rewritten a logarithmic number of times.

    Live segments are immutable, so a crash loses no data and readers are never blocked.
    Segments superseded by compaction stay on disk until they are deleted manually.
    """

    def __init__(self, out: Outputs, name: str, schema: StructType, combine: Callable):
        self._out = out
        self._name = name
        self._schema = schema
        self._combine = combine
        self._pointer = out.path(f"{name}/_last_batch")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, skipping replays of batches that are already committed."""
        if batch_id > self._last_batch():
            rows_to_compact = self._segments(
                batch_id - 1, after=batch_id - self._span(batch_id)
            )
            self._out.table(
                f"{self._name}/batch={batch_id}",
                self._combine(rows_to_compact.unionByName(rows)),
            )
            write_text(self._out.spark, self._pointer, str(batch_id))

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._combine(self._segments(self._last_batch(), after=-1))

    def _last_batch(self) -> int:
        return int(read_text(self._out.spark, self._pointer) or -1)

    @staticmethod
    def _span(batch_id: int) -> int:
        """Return the number of batches covered by this batch's segment."""
        span = 1
        while (batch_id + 1) % (span * SEGMENTS_PER_MERGE) == 0:
            span *= SEGMENTS_PER_MERGE
        return span

    def _segments(self, last: int, after: int) -> DataFrame:
        paths = []
        while last > after:
            paths.append(self._out.path(f"{self._name}/batch={last}"))
            last -= self._span(last)
        return self._out.spark.read.schema(self._schema).parquet(*paths)


class RunningCounts(MergingTable):
    """The stored result of a streaming aggregation whose ``n_rows`` per ``key`` increases monotonically."""

    def __init__(self, out: Outputs, name: str, schema: StructType, key: Sequence[str]):
        metrics = struct(
            "n_rows",
            *(column for column in schema.names if column not in (*key, "n_rows")),
        )

        def get_latest_counts(versions: DataFrame) -> DataFrame:
            latest = versions.groupBy(*key).agg(F.max(metrics).alias("figures"))
            return latest.select(*key, "figures.*").select(schema.names)

        super().__init__(out, name, schema, get_latest_counts)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the updated rows. A replayed batch is still evaluated so that Spark commits its streaming state."""
        if batch_id > self._last_batch():
            super().add(rows, batch_id)
        else:
            rows.write.format("noop").mode("append").save()


def upsert(
    out: Outputs,
    name: str,
    changes: DataFrame,
    batch_id: int,
    partition: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the table partitions affected by a batch with ``merge(existing, changes)``.

    ``partition`` must depend only on the key and have bounded cardinality. The merged rows are first
    written to a staging table, once per batch. A replay copies the staged rows again without re-merging,
    so it neither double-counts the batch nor reads partially overwritten partitions.
    """
    staging_table = f"_pending/{name}"
    schema = changes.withColumn(_PART, partition).schema
    with cached(changes) as batch_df:
        affected_partitions = [
            row[0] for row in batch_df.select(partition).distinct().collect()
        ]

        def stage_merged_rows() -> None:
            existing = (
                out.read(name, schema)
                .where(col(_PART).isin(affected_partitions))
                .drop(_PART)
            )
            merged = merge(existing, batch_df).withColumn(_PART, partition)
            out.table(staging_table, merged.hint("rebalance", _PART))

        CompletionMarker(
            out.spark, out.path(f"{staging_table}.batch"), str(batch_id)
        ).run(stage_merged_rows)
    out.replace_partitions(name, out.read(staging_table, schema), _PART)


def upsert_by(*key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that inserts changed rows, replacing existing rows with the same key."""
    return lambda existing, changes: existing.join(
        changes, list(key), "anti"
    ).unionByName(changes)
