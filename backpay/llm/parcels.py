"""Hash-partition texts into tiles, and shuffle large numbers of tiny records between tiles and buckets.

A Spark row has about 40 bytes of overhead, too much for a 4-byte record, so each task packs all records
with the same destination into one row, a shuffle block. With more than ``FAN_OUT`` buckets, blocks would
shrink back to single records, so they are first routed through intermediate relay partitions. Each relay
covers a contiguous range of buckets and repacks the blocks from many senders, as in a radix sort.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from backpay.llm.batches import Ragged, bytes_to_arrow, run_offsets, texts_to_bytes

FAN_OUT = 4_096
_MIN_TILE_BYTES = 256 << 10
_BYTES_PER_ROW = 64
_GROUPS_PER_TASK = 4
_MAX_TASKS = 1 << 18

Records = dict[str, np.ndarray]
BucketHandler = Callable[[int, Records], pa.Table]


def hashes_to_addresses(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to its bucket ID (high 32 bits) and a key within that bucket (low 32 bits)."""
    return (hashes >> np.uint64(32)).view(
        np.int64
    ) * n_buckets >> 32 << 32 | hashes.astype(np.uint32)


def group_evenly(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by the zero-based integer column ``number``, distributing the groups evenly across tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_groups, max(parallelism, n_groups // _GROUPS_PER_TASK), _MAX_TASKS
    )
    return df.repartitionById(n_partitions, number).groupBy(number)


class TilePartitioner:
    """Hash-partitions rows with a ``text`` column by the ``key`` columns into tiles of about ``tile_bytes``.

    Duplicate texts with different IDs are distributed like any other rows. Rows with equal keys share a tile.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], tile_bytes: int):
        total_bytes = (
            rows.agg(
                F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
            ).first()[0]
            or 0
        )
        min_tiles = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _MIN_TILE_BYTES,
        )
        self.count = max(1, math.ceil(total_bytes / tile_bytes), min_tiles)
        self._rows, self._tile = rows, pmod(xxhash64(*key), self.count).cast("int")

    def grouped(self) -> GroupedData:
        """Group the rows by ``tile``. Within one query, all passes over them reuse a single shuffle."""
        columns = (col(name).alias(name) for name in self._rows.columns)
        return self.alongside(self._rows.select(self._tile.alias("tile"), *columns))

    def alongside(self, df: DataFrame) -> GroupedData:
        """Co-partition another DataFrame by its ``tile`` column so that it can be cogrouped with the tiles."""
        return group_evenly(df, "tile", self.count)


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles columnar records (one array per field) to the bucket given by their ``bucket`` field.

    Records from one sender to one bucket arrive contiguously and in their original order.
    """

    n_buckets: int
    fields: Mapping[str, type]
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    @property
    def columns(self) -> str:
        """The DDL schema of the shuffle blocks."""
        return ", ".join(["stop int", *(f"{name} binary" for name in self.fields)])

    def send(self, records: Records, sender_id: int) -> pa.Table:
        """Pack records, which must be sorted by bucket, into blocks. Sender IDs should be numbered from 0."""
        return self._wrap(records, sender_id, self._strides()[0])

    def route(self, blocks_df: DataFrame) -> GroupedData:
        """Shuffle blocks through any relay stages and group them by bucket."""
        grouped = group_evenly(blocks_df, "stop", self.n_buckets)
        for stride in self._strides()[1:]:
            grouped = group_evenly(
                self._at(grouped, self._relay(stride), self.columns),
                "stop",
                self.n_buckets,
            )
        return grouped

    def unwrap(self, blocks: pa.Table) -> Records:
        """Deserialize the blocks of one bucket into records."""
        buffers = {
            name: texts_to_bytes(blocks[name].combine_chunks()).values
            for name in self.fields
        }
        return {name: buffers[name].view(dtype) for name, dtype in self.fields.items()}

    def deliver(
        self, blocks_df: DataFrame, handler: BucketHandler, columns: str
    ) -> DataFrame:
        """Call ``handler`` with the ID and all records of each non-empty bucket."""
        return self._at(self.route(blocks_df), handler, columns)

    def _strides(self) -> list[int]:
        """Return the number of buckets that each destination covers at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.n_buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, stride: int) -> BucketHandler:
        def repack(relay_id: int, records: Records) -> pa.Table:
            order = np.argsort(records["bucket"], kind="stable")
            return self._wrap(
                {name: values[order] for name, values in records.items()},
                relay_id,
                stride,
            )

        return repack

    def _at(
        self, grouped: GroupedData, handler: BucketHandler, columns: str
    ) -> DataFrame:
        return grouped.applyInArrow(
            lambda key, blocks: handler(key[0].as_py(), self.unwrap(blocks)), columns
        )

    def _wrap(self, records: Records, sender_id: int, stride: int) -> pa.Table:
        """Pack one block per bucket range. A range has as many relays as buckets, and each sender uses one."""
        range_starts = records["bucket"] // stride * stride
        offsets = run_offsets(range_starts)
        range_starts = range_starts[offsets[:-1]].astype(np.int64)
        destinations = range_starts + sender_id % np.minimum(
            stride, self.n_buckets - range_starts
        )
        arrays = (
            np.ascontiguousarray(records[name], dtype)
            for name, dtype in self.fields.items()
        )
        payloads = [
            bytes_to_arrow(
                Ragged(v.view(np.uint8), offsets * v.itemsize), pa.large_binary()
            )
            for v in arrays
        ]
        columns = [
            destinations.astype(np.int32),
            *(payload.cast(pa.binary()) for payload in payloads),
        ]
        return pa.table(columns, ["stop", *self.fields])
