"""K-means clustering of embeddings in exact integer arithmetic.

Vectors are quantized and materialized once as bit planes, about a quarter of their size as floats. Each
iteration of Lloyd's algorithm scans that table, computes distances with AND and popcount, and emits one
partial sum per cluster and task. Vectors are never shuffled, and results do not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    isnotnull,
    lit,
    sha2,
    when,
)

from backpay.errors import SettingsError
from backpay.llm.batches import Ragged, map_slices
from backpay.llm.bit_planes import BitPlanes, group_by_plane_count, pack_rows
from backpay.sources.storage import materialize

# Limit on the total number of centroid components, which bounds driver memory and the data sent to executors.
_MAX_COMPONENTS = 1 << 22
# Arbitrary-precision partial sums are split into digits of this many bits, so Spark can sum them without overflow.
_DIGIT_BITS = 32
_MAX_LONG = 2**63 - 1


class ClusteringResult(NamedTuple):
    """The ``centroids`` indexed by cluster id, and the ``members`` with their cluster and distance."""

    centroids: list[list[int]]
    members: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    k: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means with ``k`` clusters on rows of ``vec_id`` and ``embedding``.

    Each component ``x`` is quantized to the unbounded integer ``floor(scale * x)``. The initial centroids
    are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there are
    fewer. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id,
    and updates the centroid of each non-empty cluster to its mean, rounded down.

    ``members`` has ``vec_id`` and, for the final centroids, the ``cluster``, the squared ``distance``,
    and its sums ``cluster_inertia`` and ``inertia``. Values that overflow 64 bits are null; cluster
    assignments and centroids remain exact.

    A row is dropped if its id or vector is null, if it does not have ``width`` components, or if any
    component is null or non-finite after scaling. Rows are not deduplicated. Other columns are ignored.
    Empty input produces no centroids and no members.
    """
    if min(k, width, scale) < 1 or rounds < 0 or k * width > _MAX_COMPONENTS:
        raise SettingsError(
            f"clustering needs positive settings, and at most {_MAX_COMPONENTS} for k * width"
        )
    packed_df = materialize(_pack_embeddings(embeddings, width, scale), "planes")
    centroids = _init_centroids(packed_df, k, width, seed)
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _AssignmentStep(centroids, width).move(packed_df)
        if centroids == previous_centroids:
            break
    members_df = materialize(
        _AssignmentStep(centroids, width).assign(packed_df), "members"
    )
    return ClusteringResult(centroids, _with_inertia(members_df))


def _pack_embeddings(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    def pack_batches(batches):
        for batch in batches:
            components = pc.list_flatten(batch["embedding"]).to_numpy(
                zero_copy_only=False
            )
            with np.errstate(over="ignore"):
                quantized = np.floor(components.reshape(-1, width) * scale)
            is_finite = np.isfinite(quantized).all(axis=1)
            columns = [
                batch["vec_id"].filter(is_finite),
                pack_rows(quantized[is_finite]).to_arrow(),
            ]
            yield pa.record_batch(columns, ["vec_id", "planes"])

    typed_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid_df = typed_df.where(isnotnull("vec_id") & (array_size("embedding") == width))
    return map_slices(
        valid_df, "embedding", pack_batches, "vec_id bigint, planes array<bigint>"
    )


def _unpack_planes(
    planes: pa.ListArray, width: int
) -> Iterator[tuple[np.ndarray, BitPlanes]]:
    return group_by_plane_count(
        Ragged(planes.values.to_numpy(), planes.offsets.to_numpy()), width
    )


def _init_centroids(
    packed_df: DataFrame, k: int, width: int, seed: int
) -> list[list[int]]:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled_rows = (
        packed_df.select(sort_key.alias("lot"), "planes")
        .orderBy("lot", "planes")
        .take(k)
    )
    single_row_arrays = (
        pa.array([row.planes], pa.list_(pa.int64())) for row in sampled_rows
    )
    return [
        vector.total().tolist()
        for planes in single_row_arrays
        for _, vector in _unpack_planes(planes, width)
    ]


@dataclass(frozen=True)
class _AssignmentStep:
    """A k-means step that assigns every vector to the nearest of the given centroids."""

    centroids: list[list[int]]
    width: int

    def move(self, packed_df: DataFrame) -> list[list[int]]:
        """Return each cluster's mean, rounded down, as its new centroid. Empty clusters keep their centroid."""
        partial_df = map_slices(
            packed_df.select("planes"),
            "planes",
            self._add_up,
            "cell bigint, digit int, n bigint",
        )
        totals = (
            partial_df.groupBy("cell", "digit").agg(F.sum("n").alias("n")).toArrow()
        )
        cells, digit_positions, digit_sums = (
            totals[name].to_numpy() for name in ("cell", "digit", "n")
        )
        sums = self._no_sums()
        np.add.at(
            sums.reshape(-1),
            cells,
            digit_sums.astype(object) << digit_positions.astype(object) * _DIGIT_BITS,
        )
        return [
            (row[:-1] // row[-1]).tolist() if row[-1] else previous
            for row, previous in zip(sums, self.centroids)
        ]

    def assign(self, packed_df: DataFrame) -> DataFrame:
        """Return each vector's cluster and squared distance to its centroid."""
        return map_slices(
            packed_df,
            "planes",
            self._assign,
            "vec_id bigint, cluster int, distance bigint",
        )

    def _no_sums(self) -> np.ndarray:
        """Return a zeroed accumulator with one row per cluster: the component sums, then the vector count."""
        return np.zeros((len(self.centroids), self.width + 1), object)

    def _planes(self) -> list[BitPlanes]:
        return [
            BitPlanes.of(np.array([centroid], object)) for centroid in self.centroids
        ]

    def _add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, sums = self._planes(), self._no_sums()
        for batch in batches:
            for _, vectors in _unpack_planes(batch["planes"], self.width):
                clusters, _ = vectors.nearest(centroids)
                for cluster, size in zip(*np.unique(clusters, return_counts=True)):
                    sums[cluster, :-1] += vectors.take(clusters == cluster).total()
                    sums[cluster, -1] += int(size)
        signs = np.sign(sums.ravel())
        remaining = np.abs(sums.ravel())
        position = 0
        while len(cells := np.flatnonzero(remaining)):
            digits = (remaining[cells] % (1 << _DIGIT_BITS) * signs[cells]).astype(
                np.int64
            )
            yield pa.record_batch(
                [cells, np.full(len(cells), position, np.int32), digits],
                ["cell", "digit", "n"],
            )
            remaining = remaining >> _DIGIT_BITS
            position = position + 1

    def _assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = self._planes()
        for batch in batches:
            for row_indices, vectors in _unpack_planes(batch["planes"], self.width):
                clusters, distances = vectors.nearest(centroids)
                is_overflow = distances > _MAX_LONG
                nullable_distances = pa.array(
                    np.where(is_overflow, 0, distances).astype(np.int64),
                    mask=is_overflow,
                )
                columns = [
                    batch["vec_id"].take(row_indices),
                    clusters,
                    nullable_distances,
                ]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _with_inertia(members_df: DataFrame) -> DataFrame:
    """Add per-cluster and total inertia. There are at most ``k`` sums, so they are collected and added as literals."""
    exact_sum = F.sum(col("distance").cast("decimal(38,0)"))
    sums = dict(
        members_df.groupBy("cluster")
        .agg(when(count("distance") == count("*"), exact_sum))
        .collect()
    )

    def to_long_or_none(value: object) -> int | None:
        return int(value) if value is not None and value <= _MAX_LONG else None

    cluster_inertias = [
        to_long_or_none(sums.get(cluster, 0))
        for cluster in range(max(sums, default=0) + 1)
    ]
    total_inertia = (
        None if None in cluster_inertias else to_long_or_none(sum(cluster_inertias))
    )
    return members_df.withColumns(
        {
            "cluster_inertia": get(
                lit(cluster_inertias).cast("array<bigint>"), col("cluster")
            ),
            "inertia": lit(total_inertia).cast("long"),
        }
    )
