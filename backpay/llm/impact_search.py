"""Exact top-k inner product search over an impact-ordered index.

Every non-zero component of a vector is a posting for its dimension. Postings with the same dimension
and quantized value (impact) form a segment. Segments are accumulated into the scores in descending
impact order (Anh and Moffat, SIGIR 2006). A vector's remaining contribution is bounded by its
residual norm times the query norm, which prunes most vectors early; the remaining candidates are
rescored exactly.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from backpay.llm.batches import run_offsets
from backpay.sources.storage import materialize

_IMPACT_BITS = 3
_QUERY_BATCH_SIZE = 256
# A query terminates early once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 32
# Pruning is attempted only when the unprocessed postings hold at most this fraction of the total squared norm.
_PROVABLE_RESIDUAL = 1 / 16
# Each wave multiplies the cumulative number of searched shards by this factor.
WAVE_GROWTH = 8
# The inner product of two vectors with norms below this limit fits in int64 with headroom.
_MAX_SAFE_NORM = 2**30
_NO_THRESHOLD = -(2**62)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint, excess decimal(38,0)"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null, infinite or NaN.

    Components outside the 64-bit range are clamped.
    """
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the ``k`` largest inner products per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``query_id`` and ``vectors`` has ``vec_id``; both have ``vector``, an array of
    integers. Ranks start at 1, and ties go to the smaller ``vec_id``. With ``skip_own_id`` a query
    is not matched with the vector that has the same id.

    Rows with a null id, vector or component are dropped, and duplicate rows count once. Different
    queries with the same id share one ranking. Shorter vectors are zero-padded. Other columns are
    ignored, and empty input gives empty output. A score that overflows 64 bits is null but ranked correctly.

    Both inputs are hash-partitioned into blocks of about ``block_rows`` rows, and each task searches one
    vector block (a shard) for one query block. Shards are searched in waves of increasing size. Each
    query's current ``k``-th score is its threshold in the next wave: nothing below it is rescored or shuffled.
    """
    queries, n_query_blocks = _assign_blocks(
        queries, "query_id", "query_block", block_rows
    )
    vectors, n_shards = _assign_blocks(vectors, "vec_id", "shard", block_rows)
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("excess"), desc("score"), "vec_id"
    )

    def replicate_and_group(df: DataFrame, column: str, block_ids: range):
        replica_id = explode(
            sequence(lit(block_ids[0]).cast("long"), lit(block_ids[-1]))
        )
        return df.withColumn(column, replica_id).groupBy("query_block", "shard")

    def search_shards(query_df: DataFrame, shards: range) -> DataFrame:
        vector_df = vectors.where(col("shard").between(shards[0], shards[-1]))
        cogrouped = replicate_and_group(query_df, "shard", shards).cogroup(
            replicate_and_group(vector_df, "query_block", range(n_query_blocks))
        )
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own_id),
            _RESULT_SCHEMA,
        )

    def keep_top_k(results: DataFrame) -> DataFrame:
        return results.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )

    top_df = keep_top_k(
        search_shards(queries.withColumn("floor", lit(None).cast("long")), range(1))
    )
    n_searched = 1
    while n_searched < n_shards:
        top_df = materialize(top_df, "leaders")
        wave = range(n_searched, min(n_searched * WAVE_GROWTH, n_shards))
        kth_df = top_df.where((col("rank") == k) & (col("excess") == 0))
        query_df = queries.join(
            kth_df.select(col("query_id").alias("id"), col("score").alias("floor")),
            "id",
            "left",
        )
        top_df = keep_top_k(
            top_df.drop("rank").unionByName(search_shards(query_df, wave))
        )
        n_searched = wave.stop
    return top_df.select(
        "query_id",
        "rank",
        "vec_id",
        when(col("excess") == 0, col("score")).alias("score"),
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` matches in one shard. The full score is ``score + excess * 2**64``."""
    index_results, bigint_results = [np.empty((3, 0), np.int64)], []
    if query_block.num_rows and shard.num_rows:
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_block, shard)
        )
        queries, vectors = (
            _Rows(table["id"].to_numpy(), _to_matrix(table, width))
            for table in (query_block, shard)
        )
        is_large_query, is_large_vector = (
            _row_norms(rows.matrix) >= _MAX_SAFE_NORM for rows in (queries, vectors)
        )
        bigint_results += _score_with_bigints(
            queries, vectors.take(is_large_vector), k, skip_own_id
        )
        bigint_results += _score_with_bigints(
            queries.take(is_large_query), vectors.take(~is_large_vector), k, skip_own_id
        )

        index, (ids, matrix) = ImpactIndex(
            *vectors.take(~is_large_vector)
        ), queries.take(~is_large_query)
        thresholds = (
            query_block["floor"]
            .fill_null(_NO_THRESHOLD)
            .to_numpy()
            .clip(_NO_THRESHOLD, -_NO_THRESHOLD)[~is_large_query]
        )
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for query_idx, top_ids, scores in index.search(
                matrix[batch], k, ids[batch] if skip_own_id else None, thresholds[batch]
            ):
                index_results.append(
                    np.stack(
                        [np.full(len(top_ids), ids[start + query_idx]), top_ids, scores]
                    )
                )

    excess = [(score + 2**63) >> 64 for _, _, score in bigint_results]
    wrapped = [
        (query_id, vec_id, score - (carry << 64))
        for (query_id, vec_id, score), carry in zip(bigint_results, excess)
    ]
    columns = np.hstack([np.array(wrapped, np.int64).reshape(-1, 3).T, *index_results])
    padded_excess = pa.array([*excess, 0], pa.decimal128(38)).take(
        np.minimum(np.arange(columns.shape[1]), len(excess))
    )
    return pa.table(
        [*columns, padded_excess], ["query_id", "vec_id", "score", "excess"]
    )


class _Rows(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    def take(self, mask: np.ndarray) -> "_Rows":
        return _Rows(self.ids[mask], self.matrix[mask])


def _score_with_bigints(
    queries: _Rows, vectors: _Rows, k: int, skip_own_id: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the top ``k`` scores using arbitrary-precision integers, for pairs that might overflow int64."""
    if len(queries.ids) and len(vectors.ids):
        bigint_matrix = vectors.matrix.astype(object)
        for query_id, query in zip(queries.ids.tolist(), queries.matrix.astype(object)):
            scored = zip(-(bigint_matrix @ query), vectors.ids.tolist())
            top_matches = heapq.nsmallest(
                k,
                (pair for pair in scored if not (skip_own_id and pair[1] == query_id)),
            )
            yield from (
                (query_id, vec_id, -neg_score) for neg_score, vec_id in top_matches
            )


def _assign_blocks(
    df: DataFrame, id_column: str, block_column: str, block_rows: int
) -> tuple[DataFrame, int]:
    typed_df = df.select(
        col(id_column).cast("long").alias("id"), col("vector").cast("array<bigint>")
    )
    n_blocks = max(1, math.ceil(typed_df.count() / block_rows))
    valid_df = typed_df.where(isnotnull("id") & forall("vector", isnotnull)).distinct()
    return (
        valid_df.withColumn(block_column, pmod(xxhash64("id", "vector"), n_blocks)),
        n_blocks,
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, slightly inflated so that upper bounds hold despite rounding error."""
    return np.linalg.norm(matrix, axis=1) * (1 + 1e-9)


class ImpactIndex:
    """Inverted index over one block of vectors, with postings in tiers that each halve the impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._vector_lengths = _row_norms(vectors)
        _, bit_lengths = np.frexp(vectors)
        dropped_bits = np.maximum(bit_lengths - _IMPACT_BITS, 0)
        impacts = np.sign(vectors) * (np.abs(vectors) >> dropped_bits << dropped_bits)

        self.tiers = []
        for tier in range(bit_lengths.max(initial=1), 0, -1):
            rows, dimensions = np.nonzero(bit_lengths == tier)
            values = impacts[rows, dimensions]
            order = np.lexsort((dimensions, values, -np.abs(values)))
            rows, dimensions, values = rows[order], dimensions[order], values[order]
            offsets = run_offsets(dimensions, values)
            segments = [
                (dimensions[start], int(values[start]), rows[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            self.tiers.append(
                (segments, _row_norms(vectors - impacts * (bit_lengths >= tier)))
            )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
        thresholds: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's row index, top ``k`` ids and scores as soon as its results are final.

        Scores below the query's entry in ``thresholds`` are omitted.
        """
        thresholds = (
            np.full(len(queries), _NO_THRESHOLD) if thresholds is None else thresholds
        )
        query_norms = _row_norms(queries)
        score_bound = max(query_norms.max(), 1) * self._vector_lengths.max(initial=1)
        if score_bound >= 2**61:
            raise OverflowError(
                "the inner products of these vectors may not fit a 64-bit integer"
            )
        weights = queries.T.astype(
            np.int32 if score_bound < 2**31 else np.int64, order="C"
        )
        accumulators = np.zeros((len(self.ids), len(queries)), weights.dtype)
        pending, all_rows = np.arange(len(queries)), np.arange(len(self.ids))
        residual_limit = _PROVABLE_RESIDUAL * np.square(self._vector_lengths).sum()

        for tier_number, (segments, residuals) in enumerate(self.tiers, 1):
            for dimension, impact, rows in segments:
                accumulators[rows] += impact * weights[dimension]
            is_last = tier_number == len(self.tiers)
            if not is_last and np.square(residuals).sum() > residual_limit:
                continue
            unresolved = []
            for column, (query_idx, partial_scores) in enumerate(
                zip(pending, accumulators.T)
            ):
                rows = (
                    all_rows
                    if query_ids is None
                    else all_rows[self.ids != query_ids[query_idx]]
                )
                residual_bounds = residuals[rows] * query_norms[query_idx]
                can_reach_threshold = (
                    thresholds[query_idx] - partial_scores[rows] <= residual_bounds
                )
                rows = rows[can_reach_threshold]
                residual_bounds = residual_bounds[can_reach_threshold]
                candidates = self._possible_members(
                    queries[query_idx], k, rows, partial_scores[rows], residual_bounds
                )
                if is_last or len(candidates) <= _RESCORED_PER_RESULT * k:
                    scores = self.vectors[candidates] @ queries[query_idx]
                    top_idx = np.lexsort((self.ids[candidates], -scores))[
                        : min(k, np.sum(scores >= thresholds[query_idx]))
                    ]
                    yield query_idx, self.ids[candidates[top_idx]], scores[top_idx]
                else:
                    unresolved.append(column)
            if not unresolved:
                return
            pending, weights, accumulators = (
                array.take(unresolved, -1) for array in (pending, weights, accumulators)
            )

    def _possible_members(
        self,
        query: np.ndarray,
        k: int,
        rows: np.ndarray,
        partial_scores: np.ndarray,
        residual_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the rows whose upper bound reaches the lowest exact score among the current top ``k``."""
        if len(rows) <= k:
            return rows
        top_rows = rows[np.argpartition(partial_scores, -k)[-k:]]
        threshold = (self.vectors[top_rows] @ query).min()
        return rows[threshold - partial_scores <= residual_bounds]
