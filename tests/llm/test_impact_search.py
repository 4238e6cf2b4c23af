"""Tests for top-k search, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from backpay.llm.impact_search import ImpactIndex, quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows


def brute_force_search(
    vectors: np.ndarray, query_ids: list[int], k: int
) -> list[tuple]:
    ranked = []
    for query_id in query_ids:
        scores = enumerate((vectors @ vectors[query_id]).tolist())
        neighbors = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )[:k]
        ranked += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    return ranked


def search(spark, queries, vectors, k, **settings):
    queries_df = make_df(spark, queries, "query_id bigint, vector array<bigint>")
    vectors_df = make_df(spark, vectors, "vec_id bigint, vector array<bigint>")
    return rows(
        top_k(
            *(
                with_conflicting_columns(df, "id", "shard", "score")
                for df in (queries_df, vectors_df)
            ),
            k,
            **settings,
        )
    )


@pytest.mark.parametrize("scale", [0.7, 8, 1e3, 1e7])
def test_index_matches_brute_force_across_scales(scale):
    rng = np.random.default_rng(0)
    vectors = (scale * rng.standard_t(4, (1_500, 24))).astype(np.int64)
    vectors[::5], vectors[1] = vectors[0], 0
    ids = np.arange(len(vectors))
    actual = [
        (query_id, rank, *result)
        for query_id, top_ids, scores in ImpactIndex(ids, vectors).search(
            vectors[:60], 7, ids[:60]
        )
        for rank, result in enumerate(zip(top_ids, scores), 1)
    ]
    assert sorted(actual) == brute_force_search(vectors, list(range(60)), 7)


def test_early_termination_skips_lowest_impact_tiers():
    vectors = np.random.default_rng(1).normal(0, 20, (3_000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(3_000), vectors)
    impacts = [abs(impact) for segments, _ in index.tiers for _, impact, _ in segments]
    assert impacts == sorted(impacts, reverse=True)
    index.tiers[-2:] = [None, None]
    assert len(list(index.search(vectors[:20], 5))) == 20


def test_raises_if_scores_could_overflow():
    vectors = np.array([[2**40, 1]])
    with pytest.raises(OverflowError):
        list(ImpactIndex(np.arange(1), vectors).search(vectors, 1))


def test_blocked_search_with_duplicate_vectors_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-9, 10, (600, 8))
    vectors[::3] = vectors[0]
    vector_rows = list(enumerate(vectors.tolist()))
    assert search(
        spark, vector_rows[::4], vector_rows, 5, block_rows=70
    ) == brute_force_search(vectors, range(0, 600, 4), 5)


def test_handles_nulls_duplicates_ragged_vectors_and_empty_inputs(spark):
    vectors = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9]),
        (6, [0, 0, 9]),
    ]
    assert search(
        spark, [(2, [1, 1]), (2, [1, 1]), (7, None), (None, [1])], vectors, 9
    ) == [
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (2, 3, 6, 0),
    ]
    assert search(spark, [(3, [])], [(3, [])], 1, skip_own_id=False) == [(3, 1, 3, 0)]
    assert search(spark, [], vectors, 3) == search(spark, vectors, [], 3) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.51, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings = make_df(
        spark, list(enumerate(vectors)), "n int, embedding array<float>"
    )
    quantized = rows(embeddings.select("n", quantize(col("embedding"), 64)))
    assert [vector for _, vector in quantized] == [[32, -1], [], None, None, None, None]


def test_excludes_results_below_min_score():
    vectors = np.random.default_rng(3).integers(-9, 10, (500, 8))
    ranked = brute_force_search(vectors, [0], 10)
    min_score, ids = ranked[2][3], np.arange(500)
    ((_, top_ids, _),) = ImpactIndex(ids, vectors).search(
        vectors[:1], 10, ids[:1], np.array([min_score])
    )
    assert top_ids.tolist() == [
        vec_id for _, _, vec_id, score in ranked if score >= min_score
    ]


def test_ranking_is_exact_for_large_magnitudes(spark):
    vectors = np.random.default_rng(4).integers(-9, 10, (60, 4)).astype(object)
    vectors[0, 0], vectors[7, 1], vectors[9], vectors[11] = (
        64 * 10**15,
        -(2**40),
        2**62,
        2**62 + 1,
    )
    vector_rows = list(enumerate(vectors.tolist()))
    ranked = brute_force_search(vectors, range(12), 5)
    expected = [
        (*fields, score if -(2**63) <= score < 2**63 else None)
        for *fields, score in ranked
    ]
    assert search(spark, vector_rows[:12], vector_rows, 5, block_rows=25) == expected
