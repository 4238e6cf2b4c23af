import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from backpay.errors import SettingsError
from backpay.llm.batches import Ragged
from backpay.llm.bit_planes import BitPlanes, group_by_plane_count, pack_rows
from backpay.llm.clustering import cluster_vectors
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows


def reference_kmeans(
    embeddings: list[tuple], k: int, rounds: int, width: int
) -> tuple[list, list]:
    """Run Lloyd's algorithm using exact Python integer arithmetic."""
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in embeddings
        if vec_id is not None
        and len(vector or ()) == width
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        v
        for _, v in sorted(
            quantized,
            key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
        )[:k]
    ]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, c)), n)
            for n, c in enumerate(centroids)
        )

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[1] for _, vector in quantized]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized
    ]
    inertia = {
        cluster_id: sum(d for _, d, n in assignments if n == cluster_id)
        for cluster_id in range(len(centroids))
    }
    member_rows = [
        (i, n, d, inertia[n], sum(inertia.values())) for i, d, n in assignments
    ]
    return centroids, sorted(
        tuple(value if value < 2**63 else None for value in row) for row in member_rows
    )


def run_clustering(
    spark, embeddings: list[tuple], k: int, rounds: int, width: int
) -> tuple[list, list]:
    df = with_conflicting_columns(
        make_df(spark, embeddings, "vec_id bigint, embedding array<double>"),
        "planes",
        "cluster",
    )
    centroids, members = cluster_vectors(df.repartition(3), k, rounds, width)
    return centroids, rows(members)


def random_embeddings(rng: random.Random, n: int, width: int) -> list[tuple]:
    return [
        (i, [rng.gauss(i % 3 - 1, rng.choice([0.01, 0.5, 40])) for _ in range(width)])
        for i in range(n)
    ]


@given(
    st.data(),
    st.sampled_from([1, 3, 64, 70]),
    st.sampled_from([1, 7, 27, 29, 62, 64, 140]),
)
def test_bit_planes_compute_exact_dot_products_sums_and_distances(data, width, bits):
    vectors = st.lists(st.integers(-(2**bits), 2**bits), min_size=width, max_size=width)
    a, b = data.draw(vectors), data.draw(vectors)
    planes, other = (BitPlanes.of(np.array(matrix, object)) for matrix in ([a, b], [b]))
    assert planes.dot(other).tolist() == [
        sum(x * y for x, y in zip(v, b)) for v in (a, b)
    ]
    assert planes.total().tolist() == [x + y for x, y in zip(a, b)]
    assert planes.nearest([other])[1].tolist() == [
        sum((x - y) ** 2 for x, y in zip(a, b)),
        0,
    ]


@given(
    st.lists(
        st.lists(st.floats(-1e40, 1e40).map(math.floor), min_size=2, max_size=2),
        min_size=1,
        max_size=5,
    )
)
def test_packing_is_lossless(vectors):
    packed = pack_rows(np.array(vectors, float))
    for indices, planes in group_by_plane_count(Ragged(*packed), 2):
        assert [planes.take([n]).total().tolist() for n in range(len(indices))] == [
            vectors[n] for n in indices
        ]


@pytest.mark.parametrize("k, rounds, width", [(16, 3, 64), (5, 9, 3), (4, 0, 130)])
def test_clusters_match_reference_kmeans(spark, k, rounds, width):
    embeddings = random_embeddings(random.Random(k), 200, width)
    assert run_clustering(spark, embeddings, k, rounds, width) == reference_kmeans(
        embeddings, k, rounds, width
    )


def test_skips_invalid_rows_and_keeps_duplicates_and_ties(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [1.0]),
        (4, [1.0, None]),
        (5, [math.nan, 0.0]),
        (6, [0.0, -math.inf]),
    ]
    valid_rows = [(7, [0.5, 0.5])] * 3 + [
        (8, [0.5, 0.5]),
        (9, [-0.001, 0.0]),
        (10, [1.0, 1.0]),
    ]
    embeddings = [*invalid_rows, (None, [9.0, 9.0]), *valid_rows]
    centroids, members = run_clustering(spark, embeddings, 16, 3, 2)
    assert (centroids, members) == reference_kmeans(embeddings, 16, 3, 2)
    assert len(centroids) == 6 and len({cluster for _, cluster, *_ in members}) == 3


@pytest.mark.parametrize("size", [1e7, 1e15, 3e38])
def test_clustering_is_exact_for_large_magnitudes(spark, size):
    embeddings = [
        *random_embeddings(random.Random(2), 40, 4),
        (77, [size, 0.0, -size / 3, 1.0]),
    ]
    assert run_clustering(spark, embeddings, 3, 1, 4) == reference_kmeans(
        embeddings, 3, 1, 4
    )
    assert run_clustering(spark, embeddings, 3, 3, 4) == reference_kmeans(
        embeddings, 3, 3, 4
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert run_clustering(spark, [], 16, 3, 64) == ([], [])
    with pytest.raises(SettingsError):
        run_clustering(spark, [], 0, 3, 64)
