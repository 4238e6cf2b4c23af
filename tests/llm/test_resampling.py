import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from backpay.errors import SettingsError
from backpay.llm import resampling
from backpay.llm.resampling import (
    HashedNgramFeatures,
    find_rank_bounds,
    sample_documents,
    fit_importance,
    resample,
)
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import assert_same_rows, rows


def reference_resampling(
    docs: list[tuple],
    target: list,
    features: HashedNgramFeatures,
    percent: int,
    min_words: int,
) -> list:
    """Compute importance weights one feature at a time and rank documents with a full sort."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngram_sizes = range(1, features.max_words + 1)
        ngrams = (
            b" ".join(tokens[i : i + n])
            for n in ngram_sizes
            for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(ngram) % features.n_buckets for ngram in ngrams]

    def log_ratio(bucket):
        numerator = (target_counts[bucket] + 1) * (corpus_total + features.n_buckets)
        return math.floor(
            1000
            * math.log(
                numerator
                / ((corpus_counts[bucket] + 1) * (target_total + features.n_buckets))
            )
        )

    def gumbel_noise(doc_id):
        hash_value = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total()
    target_total = target_counts.total()
    results = []
    for doc_id, text in docs:
        weight = sum(map(log_ratio, hash_ngrams(text)))
        score = None if doc_id is None else weight + gumbel_noise(doc_id)
        results.append(
            [doc_id, len(hash_ngrams(text)), weight, score, None, len(tokenize(text))]
        )
    eligible = sorted(
        (r for r in results if r[0] is not None and r[5] >= min_words),
        key=lambda r: (-r[3], r[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, results))


def assert_matches_reference(
    spark,
    docs: list[tuple],
    target: list,
    features: HashedNgramFeatures,
    percent=10,
    min_words=20,
):
    docs_df = with_conflicting_columns(
        documents(spark, docs), "score", "rank", "row_key", "place"
    ).repartition(3)
    importance = fit_importance(docs_df, documents(spark, target), features)
    actual = rows(resample(docs_df, importance, percent, min_words))
    assert_same_rows(
        actual, reference_resampling(docs, target, features, percent, min_words)
    )
    return actual


def texts(rng: random.Random, n: int, vocab_size: int) -> list[str]:
    return [
        " ".join(random_words(rng, rng.randrange(60), vocab_size)) for _ in range(n)
    ]


@pytest.mark.parametrize(
    "features", [HashedNgramFeatures(1), HashedNgramFeatures(3, 97)]
)
def test_ranks_match_full_sort(spark, features):
    rng = random.Random(1)
    edge_cases = [None, "", "?!", "Ünï-CODE,\x00ÉÈ_a1 [Z]`b`{c}\x7f", "w1 " * 300_000]
    assert_matches_reference(
        spark,
        list(enumerate(texts(rng, 600, 300) + edge_cases)),
        texts(rng, 30, 50) + edge_cases[:4],
        features,
    )


@pytest.mark.parametrize("percent", [0, 37, 100])
def test_handles_ties_duplicate_rows_and_null_ids(spark, percent):
    docs = (
        [(n, "the same words") for n in range(3_000)]
        + [(5, "the same words")] * 2_000
        + [(None, "the end")]
    )
    actual = assert_matches_reference(
        spark, docs, ["the words"], HashedNgramFeatures(1), percent, min_words=2
    )
    assert sum(row[4] is not None for row in actual) == 50 * percent


def test_rank_bounds_widen_when_sketch_misses_target_rank(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", 10)
    values_df = spark.range(5_000, numPartitions=7).select(
        (col("id") * 7919 % 5_000).alias("value")
    )
    for rank in (0, 1, 777, 2_500, 4_321, 4_999):
        in_bounds, n_below = find_rank_bounds(values_df, "value", rank, 5_000)
        assert rows(values_df.where(in_bounds))[rank - n_below] == (rank,)


def test_rank_bounds_select_small_fraction_of_rows(spark):
    values_df = spark.range(200_000, numPartitions=5).select(
        xxhash64("id").alias("value")
    )
    in_bounds, _ = find_rank_bounds(
        values_df.withColumn("value", col("value") % 10**9), "value", 20_000, 200_000
    )
    assert (
        values_df.withColumn("value", col("value") % 10**9).where(in_bounds).count()
        < 1_000
    )


def test_sample_resembles_target_and_preserves_columns(spark):
    rng = random.Random(2)
    in_domain, out_of_domain = (
        [" ".join(random_words(rng, 40, vocab_size)) for _ in range(n)]
        for vocab_size, n in ((30, 25), (5_000, 175))
    )
    docs = with_conflicting_columns(
        documents(spark, in_domain + out_of_domain), "drawn", "score"
    )
    importance = fit_importance(docs, documents(spark, texts(rng, 40, 30)))
    sampled_df = sample_documents(docs, importance)
    assert sampled_df.columns == docs.columns and rows(
        sampled_df.select("drawn", "score").distinct()
    ) == [("mine", "mine")]
    assert rows(sampled_df, "doc_id") == rows(
        resample(docs, importance).dropna(subset="rank"), "doc_id"
    )
    assert sampled_df.count() == sampled_df.where("doc_id < 25").count() == 20


def test_handles_empty_corpora_and_rejects_invalid_settings(spark):
    assert_matches_reference(spark, [], ["some words"], HashedNgramFeatures())
    assert_matches_reference(
        spark,
        list(enumerate(texts(random.Random(3), 30, 9))),
        [],
        HashedNgramFeatures(),
    )
    with pytest.raises(SettingsError):
        HashedNgramFeatures(max_words=0)
