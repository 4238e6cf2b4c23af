"""Importance resampling of documents to match a target corpus.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood
ratio between the target and source corpora. Taking the top weights after adding Gumbel noise gives a
sample without replacement. See Xie, Santurkar, Ma and Liang, "Data selection for language models via
importance resampling" (NeurIPS 2023).

Texts are scanned twice and never shuffled: once to count features, and once to sum their per-bucket
log ratios. The score cutoff is found without a global sort. A quantile sketch estimates its bounds,
exact counts on both sides confirm or widen them, and only the rows within the bounds are sorted.
"""

import math
import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    concat,
    conv,
    count_if,
    floor,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from backpay.errors import SettingsError
from backpay.functions.conditions import is_true
from backpay.llm.batches import Ragged, add_batch_columns, map_slices
from backpay.llm.corpus import prefix_input_columns, unpack_rows
from backpay.llm.words import split_alnum_words, hash_strings, join_ngrams, ngram_starts
from backpay.operators.joins import join_materialized
from backpay.operators.ordered import number_sorted
from backpay.session import run_concurrently
from backpay.sources.storage import materialize_and_clean_up, materialize

# Weights and scores are natural logs stored as integer thousandths, so sums are exact in any order.
_FIXED_POINT_SCALE = 1000
# Maximum length of the count and gain arrays, which bounds driver memory.
_MAX_BUCKETS = 1 << 22
# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
_WIDENING_FACTOR = 4
_SAMPLE_ORDER = ["minus_score", "doc_id", "row_key"]


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``max_words``, hashed into buckets with CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.n_buckets <= _MAX_BUCKETS:
            raise SettingsError(
                f"features need at least one word, and 1 to {_MAX_BUCKETS} buckets"
            )

    def buckets(self, texts: pa.Array) -> list[Ragged]:
        """Return the bucket ids of each text's n-grams, with one entry per n-gram length starting at 1."""
        words, bucket_ids = split_alnum_words(texts), []
        for length in range(1, self.max_words + 1):
            starts, offsets = ngram_starts(words, length)
            ngrams = (
                words.values
                if length == 1
                else join_ngrams(words.values, starts, np.full(len(starts), length))
            )
            bucket_ids.append(
                Ragged(
                    hash_strings(ngrams, zlib.crc32).view(np.int64) % self.n_buckets,
                    offsets,
                )
            )
        return bucket_ids

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features of all texts by bucket. Each task pre-aggregates to one count per bucket."""

        def count_partition(batches):
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in batches:
                for bucket_ids in self.buckets(batch["text"]):
                    counts += np.bincount(bucket_ids.values, minlength=self.n_buckets)
            yield pa.record_batch(
                [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "n"]
            )

        partial_counts = map_slices(
            docs.select("text"), "text", count_partition, "bucket bigint, n bigint"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts


class ImportanceModel(NamedTuple):
    """Hashed ``features`` and the log ratio (``gains``) that each bucket adds to a document's weight."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count, feature count and importance weight of each text."""
        buckets = self.features.buckets(texts)
        return (
            buckets[0].sizes,
            sum(b.sizes for b in buckets),
            sum(b.look_up(self.gains).sums() for b in buckets),
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit an importance model on the ``text`` column of the source and target corpora.

    A bucket's gain is the log ratio of its relative frequency in ``target`` to that in ``docs``, with
    add-one smoothing, in thousandths and rounded down. Null texts have no features, duplicate rows
    are all counted, and an empty corpus has a uniform distribution.
    """
    count_jobs = [lambda: features.count(docs), lambda: features.count(target)]
    source_counts, target_counts = (
        counts + 1.0 for counts in run_concurrently(docs.sparkSession, count_jobs)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
        ),
    )


def resample(
    docs: DataFrame,
    importance: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for every row.

    ``score`` is the weight plus Gumbel noise that depends only on ``seed`` and ``doc_id``. Of the rows
    with at least ``min_words`` words, the top ``percent`` (rounded down) by score are sampled and
    ranked from 1, with ties broken by ascending id. All other rows have a null rank.

    A null or empty text has weight 0, and long texts are never truncated. A row with a null id has a
    null score and is neither counted nor sampled. Duplicate rows are counted separately and get
    consecutive ranks. Other columns are ignored, and empty input gives empty output.
    """

    def rank_documents() -> DataFrame:
        scored = _score_documents(docs, importance, seed)
        is_sampled = _is_sampled(scored, percent, min_words)
        sampled = number_sorted(scored.where(is_sampled), [], _SAMPLE_ORDER, "place")
        all_rows = sampled.unionByName(
            scored.where(~is_sampled), allowMissingColumns=True
        )
        ranked = all_rows.withColumn("rank", col("place") + 1)
        return ranked.select(
            "doc_id", "n_features", "weight", "score", "rank", "n_words"
        )

    return materialize_and_clean_up(rank_documents, "ranks")


def sample_documents(
    docs: DataFrame,
    importance: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return the full input rows for the ids that ``resample`` selects, unranked and unsorted."""
    scored = _score_documents(docs, importance, seed)
    sampled_ids = scored.where(_is_sampled(scored, percent, min_words)).select(
        "doc_id", lit(True).alias("drawn")
    )
    rows = docs.select(col("doc_id").cast("long"), *prefix_input_columns(docs))
    return unpack_rows(
        join_materialized(
            rows, materialize(sampled_ids.distinct(), "drawn"), ["doc_id"]
        ).where("drawn"),
        {},
    )


def _score_documents(
    docs: DataFrame, importance: ImportanceModel, seed: int
) -> DataFrame:
    """Score each row and materialize the result, which also keeps the ``row_key`` tiebreaker for duplicates stable."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "n_words bigint, n_features bigint, weight bigint"
    weighted = add_batch_columns(
        texts, col("text"), lambda: importance.weigh, schema, drop=["text"]
    )
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = col("weight") + floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))
    score_columns = {
        "score": score,
        "minus_score": -score,
        "row_key": monotonically_increasing_id(),
    }
    return materialize(weighted.withColumns(score_columns), "scores")


def _is_sampled(scored: DataFrame, percent: int, min_words: int) -> Column:
    """Return a predicate for scored rows that are eligible and sort at or before the sample cutoff."""
    if not 0 <= percent <= 100:
        raise SettingsError("the share to draw must be 0 to 100 percent")
    is_eligible = isnotnull("score") & (col("n_words") >= min_words)
    eligible = scored.where(is_eligible).select(*_SAMPLE_ORDER)
    n_eligible = eligible.count()
    if not (sample_size := percent * n_eligible // 100):
        return lit(False)
    in_bounds, n_below = find_rank_bounds(
        eligible, "minus_score", sample_size - 1, n_eligible
    )
    candidates = number_sorted(eligible.where(in_bounds), [], _SAMPLE_ORDER, "place")
    cutoff_row = candidates.where(col("place") == sample_size - 1 - n_below).first()
    cutoff = struct(
        *(lit(cutoff_row[name]).cast("long").alias(name) for name in _SAMPLE_ORDER)
    )
    return is_true(is_eligible & (struct(*_SAMPLE_ORDER) <= cutoff))


def find_rank_bounds(
    rows: DataFrame, column: str, place: int, n_rows: int
) -> tuple[Column, int]:
    """Return a range predicate guaranteed to cover the zero-based rank ``place``, and the row count below the range.

    A single quantile sketch gives nested candidate ranges, from well within its error bound up to the
    full range of ``column``. One pass counts the rows outside each range, and the narrowest range
    that contains the rank is selected.
    """
    quantile = (place + 0.5) / n_rows
    margins = [1 / SKETCH_ACCURACY / _WIDENING_FACTOR]
    while margins[-1] < 1:
        margins.append(margins[-1] * _WIDENING_FACTOR)
    quantiles = [
        min(max(quantile + sign * margin, 0.0), 1.0)
        for margin in margins
        for sign in (-1, 1)
    ]
    bounds = rows.agg(approx_percentile(column, quantiles, SKETCH_ACCURACY)).first()[0]
    value = col(column)
    ranges = list(zip(bounds[::2], bounds[1::2]))
    outside_counts = rows.agg(
        *(array(count_if(value < lo), count_if(value > hi)) for lo, hi in ranges)
    )
    for (lo, hi), (n_below, n_above) in zip(ranges, outside_counts.first()):
        if n_below <= place < n_rows - n_above:
            return value.between(lo, hi), n_below
    return lit(True), 0
