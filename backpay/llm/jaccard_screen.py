"""Prefilter for the Jaccard join: find documents that share enough segment subsets to have a match.

Two similar documents differ in at most ``slack`` shingles, and therefore in at most that many
segments. A document with more unique subsets than that cannot have a match. Most documents are
pruned here, before any text is shuffled or any deletion signature is generated.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from backpay.llm.batches import (
    Ragged,
    map_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from backpay.llm.pigeonhole import SegmentedSets
from backpay.llm.words import hashed_shingle_sets

SHINGLES_PER_BUCKET = 1_000_000
_MAX_TASKS = 1 << 18
# A subset is salted if it occurs in more than this many documents of one slice.
_HOT_KEY_THRESHOLD = 16
# Number of subsets per document, those with the lowest signatures, that request a neighbor hint.
_N_HINTS = 12
_POSTING_COLUMNS = ("key", "doc_id", "needed")


def screen_candidates(
    docs: DataFrame, n_shingles: int, width: int, percent: int
) -> DataFrame:
    """Return the ``doc_id`` of every document that may have a match, once per band in which it may.

    ``neighbor`` is the smaller id that is most often the minimum ``doc_id`` across a fixed sample of the
    document's subsets. It needs at least two votes, or ``needed`` if that is lower, and is only a hint for
    co-locating documents. ``n_shingles`` is the total number of shingles in the corpus.
    """
    hints = col("hints")

    def rank_hint(hint: Column) -> Column:
        n_votes = size(F.filter(hints, lambda other: other == hint))
        return when(
            n_votes >= least(lit(2), "needed"),
            struct((-n_votes).alias("rank"), hint.alias("holder")),
        )

    return (
        find_subset_matches(
            docs, max(1, math.ceil(n_shingles / SHINGLES_PER_BUCKET)), width, percent
        )
        .groupBy("doc_id", "needed")
        .agg(count("*").alias("shared"), collect_list("hint").alias("hints"))
        .where(col("shared") >= col("needed"))
        .select(
            "doc_id", array_min(transform(hints, rank_hint))["holder"].alias("neighbor")
        )
    )


def find_subset_matches(
    docs: DataFrame, n_buckets: int, width: int, percent: int
) -> DataFrame:
    """Return one row per document subset that also occurs in another document, regardless of ``n_buckets``."""

    def emit_postings(batches):
        emitter = None
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            emitter = emitter or _PostingEmitter(
                n_buckets, salt=splitmix64(doc_ids[:1])
            )
            yield emitter.post(
                doc_ids,
                SegmentedSets(hashed_shingle_sets(batch["text"], width), percent),
            )

    # Salting depends on the slice contents, so a retried task must see its rows in the same order.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    return (
        map_slices(
            sorted_docs,
            "text",
            emit_postings,
            "bucket int, key array<int>, doc_id array<bigint>, needed array<int>",
        )
        .repartitionById(min(n_buckets, _MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_postings, "doc_id bigint, needed int, hint bigint")
    )


class _PostingEmitter:
    """Assigns the subset postings of one task's documents to hash buckets.

    Postings of a hot subset go to a bucket chosen with a per-task salt, and the one with the smallest
    ``doc_id`` is also sent to the unsalted bucket as their representative.
    """

    def __init__(self, n_buckets: int, salt: np.ndarray):
        self._n_buckets, self._salt = n_buckets, salt
        self._has_deputy = np.empty(0, np.uint64)

    def post(self, doc_ids: np.ndarray, segments: SegmentedSets) -> pa.RecordBatch:
        """Return one row of postings per bucket; ``needed`` is how many subsets the document must share.

        A signature is encoded as its bucket plus 31 more bits; a hash collision only causes a false positive.
        The lowest bit of the key flags a hint request.
        """
        non_empty = np.flatnonzero(np.bincount(segments.of_token))
        min_shared = np.bincount(segments.placement[non_empty]) - segments.slack
        # A set that could match on its empty segments alone is emitted twice, so it passes by matching itself.
        non_empty = np.concatenate(
            [non_empty, non_empty[min_shared[segments.placement[non_empty]] <= 0]]
        )
        signatures = segments.subsets[non_empty]
        placement = segments.placement[non_empty]
        posting_doc_ids = doc_ids[segments.set_no[placement]]

        keys = signatures.astype(np.int32) & ~1
        key_order = np.argsort(placement << 32 | keys.view(np.uint32), kind="stable")
        keys[key_order[concat_ranges(0, np.bincount(placement)) < _N_HINTS]] |= 1

        codes, _ = pd.factorize(signatures)
        hot_idx = np.flatnonzero(np.bincount(codes)[codes] > _HOT_KEY_THRESHOLD)
        hot_idx = hot_idx[np.lexsort((posting_doc_ids[hot_idx], signatures[hot_idx]))]
        representatives = hot_idx[run_offsets(signatures[hot_idx])[:-1]]
        representatives = representatives[
            ~np.isin(signatures[representatives], self._has_deputy)
        ]
        self._has_deputy = np.concatenate(
            [self._has_deputy, signatures[representatives]]
        )
        emitted_idx = np.concatenate([np.arange(len(signatures)), representatives])
        bucket_hashes = signatures[emitted_idx]
        bucket_hashes[hot_idx] ^= self._salt

        buckets = (bucket_hashes >> np.uint64(32)) % np.uint64(self._n_buckets)
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self._n_buckets)), kind="stable"
        )
        offsets = run_offsets(buckets[order])
        emitted_idx = emitted_idx[order]
        columns = (
            keys[emitted_idx],
            posting_doc_ids[emitted_idx],
            min_shared[placement[emitted_idx]].astype(np.int32),
        )
        list_arrays = [Ragged(column, offsets).to_arrow() for column in columns]
        return pa.record_batch(
            [buckets[order[offsets[:-1]]].astype(np.int32), *list_arrays],
            ["bucket", *_POSTING_COLUMNS],
        )


def _find_shared_postings(bucket: pa.Table) -> pa.Table:
    """Return the postings of shared subsets. Hint requests get the subset's smallest id, unless it is their own."""
    keys, doc_ids, min_shared = (
        pc.list_flatten(bucket[name]).to_numpy() for name in _POSTING_COLUMNS
    )
    order = np.argsort(keys)
    offsets = run_offsets(keys[order] >> 1)
    n_postings = np.diff(offsets)
    min_doc_ids = np.minimum.reduceat(doc_ids[order], offsets[:-1])
    is_shared = n_postings > 1
    shared_idx = order[np.repeat(is_shared, n_postings)]
    hint_ids = np.repeat(min_doc_ids[is_shared], n_postings[is_shared])
    hints = pa.array(
        hint_ids, mask=(keys[shared_idx] & 1 == 0) | (hint_ids == doc_ids[shared_idx])
    )
    return pa.table(
        [doc_ids[shared_idx], min_shared[shared_idx], hints],
        ["doc_id", "needed", "hint"],
    )
