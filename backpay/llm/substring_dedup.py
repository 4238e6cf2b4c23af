"""Exact substring deduplication of a corpus, using fixed-size blocks as anchors.

Every text is split into blocks of half a window, so any window covers at least one whole block. If a
window occurs twice, a block from one occurrence therefore also appears somewhere in the other.

1. Documents are partitioned into tiles of bounded size. This is the only shuffle of the texts.
2. The blocks are indexed by hash, and every block-length n-gram probes that index. This shuffles
   four bytes per word. A block that is hit from any position other than its own is an anchor.
3. The span of words around each hit is routed to its anchor. There the hits are extended by comparing
   the actual words, which identifies exactly which windows are duplicated.
4. Overlapping duplicate windows are merged into maximal repeats, and their words are removed.

Pairs of occurrences are never enumerated, so a passage's cost is linear in its number of copies. To
avoid skew, the hits of a very common anchor are partitioned by the hash of each whole window.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from backpay.errors import SettingsError
from backpay.llm.batches import (
    HASH_MULTIPLIER,
    Ragged,
    bytes_to_arrow,
    map_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
    texts_to_bytes,
)
from backpay.llm.parcels import (
    BucketShuffle,
    Records,
    TilePartitioner,
    hashes_to_addresses,
)
from backpay.llm.words import (
    hash_strings,
    join_words,
    join_ngrams,
    ngram_starts,
    split_on_whitespace,
)
from backpay.sources.tables import named

TILE_BYTES = 3 << 20
_TILES_PER_BUCKET = 2
# An anchor with more hits than this is a hot key: too common to extend all its hits in one task.
COMMON_HITS = 4_096
_SPANS_PER_BATCH = 8_192

# An n-gram's address packs its bucket, then a 30-bit key, then two flag bits.
_IS_BLOCK, _IS_COMMON, _FLAGS = 1, 2, 3
_PROBE_FIELDS = {
    "bucket": np.int32,
    "key": np.uint32,
    "hits": np.uint16,
    "tile": np.int32,
}
_NO_ANCHOR = np.uint64(2**64 - 1)
_COMMON_ANCHOR = _NO_ANCHOR - np.uint64(1)

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, kept_text string, repeats array<struct<start: int, end: int>>"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 35, keep_spacing: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the ``text`` column.

    Words are delimited by ASCII whitespace and must match exactly. All occurrences are removed, including
    the first and repeats within one text. Duplicates are detected on the input, not on the remaining text.

    Adds ``n_words``, ``n_removed``, ``kept_text`` and ``repeats``, the maximal spans of removed words as
    zero-based, end-exclusive positions. Whitespace after a removed word is removed with it. If
    ``keep_spacing`` is false, the remaining words are joined by single spaces instead.

    A null text is treated as empty, and a text shorter than a window loses no words. Long texts are never
    truncated. Repeated rows count as duplicates regardless of their ids. All rows and columns are returned,
    except that the added columns overwrite any with the same name. Empty input gives empty output.
    """
    if window < 1:
        raise SettingsError("a window needs at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_columns = [
        name for name in docs_df.columns if name.lower() not in added_schema.names
    ]
    aliases = [
        "text" if name == "text" else f"c{i}" for i, name in enumerate(input_columns)
    ]
    aliased_df = docs_df.select(*map(named, input_columns)).toDF(*aliases)

    tiles = TilePartitioner(
        aliased_df, [aliases[input_columns.index("doc_id")], "text"], TILE_BYTES
    )
    shuffle = BucketShuffle(math.ceil(tiles.count / _TILES_PER_BUCKET), _PROBE_FIELDS)
    finder = _DuplicateFinder(window, shuffle, COMMON_HITS, keep_spacing)

    def cogroup_with_tiles(
        df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = tiles.grouped().cogroup(tiles.alongside(df))
        return cogrouped.applyInArrow(
            lambda texts, matches: func(texts, matches), schema
        )

    probes_df = tiles.grouped().applyInArrow(
        lambda key, texts: finder.probes(key[0].as_py(), texts), shuffle.columns
    )
    anchors_df = shuffle.deliver(probes_df, finder.anchors, "tile int, address bigint")
    spans_df = cogroup_with_tiles(
        anchors_df,
        finder.stretches,
        "route bigint, stretch string, tile int, places array<bigint>",
    )
    sorted_spans_df = spans_df.repartition("route").sortWithinPartitions("route")
    repeats_df = map_slices(
        sorted_spans_df, "stretch", finder.extend, "tile int, start bigint, end bigint"
    )
    return cogroup_with_tiles(
        repeats_df, finder.cut, StructType([*aliased_df.schema, *added_schema])
    ).toDF(*input_columns, *added_schema.names)


class _Tile:
    """A tile's rows and their words. Rows are sorted so that word positions are the same in every pass."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("text")
        self.texts = self.rows["text"].combine_chunks()
        self.words = split_on_whitespace(self.texts)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return hash_strings(self.words.values)

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words at every position, including those that cross text boundaries."""
        hashes = np.zeros(max(len(self._word_hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            hashes *= HASH_MULTIPLIER
            hashes += self._word_hashes[offset : offset + len(hashes)]
        return splitmix64(hashes)


@dataclass(frozen=True)
class _DuplicateFinder:
    """The deduplication steps that run on the executors."""

    window: int
    post: BucketShuffle
    common_hits: int
    keep_spacing: bool

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _runs(self, tile: _Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and address of each block-length n-gram, flagging those that are blocks."""
        starts = ngram_starts(tile.words, self.block)
        addresses = hashes_to_addresses(
            tile.rolling_hashes(self.block)[starts.values], self.post.n_buckets
        )
        is_block = concat_ranges(0, starts.sizes) % self.block == 0
        return starts.values, addresses & ~_FLAGS | is_block * _IS_BLOCK

    def probes(self, number: int, rows: pa.Table) -> pa.Table:
        """Emit one probe per distinct n-gram in a tile, with its occurrence count in that tile."""
        _, addresses = self._runs(_Tile(rows))
        addresses, hits = np.unique(addresses, return_counts=True)
        records = {"bucket": addresses >> 32, "key": addresses.astype(np.uint32)}
        records |= {
            "hits": np.minimum(hits, self.common_hits + 1),
            "tile": np.full(len(hits), number),
        }
        return self.post.send(records, number)

    def anchors(self, bucket: int, ngrams: Records) -> pa.Table:
        """Index a bucket's blocks, probe the index with all its n-grams, and return the anchors in each tile.

        Hash collisions are harmless: they only cause an extension that finds no duplicates.
        """
        keys = ngrams["key"] & ~np.uint32(_FLAGS)
        block_index = pd.Index(pd.unique(keys[ngrams["key"] & _IS_BLOCK > 0]))
        block_ids = block_index.get_indexer(keys)
        matched = np.flatnonzero(block_ids >= 0)
        hits = np.bincount(block_ids[matched], ngrams["hits"][matched])[
            block_ids[matched]
        ]
        addresses = (
            bucket << 32
            | keys[matched].astype(np.int64)
            | (hits > self.common_hits) * _IS_COMMON
        )
        return pa.table(
            [ngrams["tile"][matched], addresses], ["tile", "address"]
        ).filter(hits > 1)

    def _routes(
        self, tile: _Tile, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, word count and partition key (route) of each span of windows containing a hit.

        All occurrences of a window contain the same hits, so they select the same key: the lowest anchor hash,
        or the window's own hash if all its anchors are common. Adjacent windows usually share a key and form a span.
        """
        positions, addresses = self._runs(tile)
        anchor_ids = pd.Index(anchors & ~_FLAGS).get_indexer(addresses & ~_FLAGS)
        ranks = np.where(
            anchors & _IS_COMMON > 0,
            _COMMON_ANCHOR,
            splitmix64(anchors) >> np.uint64(1),
        )
        rank_by_position = np.full(len(tile.words.values), _NO_ANCHOR)
        rank_by_position[positions[anchor_ids >= 0]] = ranks[
            anchor_ids[anchor_ids >= 0]
        ]

        min_ranks = rank_by_position.copy()
        for offset in range(1, self.window - self.block + 1):
            np.minimum(
                min_ranks[:-offset], rank_by_position[offset:], out=min_ranks[:-offset]
            )
        starts = ngram_starts(tile.words, self.window).values
        starts = starts[min_ranks[starts] != _NO_ANCHOR]
        partition_keys = min_ranks[starts]
        if (is_common := partition_keys == _COMMON_ANCHOR).any():
            partition_keys[is_common] = tile.rolling_hashes(self.window)[
                starts[is_common]
            ]
        text_ids = np.searchsorted(tile.words.offsets, starts, "right")
        bounds = run_offsets(
            partition_keys,
            text_ids,
            starts - np.arange(len(starts)),
            starts * is_common,
        )
        return (
            starts[bounds[:-1]],
            np.diff(bounds) + self.window - 1,
            partition_keys[bounds[:-1]].view(np.int64),
        )

    def stretches(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Return a tile's distinct candidate spans, each with its partition key and start positions."""
        tile = _Tile(rows)
        positions, lengths, partition_keys = self._routes(
            tile, np.unique(anchors["address"].to_numpy())
        )
        tables = []
        for indices in np.array_split(
            np.argsort(partition_keys), len(partition_keys) // _SPANS_PER_BATCH + 1
        ):
            texts = (
                join_ngrams(tile.words.values, positions[indices], lengths[indices])
                .cast(pa.string())
                .dictionary_encode()
            )
            span_ids = texts.indices.to_numpy()
            indices = indices[np.argsort(span_ids)]
            bounds = run_offsets(np.sort(span_ids))
            tile_ids = pa.repeat(rows["tile"][0], len(bounds) - 1)
            span_positions = Ragged(positions[indices], bounds).to_arrow()
            columns = [
                partition_keys[indices[bounds[:-1]]],
                texts.dictionary,
                tile_ids,
                span_positions,
            ]
            tables.append(pa.table(columns, ["route", "stretch", "tile", "places"]))
        return pa.concat_tables(tables)

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeats found in candidate spans, which must be sorted by ``route``.

        A batch's last route may continue in the next batch, so one copy of each of its spans is carried over.
        """
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            yield self._repeats(rows)
            last_group = rows.filter(pc.equal(rows["route"], rows["route"][-1]))
            _, first_indices = np.unique(
                last_group["stretch"].dictionary_encode().indices.to_numpy(),
                return_index=True,
            )
            carryover = [last_group.take(first_indices)]

    def _repeats(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        spans = rows["stretch"].dictionary_encode()
        row_by_position = pc.list_parent_indices(rows["places"]).to_numpy()
        span_by_position = spans.indices.to_numpy()[row_by_position]
        words = split_on_whitespace(spans.dictionary)
        starts = ngram_starts(words, self.window)
        window_ids = _assign_ngram_ids(
            words.values.dictionary_encode().indices.to_numpy(), self.window
        )[starts.values]
        occurrences = np.bincount(
            window_ids, np.bincount(span_by_position)[starts.owners]
        )

        repeated = starts.where(occurrences[window_ids] > 1)
        run_bounds = run_offsets(
            repeated.owners, repeated.values - np.arange(len(repeated.values))
        )
        span_ids = repeated.owners[run_bounds[:-1]]
        relative_starts = repeated.values[run_bounds[:-1]] - words.offsets[span_ids]
        lengths = np.diff(run_bounds) + self.window - 1

        # Emit each of a span's repeats at every position where the span occurs.
        span_bounds = np.searchsorted(span_ids, np.arange(len(spans.dictionary) + 1))
        counts = np.diff(span_bounds)[span_by_position]
        repeat_ids = concat_ranges(span_bounds[span_by_position], counts)
        start = (
            np.repeat(pc.list_flatten(rows["places"]).to_numpy(), counts)
            + relative_starts[repeat_ids]
        )
        tile_ids = rows["tile"].take(np.repeat(row_by_position, counts))
        return pa.record_batch(
            [tile_ids, start, start + lengths[repeat_ids]], ["tile", "start", "end"]
        )

    def cut(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        """Remove the repeats from a tile's texts and return its rows with the output columns added."""
        tile = _Tile(rows)
        words = tile.words
        n_words = len(tile.words.values)
        start_counts, end_counts = (
            np.bincount(repeats[name].to_numpy(), minlength=n_words + 1)
            for name in ("start", "end")
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        removed = Ragged(np.arange(n_words), words.offsets).where(is_removed)
        kept_text = (
            _remove_words(tile.texts, is_removed)
            if self.keep_spacing
            else join_words(words.where(~is_removed))
        )

        bounds = run_offsets(
            removed.owners, removed.values - np.arange(len(removed.values))
        )
        starts = (removed.values - words.offsets[removed.owners])[bounds[:-1]].astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(bounds).astype(np.int32)], ["start", "end"]
        )
        spans_by_text = Ragged(
            spans, np.searchsorted(bounds, removed.offsets)
        ).to_arrow()
        input_rows = tile.rows.drop_columns("tile")
        columns = [
            *input_rows.columns,
            words.sizes,
            removed.sizes,
            kept_text.cast(pa.string()),
            spans_by_text,
        ]
        return pa.table(
            columns,
            [*input_rows.column_names, "n_words", "n_removed", "kept_text", "repeats"],
        )


def _assign_ngram_ids(word_ids: np.ndarray, length: int) -> np.ndarray:
    """Assign an id to the n-gram of ``length`` words at every position. Only identical n-grams share an id.

    Uses prefix doubling: two n-grams are equal if both their halves are.
    """
    ngram_ids = word_ids.astype(np.int64)
    prefix_length = 1
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-step] * len(word_ids) + ngram_ids[step:]
        )
        prefix_length += step
    return ngram_ids


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    """Remove the flagged words, and the whitespace that follows them, from each text."""
    data = texts_to_bytes(texts)
    is_space = _IS_SPACE[data.values]
    is_text_start = np.zeros(len(is_space) + 1, bool)
    is_text_start[data.offsets] = True
    is_word_start = ~is_space & (is_text_start[:-1] | np.roll(is_space, 1))
    segment_offsets = np.flatnonzero(np.append(is_word_start, False) | is_text_start)
    keep_segment = np.ones(len(segment_offsets) - 1, bool)
    keep_segment[is_word_start[segment_offsets[:-1]]] = ~is_removed
    return bytes_to_arrow(data.where(np.repeat(keep_segment, np.diff(segment_offsets))))
