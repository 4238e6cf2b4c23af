"""Detect license texts and notices anywhere in a document.

Texts are split into windows with 50% overlap, sized so that any match fits entirely inside one. That
gives a lower bound on the Jaccard similarity between the window and its template, which determines the
number of MinHash LSH bands. Candidate templates for a window are then verified on their exact shingles.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from backpay.errors import SettingsError
from backpay.llm.batches import (
    Ragged,
    add_batch_columns,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    texts_to_bytes,
)
from backpay.llm.corpus import prefix_input_columns, unpack_rows
from backpay.llm.license_templates import COMMON_LICENSES, Template
from backpay.llm.words import split_alnum_words
from backpay.sources.storage import materialize

ROWS_PER_BAND = 2
TEMPLATE_BYTES_PER_PASS = 4 << 20
_LOOKAHEAD_BYTES = 8
_HASH_BATCH_SIZE = 1 << 21

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_ADDED_COLUMNS_SCHEMA = "licenses array<string>, matches array<struct<license string, containment double, start int, end int>>"
_PASSAGE_SCHEMA = "struct<shortfall int, start int, template_no int, end int, containment double, license string>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    width: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Scan each full ``text`` and add its template ``matches`` and their distinct, sorted ``licenses``.

    Words are compared in shingles of ``width`` words, ignoring ASCII punctuation and case; a shorter
    template is a single shingle. A passage matches a template if it contains at least ``percent`` percent
    of its shingles and is at most ``100 / percent`` times as long. The false negative probability per
    match is below ``miss_rate``. Each match has a ``license``, a ``containment``, and byte offsets
    ``start`` and ``end`` (exclusive). Among overlapping matches, the one with the highest count of found
    minus missing shingles is kept; ties go to the earlier match, then to the earlier template.

    A template's ``required`` phrases, such as the license name and version, must appear verbatim in the
    passage. A version without a template therefore yields no match rather than matching a similar version.

    Null or empty texts and templates without words produce no matches. Each row is scanned independently,
    without a shuffle. The two output columns overwrite existing columns of the same name. Empty input
    produces empty output. Template sets too large for one task are split into chunks, one per pass.
    """
    if width < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise SettingsError(
            "the width must be positive, the percent 1 to 100, and the miss rate 0 to 1"
        )
    template_sizes = np.array(
        [len(template.text.encode()) for template in templates], np.int64
    )
    chunk_offsets = run_offsets(
        sizes_to_offsets(template_sizes)[:-1] // TEMPLATE_BYTES_PER_PASS
    ).tolist()
    if len(chunk_offsets) <= 2:
        return add_batch_columns(
            docs,
            col("text"),
            lambda: LicenseScanner(templates, width, percent, miss_rate).scan,
            _ADDED_COLUMNS_SCHEMA,
        )

    def scan_chunk(df: DataFrame, bounds: tuple[int, int]) -> DataFrame:
        template_offset = bounds[0]
        chunk = templates[slice(*bounds)]

        def make_scan_fn():
            scanner = LicenseScanner(chunk, width, percent, miss_rate, template_offset)
            return lambda texts: [scanner.passages(texts)]

        scanned_df = add_batch_columns(
            df, col("given_text"), make_scan_fn, f"more array<{_PASSAGE_SCHEMA}>"
        )
        return materialize(
            scanned_df.withColumn("found", concat("found", "more")).drop("more"),
            "passages",
        )

    empty_passages = array().cast(f"array<{_PASSAGE_SCHEMA}>").alias("found")
    passages_df = reduce(
        scan_chunk,
        pairwise(chunk_offsets),
        docs.select(*prefix_input_columns(docs), empty_passages),
    )

    def resolve_overlaps(batch: pa.Array) -> tuple[list, list]:
        return _select_best_matches(
            [
                [_LicenseMatch(**passage) for passage in passages]
                for passages in batch.to_pylist()
            ]
        )

    matches_df = add_batch_columns(
        passages_df, col("found"), lambda: resolve_overlaps, _ADDED_COLUMNS_SCHEMA
    )
    return unpack_rows(
        matches_df, {name: col(name) for name in ("licenses", "matches")}
    )


def required_bands(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to miss sets of this Jaccard similarity at most at ``miss_rate``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**ROWS_PER_BAND)))


class _Match(NamedTuple):
    """A verified passage, located by word offsets. Better matches sort first."""

    shortfall: int
    first_word: int
    template_no: int
    last_word: int
    containment: float


class _ShingledTemplate:
    """A template represented as a set of shingles, each a tuple of word IDs."""

    def __init__(
        self, template_no: int, word_ids: np.ndarray, width: int, percent: int
    ):
        self.template_no = template_no
        self.words = word_ids
        self.width = min(width, len(word_ids))
        self.shingles = set(self._shingles_of(word_ids))
        self.needed = math.ceil(percent * len(self.shingles) / 100)
        self.reach = (len(word_ids) - self.width + 1) * 100 // percent

    def _shingles_of(self, word_ids: np.ndarray) -> Iterator[tuple]:
        return zip(*(word_ids[offset:].tolist() for offset in range(self.width)))

    def verify(self, window: np.ndarray, first_word: int) -> Iterator[_Match]:
        """Yield the passages in ``window`` that have enough distinct template shingles within ``reach`` positions."""
        hits, shingle_counts = deque(), Counter()
        for position, shingle in enumerate(self._shingles_of(window), first_word):
            if shingle not in self.shingles:
                continue
            hits.append((position, shingle))
            shingle_counts[shingle] += 1
            while hits[0][0] <= position - self.reach or shingle_counts[hits[0][1]] > 1:
                _, oldest = hits.popleft()
                shingle_counts[oldest] -= 1
                if not shingle_counts[oldest]:
                    del shingle_counts[oldest]
            if len(shingle_counts) >= self.needed:
                n_found = len(shingle_counts)
                n_total = len(self.shingles)
                last_word = position + self.width - 1
                yield _Match(
                    n_total - 2 * n_found,
                    hits[0][0],
                    self.template_no,
                    last_word,
                    n_found / n_total,
                )


class _BandIndex:
    """A MinHash LSH index over templates with the same shingle ``width`` and window ``stride``."""

    def __init__(
        self,
        patterns: list[_ShingledTemplate],
        width: int,
        stride: int,
        miss_rate: float,
    ):
        self.patterns = patterns
        self.width = width
        self.stride = stride
        min_similarity = min(
            p.needed / (2 * stride + len(p.shingles) - p.needed) for p in patterns
        )
        n_hashes = required_bands(min_similarity, miss_rate) * ROWS_PER_BAND
        self._factors = splitmix64(np.arange(n_hashes)) | np.uint64(1)
        shingle_hashes = [
            self._hash(p.words, np.arange(len(p.words) - width + 1)) for p in patterns
        ]
        self._known = np.unique(np.concatenate(shingle_hashes))
        keys = np.vstack([self._band_keys(hashes[None]) for hashes in shingle_hashes])
        order = np.argsort(keys, axis=None)
        self._keys = keys.take(order)
        self._holders = order // keys.shape[1]

    def _hash(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(starts.shape, np.uint64)
        for offset in range(self.width):
            hashes = splitmix64(hashes + word_ids[starts + offset].astype(np.uint64))
        return hashes

    def _band_keys(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Compute one key per LSH band for each row of shingle hashes."""
        n_chunks = math.ceil(
            shingle_hashes.size * len(self._factors) / _HASH_BATCH_SIZE
        )
        factor_chunks = np.array_split(self._factors, n_chunks)
        signatures = np.hstack(
            [
                (shingle_hashes[..., None] * factors).min(axis=1)
                for factors in factor_chunks
            ]
        )
        return (
            splitmix64(signatures)
            .reshape(len(shingle_hashes), -1, ROWS_PER_BAND)
            .sum(axis=2)
        )

    def _windows(self, word_ids: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shingle positions of windows with enough template shingles to match."""
        starts = np.flatnonzero(
            word_ids.values[: max(0, len(word_ids.values) - self.width + 1)]
        )
        for offset in range(1, self.width):
            starts = starts[word_ids.values[starts + offset] > 0]
        starts = starts[np.isin(self._hash(word_ids.values, starts), self._known)]
        text_starts = word_ids.offsets[
            np.searchsorted(word_ids.offsets, starts, "right") - 1
        ]
        aligned_starts = starts - (starts - text_starts) % self.stride
        previous_starts = aligned_starts[aligned_starts > text_starts] - self.stride
        window_starts, counts = np.unique(
            np.concatenate([aligned_starts, previous_starts]), return_counts=True
        )
        text_ends = word_ids.offsets[
            np.searchsorted(word_ids.offsets, window_starts, "right")
        ]
        window_ends = np.minimum(
            window_starts + 2 * self.stride - 1, text_ends - self.width
        )
        is_candidate = (counts >= min(p.needed for p in self.patterns)) & (
            window_starts <= window_ends
        )
        return window_starts[is_candidate], window_ends[is_candidate]

    def matches(self, word_ids: Ragged) -> Iterator[_Match]:
        """Look up candidate templates for each window and yield the verified matches."""
        window_starts, window_ends = self._windows(word_ids)
        batch_size = max(1, _HASH_BATCH_SIZE // (2 * self.stride * len(self._factors)))
        for offset in range(0, len(window_starts), batch_size):
            starts = window_starts[offset : offset + batch_size]
            ends = window_ends[offset : offset + batch_size]
            positions = np.minimum(
                starts[:, None] + np.arange(2 * self.stride), ends[:, None]
            )
            keys = self._band_keys(self._hash(word_ids.values, positions))
            low, high = (
                np.searchsorted(self._keys, keys.ravel(), side)
                for side in ("left", "right")
            )
            collisions = np.zeros((len(starts), len(self.patterns)), bool)
            window_indices = np.repeat(
                np.arange(keys.size) // keys.shape[1], high - low
            )
            collisions[
                window_indices, self._holders[concat_ranges(low, high - low)]
            ] = True
            for window_idx, pattern_idx in np.argwhere(collisions):
                window_words = word_ids.values[
                    starts[window_idx] : ends[window_idx] + self.width
                ]
                yield from self.patterns[pattern_idx].verify(
                    window_words, int(starts[window_idx])
                )


class _LicenseMatch(NamedTuple):
    """A match that contains its required phrases, located by byte offsets. Better matches sort first."""

    shortfall: int
    start: int
    template_no: int
    end: int
    containment: float
    license: str


def _select_best_matches(
    passages_by_text: list[list[_LicenseMatch]],
) -> tuple[list, list]:
    """Greedily select each text's best non-overlapping passages, and return its licenses and matches."""
    matches_by_text = []
    for passages in passages_by_text:
        selected: list[_LicenseMatch] = []
        for passage in sorted(passages):
            insert_idx = bisect_right(
                selected, passage.start, key=lambda other: other.end
            )
            if insert_idx == len(selected) or passage.end <= selected[insert_idx].start:
                selected.insert(insert_idx, passage)
        matches_by_text.append(
            [(p.license, p.containment, p.start, p.end) for p in selected]
        )
    return [
        sorted({match[0] for match in matches}) for matches in matches_by_text
    ], matches_by_text


def _phrase_pattern(phrase: str) -> bytes:
    """Build a regex for a phrase that rejects prefixes of longer versions or identifiers, such as 2 in 2.1."""
    words_pattern = rb"[^0-9a-z\x80-\xff]+".join(_WORD.findall(phrase.encode().lower()))
    return (
        rb"(?<![0-9a-z\x80-\xff])"
        + words_pattern
        + rb"(?![0-9a-z\x80-\xff+]|\.0*[1-9]|-[0-9a-z])"
    )


class LicenseScanner:
    """Matches texts against templates using a vocabulary of 1-based word IDs and an LSH index per size class."""

    def __init__(
        self,
        templates: Sequence[Template],
        width: int,
        percent: int,
        miss_rate: float,
        template_offset: int = 0,
    ):
        self._templates = templates
        self._first_no = template_offset
        texts = pa.array([template.text for template in templates], pa.string())
        self._vocabulary = split_alnum_words(texts).values.unique()
        word_ids = self._numbered_words(texts)
        size_classes = defaultdict(list)
        for template_no in np.flatnonzero(word_ids.sizes).tolist():
            pattern = _ShingledTemplate(
                template_no, word_ids.row(template_no), width, percent
            )
            size_classes[pattern.width, 1 << (pattern.reach - 1).bit_length()].append(
                pattern
            )
        self._indexes = [
            _BandIndex(patterns, *shape, miss_rate)
            for shape, patterns in size_classes.items()
        ]

    def _numbered_words(self, texts: pa.Array) -> Ragged:
        """Encode words as IDs. Out-of-vocabulary words map to 0, which can only raise similarity to a template."""
        words = split_alnum_words(texts)
        return Ragged(
            pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1,
            words.offsets,
        )

    def scan(self, texts: pa.Array) -> tuple[list, list]:
        """Return the licenses and non-overlapping matches for each text."""
        return _select_best_matches(self.passages(texts))

    def passages(self, texts: pa.Array) -> list[list[_LicenseMatch]]:
        """Return all passages of each text that match a template, including overlapping ones."""
        text_bytes = texts_to_bytes(texts)
        word_ids = self._numbered_words(texts)
        matches_by_text = defaultdict(set)
        for match in (
            match for index in self._indexes for match in index.matches(word_ids)
        ):
            matches_by_text[
                np.searchsorted(word_ids.offsets, match.first_word, "right") - 1
            ].add(match)

        results = [[] for _ in range(len(texts))]
        for text_idx, matches in matches_by_text.items():
            text = text_bytes.row(text_idx).tobytes().lower()
            spans = dict(
                enumerate(
                    (word.span() for word in _WORD.finditer(text)),
                    word_ids.offsets[text_idx],
                )
            )
            for m in matches:
                template, start, end = (
                    self._templates[m.template_no],
                    spans[m.first_word][0],
                    spans[m.last_word][1],
                )
                search_text = text[start : end + _LOOKAHEAD_BYTES]
                phrase_hits = (
                    re.search(_phrase_pattern(phrase), search_text)
                    for phrase in template.required
                )
                if all(hit and hit.end() <= end - start for hit in phrase_hits):
                    global_idx = self._first_no + m.template_no
                    results[text_idx].append(
                        _LicenseMatch(
                            m.shortfall,
                            start,
                            global_idx,
                            end,
                            m.containment,
                            template.license,
                        )
                    )
        return results
