"""Word tokenization and shingling for batches of texts."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from backpay.llm.batches import (
    HASH_MULTIPLIER,
    Ragged,
    bytes_to_arrow,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    texts_to_bytes,
)

# Byte translation table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to a space.
_ALNUM_BYTE_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


def split_on_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace without normalizing it. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    words = Ragged(tokens.values, tokens.offsets.to_numpy().astype(np.int64))
    is_word = pc.binary_length(words.values).to_numpy() > 0
    return words if is_word.all() else words.where(is_word)


def split_words(texts: pa.Array) -> Ragged:
    """Like ``split_on_whitespace``, but with ASCII letters lowercased."""
    return split_on_whitespace(pc.ascii_lower(texts))


def split_alnum_words(texts: pa.Array) -> Ragged:
    """Like ``split_words``, but also split on ASCII punctuation and control characters."""
    return split_on_whitespace(
        bytes_to_arrow(texts_to_bytes(texts).look_up(_ALNUM_BYTE_TABLE))
    )


def hash_strings(
    strings: pa.Array, hash_fn: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
) -> np.ndarray:
    """Hash each string's UTF-8 bytes, calling ``hash_fn`` once per distinct string."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_fn, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word from ``split_words``. Hashes are stable across tasks."""
    words = split_words(texts)
    return Ragged(hash_strings(words.values), words.offsets)


def ngram_starts(words: Ragged, length: int) -> Ragged:
    """Return the start of each text's n-grams of ``length`` words, as indices into the flattened word array."""
    counts = np.maximum(words.sizes - length + 1, 0)
    return Ragged(concat_ranges(words.offsets[:-1], counts), sizes_to_offsets(counts))


def join_words(words: Ragged) -> pa.Array:
    """Join the words of each row with single spaces."""
    return pc.binary_join(words.to_arrow(), pa.scalar(" ", words.values.type))


def join_ngrams(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the n-grams with the given starts and lengths as space-separated strings."""
    return join_words(
        Ragged(words.take(concat_ranges(starts, lengths)), sizes_to_offsets(lengths))
    )


def hashed_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, which are stable across tasks."""
    padded, starts = _shingle_starts(word_hashes(texts), width)
    hashes = np.zeros(len(starts.values), np.uint64)
    for offset in range(width):
        hashes = hashes * HASH_MULTIPLIER + padded[offset:][starts.values]
    return _deduplicate_within_rows(Ragged(splitmix64(hashes), starts.offsets))


def numbered_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as zero-based ids. Only identical shingles share an id."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    padded, starts = _shingle_starts(
        Ragged(encoded.indices.to_numpy() + 1, words.offsets), width
    )
    shingle_ids = np.zeros(len(starts.values), np.int64)
    for offset in range(width):
        shingle_ids, _ = pd.factorize(
            shingle_ids * (len(encoded.dictionary) + 1) + padded[offset:][starts.values]
        )
    return _deduplicate_within_rows(Ragged(shingle_ids, starts.offsets))


def _shingle_starts(words: Ragged, width: int) -> tuple[np.ndarray, Ragged]:
    """Zero-pad short texts to one full shingle, and return the padded words and each shingle's start index."""
    sizes = words.sizes
    pad_sizes = np.maximum(width - sizes, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    counts = np.where(sizes > 0, sizes + pad_sizes - width + 1, 0)
    return padded, Ragged(
        concat_ranges(sizes_to_offsets(sizes + pad_sizes)[:-1], counts),
        sizes_to_offsets(counts),
    )


def _deduplicate_within_rows(rows: Ragged) -> Ragged:
    for row_index in np.flatnonzero(rows.sizes > 1):
        rows.row(row_index).sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    return rows.where(is_first[:-1])
