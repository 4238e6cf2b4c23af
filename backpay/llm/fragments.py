"""Split texts into frequently repeated fragments that a byte-level model can score independently.

A text is normalized to three spaces, its lowercased words joined by spaces, and a line feed. The first
three bytes of a fragment are context repeated from the preceding text. Each word yields two fragments: a
boundary with its first two bytes, and a body with the remaining bytes and the terminator. For example,
``Be fair`` yields ``___be``, ``_be_``, ``be_fa`` and ``_fair$``, with ``_`` for a space and ``$`` for the line feed.
"""

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import greatest, length, lit, substring, when, xxhash64

from backpay.llm.batches import (
    Ragged,
    bytes_to_arrow,
    sizes_to_offsets,
    concat_ranges,
    texts_to_bytes,
)
from backpay.llm.context_mixing import LEAD_BYTES, trailing_bytes
from backpay.llm.tallies import EncodedUnits
from backpay.llm.words import split_words

_BOUNDARY_BYTES = 2 * LEAD_BYTES - 1
_SPARK_HASH_SEED = 42


def cut_fragments(texts: pa.Array) -> EncodedUnits:
    """Return the dictionary-encoded fragments of each text, in order. A text without words counts as one empty word."""
    normalized = pc.binary_join(split_words(texts.cast(pa.string())).to_arrow(), " ")
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(" " * LEAD_BYTES, normalized, "\n", "")
    )
    split_points = np.flatnonzero(
        np.append(True, (data == ord(" ")) | (data == ord("\n")))
    )
    is_word = data[split_points[:-1]] != ord(" ")
    starts = split_points[:-1][is_word]
    ends = split_points[1:][is_word]
    words = (
        _to_binary_array(Ragged(data, split_points)).filter(is_word).dictionary_encode()
    )
    bodies = pc.binary_join_element_wise(b" ", words.dictionary, b"")

    boundary_ends = np.minimum(starts - LEAD_BYTES + _BOUNDARY_BYTES, ends)
    sizes = boundary_ends - starts + LEAD_BYTES
    boundary_ids, unique_boundaries = pd.factorize(
        trailing_bytes(data, boundary_ends - 1, sizes)
    )
    example_indices = np.empty(len(unique_boundaries), np.int64)
    example_indices[boundary_ids] = np.arange(len(starts))
    boundary_bytes = data[
        concat_ranges(starts[example_indices] - LEAD_BYTES, sizes[example_indices])
    ]
    boundaries = _to_binary_array(
        Ragged(boundary_bytes, sizes_to_offsets(sizes[example_indices]))
    )

    ids = np.column_stack(
        [boundary_ids, len(boundaries) + words.indices.to_numpy()]
    ).ravel()
    return EncodedUnits(
        pa.concat_arrays([boundaries, bodies]),
        Ragged(ids, 2 * np.searchsorted(starts, offsets)),
    )


def hash_fragments(texts: pa.Array) -> EncodedUnits:
    """Return the fragments of each text as hashes that match Spark's ``xxhash64``."""
    fragments, ids = cut_fragments(texts)
    digests = map(
        xxhash.xxh64_intdigest,
        fragments.to_numpy(zero_copy_only=False),
        repeat(_SPARK_HASH_SEED),
    )
    return EncodedUnits(
        np.fromiter(digests, np.uint64, len(fragments)).view(np.int64), ids
    )


def describe_fragment(fragment: Column) -> dict[str, Column]:
    """Return ``n_bytes`` (excluding context) and, for a body fragment, its ``word`` hash and ``ends_text`` flag."""
    size = length(fragment)
    is_body = (size <= LEAD_BYTES) | (substring(fragment, LEAD_BYTES, 1) != lit(b" "))
    return {
        "n_bytes": greatest(size - LEAD_BYTES, lit(0)),
        "word": when(is_body & (size > 2), xxhash64(substring(fragment, 2, size - 2))),
        "ends_text": is_body & (substring(fragment, -1, 1) == lit(b"\n")),
    }


def _to_binary_array(rows: Ragged) -> pa.Array:
    return bytes_to_arrow(rows, pa.large_binary()).cast(pa.binary())
