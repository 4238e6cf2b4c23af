"""Detect and remove benchmark passages in training text to prevent test set leakage."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    equal_null,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from backpay.llm.corpus import ascii_lower, pack_rows, unpack_rows, remove_positions
from backpay.operators.joins import join_materialized
from backpay.sources.storage import materialize

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java's regex
# engine matches such a list with one table lookup, but checks ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"

HASHES_PER_BROADCAST = 2_000_000
STRETCH_WORDS = 512
# Maximum prefix length hashed at every position. This filters out most windows; only the rest are hashed in full.
PREFIX_WORDS = 4


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Mark the words of each document that match a passage of ``benchmark`` (``item_id``, ``text``).

    Matching is case-insensitive for A to Z only. A passage is an n-gram of ``window`` words from a
    benchmark item, or the whole item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``spans``: the runs of matched words, as zero-based ``start`` and exclusive ``end``;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``contaminated``: whether there is a match and at least ``min_percent`` percent of the words match;
    - ``clean_text``: the text without the matched words and their trailing separators.

    A null text has no words and stays null. Items without words match nothing; an item with a null id
    matches but is not listed, and duplicate ids are listed once. Each row of ``docs`` is evaluated on
    its own text, regardless of its id. Added columns replace input columns of the same name, and empty
    input produces empty output.
    """
    rows = pack_rows(docs)
    passages = materialize(_extract_passages(benchmark, window), "passages")
    verified = join_materialized(
        _find_candidate_windows(rows, passages),
        passages.select("passage", "item_ids"),
        ["passage"],
    )
    hits = (
        verified.dropna(subset="item_ids")
        .groupBy("row_key")
        .agg(
            _sorted_union(sequence("start", col("start") + col("width") - 1)).alias(
                "hit"
            ),
            _sorted_union(col("item_ids")).alias("item_ids"),
            F.max("text_words").alias("text_words"),
        )
    )
    text = col("given_text")
    hit_positions = col("hit")
    n_words = col("n_words")
    # Count words before the join, so the text column can be pruned unless it is used downstream.
    with_word_counts = rows.withColumn(
        "n_words", regexp_count("text", lit(_WORD)).cast("long")
    )
    joined = join_materialized(
        with_word_counts.drop("doc_id", "text"), materialize(hits, "hits"), ["row_key"]
    )
    marked = joined.withColumns(
        {name: coalesce(name, array()) for name in ("hit", "item_ids")}
    )
    n_hit = size(hit_positions).cast("long")
    return unpack_rows(
        marked,
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "spans": _runs(hit_positions),
            "item_ids": col("item_ids"),
            # Reuse the word count from the scan, so filtering on this column does not tokenize the text again.
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * col("text_words")),
            "clean_text": when(n_hit > 0, _remove_words(text, hit_positions)).otherwise(
                text
            ),
        },
    )


def _words(text: str) -> Column:
    return regexp_extract_all(ascii_lower(col(text)), lit(_WORD), 0)


def _inclusive_range(last: Column, step: int = 1) -> Column:
    return when(last >= 0, sequence(lit(0), last, lit(step)))


def _window_words(width: Column | int) -> Column:
    return F.slice("words", col("offset") + 1, width)


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct passage as a ``words`` array and a ``passage`` string, with the items containing it."""
    n_words = size("words")
    last_offset = when(n_words > 0, greatest(n_words - window, lit(0)))
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item_id"),
            _words("text").alias("words"),
        )
        .withColumn("offset", explode(_inclusive_range(last_offset)))
        .groupBy(_window_words(window).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("passage", array_join("words", " "))
    )


def _find_candidate_windows(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the document windows whose hash matches that of a passage.

    Windows are filtered before any shuffle. If the hashes do not fit in one broadcast, they are split
    into shards and the corpus is scanned once per shard.
    """
    n_passages, min_width, max_width = passages.agg(
        count("*"), F.min(size("words")), F.max(size("words"))
    ).first()
    chunks = _split_into_chunks(rows, overlap=(max_width or 1) - 1)
    n_shards = max(1, math.ceil(n_passages / HASHES_PER_BROADCAST))
    shards = (
        passages.where(pmod(xxhash64("passage"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    candidates = (
        materialize(_matching_windows(chunks, shard, min_width or 1), "windows")
        for shard in shards
    )
    return reduce(DataFrame.union, candidates)


def _split_into_chunks(rows: DataFrame, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks of words, to bound the row size regardless of text length."""

    def build_chunk(start: Column) -> Column:
        words = F.slice("words", start + 1, STRETCH_WORDS + overlap)
        return struct(
            start.alias("first"),
            words.alias("words"),
            size("words").cast("long").alias("text_words"),
        )

    chunk_starts = _inclusive_range(size("words") - 1, STRETCH_WORDS)
    return rows.select("row_key", _words("text").alias("words")).select(
        "row_key", inline(transform(chunk_starts, build_chunk))
    )


def _matching_windows(
    chunks: DataFrame, passages: DataFrame, min_width: int
) -> DataFrame:
    """Match windows by hash. A join on the prefix hash selects the widths to try, so few windows are hashed in full."""
    prefix_length = min(min_width, PREFIX_WORDS)
    prefix_hash = xxhash64(F.slice("words", 1, prefix_length))
    full_hash = xxhash64("words")
    prefixes = passages.select(
        prefix_hash.alias("opening"), size("words").alias("width")
    ).distinct()
    last_offset = least(size("words") - min_width, lit(STRETCH_WORDS - 1))
    return (
        chunks.withColumn("offset", explode(_inclusive_range(last_offset)))
        .withColumn("opening", xxhash64(_window_words(prefix_length)))
        .join(broadcast(prefixes), "opening")
        .withColumn("words", _window_words(col("width")))
        .join(
            broadcast(passages.select(full_hash.alias("whole"))),
            full_hash == col("whole"),
            "left_semi",
        )
        .select(
            "row_key",
            "text_words",
            (col("first") + col("offset")).alias("start"),
            size("words").alias("width"),
            array_join("words", " ").alias("passage"),
        )
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _runs(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~equal_null(get(positions, i - 1), pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~equal_null(get(positions, i + 1), pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _remove_words(text: Column, positions: Column) -> Column:
    remaining_words = remove_positions(
        regexp_extract_all(text, lit(_WORD + _GAP), 0), positions
    )
    return concat(regexp_extract(text, f"^{_GAP}", 0), array_join(remaining_words, ""))
