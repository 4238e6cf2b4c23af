"""Parallel reader for large CSV files whose fields may contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes, so it tracks the quote state of
its split for both possible start states and stores its lines in blocks of a few kilobytes. A prefix
scan over per-split summaries then resolves each split's actual start state and record offset.
Only records that span multiple blocks are shuffled for reassembly.

The dialect matches ``formats.delimited``: a quote opens a field only as its first character, and any
text after the closing quote is appended to the field. Fields are split with regular expressions because
``from_csv`` requires the same column count for all files and handles such stray quotes differently.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    equal_null,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from backpay.functions.conditions import first_match, is_true
from backpay.operators.joins import join_materialized
from backpay.sources.formats import quote_scan
from backpay.sources.formats.quote_scan import pack_lines
from backpay.sources.storage import materialize

cloudpickle.register_pickle_by_value(quote_scan)

# Spark reads Parquet in batches of 4,096 rows, so keep blocks small to limit task memory usage.
BLOCK_BYTES = 4 << 10

_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}")?[^,]*+'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED})"(.*)'

_SPLIT_KEYS = ["file_key", "split_start"]


class CsvRecords(NamedTuple):
    """Parsed records, file metadata and headers for a set of CSV files.

    Attributes:
        records: ``file_key``, ``row_no`` and the raw ``cells``, for readable files.
        files: ``file_key``, ``file_uri``, ``written_at``, ``n_records`` and the ``problem``, if any,
            for every non-empty file.
        headers: ``file_key`` and the cells of record 0 as ``header``, read only from each split's leading blocks.
    """

    records: DataFrame
    files: DataFrame
    headers: DataFrame


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], number_empty_lines: bool = False
) -> CsvRecords:
    """Recursively read the UTF-8 files at the given paths, numbering each file's records from 0.

    The result is independent of ``spark.sql.files.maxPartitionBytes``. Empty lines produce no record
    and consume a row number only if ``number_empty_lines`` is set. A file with invalid UTF-8 or an
    unterminated quote produces no records. Compressed files are supported, but each is read by a
    single task. Each record must fit in a task's memory.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    file_key = xxhash64("_metadata.file_path").alias("file_key")
    file_metadata = (
        reader.format("binaryFile")
        .load(list(paths))
        .select(
            file_key,
            col("path").alias("file_uri"),
            col("length").alias("file_size"),
            col("modificationTime").cast("timestamp_ntz").alias("written_at"),
        )
    )
    lines = reader.text(list(paths), lineSep="\n").select(
        file_key,
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("line"),
    )
    blocks = _materialize_blocks(lines, number_empty_lines)
    splits = materialize(_scan_splits(blocks, file_metadata), "csv-splits")
    splits_by_file = splits.groupBy("file_key", "file_uri", "written_at", "problem")
    numbered_blocks = _assign_block_row_numbers(blocks, splits)
    first_records = _records(
        numbered_blocks.where(col("may_lead_split") & (col("row_no") == 0)),
        number_empty_lines,
    )
    return CsvRecords(
        _records(numbered_blocks, number_empty_lines),
        splits_by_file.agg(F.sum("n_records").alias("n_records")),
        first_records.where(col("row_no") == 0).select(
            "file_key", col("cells").alias("header")
        ),
    )


def _materialize_blocks(lines: DataFrame, number_empty_lines: bool) -> DataFrame:
    """Materialize blocks of lines with the statistics the prefix scan needs. ``text`` is null for invalid UTF-8."""
    pack_blocks = partial(
        pack_lines, block_bytes=BLOCK_BYTES, number_empty_lines=number_empty_lines
    )
    text = col("text")
    blocks = lines.mapInArrow(pack_blocks, quote_scan.BLOCK_SCHEMA).withColumn(
        "text", try_validate_utf8(text.cast("string"))
    )
    skips_last_cr = lit(not number_empty_lines) & (
        (text == "\r") | text.endswith("\n\r")
    )
    blocks_with_stats = blocks.withColumns(
        {"n_bytes": octet_length(text) + 1, "skips_last_cr": skips_last_cr}
    )
    return materialize(blocks_with_stats, "csv-lines")


def _scan_splits(blocks: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Compute each split's quote state (``starts_inside``), its ``first_row`` and its file's ``problem``.

    A split either resets the quote state to a fixed value, preserves it, or toggles it. Its end state
    is therefore the state after the most recent reset, inverted once for each subsequent toggle.
    """
    summaries = blocks.groupBy(*_SPLIT_KEYS).agg(
        F.max("line_no").alias("last_block"),
        F.sum("n_bytes").alias("n_bytes"),
        bool_or(isnull("n_bytes")).alias("is_garbled"),
        max_by("skips_last_cr", "line_no").alias("skips_last_cr"),
        *(
            max_by(f"{state}.goes_on", "line_no").alias(f"open_{state}")
            for state in quote_scan.START_STATES
        ),
        *(
            F.max(f"{state}.n_finished").alias(f"n_{state}")
            for state in quote_scan.START_STATES
        ),
    )
    file_window = Window.partitionBy("file_key")
    ordered_window = file_window.orderBy("split_start")
    opens = col("open_if_outside")
    stays_open = col("open_if_inside")
    flipped = col("flipped")
    base_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(ordered_window)
    error_checks = [
        (bool_or("is_garbled").over(file_window), "it is not UTF-8"),
        (
            max_by("ends_inside", "split_start").over(file_window),
            "it ends inside quotes",
        ),
    ]
    # n_bytes counts a line feed for every line and excludes the three-byte BOM, if present.
    lacks_line_feed = (F.sum("n_bytes").over(file_window) - col("file_size")).isin(
        1, 1 - 3
    )
    is_unterminated = lacks_line_feed & (
        col("split_start") == F.max("split_start").over(file_window)
    )
    # A lone carriage return on the file's unterminated last line is a record, but was skipped as an empty line.
    trailing_cr_count = is_true(is_unterminated & col("skips_last_cr")).cast("long")
    return (
        summaries.join(file_metadata, "file_key")
        .withColumn(
            "flipped", count_if(opens & ~stays_open).over(ordered_window) % 2 == 1
        )
        .withColumn("ends_inside", is_true(base_state) != flipped)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(ordered_window))
        .withColumn("n_records", _select_by_start_state("n_{}") + trailing_cr_count)
        .withColumns(
            {
                "first_row": F.sum("n_records").over(ordered_window) - col("n_records"),
                "unended_block": when(is_unterminated, col("last_block")),
                "problem": first_match(error_checks),
            }
        )
    )


def _select_by_start_state(column_template: str) -> Column:
    """Select the variant of a templated column that matches the split's starting quote state."""
    outside, inside = (
        col(column_template.format(state)) for state in quote_scan.START_STATES
    )
    return when(col("starts_inside"), inside).otherwise(outside)


def _assign_block_row_numbers(blocks: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the blocks of readable files with their first record's ``row_no`` and a partial-record flag.

    ``may_lead_split`` is true for all blocks of a split's first record. Unlike ``row_no``, it does not
    depend on the join, so a filter on it is pushed down to the Parquet scan.
    """
    valid_splits = splits.where(isnull("problem")).select(
        *_SPLIT_KEYS, "starts_inside", "first_row", "unended_block"
    )
    text = col("text")
    ends_in_quotes = _select_by_start_state("{}.goes_on")
    ends_in_crlf = (
        text.endswith("\r") & ~ends_in_quotes & ~equal_null("line_no", "unended_block")
    )
    return (
        join_materialized(blocks, valid_splits, _SPLIT_KEYS)
        .dropna(subset="first_row")
        .select(
            *_SPLIT_KEYS,
            "line_no",
            (col("first_row") + _select_by_start_state("{}.n_before")).alias("row_no"),
            (ends_in_quotes | _select_by_start_state("{}.continues")).alias("is_part"),
            _select_by_start_state("{}.is_one_record").alias("is_one_record"),
            (
                (col("if_outside.n_before") == 0) | (col("if_inside.n_before") == 0)
            ).alias("may_lead_split"),
            when(ends_in_crlf, left(text, length(text) - 1))
            .otherwise(text)
            .alias("text"),
        )
    )


def _records(numbered_blocks: DataFrame, number_empty_lines: bool) -> DataFrame:
    fragments = sort_array(collect_list(struct("split_start", "line_no", "text")))[
        "text"
    ]
    multi_block_records = (
        numbered_blocks.where("is_part")
        .groupBy("file_key", "row_no")
        .agg(array_join(fragments, "\n").alias("text"))
    )
    # Splitting on a single character avoids the regex engine.
    lines = when(col("text").contains("\r"), split("text", "\r?\n")).otherwise(
        split("text", "\n")
    )
    lines_to_number = lines if number_empty_lines else array_remove(lines, "")
    exploded_records = posexplode(
        when(col("is_one_record"), array("text")).otherwise(lines_to_number)
    )
    single_block_records = (
        numbered_blocks.where(~col("is_part"))
        .select("file_key", "row_no", exploded_records.alias("place", "text"))
        .where(col("text") != "")
        .select("file_key", (col("row_no") + col("place")).alias("row_no"), "text")
    )
    return single_block_records.union(multi_block_records).select(
        "file_key", "row_no", _split_fields(col("text")).alias("cells")
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
