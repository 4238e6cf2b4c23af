"""Extract the table on each page of PDF reports that have no ruling lines.

Python tasks only extract text fragments and their coordinates. Lines, phrases and columns are then
detected with window functions, using a single shuffle by file. Columns are detected per file rather
than per page, so a cell keeps its column index on a page where another column is empty.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    format_string,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from backpay.sources.files import get_file_problems, flat_map_files
from backpay.sources.formats import pdf_text
from backpay.sources.formats.pdf_text import extract_pdf_fragments
from backpay.sources.storage import materialize

cloudpickle.register_pickle_by_value(pdf_text)

PAGE_WITHOUT_TABLE = "page without a table"

_PAGE_KEYS = ("file_id", "state_name", "sheet_no")
_FRAGMENT_SCHEMA = (
    "sheet_no int, x0 double, x1 double, y double, size double, text string"
)

# Thresholds in units of the font size: the minimum horizontal gaps between words and between phrases,
# and the maximum baseline gaps within a line and within a block of lines.
_WORD_GAP = 0.15
_PHRASE_GAP = 1
_LINE_GAP = 0.4
_BLOCK_GAP = 2


def decode_pdfs(files: DataFrame) -> DataFrame:
    """Return each page's table rows in the ``decode_files`` format, with the page number as ``sheet_no``.

    Unreadable files, unsupported content and pages without a table are reported as problems.
    """
    fragments = materialize(
        flat_map_files(
            files, lambda _, __, data: extract_pdf_fragments(data), _FRAGMENT_SCHEMA
        ),
        "pdf-text",
    )
    rows = materialize(extract_tables(fragments.dropna(subset="text")), "pdf-rows")
    problem = format_string(f"{PAGE_WITHOUT_TABLE}: %d", col("sheet_no") + 1).alias(
        "problem"
    )
    pages_without_table = (
        fragments.select(*_PAGE_KEYS)
        .dropna(subset="sheet_no")
        .subtract(rows.where(col("row_no") == 0).select(*_PAGE_KEYS))
        .join(files.select("file_id", "file_name"), "file_id")
        .select("state_name", "file_id", "file_name", problem)
    )
    return rows.unionByName(
        get_file_problems(fragments).union(pages_without_table),
        allowMissingColumns=True,
    )


def extract_tables(fragments: DataFrame) -> DataFrame:
    """Group text fragments into rows of cells, dropping titles and footers that are separated from the table.

    A column is a set of phrases that overlap horizontally, directly or transitively, across all pages
    of a file. Empty cells are null.
    """
    table_fragments = _assign_columns(
        _filter_table_blocks(_assign_lines(fragments.repartition("file_id")))
    )
    fragment = struct(
        "x0", "column", "text", (col("gap") >= _WORD_GAP).alias("after_space")
    )
    lines = table_fragments.groupBy(*_PAGE_KEYS, "line").agg(
        sort_array(collect_list(fragment)).alias("pieces"),
        F.max("column").alias("last_column"),
    )
    page_window = Window.partitionBy(*_PAGE_KEYS)
    file_window = Window.partitionBy("file_id")
    return lines.select(
        *_PAGE_KEYS,
        (row_number().over(page_window.orderBy("line")) - 1)
        .cast("bigint")
        .alias("row_no"),
        transform(
            sequence(lit(0), F.max("last_column").over(file_window)), _build_cell_text
        ).alias("cells"),
    )


def _runs(is_run_start: Column, window: WindowSpec) -> Column:
    """Return a zero-based run ID that increments on each row where ``is_run_start`` is true."""
    return count_if(is_run_start).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _to_font_units(distance: Column) -> Column:
    """Divide a distance by the font size, rounding so floating-point error cannot affect threshold checks."""
    return F.round(try_divide(distance, "size"), 6)


def _assign_lines(fragments: DataFrame) -> DataFrame:
    """Add each fragment's line and block IDs, the gap to its left, and whether its line has multiple
    phrases."""
    top_to_bottom = Window.partitionBy(*_PAGE_KEYS).orderBy(desc("y"), "x0")
    y_gap = _to_font_units(lag("y").over(top_to_bottom) - col("y"))
    line_window = Window.partitionBy(*_PAGE_KEYS, "line")
    return (
        fragments.withColumns(
            {
                "line": _runs(y_gap > _LINE_GAP, top_to_bottom),
                "block": _runs(y_gap > _BLOCK_GAP, top_to_bottom),
            }
        )
        .withColumn("previous_start", lag("x0").over(line_window.orderBy("x0", "x1")))
        .withColumn("previous_end", lag("x1").over(line_window.orderBy("x0", "x1")))
        .withColumn("gap", _to_font_units(col("x0") - col("previous_end")))
        .withColumn(
            "is_tabular", count_if(col("gap") >= _PHRASE_GAP).over(line_window) > 0
        )
    )


def _filter_table_blocks(fragments: DataFrame) -> DataFrame:
    """Keep each page's blocks from the first through the last that contains a multi-phrase line."""
    page_window = Window.partitionBy(*_PAGE_KEYS)
    table_block = when(col("is_tabular"), col("block"))
    in_table = col("block").between(
        F.min(table_block).over(page_window), F.max(table_block).over(page_window)
    )
    return fragments.withColumn("inside", in_table).where("inside")


def _assign_columns(fragments: DataFrame) -> DataFrame:
    """Assign column indices by merging overlapping x intervals, left to right, across all pages of a file.

    A fragment that continues a phrase is extended to the previous fragment's start, so both share a column.
    """
    start = when(col("gap") < _PHRASE_GAP, col("previous_start")).otherwise(col("x0"))
    left_to_right = Window.partitionBy("file_id").orderBy(
        "start", "x0", "sheet_no", "line"
    )
    max_previous_end = F.max("x1").over(
        left_to_right.rowsBetween(Window.unboundedPreceding, -1)
    )
    column = _runs(col("start") >= max_previous_end, left_to_right)
    return fragments.withColumn("start", start).withColumn("column", column)


def _build_cell_text(column: Column) -> Column:
    cell_fragments = F.filter("pieces", lambda fragment: fragment.column == column)
    texts = transform(
        cell_fragments,
        lambda x, i: concat_ws("", when(x.after_space & (i > 0), " "), x.text),
    )
    return when(array_contains("pieces.column", column), array_join(texts, ""))
