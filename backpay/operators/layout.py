"""Normalize the layout of grids: DataFrames with one row per spreadsheet row and its text in ``cells``.

Each sheet has its own header and column order, so header positions are treated as data and joined to
the rows. A single query plan can therefore handle any number of sheets of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    bool_or,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    get,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from backpay.functions.conditions import is_true
from backpay.functions.text import blank_to_null, is_blank, snake_case
from backpay.operators.joins import LookupTable
from backpay.operators.ordered import block_index

SHEET_KEY = ("state_name", "file_id", "sheet_no")
FILE_KEY = ("state_name", "file_id")
HEADER_COLUMN = "_header"

_HEADER_COPY_COLUMN = "_header_copy"
_MAX_HEADER_COPIES = 16_384


def cell(position: Column | int) -> Column:
    """Return the cell at a 0-based position, or null if it is out of range or the column was not found."""
    return get("cells", position)


def find_header_positions(names: Column, header: Column) -> Column:
    """Return the position of the first matching header cell for each name, or -1 if there is none."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))


def has_values() -> Column:
    """Return whether the row has any non-blank cell."""
    return exists("cells", lambda text: ~is_blank(text))


def nullify_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace blank tokens with null in the given text columns."""
    return df.withColumns({name: blank_to_null(col(name)) for name in columns})


def attach_header(
    grid: DataFrame,
    is_header: Column,
    header_expr: Column,
    group_by: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Evaluate ``header_expr`` on the first header row of each sheet or file and add it to all its rows.

    The result is stored in ``HEADER_COLUMN`` and is null if there is no header. The header is replicated
    per block of rows, so that a very long sheet does not skew the join. The replicated headers are
    broadcast if they are small enough.
    """
    block = (
        block_index("row_no")
        if "sheet_no" in group_by
        else block_index("row_no") + col("sheet_no")
    )
    salted_grid = grid.withColumn(
        _HEADER_COPY_COLUMN, pmod(block, lit(_MAX_HEADER_COPIES))
    )
    headers = (
        salted_grid.where(is_header | (block != 0))
        .select(
            *group_by,
            _HEADER_COPY_COLUMN,
            when(is_header, header_expr).alias(HEADER_COLUMN),
            when(is_header, col("row_no")).alias("row_no"),
        )
        .groupBy(*group_by)
        .agg(
            min_by(HEADER_COLUMN, "row_no").alias(HEADER_COLUMN),
            collect_set(_HEADER_COPY_COLUMN).alias(_HEADER_COPY_COLUMN),
        )
        .withColumn(_HEADER_COPY_COLUMN, explode(_HEADER_COPY_COLUMN))
    )
    lookup = LookupTable(headers, [*group_by, _HEADER_COPY_COLUMN])
    with_header = (
        lookup.attach_to(salted_grid)
        if lookup.is_small
        else salted_grid.join(headers, lookup.keys, "left")
    )
    return with_header.drop(_HEADER_COPY_COLUMN)


def extract_fields(
    grid: DataFrame, fields: Sequence[str], positions: Column, raw: bool = False
) -> DataFrame:
    """Add one text column per field, from the cell at the matching entry of ``positions``.

    Blank cells become null unless ``raw`` is set.
    """
    # One array transform, rather than a check per field, keeps the generated code small enough to compile.
    cell_values = transform(positions, cell)
    with_values = grid.withColumn(
        "_picked", cell_values if raw else transform(cell_values, blank_to_null)
    )
    field_columns = (
        get("_picked", index).alias(name) for index, name in enumerate(fields)
    )
    return with_values.select(
        *(name for name in grid.columns if name != HEADER_COLUMN), *field_columns
    )


def unpivot_cells(grid: DataFrame, min_header_cells: int = 3) -> DataFrame:
    """Return one row per cell below a column header, with its ``column_no``, ``column_name`` and ``text``.

    A sheet's header is its first row with at least ``min_header_cells`` non-null cells, which skips banner rows.
    """
    is_header = size(array_compact("cells")) >= min_header_cells
    with_header = attach_header(grid, is_header, struct("row_no", "cells"))
    data_rows = with_header.where(col("row_no") > col(HEADER_COLUMN)["row_no"])
    cells = data_rows.select(
        *SHEET_KEY,
        "row_no",
        HEADER_COLUMN,
        posexplode("cells").alias("column_no", "text"),
    )
    named_cells = cells.withColumn(
        "column_name", get(col(HEADER_COLUMN)["cells"], col("column_no"))
    )
    return named_cells.dropna(subset="column_name").drop(HEADER_COLUMN)


def has_header_keyword(keyword: str, position: int = 1) -> Column:
    """Return whether a row is a header candidate: the first row with the keyword in any cell, or any
    row with the keyword in the cell at ``position``."""
    in_top_row = (col("row_no") == 0) & exists(
        "cells", lambda text: text.contains(keyword)
    )
    return in_top_row | cell(position).contains(keyword)


def promote_header(grid: DataFrame, keyword: str, fields: Sequence[str]) -> DataFrame:
    """Return the rows below each sheet's banner and header, extracting ``fields`` by snake_case header name.

    Sheets without a header produce no rows; use ``sheets_without_header`` to list them.
    """
    positions = find_header_positions(lit(list(fields)), transform("cells", snake_case))
    header_expr = struct("row_no", positions.alias("positions"))
    header = col(HEADER_COLUMN)
    data_rows = attach_header(grid, has_header_keyword(keyword), header_expr).where(
        col("row_no") > header.row_no
    )
    return extract_fields(data_rows, fields, header.positions)


def sheets_without_header(grid: DataFrame, keyword: str) -> DataFrame:
    """Return the sheets in which no row matches the header keyword."""
    sheets = grid.groupBy(*SHEET_KEY).agg(
        count_if(has_header_keyword(keyword)).alias("n_headers")
    )
    return sheets.where(col("n_headers") == 0).select(*SHEET_KEY)


def profile_columns(grid: DataFrame, keyword: str) -> DataFrame:
    """Return one row per header cell, with its snake_case name and the number of non-blank cells below it."""
    with_header = attach_header(grid, has_header_keyword(keyword), col("row_no"))
    cells = with_header.where(col("row_no") >= col(HEADER_COLUMN)).select(
        "file_id",
        "sheet_no",
        col(HEADER_COLUMN).alias("header_row"),
        (col("row_no") == col(HEADER_COLUMN)).alias("in_header"),
        posexplode("cells").alias("column_no", "text"),
    )
    column_key = ["file_id", "sheet_no", "column_no", "header_row"]
    in_header = col("in_header")
    text = col("text")
    # Group by the name first: aggregating strings in the large aggregation would force a sort-based aggregate.
    return (
        cells.groupBy(
            *column_key,
            in_header,
            when(in_header, blank_to_null(text)).alias("raw_name"),
        )
        .agg(count_if(~in_header & ~is_blank(text)).alias("n_filled"))
        .groupBy(*column_key)
        .agg(
            bool_or(in_header).alias("in_header"),
            F.max("raw_name").alias("raw_name"),
            F.sum("n_filled").alias("n_filled"),
        )
        .where(in_header)
        .select(
            *column_key,
            "raw_name",
            snake_case(col("raw_name")).alias("clean_name"),
            "n_filled",
            (col("n_filled") == 0).alias("is_empty"),
        )
    )


def drop_summary_rows(
    df: DataFrame, label_col: str, pattern: str, spacer: int
) -> DataFrame:
    """Drop subtotal rows: those whose label matches ``pattern`` or whose normally empty spacer column has a value."""
    return df.where(~is_true(col(label_col).rlike(pattern)) & is_blank(cell(spacer)))


def drop_page_headers_and_footers(pages: DataFrame, pattern: str) -> DataFrame:
    """Drop page headers and footers, identified as rows in which any cell matches ``pattern``."""
    return pages.where(~is_true(exists("cells", lambda text: text.rlike(pattern))))


def merge_split_columns(pages: DataFrame, field_headers: dict[str, str]) -> DataFrame:
    """Add a column per entry of ``field_headers``, concatenating text split across columns with blank headers.

    The first row of a file's first page is the header for all of its pages.
    """
    header = col("cells")

    def find_span(name: Column) -> Column:
        start = nullif(array_position(header, name), lit(0)).cast("int")
        following_has_header = transform(
            F.slice(header, start + 1, size(header)), lambda c: ~is_blank(c)
        )
        length = array_position(array_append(following_has_header, True), True).cast(
            "int"
        )
        return struct(start.alias("start"), length.alias("length"))

    is_header = (col("sheet_no") == 0) & (col("row_no") == 0)
    with_header = attach_header(
        pages,
        is_header,
        transform(lit(list(field_headers.values())), find_span),
        FILE_KEY,
    )
    spans = {
        field: get(HEADER_COLUMN, index) for index, field in enumerate(field_headers)
    }
    return with_header.withColumns(
        {
            field: array_join(F.slice("cells", span.start, span.length), "")
            for field, span in spans.items()
        }
    )
