"""Parse California's print-formatted reports, which contain banners, subtotals and multiple claim
lines per case. Values that repeat the previous line are left blank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from backpay.agencies.recipe import ExtractResult, Reader, Recipe
from backpay.functions.numbers import exact_sum, parse_amount
from backpay.operators.layout import (
    SHEET_KEY,
    drop_summary_rows,
    has_values,
    promote_header,
    sheets_without_header,
)
from backpay.operators.ordered import forward_fill, spans_blocks

HEADER_KEYWORD = "DIR Case Name"

# Report headers in snake case: the case and employer grouping keys, then the amounts to sum.
_CASE_COLUMN = "dir_case_name"
_DETAIL_COLUMNS = (
    "account_name",
    "account_dba",
    "date_of_docket",
    "naics_code",
    "role",
    "oda_decision_date",
    "case_status",
)
_AMOUNT_COLUMNS = (
    "original_amount_payable_to_ee_s",
    "ee_s_amt_assessed",
    "ee_payments_rec_d",
)

_CANONICAL_COLUMNS = {
    "employer_name": "account_name",
    "date_opened": "date_of_docket",
    "date_closed": "oda_decision_date",
    "amount_claimed": "original_amount_payable_to_ee_s",
    "amount_assessed": "ee_s_amt_assessed",
    "amount_paid": "ee_payments_rec_d",
}


def flatten_case_reports(grid: DataFrame) -> DataFrame:
    """Aggregate claim lines to one row per sheet, case and employer, summing the amounts.

    Missing amounts are forward-filled within a case, like any other missing value.
    """
    fields = [_CASE_COLUMN, *_DETAIL_COLUMNS, *_AMOUNT_COLUMNS]
    lines = promote_header(grid, HEADER_KEYWORD, fields)
    lines = drop_summary_rows(lines, _CASE_COLUMN, "Subtotal|Total", spacer=2).where(
        has_values()
    )
    lines = lines.select("row_id", *SHEET_KEY, "row_no", *fields)
    in_blocks = spans_blocks(grid)
    lines = forward_fill(lines, [_CASE_COLUMN], SHEET_KEY, in_blocks=in_blocks)
    lines = forward_fill(
        lines,
        [*_DETAIL_COLUMNS, *_AMOUNT_COLUMNS],
        [*SHEET_KEY, _CASE_COLUMN],
        in_blocks=in_blocks,
    )
    return (
        lines.withColumns({name: parse_amount(col(name)) for name in _AMOUNT_COLUMNS})
        .groupBy(*SHEET_KEY, _CASE_COLUMN, *_DETAIL_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("n_lines"),
            *(exact_sum(col(name)).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .select(
            "row_id",
            *SHEET_KEY,
            _CASE_COLUMN,
            *_DETAIL_COLUMNS,
            "n_lines",
            *_AMOUNT_COLUMNS,
        )
    )


def find_headerless_sheets(grid: DataFrame) -> DataFrame:
    """Return a file problem for each sheet that yields no rows because it has no header."""
    return sheets_without_header(grid, HEADER_KEYWORD).select(
        "state_name",
        "file_id",
        lit(None).cast("string").alias("file_name"),
        format_string("no header in sheet %d", "sheet_no").alias("problem"),
    )


def _extract(grid: DataFrame, _: Sequence[Recipe]) -> ExtractResult:
    fields = (col(header).alias(name) for name, header in _CANONICAL_COLUMNS.items())
    records = flatten_case_reports(grid).select("row_id", "state_name", *fields)
    return ExtractResult(records, find_headerless_sheets(grid))


RECIPE = Recipe("California", Reader("export_rows", _extract))
