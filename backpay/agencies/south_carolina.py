"""South Carolina lists cases on one sheet and amounts on another, tied by a hand-typed number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backpay.agencies.recipe import (
    ExtractResult,
    SheetLayout,
    Reader,
    Recipe,
    read_sheets,
)
from backpay.functions.text import blank_to_null, normalize_join_key
from backpay.operators.layout import cell
from backpay.operators.ordered import join_numbered
from backpay.sources.storage import materialize

# Sheet names and column headers in the agency's export.
_CASE_SHEET, _AMOUNT_SHEET = "Sheet1", "Sheet2"
_CASE_COLUMNS = {
    "employer_name": "Respondent",
    "case_status": "Status",
    "date_opened": "Received",
    "date_closed": "Closed",
}
_AMOUNT_COLUMNS = {
    "violation_category": "Type Citation",
    "amount_assessed": "Wage Due Amt.",
    "amount_paid": "Amt. Paid",
}


def _join_case_and_amount_sheets(
    grid: DataFrame, recipes: Sequence[Recipe]
) -> ExtractResult:
    """Left join cases to amounts on file and case number, giving one record per match or unmatched case."""
    join_keys = ["file_id", "case_key"]
    lines = read_sheets(grid, recipes).withColumn(
        "case_key", normalize_join_key(blank_to_null(cell(0)))
    )
    lines = materialize(
        lines.select(
            *join_keys,
            "row_id",
            "state_name",
            "sheet_name",
            *_CASE_COLUMNS,
            *_AMOUNT_COLUMNS
        ),
        "case-and-amount-lines",
    )
    sheet = col("sheet_name")
    cases = lines.where(sheet == _CASE_SHEET).select(
        *join_keys, "row_id", "state_name", *_CASE_COLUMNS
    )
    amounts = lines.where(sheet == _AMOUNT_SHEET).select(
        *join_keys, "row_id", *_AMOUNT_COLUMNS
    )
    return ExtractResult(join_numbered(cases, amounts, join_keys, "row_id", "match_no"))


RECIPE = Recipe(
    "South Carolina",
    Reader("export_rows", _join_case_and_amount_sheets, key=("row_id", "match_no")),
    [SheetLayout(_CASE_COLUMNS | _AMOUNT_COLUMNS)],
)
