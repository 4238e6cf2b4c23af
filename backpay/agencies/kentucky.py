"""Parse Kentucky's PDF, which has no gridlines, so table extraction splits some columns and merges others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backpay.agencies.recipe import ExtractResult, Reader, Recipe
from backpay.functions.text import (
    normalize_unicode,
    split_amount_text,
    split_city_state,
)
from backpay.operators.layout import merge_split_columns, nullify_blanks

# Column headers as extracted from the PDF.
_HEADERS = {
    "employer": "Employer",
    "place": "City State",
    "violation": "Violation",
    "date_closed": "DateClosed",
    "outcome": "Amountaction_taken",
}

_CANONICAL_NAMES = {
    "employer": "employer_name",
    "city": "employer_city",
    "violation": "violation_category",
    "amount": "amount_paid",
}


def repair_pages(grid: DataFrame) -> DataFrame:
    """Repair split and merged columns, drop each page's header row and normalize text to NFKC."""
    lines = merge_split_columns(grid, _HEADERS).where(col("row_no") > 0)
    city, employer_state = split_city_state(col("place"))
    amount, action_taken = split_amount_text(col("outcome"))
    fields = {
        "employer": col("employer"),
        "city": city,
        "employer_state": employer_state,
        "violation": col("violation"),
        "date_closed": col("date_closed"),
        "amount": amount,
        "action_taken": action_taken,
    }
    normalized = (normalize_unicode(col(name)).alias(name) for name in fields)
    return nullify_blanks(
        lines.withColumns(fields).select("row_id", "state_name", *normalized), fields
    )


def _extract(grid: DataFrame, _: Sequence[Recipe]) -> ExtractResult:
    return ExtractResult(repair_pages(grid).withColumnsRenamed(_CANONICAL_NAMES))


RECIPE = Recipe("Kentucky", Reader("export_rows", _extract))
