"""Join Utah's three PDF listings (amounts, dates and employers) on case number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backpay.agencies.recipe import ExtractResult, Reader, Recipe
from backpay.agencies.spreadsheets import status_unless_paid
from backpay.operators.joins import HotKeys
from backpay.operators.layout import cell, drop_page_headers_and_footers, nullify_blanks
from backpay.operators.ordered import concat_distinct, keep_first

# For each listing: its columns in order, and a regex matching its page headers and footers.
_LISTING_SPECS = {
    "amounts": (
        ("case_no", "amount_claimed", "amount_assessed", "amount_paid", "case_status"),
        "Total|Amount",
    ),
    "dates": (("case_no", "date_opened"), "Action Description"),
    "employers": (("case_no", "employer_name"), "Case Number|Relationship Type"),
}


def _read_listing(grid: DataFrame, kind: str) -> DataFrame:
    fields, header_footer_pattern = _LISTING_SPECS[kind]
    lines = drop_page_headers_and_footers(
        grid.where(col("file_kind") == kind), header_footer_pattern
    )
    cells = (cell(position).alias(name) for position, name in enumerate(fields))
    return nullify_blanks(lines.select("row_id", "state_name", *cells), fields)


def _join_listings(grid: DataFrame, _: Sequence[Recipe]) -> ExtractResult:
    """Join each amount row to its case's first listed date and concatenated distinct employer names."""
    join_keys = ["case_no"]
    dates, employers = (
        _read_listing(grid, kind).dropna(subset=join_keys)
        for kind in ("dates", "employers")
    )
    amounts = _read_listing(grid, "amounts")
    hot_keys = HotKeys(join_keys, amounts)
    with_dates = hot_keys.join(
        amounts, keep_first(dates, join_keys).select(*join_keys, "date_opened")
    )
    return ExtractResult(
        hot_keys.join(
            with_dates, concat_distinct(employers, join_keys, "employer_name")
        )
    )


RECIPE = Recipe(
    "Utah", Reader("export_rows", _join_listings), derive=status_unless_paid
)
