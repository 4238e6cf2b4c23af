"""Recipes for agencies whose exports arrive as raw Excel, CSV or HTML files that need decoding.

The quoted source column and sheet names match each agency's export, including misspellings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from backpay.agencies.recipe import (
    ExtractResult,
    SheetLayout,
    Reader,
    Recipe,
    read_sheets,
)
from backpay.sources.files import (
    CSV_FORMATS,
    DecodeOptions,
    decode_files,
    get_decoded_rows,
    get_file_problems,
)
from backpay.sources.storage import materialize


def decode(files: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Decode each file using the options in its state's recipe."""
    return decode_files(files, {recipe.state: recipe.decoding for recipe in recipes})


def extract_decoded(decoded: DataFrame, recipes: Sequence[Recipe]) -> ExtractResult:
    """Extract records and file problems. This scans ``decoded`` three times, so materialize it first."""
    return ExtractResult(
        read_sheets(get_decoded_rows(decoded), recipes), get_file_problems(decoded)
    )


def _extract(files: DataFrame, recipes: Sequence[Recipe]) -> ExtractResult:
    return extract_decoded(materialize(decode(files, recipes), "decoded"), recipes)


FILE_READER = Reader("export_files", _extract, key=("file_id", "sheet_no", "row_no"))
# Replaces FILE_READER when a rebuild has already decoded the files and persisted their rows.
DECODED_READER = Reader(
    "decoded_files",
    lambda rows, recipes: ExtractResult(read_sheets(rows, recipes)),
    FILE_READER.key,
)

COLORADO = Recipe(
    "Colorado",
    FILE_READER,
    [SheetLayout({"employer_name": "Employer", "date_closed": "Date"})],
    decoding=DecodeOptions(("html",)),
)

MAINE = Recipe(
    "Maine",
    FILE_READER,
    [
        SheetLayout(
            {
                "employer_name": "EMPLOYERNAME",
                "date_opened": "INDATE",
                "amount_assessed": "WDWAGESDUE",
                "amount_paid": "WRWAGESPAID",
            }
        )
    ],
    decoding=DecodeOptions(CSV_FORMATS),
)

MARYLAND = Recipe(
    "Maryland",
    FILE_READER,
    [
        SheetLayout(
            {
                "employer_name": "CompanyName",
                "date_opened": "DateFormReceived",
                "amount_claimed": "Total Amt Claimed",
                "amount_paid": "Monies Collected",
            }
        )
    ],
    decoding=DecodeOptions(CSV_FORMATS),
)

MICHIGAN = Recipe(
    "Michigan",
    FILE_READER,
    [
        SheetLayout(
            {
                "employer_name": "EMPLOYER_NAME",
                "case_status": "OPEN_OR_CLOSED",
                "date_opened": "RECEIPT_DATE",
                "amount_claimed": "CLAIM_AMOUNT",
                "amount_assessed": "AMOUNT_ASSESSED",
                "amount_paid": "PAYMENT_RECIEVED",
            }
        )
    ],
    decoding=DecodeOptions(("xlsx",), sheets=(0,)),
)

_LEGACY_SHEET = "Dataset1 - Legacy Database"
_CURRENT_SHEET = "Dataset2 - Current Database"

MINNESOTA = Recipe(
    "Minnesota",
    FILE_READER,
    [
        SheetLayout(
            {
                "employer_name": "Account name",
                "employer_dba_name": "Account DBA",
                "date_opened": "date received",
                "amount_assessed": "Amounts claimed due or assessed",
                "amount_paid": "Payments",
            },
            where={"sheet_name": _LEGACY_SHEET},
        ),
        SheetLayout(
            {
                "employer_name": "Legal Name",
                "employer_dba_name": "DBA Name",
                "date_opened": "Assignment Date",
                "amount_assessed": "Amount Of Claim",
                "amount_paid": "Amount Paid",
            },
            where={"sheet_name": _CURRENT_SHEET},
        ),
    ],
    decoding=DecodeOptions(("xlsx",), sheets=(_LEGACY_SHEET, _CURRENT_SHEET)),
)

RECIPES = (COLORADO, MAINE, MARYLAND, MICHIGAN, MINNESOTA)
