"""Recipes for agencies that export plain spreadsheets with one record per row.

The quoted source column names match the headers in each agency's export.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from backpay.agencies.recipe import (
    ExtractResult,
    SheetLayout,
    Reader,
    Recipe,
    apply_rules,
    read_sheets,
)
from backpay.functions.conditions import first_match
from backpay.functions.dates import date_from_parts
from backpay.functions.numbers import number_text, parse_amount
from backpay.functions.text import (
    city_before_comma,
    replace_if_contains,
    fill_blank,
    parse_flag,
)
from backpay.operators.layout import FILE_KEY, SHEET_KEY, has_values, nullify_blanks
from backpay.operators.ordered import forward_fill, spans_blocks
from backpay.operators.repair import (
    assessed_from_finding,
    clear_status_if_paid,
    paid_from_balance,
)

SHEET_READER = Reader(
    "export_rows", lambda grid, recipes: ExtractResult(read_sheets(grid, recipes))
)


def status_unless_paid() -> dict[str, Column]:
    """Clear ``case_status`` on paid cases, for agencies whose status is stale once a payment is recorded."""
    return {"case_status": clear_status_if_paid(col("case_status"), col("amount_paid"))}


ILLINOIS = Recipe(
    "Illinois",
    SHEET_READER,
    [
        SheetLayout(
            {
                "date_opened": 0,
                "employer_name": 1,
                "case_status": 2,
                "amount_claimed": 3,
            }
        )
    ],
)

INDIANA = Recipe(
    "Indiana",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Employer",
                "case_status": "Disposition",
                "date_opened": "ClaimReceived",
                "date_paid": "Date Paid",
                "amount_claimed": "Amount Claimed",
                "amount_paid": "Net Paid",
                "finding": "Wages Owed?",
            },
            header_holds="Amount Claimed",
        ),
        SheetLayout(
            {
                "employer_name": "Employer Name",
                "case_status": "Claim Status",
                "date_opened": "Date Received",
                "amount_claimed": "Amount of Claim",
                "amount_paid": "Net Paid",
                "finding": "Determination (Are Wages Owed)",
            }
        ),
    ],
    derive=lambda: {
        "amount_assessed": assessed_from_finding(col("finding"), col("amount_claimed"))
    },
)

IOWA = Recipe(
    "Iowa",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Account DBA Name",
                "case_status": "Case Status",
                "date_opened": "Date Received",
                "amount_claimed": "Claim Amount",
                "amount_assessed": "Amount Assessed",
                "amount_paid": "Amount Received",
            }
        )
    ],
    derive=status_unless_paid,
)

_KANSAS_COLUMN_COUNT = 12


def _read_yearly_sheets(grid: DataFrame, recipes: Sequence[Recipe]) -> ExtractResult:
    """Union a file's sheets using the first sheet's header, ignoring extra trailing columns."""
    truncated = grid.withColumn("cells", F.slice("cells", 1, _KANSAS_COLUMN_COUNT))
    return ExtractResult(read_sheets(truncated, recipes, scope=FILE_KEY))


KANSAS = Recipe(
    "Kansas",
    Reader("export_rows", _read_yearly_sheets),
    [
        SheetLayout(
            {
                "employer_name": "Employer",
                "case_status": "Notes",
                "date_opened": "Received",
                "date_closed": "Closed",
                "amount_claimed": "Wages",
                "amount_paid": "Amount",
            }
        )
    ],
    keep=lambda: ~col("case_status").eqNullSafe("Notes"),
)

MASSACHUSETTS = Recipe(
    "Massachusetts",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Employer",
                "employer_dba_name": "DBA",
                "employer_city": "City, State",
                "violation_category": "Violation Description",
                "date_opened": "Date Issued",
                "amount_assessed": "Total Assessed",
                "paid_in_full": "Paid In Full",
                "appeal": "Appeal Filed",
                "specific_intent": "With Specific Intent",
            }
        )
    ],
    keep=lambda: isnotnull("employer_name")
    & ~col("paid_in_full").eqNullSafe("Vacated"),
    derive=lambda: {"employer_city": city_before_comma(col("employer_city"))},
    delimiter=",",
    paid_flag="paid_in_full",
)


def clean_citations(grid: DataFrame) -> DataFrame:
    """Return non-vacated Massachusetts citations, including two flags the canonical table omits."""
    # Unlike in other columns, "N/A" here is not equivalent to a blank cell.
    intent = fill_blank(col("specific_intent"), "No", unknown="N/A")
    citations = read_sheets(grid, [MASSACHUSETTS], raw=True).withColumn(
        "specific_intent", intent
    )
    citations = nullify_blanks(citations, MASSACHUSETTS.layouts[0].columns)
    return apply_rules(citations, [MASSACHUSETTS]).select(
        "row_id",
        col("employer_name").alias("employer"),
        col("employer_dba_name").alias("dba"),
        col("employer_city").alias("city"),
        col("date_opened").alias("date_issued"),
        col("violation_category").alias("violation_description"),
        col("amount_assessed").alias("total_assessed"),
        "paid_in_full",
        replace_if_contains(col("appeal"), "yes", "Yes").alias("appeal_filed"),
        "specific_intent",
    )


MONTANA = Recipe(
    "Montana",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "RESPONDENT_NAME",
                "case_status": "ICCU_CASE_STS_TYP_DESC",
                "date_opened": "CASE_RECEIVED",
                "amount_claimed": "PETITIONER_CLAIMED",
                "amount_assessed": "PETITIONER_AMT_DUE",
                "amount_paid": "PAYMENTS RCVD",
            }
        )
    ],
    derive=status_unless_paid,
)


def _status_from_flags() -> dict[str, Column]:
    """Derive ``case_status`` from flags. An appeal that was heard but not affirmed counts as overturned."""
    affirmed, appeal, withdrawn = (
        parse_flag(col(c)) for c in ("affirmed", "appeal", "withdrawn")
    )
    rules = [
        (affirmed, "affirmed"),
        (appeal & isnotnull("hearing_date"), "overturned"),
        (appeal, "pending appeal"),
        (withdrawn, "withdrawn"),
    ]
    return {"case_status": first_match(rules, "closed")}


NEBRASKA = Recipe(
    "Nebraska",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Business Name",
                "date_closed": "Citation Date",
                "amount_assessed": "Citation Amount",
                "paid_in_full": "Paid",
                "affirmed": "Affirmed",
                "appeal": "Appeal",
                "hearing_date": "Hearing Date",
                "withdrawn": "Withdrawn",
            }
        )
    ],
    derive=_status_from_flags,
    paid_flag="paid_in_full",
)

NEW_HAMPSHIRE = Recipe(
    "New Hampshire",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Claim Against Employer",
                "case_status": "Claim Status",
                "amount_claimed": "Amount Requested",
                "amount_paid": "Amount Collected",
                "year": "Received Year",
                "month": "Received Month",
                "day": "Received Day",
            }
        )
    ],
    derive=lambda: {
        "date_opened": date_from_parts(col("year"), col("month"), col("day")).cast(
            "string"
        )
    },
)


def _derive_amount_paid() -> dict[str, Column]:
    assessed = parse_amount(col("amount_assessed"))
    outstanding = parse_amount(col("outstanding"))
    return {"amount_paid": number_text(paid_from_balance(assessed, outstanding))}


NEW_JERSEY = Recipe(
    "New Jersey",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Employer Trade Name",
                "case_status": "Case Status",
                "date_opened": "Case Entry Date",
                "amount_assessed": "Final Wages",
                "outstanding": "Outstanding Wages",
            }
        )
    ],
    derive=_derive_amount_paid,
)

NEW_YORK = Recipe(
    "New York",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Account Name",
                "employer_dba_name": "Account DBA name",
                "violation_category": "Claim Types",
                "case_status": "Case Status",
                "date_opened": "CASE_DATE",
                "amount_claimed": "Claim Amount",
                "amount_assessed": "Amount Assessed",
                "amount_paid": "Deposits",
            }
        )
    ],
    delimiter=",",
)

OHIO = Recipe(
    "Ohio",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Account Name",
                "violation_category": "Complaint Type",
                "case_status": "Case Status",
                "date_opened": "Date Received",
                "amount_claimed": "Claim Amount",
                "amount_assessed": "Amount Assessed",
                "amount_paid": "Payment Received",
            },
            where={"file_kind": "claims"},
        ),
        SheetLayout(
            {
                "employer_name": "FolderName",
                "violation_category": "FolderType",
                "case_status": "StatusDesc",
                "date_opened": "InDate",
            },
            header_row=5,
            where={"file_kind": "folders"},
        ),
    ],
    keep=lambda: isnotnull("date_opened"),
)

RHODE_ISLAND = Recipe(
    "Rhode Island",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "ACCOUNT NAME",
                "employer_dba_name": "ACCOUNT DBA NAME",
                "case_status": "CASE STATUS",
                "date_opened": "DATE RECEIVED",
                "amount_claimed": "CLAIM AMOUNT",
                "amount_assessed": "AMOUNT ASSESSED",
                "amount_paid": "PAYMENTS RECEIVED",
            },
            header_row=7,
        )
    ],
)

WASHINGTON = Recipe(
    "Washington",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Employer",
                "employer_city": "ER Local City",
                "violation_category": "Violation Type",
                "date_opened": "File Date",
                "date_closed": "Closed Date",
                "amount_claimed": "Amount Claimed",
                "amount_assessed": "Amount Assessed",
            },
            header_row=4,
        )
    ],
)

WEST_VIRGINIA = Recipe(
    "West Virginia",
    SHEET_READER,
    [
        SheetLayout(
            {
                "employer_name": "Company/ Person",
                "violation_category": "Complaint Type",
                "date_opened": "Date Assigned",
                "date_closed": "Case Closed",
            }
        )
    ],
    keep=has_values,
)

_MERGED_FIELDS = ("employer_name", "violation_category", "case_status", "date_opened")


def _read_merged_cells(grid: DataFrame, recipes: Sequence[Recipe]) -> ExtractResult:
    """Read sheets and forward-fill vertically merged cells, which store their value only in the top row."""
    records = read_sheets(grid, recipes).drop("cells")
    return ExtractResult(
        forward_fill(records, _MERGED_FIELDS, SHEET_KEY, in_blocks=spans_blocks(grid))
    )


WISCONSIN = Recipe(
    "Wisconsin",
    Reader("export_rows", _read_merged_cells),
    [
        SheetLayout(
            {
                "employer_name": "Respondent",
                "violation_category": "Category Description",
                "case_status": "Case Status",
                "date_opened": "Received Date",
                "amount_assessed": "Amount Assessed",
                "amount_paid": "Payment Received",
            }
        )
    ],
    derive=status_unless_paid,
)

WYOMING = Recipe(
    "Wyoming",
    SHEET_READER,
    [
        SheetLayout(
            {
                "date_opened": "OPENED DATE",
                "date_closed": "CLOSED DATE",
                "amount_paid": "AMOUNT RECOVERED",
            },
            header_row=1,
        )
    ],
)

RECIPES = (
    ILLINOIS,
    INDIANA,
    IOWA,
    KANSAS,
    MASSACHUSETTS,
    MONTANA,
    NEBRASKA,
    NEW_HAMPSHIRE,
    NEW_JERSEY,
    NEW_YORK,
    OHIO,
    RHODE_ISLAND,
    WASHINGTON,
    WEST_VIRGINIA,
    WISCONSIN,
    WYOMING,
)
