"""Parse Texas's claims and ledger workbooks, whose headers are the table column names in uppercase."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    transform,
    when,
)

from backpay.agencies.texas import LEDGER_AMOUNT_COLUMNS, STATUS_CODE
from backpay.functions.conditions import first_match
from backpay.functions.dates import parse_date
from backpay.functions.numbers import parse_amount, whole_number
from backpay.operators.layout import (
    HEADER_COLUMN,
    attach_header,
    extract_fields,
    find_header_positions,
)
from backpay.sources.files import DecodeOptions

DECODING = DecodeOptions(("xlsx",), sheets=(0,))

COLUMNS = {
    "claims": (
        "wage_claim_id",
        "owner_corp_nm",
        "dba_nm",
        "filg_dt",
        "sts_dt",
        "awarded",
        STATUS_CODE,
    ),
    "ledger": ("file_date", *LEDGER_AMOUNT_COLUMNS),
}
_FIELDS = [name for names in COLUMNS.values() for name in names]
_PARSERS = {
    "wage_claim_id": partial(whole_number, kind="bigint"),
    STATUS_CODE: partial(whole_number, kind="int"),
    "file_date": parse_date,
    **dict.fromkeys(LEDGER_AMOUNT_COLUMNS, parse_amount),
}


def _expected_headers() -> Column:
    """Return an array of expected headers for the row's ``file_kind``, with nulls for the other kind's fields."""
    return first_match(
        (
            col("file_kind") == kind,
            lit([name.upper() if name in columns else None for name in _FIELDS]),
        )
        for kind, columns in COLUMNS.items()
    )


def parse_typed_rows(grid: DataFrame) -> DataFrame:
    """Parse the data rows of both workbook kinds into typed columns, without filtering or repairing them."""
    grid = grid.where(col("file_kind").isin(*COLUMNS))
    with_header = attach_header(
        grid,
        col("row_no") == 0,
        find_header_positions(_expected_headers(), col("cells")),
    )
    raw_rows = extract_fields(
        with_header.where(col("row_no") > 0), _FIELDS, col(HEADER_COLUMN)
    )
    typed_rows = raw_rows.withColumns(
        {name: parse(col(name)) for name, parse in _PARSERS.items()}
    )
    return typed_rows.select("row_id", "file_id", "row_no", "file_kind", *_FIELDS)


def coded_claims(typed_rows: DataFrame) -> DataFrame:
    """Select the ``coded_claims`` table from the output of ``parse_typed_rows``."""
    return typed_rows.where(col("file_kind") == "claims").select(
        "row_id", *COLUMNS["claims"]
    )


def amount_ledger(typed_rows: DataFrame) -> DataFrame:
    """Select the ``amount_ledger`` table from the output of ``parse_typed_rows``."""
    return typed_rows.where(col("file_kind") == "ledger").select(*COLUMNS["ledger"])


def find_layout_problems(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Return a file problem for each missing column and each workbook with an unexpected ``file_kind``."""
    header = coalesce(first(when(col("row_no") == 0, col("cells")), True), array())
    missing = array_except(array_compact(_expected_headers()), "header")
    problems = coalesce(
        transform(missing, lambda name: concat(lit("missing column: "), name)),
        array(concat(lit("unexpected kind: "), "file_kind")),
    )
    return (
        grid.groupBy("state_name", "file_id", "file_kind")
        .agg(header.alias("header"))
        .withColumn("problem", explode(problems))
        .join(files.select("file_id", "file_name"), "file_id")
        .select("state_name", "file_id", "file_name", "problem")
    )
