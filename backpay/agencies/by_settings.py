"""Config-driven agencies whose CSV files need only a column mapping and cleaners, not a recipe.

The quoted source column names match the headers in each agency's export.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from backpay.agencies.recipe import ExtractResult
from backpay.functions.conditions import first_match
from backpay.functions.dates import parse_day_first
from backpay.functions.numbers import parse_cents
from backpay.functions.timestamps import make_timestamp_cleaner
from backpay.operators.date_formats import infer_formats
from backpay.operators.layout import (
    HEADER_COLUMN,
    attach_header,
    extract_fields,
    find_header_positions,
)
from backpay.operators.normalize import SourceSpec
from backpay.schema import DATE_COLUMNS
from backpay.sources.files import (
    CSV_FORMATS,
    DecodeOptions,
    decode_files,
    get_decoded_rows,
    get_file_problems,
)
from backpay.sources.storage import materialize
from backpay.sources.tables import named

NEW_AGENCIES = {
    "Oregon": SourceSpec(
        {
            "employer_name": "Firm",
            "violation_category": "Issue",
            "date_opened": "Lodged",
            "amount_claimed": "Cents Claimed",
        },
        cleaners={"date_opened": parse_day_first, "amount_claimed": parse_cents},
    ),
    "Vermont": SourceSpec(
        {"employer_name": "Payer", "date_paid": "Paid On", "amount_paid": "Sum Paid"}
    ),
}


def read_source_records(
    export_files: DataFrame, sources: Mapping[str, SourceSpec]
) -> ExtractResult:
    """Read the sources' CSV files into records with a string column for each header named in a spec."""
    files = export_files.where(col("state_name").isin(*sources))
    decoded = materialize(decode_files(files, DecodeOptions(CSV_FORMATS)), "decoded")
    source_columns = (
        name
        for spec in sources.values()
        for name in (*spec.columns.values(), spec.paid_flag)
    )
    headers = list(dict.fromkeys(filter(None, source_columns)))
    positions = find_header_positions(lit(headers), col("cells"))
    with_header = attach_header(
        get_decoded_rows(decoded), col("row_no") == 0, positions
    )
    records = extract_fields(
        with_header.where(col("row_no") > 0), headers, col(HEADER_COLUMN)
    )
    return ExtractResult(records, get_file_problems(decoded))


def infer_date_cleaners(
    records: DataFrame, sources: Mapping[str, SourceSpec]
) -> tuple[dict[str, SourceSpec], DataFrame]:
    """Infer date formats from the data and add a cleaner for each mapped date column that lacks one.

    Returns the updated specs and the materialized inference results, keyed by ``state_name`` and
    canonical ``column_name`` (at most three rows per source). Columns whose values are mostly
    unparseable keep the default parser.
    """
    date_exprs = [
        first_match(
            (col("state_name") == state, named(spec.columns[name]))
            for state, spec in sources.items()
            if name in spec.columns and name not in spec.cleaners
        )
        for name in DATE_COLUMNS
    ]
    dates = records.select(
        "state_name",
        *(expr.cast("string").alias(n) for n, expr in zip(DATE_COLUMNS, date_exprs))
    )
    values = dates.unpivot("state_name", None, "column_name", "text")
    inferred = materialize(
        infer_formats(values, ["state_name", "column_name"]), "date-formats"
    )
    specs = dict(sources)
    for state, name, formats in inferred.select(
        "state_name", "column_name", "formats"
    ).collect():
        specs[state] = replace(
            specs[state],
            cleaners={**specs[state].cleaners, name: make_timestamp_cleaner(*formats)},
        )
    return specs, inferred
