"""Jobs that decode exports and repair their layout, without normalizing to the canonical schema.

The decoding jobs read the ``export_files`` table or, if ``files_dir`` is set, a directory with one
subdirectory per state, searched recursively. With ``states``, other states' files are not listed or opened.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backpay.agencies import california, kentucky, spreadsheets
from backpay.agencies.catalog import rows_of
from backpay.agencies.recipe import Recipe
from backpay.operators.layout import profile_columns
from backpay.sources.csv_tables import state_folder, state_slug
from backpay.sources.files import (
    CSV_FORMATS,
    DecodeOptions,
    decode_files,
    get_decoded_rows,
    get_file_problems,
)
from backpay.sources.outputs import Outputs
from backpay.sources.raw_files import (
    filter_agency_files,
    find_misplaced_files,
    read_raw_files,
)
from backpay.sources.tables import read_table


def _decode(
    out: Outputs,
    data_dir: str,
    files_dir: str | None,
    states: Sequence[str] | None,
    how: DecodeOptions,
) -> DataFrame:
    if files_dir:
        files = filter_agency_files(
            read_raw_files(out.spark, data_dir, files_dir, only=states)
        )
    else:
        files = read_table(out.spark, data_dir, "export_files")
        files = (
            files
            if states is None
            else files.where(state_folder().isin(*map(state_slug, states)))
        )
    files = files.where(col("file_format").isin(*how.formats))
    decoded = out.table("decoded", decode_files(files.dropna(subset="state_name"), how))
    out.report("files", get_file_problems(decoded).union(find_misplaced_files(files)))
    return get_decoded_rows(decoded)


def read_csv_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Read plain and gzipped CSV exports, each with its own header, into ordered rows of cells."""
    out = Outputs(spark, "read_csv_exports", out_dir, strict)
    rows = _decode(out, data_dir, files_dir, states, DecodeOptions(CSV_FORMATS))
    return rows.select("file_id", "row_no", "state_name", "cells")


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    sheets: Sequence[str | int] | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Decode XLSX workbooks into ordered rows of text cells.

    ``sheets`` selects worksheets by name or zero-based index. Defaults to all worksheets.
    """
    out = Outputs(spark, "read_workbooks", out_dir, strict)
    options = DecodeOptions(("xlsx",), tuple(sheets) if sheets else None)
    rows = _decode(out, data_dir, files_dir, states, options)
    return rows.select(
        "file_id", "sheet_no", "row_no", "state_name", "sheet_name", "cells"
    )


def extract_html_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    table_no: int = 0,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Extract one table (the first by default) from each HTML page as ordered rows of cells."""
    out = Outputs(spark, "extract_html_tables", out_dir, strict)
    options = DecodeOptions(("html",), table_no=table_no)
    rows = _decode(out, data_dir, files_dir, states, options)
    return rows.select("file_id", "row_no", "state_name", "cells")


def _load_grid(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    return rows_of(read_table(spark, data_dir, "export_rows"), [recipe])


def profile_report_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Locate the header row below each California report's banner and flag the empty columns."""
    grid = _load_grid(spark, data_dir, california.RECIPE)
    out = Outputs(spark, "profile_report_columns", out_dir, strict)
    out.report("files", california.find_headerless_sheets(grid))
    return profile_columns(grid, california.HEADER_KEYWORD)


def flatten_claim_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten California's reports to one row per case and employer, summing the claim lines."""
    return california.flatten_case_reports(
        _load_grid(spark, data_dir, california.RECIPE)
    ).drop("state_name")


def repair_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrectly split and merged columns in Kentucky's PDF pages."""
    return kentucky.repair_pages(_load_grid(spark, data_dir, kentucky.RECIPE)).drop(
        "state_name"
    )


def preclean_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop Massachusetts citations that are vacated or missing a name, and clean the city and flag columns."""
    return spreadsheets.clean_citations(
        _load_grid(spark, data_dir, spreadsheets.MASSACHUSETTS)
    )
