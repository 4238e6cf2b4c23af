"""Decode agency files of every format into a single table of cell arrays."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backpay.functions.conditions import is_true
from backpay.operators.joins import join_materialized
from backpay.operators.ordered import number_sorted
from backpay.session import run_concurrently
from backpay.sources.files import (
    CSV_FORMATS,
    DecodeOptions,
    decode_files,
    get_decoded_rows,
    get_file_problems,
)
from backpay.sources.pdf_tables import decode_pdfs
from backpay.sources.raw_files import find_misplaced_files
from backpay.sources.storage import materialize

GRID_COLUMNS = (
    "row_id",
    "file_id",
    "state_name",
    "file_kind",
    "sheet_no",
    "sheet_name",
    "row_no",
    "cells",
)

SHEET_DECODING = DecodeOptions((*CSV_FORMATS, "xlsx", "html"), csv_as_sheet=True)


class DecodedFiles(NamedTuple):
    """Decoded rows of cells, and error records for any content that could not be read."""

    rows: DataFrame
    problems: DataFrame


def decode_agency_files(
    files: DataFrame, state_overrides: Mapping[str, DecodeOptions] | None = None
) -> DecodedFiles:
    """Decode all cells of every sheet and page, unless a state overrides the decode options."""
    state_overrides = state_overrides or {}
    files_with_state = files.dropna(subset="state_name")
    is_pdf = is_true(col("file_format") == "pdf") & ~col("state_name").isin(
        *state_overrides
    )
    decoded_sheets = decode_files(
        files_with_state.where(~is_pdf), {None: SHEET_DECODING, **state_overrides}
    )
    sheets, pages = run_concurrently(
        files.sparkSession,
        [
            lambda: materialize(decoded_sheets, "sheets"),
            lambda: decode_pdfs(files_with_state.where(is_pdf)),
        ],
    )
    decoded = sheets.unionByName(pages, allowMissingColumns=True)
    return DecodedFiles(
        get_decoded_rows(decoded),
        get_file_problems(decoded).union(find_misplaced_files(files)),
    )


def to_export_rows(
    decoded_rows: DataFrame, files: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Convert decoded rows to ``export_rows``, numbered within each ``by`` group by path, file, sheet and row."""
    joined = join_materialized(
        decoded_rows, files.select("file_id", "file_name", "file_kind"), ["file_id"]
    )
    sort_columns = ["file_name", "file_id", "sheet_no", "row_no"]
    return number_sorted(joined, by, sort_columns, "row_id").select(*GRID_COLUMNS)
