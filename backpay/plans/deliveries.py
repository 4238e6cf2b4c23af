"""Jobs that process raw agency files and the manually maintained reference files stored with them.

Input is the ``raw_files`` table or, if ``files_dir`` is set, a directory with the same layout.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backpay.agencies import texas, texas_workbooks
from backpay.agencies.by_settings import (
    NEW_AGENCIES,
    infer_date_cleaners,
    read_source_records,
)
from backpay.analysis.deliveries import audit_delivered_files
from backpay.functions.conditions import is_true
from backpay.operators.date_formats import infer_formats, parse_date_values
from backpay.operators.labels import MAP_KEY, ValueMaps
from backpay.operators.layout import unpivot_cells
from backpay.operators.normalize import (
    DEFAULT_CUTOFF,
    Normalizer,
    NormalizerSettings,
    SourceSpec,
)
from backpay.plans.publishing import publish_by_state, publish_date_formats
from backpay.schema import CANONICAL_COLUMNS
from backpay.session import run_concurrently
from backpay.sources.files import decode_files, get_decoded_rows, get_file_problems
from backpay.sources.hand_kept import (
    NEW_AGENCY_MAPS_PATH,
    JoinedLookups,
    read_reference_file,
)
from backpay.sources.outputs import Outputs
from backpay.sources.pdf_tables import decode_pdfs
from backpay.sources.raw_files import (
    HAND,
    filter_agency_files,
    find_misplaced_files,
    read_raw_files,
    with_cached_digests,
)
from backpay.sources.stacking import SHEET_DECODING, to_export_rows, decode_agency_files
from backpay.sources.storage import materialize


def extract_pdf_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Extract the table on each page of the PDF exports as ordered rows of cells.

    Cell positions are consistent across all pages of a file. Unreadable files, pages without a table
    and unreadable content are reported. Files with no state are also reported, but are still decoded.
    """
    out = Outputs(spark, "extract_pdf_tables", out_dir, strict)
    files = filter_agency_files(read_raw_files(spark, data_dir, files_dir)).where(
        col("file_format") == "pdf"
    )
    decoded = decode_pdfs(files)
    out.report("files", get_file_problems(decoded).union(find_misplaced_files(files)))
    return get_decoded_rows(decoded)


def stack_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Decode files of all formats into a single ``export_rows`` table, in reading order.

    A CSV file is treated as the worksheet it was exported from. A file's kind defaults to ``claims``
    unless its name is prefixed with another kind, as in ``dates-2021.pdf``.
    """
    out = Outputs(spark, "stack_export_files", out_dir, strict)
    files = filter_agency_files(read_raw_files(spark, data_dir, files_dir))
    decoded = decode_agency_files(files)
    out.report("files", decoded.problems)
    return out.table("export_rows.parquet", to_export_rows(decoded.rows, files))


def audit_deliveries(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Audit each delivered file: whether it was decoded, what it contained, and whether it is a duplicate."""
    files = filter_agency_files(read_raw_files(spark, data_dir, files_dir))
    return audit_delivered_files(files, decode_agency_files(files))


def inventory_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Build a manifest of raw files with their size and SHA-256, optionally limited to ``states``.

    Reruns on a directory are incremental: with the same ``out_dir``, only new or modified files are read.
    """
    out = Outputs(spark, "inventory_files", out_dir)
    files = with_cached_digests(
        out, read_raw_files(spark, data_dir, files_dir, only=states)
    )
    path_col = col("file_name").alias("file_path")
    return files.select(
        "file_id",
        path_col,
        "state_name",
        "file_format",
        "file_kind",
        "file_size",
        "file_digest",
    )


def infer_date_formats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Infer each agency's date columns and their formats from the values alone, and parse the dates.

    Columns are keyed by state and header across all non-PDF files. A column is a date column if over half
    of its values parse, and is parsed day-first or month-first, whichever matches more values. Returns every
    value of these columns with its source position. Formats and unparsed values are written to
    ``date_columns``. Ambiguous columns, where both orders parse equally well but disagree, are reported.
    """
    out = Outputs(spark, "infer_date_formats", out_dir, strict)
    key_cols = ["state_name", "column_name"]
    files = filter_agency_files(read_raw_files(spark, data_dir, files_dir, only=states))
    files = files.where(~is_true(col("file_format") == "pdf"))
    decoded = materialize(
        decode_files(files.dropna(subset="state_name"), SHEET_DECODING), "sheets"
    )
    cells = unpivot_cells(get_decoded_rows(decoded))
    report_problems = partial(
        out.report,
        "files",
        get_file_problems(decoded).union(find_misplaced_files(files)),
    )
    date_formats, _ = run_concurrently(
        spark,
        [
            lambda: materialize(infer_formats(cells, key_cols), "date-formats"),
            report_problems,
        ],
    )
    publish_date_formats(out, date_formats)
    dates = parse_date_values(cells, date_formats, key_cols)
    return dates.select(
        "file_id",
        "sheet_no",
        "row_no",
        "column_no",
        *key_cols,
        "day_order",
        "date_value"
    )


def load_texas_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the Texas workbooks into the ``coded_claims`` and ``amount_ledger`` tables.

    Returns the rows of both tables, each with its source file and row number.
    """
    out = Outputs(spark, "load_texas_workbooks", out_dir, strict)
    files = read_raw_files(spark, data_dir, files_dir, only=[texas.STATE])
    decoded = materialize(decode_files(files, texas_workbooks.DECODING), "decoded")
    export_rows = to_export_rows(get_decoded_rows(decoded), files)
    typed_rows = materialize(
        texas_workbooks.parse_typed_rows(export_rows), "texas-rows"
    )
    out.publish(
        {
            "files": get_file_problems(decoded).union(
                texas_workbooks.find_layout_problems(export_rows, files)
            )
        },
        partial(
            out.table, "coded_claims.parquet", texas_workbooks.coded_claims(typed_rows)
        ),
        partial(
            out.table,
            "amount_ledger.parquet",
            texas_workbooks.amount_ledger(typed_rows),
        ),
    )
    return typed_rows.drop("row_id")


def join_lookup_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Join all manually maintained lookups on state and type every column, including ones no job uses yet.

    Writes the joined table as CSV and returns it in long format, with one row per record and field.
    """
    out = Outputs(spark, "join_lookup_files", out_dir, strict)
    lookups = JoinedLookups(read_raw_files(spark, data_dir, files_dir, only=[HAND]))
    publish_lookups(out, lookups)
    return lookups.cells()


def publish_lookups(out: Outputs, lookups: JoinedLookups) -> None:
    """Report the lookup files that could not be joined, and write the joined table as CSV."""
    joined = lookups.table().sortWithinPartitions("row_no")
    out.publish({"files": lookups.problems}, partial(out.csv, "state_lookups", joined))


def normalize_new_agencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    sources: Mapping[str, SourceSpec] = NEW_AGENCIES,
    cutoff: datetime = DEFAULT_CUTOFF,
    infer_dates: bool = False,
) -> DataFrame:
    """Normalize the CSV files of agencies that are defined by configuration only.

    ``hand/new_agency_maps.csv`` can remap the values of any mapped column before they are parsed.
    With ``infer_dates``, date columns without a cleaner are parsed using formats inferred from their values.
    """
    out = Outputs(spark, "normalize_new_agencies", out_dir, strict)
    files = read_raw_files(spark, data_dir, files_dir, only=[*sources, HAND])
    maps_file = read_reference_file(
        files, NEW_AGENCY_MAPS_PATH, [*MAP_KEY, "canonical"]
    )
    value_maps = ValueMaps(maps_file.rows.where(col("state_name").isin(*sources)))
    key_cols = ("file_id", "row_no")
    records, problems = read_source_records(files, sources)
    if infer_dates:
        sources, date_formats = infer_date_cleaners(records, sources)
        publish_date_formats(out, date_formats)
    normalizer = Normalizer(
        NormalizerSettings(sources, cutoff=cutoff), value_maps, key_cols, "csv"
    )
    normalizer.refuse_stray_maps()
    valid_df = publish_by_state(
        out, normalizer.normalize(records), problems.union(maps_file.problems)
    )
    return valid_df.select(*key_cols, *CANONICAL_COLUMNS)
