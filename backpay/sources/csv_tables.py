"""Read and write tables stored as CSV files of any size with a common header."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnull, lit, min_by, nullif
from pyspark.sql.types import StructType

from backpay.errors import DataQualityError, SettingsError
from backpay.functions.numbers import number_text
from backpay.functions.text import look_up
from backpay.operators.joins import join_materialized
from backpay.schema import STATES
from backpay.sources.split_csv import read_csv_records
from backpay.sources.storage import materialize
from backpay.sources.tables import named

# Partition directories are named like state=new_york; the data files retain the state_name column.
STATE_FOLDER = "state"
OTHER_FOLDER = "other"

# Most readers cannot split files with quoted line breaks, and none can split compressed files.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def state_slug(state: str) -> str:
    """Return the state slug used in directory names and on the command line, e.g. ``new_york``."""
    return state.lower().replace(" ", "_")


STATE_FOLDERS = (*map(state_slug, STATES), OTHER_FOLDER)


def state_folder() -> Column:
    """Return a row's state partition value. Unknown states map to ``other`` to limit the partition count."""
    slug_by_state = {state: state_slug(state) for state in STATES}
    return coalesce(look_up(col("state_name"), slug_by_state), lit(OTHER_FOLDER))


def in_folders(partitions: Collection[str]) -> Column:
    """Build a predicate for rows in the given state partitions that can be pushed down to a Parquet scan."""
    state = col("state_name")
    is_selected = state.isin(
        *(name for name in STATES if state_slug(name) in partitions)
    )
    return (
        is_selected | ~state.isin(*STATES) | isnull(state)
        if OTHER_FOLDER in partitions
        else is_selected
    )


def write_csv(
    df: DataFrame,
    path: str,
    by_state: bool = False,
    compress: bool = False,
    mode: str = "errorifexists",
    overwrite_mode: str = "static",
) -> None:
    """Write a DataFrame as CSV files with headers. As in Spark, an existing path is an error by default.

    ``overwrite_mode`` sets Spark's ``partitionOverwriteMode``.
    """
    formatted_cols = {
        name: number_text(named(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    formatted_cols |= {
        name: named(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    partition_cols = {STATE_FOLDER: state_folder()} if by_state else {}
    (
        df.withColumns(formatted_cols | partition_cols)
        .write.mode(mode)
        .options(
            **_CSV_OPTIONS,
            maxRecordsPerFile=_ROWS_PER_FILE,
            partitionOverwriteMode=overwrite_mode,
        )
        .option("zlib.compress.level", "BEST_SPEED")
        .partitionBy(*partition_cols)
        .csv(path, compression="gzip" if compress else "none")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed value."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, recursiveFileLookup=True)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_csv_with_row_ids(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read plain or gzip CSV files as string columns, adding ``row_id``, ``file_name`` and ``written_at``.

    ``row_id`` is zero-based and ordered by file name, then record position. Empty and missing fields are
    null. Uncompressed files are read in parallel splits, even if they contain quoted line breaks. All files
    must be UTF-8, have no unclosed quotes and share the same header, which must equal ``columns`` if given.
    """
    records_df, file_info_df, headers_df = read_csv_records(spark, [path])
    files_df = materialize(
        file_info_df.join(headers_df, "file_key", "left"), "csv-files"
    )
    if corrupt_file := files_df.dropna(subset="problem").first():
        raise DataQualityError(
            f"{corrupt_file.file_uri} is unreadable: {corrupt_file.problem}"
        )
    with_header_df = files_df.dropna(subset="header")
    header = list(
        columns or with_header_df.agg(min_by("header", "file_uri")).first()[0] or ()
    )
    if mismatch := with_header_df.where(
        col("header") != lit(header).cast("array<string>")
    ).first():
        raise SettingsError(
            f"the header of {mismatch.file_uri} is {mismatch.header}, not {header}"
        )

    n_rows = col("n_records") - 1
    row_offset = F.sum(n_rows).over(Window.orderBy("file_uri")) - n_rows
    offsets_df = with_header_df.select(
        "file_key", "file_uri", "written_at", row_offset.alias("rows_before")
    )
    rows_df = join_materialized(
        records_df.where(col("row_no") > 0),
        materialize(offsets_df, "csv-starts"),
        ["file_key"],
    )
    # As in Spark's CSV reader, empty or duplicate column names are replaced with positional names.
    unique_names = (
        name if name and name not in header[:i] else f"_c{i}"
        for i, name in enumerate(header)
    )
    return rows_df.select(
        col("file_uri").alias("file_name"),
        "written_at",
        *(
            nullif(get("cells", i), lit("")).alias(name)
            for i, name in enumerate(unique_names)
        ),
        (col("rows_before") + col("row_no") - 1).alias("row_id"),
    )
