"""Decode export files into rows of cells, with one task per group of files or per split of a large file."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backpay.functions.conditions import first_match, is_true
from backpay.functions.text import BLANK_TOKENS, blank_to_null
from backpay.operators.joins import join_materialized
from backpay.sources.folder_source import open_file
from backpay.sources.formats import delimited, web_page, workbook
from backpay.sources.formats.delimited import parse_csv_rows, parse_csv_sheet
from backpay.sources.formats.web_page import parse_html_rows
from backpay.sources.formats.workbook import Workbook
from backpay.sources.split_csv import escape_glob, read_csv_records
from backpay.sources.storage import materialize

for _module in (delimited, web_page, workbook):
    cloudpickle.register_pickle_by_value(_module)

CSV_FORMATS = ("csv", "csv.gz")

FILE_PROBLEMS_SCHEMA = (
    StructType()
    .add("state_name", "string")
    .add("file_id", "long")
    .add("file_name", "string")
    .add("problem", "string")
)

UNREADABLE = "unreadable"

_GRID_SCHEMA = "sheet_no int, sheet_name string, row_no bigint, cells array<string>"
BUFFERED_ROWS = 10_000

# Target total input size per decoding task.
TASK_BYTES = 32 << 20
# Uncompressed CSV files in a directory listing are read in splits above this size.
SPLIT_BYTES = 32 << 20
# File names that Spark's built-in readers skip or cannot open.
_UNSUPPORTED_NAME_PATTERN = r"(?:\A|/)[._][^/]*\z|:"


@dataclass(frozen=True)
class DecodeOptions:
    """Options that control how a file is decoded.

    Attributes:
        formats: the accepted formats; files in any other format are reported as problems.
        sheets: the workbook sheets to read, by name or zero-based index. None means all.
        table_no: the zero-based index of the table in an HTML page.
        csv_as_sheet: whether to parse CSV as an exported spreadsheet rather than as records with a header.
    """

    formats: tuple[str, ...]
    sheets: tuple[str | int, ...] | None = None
    table_no: int = 0
    csv_as_sheet: bool = False


def is_path_listing(files_df: DataFrame) -> bool:
    """Return whether the DataFrame holds file URIs rather than file contents."""
    return "file_uri" in files_df.columns


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition files evenly, since they tend to be clustered by state and listings have few partitions."""
    if is_path_listing(files_df):
        n_partitions = (
            files_df.agg(F.sum(least("file_size", lit(TASK_BYTES)))).first()[0] or 0
        ) // TASK_BYTES
    else:
        n_partitions = files_df.rdd.getNumPartitions()
    return files_df.repartition(
        max(files_df.sparkSession.sparkContext.defaultParallelism, n_partitions),
        "file_id",
    )


def flat_map_files(
    files_df: DataFrame, parser: Callable[[str, str, bytes], Iterable], columns: str
) -> DataFrame:
    """Parse each file into rows with ``parser(state_name, file_format, file_bytes)``.

    ``parser`` yields a tuple matching ``columns`` for each row, or a string describing a problem. Output
    rows have ``file_id`` and ``state_name``, plus either the parsed columns or ``file_name`` and
    ``problem``. If ``parser`` raises, the file produces only a single problem row and the job continues.
    """
    schema = f"file_id bigint, state_name string, {columns}, file_name string, problem string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    null_values = (None,) * (len(arrow_schema) - 4)
    batch_size = BUFFERED_ROWS

    def to_batch(rows):
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def buffer_rows(rows):
        """Buffer all rows so a parse failure emits no partial output, compressing those past the first batch."""
        first_rows = list(islice(rows, batch_size))
        if len(first_rows) < batch_size:
            return first_rows, ()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, arrow_schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            while chunk := list(islice(rows, batch_size)):
                writer.write_batch(to_batch(chunk))
        return first_rows, pa.ipc.open_stream(sink.getvalue())

    def read_file(file_id, file_name, state, file_format, data):
        def to_row(item):
            values = (
                (*null_values, file_name, item)
                if isinstance(item, str)
                else (*item, None, None)
            )
            return file_id, state, *values

        if isinstance(data, str):
            with open_file(data) as stream:
                data = stream.read()
        if not data:
            return [
                to_row(
                    "empty"
                    if data == b""
                    else f"{UNREADABLE}: Spark does not open a file of this name"
                )
            ], ()
        try:
            first_rows, remaining_batches = buffer_rows(
                map(to_row, parser(state, file_format, data))
            )
            return first_rows or [to_row("no table")], remaining_batches
        except MemoryError:
            raise
        except Exception as error:
            return [to_row(f"{UNREADABLE}: {type(error).__name__}: {error}")], ()

    def read_partition(batches):
        pending_rows = []
        for file in (file for batch in batches for file in zip(*batch.columns)):
            first_rows, remaining_batches = read_file(
                *(value.as_py() for value in file)
            )
            pending_rows += first_rows
            if len(pending_rows) >= batch_size:
                yield to_batch(pending_rows)
                pending_rows = []
            yield from remaining_batches
        if pending_rows:
            yield to_batch(pending_rows)

    source_col = "file_uri" if is_path_listing(files_df) else "file_bytes"
    partitioned_df = repartition_files(files_df).select(
        "file_id", "file_name", "state_name", "file_format", source_col
    )
    return partitioned_df.mapInArrow(read_partition, schema)


def decode_files(
    files_df: DataFrame, options: DecodeOptions | Mapping[str | None, DecodeOptions]
) -> DataFrame:
    """Decode workbooks, CSV files and HTML pages, using either shared or per-state options.

    The None key holds the default options for unlisted states. Split the result with ``get_decoded_rows``
    and ``get_file_problems``. A CSV file or HTML page is treated as sheet 0. Uncompressed CSV files in a
    directory listing can be any size; every other file must fit in a task's memory.
    """
    options_by_state = (
        {None: options} if isinstance(options, DecodeOptions) else options
    )
    options_by_state = {state: asdict(opts) for state, opts in options_by_state.items()}
    blank_tokens = frozenset(BLANK_TOKENS)

    def read_sheets(book, requested_sheets):
        sheets = list(enumerate(book.sheet_names))
        for sheet in sheets:
            if requested_sheets is None or set(sheet) & set(requested_sheets):
                yield from ((*sheet, *row) for row in book.rows(sheet[0]))
        for sheet_id in requested_sheets or ():
            if not any(sheet_id in sheet for sheet in sheets):
                yield f"missing sheet: {sheet_id}"

    def parse_file(state, file_format, data):
        opts = options_by_state.get(state) or options_by_state[None]
        if file_format not in opts["formats"]:
            return [f"unexpected format: {file_format or 'unknown'}"]
        if file_format == "xlsx":
            return read_sheets(Workbook(data), opts["sheets"])
        if file_format == "html":
            rows = parse_html_rows(data, opts["table_no"])
        elif opts["csv_as_sheet"]:
            return (
                (0, None, *row)
                for row in parse_csv_sheet(data, compressed=file_format == "csv.gz")
            )
        else:
            rows = parse_csv_rows(
                data, blank_tokens, compressed=file_format == "csv.gz"
            )
        return ((0, None, *row) for row in enumerate(rows))

    if not is_path_listing(files_df):
        return flat_map_files(files_df, parse_file, _GRID_SCHEMA)

    def match_options(predicate: Callable[[dict], bool]) -> Column:
        branches = (
            (col("state_name") == state, predicate(opts))
            for state, opts in options_by_state.items()
            if state
        )
        return first_match(
            [
                *branches,
                (
                    lit(True),
                    None in options_by_state and predicate(options_by_state[None]),
                ),
            ]
        )

    is_large_csv = is_true(
        (col("file_format") == "csv")
        & (col("file_size") > SPLIT_BYTES)
        & ~col("file_name").rlike(_UNSUPPORTED_NAME_PATTERN)
        & match_options(lambda opts: "csv" in opts["formats"])
    )
    decoded_df = flat_map_files(files_df.where(~is_large_csv), parse_file, _GRID_SCHEMA)
    large_files_df = files_df.where(is_large_csv).withColumn(
        "as_sheet", match_options(lambda opts: opts["csv_as_sheet"])
    )
    for as_sheet, uris in (
        large_files_df.groupBy("as_sheet").agg(collect_list("file_uri")).collect()
    ):
        large_decoded_df = _decode_large_csv_files(
            large_files_df.where(col("as_sheet") == as_sheet), uris, as_sheet
        )
        decoded_df = decoded_df.unionByName(large_decoded_df, allowMissingColumns=True)
    return decoded_df


def _decode_large_csv_files(
    files_df: DataFrame, uris: list[str], as_sheet: bool
) -> DataFrame:
    """Decode CSV files in splits, matching the output of ``parse_csv_sheet`` or ``parse_csv_rows``.

    ``uris`` lists the files' paths, which Spark's reader requires.
    """
    records_df, file_info_df, headers_df = read_csv_records(
        files_df.sparkSession, [escape_glob(uri) for uri in uris], as_sheet
    )
    file_status_df = files_df.join(file_info_df, "file_uri", "left").select(
        "file_key",
        "file_id",
        "state_name",
        "file_name",
        when(isnull("file_key"), "Spark does not find it")
        .otherwise(col("problem"))
        .alias("fault"),
    )
    if as_sheet:
        last_non_empty = array_max(
            transform("cells", lambda cell, i: when(cell != "", i + 1))
        )
        # Drop empty rows with explode: a filter would be pushed below the field parsing and evaluate it twice.
        records_df = records_df.withColumn(
            "cells", explode(array_compact(array(F.slice("cells", 1, last_non_empty))))
        )
        cells = transform("cells", lambda cell: nullif(cell, lit("")))
    else:
        positions = sequence(lit(0), col("width") - 1)
        cells = transform(
            positions, lambda position: blank_to_null(get("cells", position))
        )

    def compute_file_widths(df: DataFrame) -> DataFrame:
        widths_df = df.groupBy("file_key").agg(F.max(size("cells")).alias("width"))
        return materialize(
            file_status_df.join(widths_df, "file_key", "left"), "csv-files"
        )

    # For a sheet we only need to know whether it has any rows, so checking the first lines is almost always enough.
    first_rows_df = records_df.where(col("row_no") < BUFFERED_ROWS)
    file_widths_df = compute_file_widths(
        first_rows_df if as_sheet else headers_df.withColumnRenamed("header", "cells")
    )
    if (
        as_sheet
        and not file_widths_df.where(isnull("width") & isnull("fault")).isEmpty()
    ):
        file_widths_df = compute_file_widths(records_df)

    readable_files_df = file_widths_df.dropna(subset="width").select(
        "file_key", "file_id", "state_name", "width"
    )
    rows_df = join_materialized(records_df, readable_files_df, ["file_key"]).select(
        "file_id",
        "state_name",
        lit(0).alias("sheet_no"),
        "row_no",
        cells.alias("shaped"),
    )
    problem = coalesce(concat(lit(f"{UNREADABLE}: Error: "), "fault"), lit("no table"))
    problems_df = (
        file_widths_df.where(isnull("width"))
        .withColumn("problem", problem)
        .select(FILE_PROBLEMS_SCHEMA.names)
    )
    return rows_df.withColumnRenamed("shaped", "cells").unionByName(
        problems_df, allowMissingColumns=True
    )


def get_decoded_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded rows."""
    return decoded_df.where(isnull("problem")).drop("file_name", "problem")


def get_file_problems(decoded_df: DataFrame) -> DataFrame:
    """Return the files that were unreadable or missing a table or sheet, with the reason."""
    return decoded_df.where(isnotnull("problem")).select(*FILE_PROBLEMS_SCHEMA.names)
