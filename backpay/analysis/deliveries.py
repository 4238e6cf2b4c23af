"""Ingestion audit of delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from backpay.functions.conditions import first_match
from backpay.operators.joins import join_materialized
from backpay.sources.files import UNREADABLE
from backpay.sources.pdf_tables import PAGE_WITHOUT_TABLE
from backpay.sources.raw_files import with_digests
from backpay.sources.stacking import DecodedFiles
from backpay.sources.storage import materialize

_COUNT_COLUMNS = ("n_sheets", "n_rows", "n_cells")


def audit_delivered_files(
    delivered_files: DataFrame, decoded_files: DecodedFiles
) -> DataFrame:
    """Return one row per file with its read status, content counts and the file it duplicates, if any."""
    n_cells = size(array_compact("cells"))
    content_counts = (
        decoded_files.rows.groupBy("file_id", "sheet_no")
        .agg(count("*").alias("n_rows"), F.sum(n_cells).alias("n_cells"))
        .groupBy("file_id")
        .agg(
            count("*").alias("n_sheets"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:]),
        )
    )
    decode_errors = decoded_files.problems.groupBy("file_id").agg(
        bool_or(col("problem").startswith(UNREADABLE)).alias("is_unreadable"),
        count_if(col("problem").startswith(PAGE_WITHOUT_TABLE)).alias("bare_pages"),
    )
    status_rules = [
        (isnull("state_name"), "no_state"),
        (col("file_size") == 0, "empty"),
        (isnull("file_format"), "unknown_format"),
        (col("is_unreadable"), "unreadable"),
        (col("n_rows") == 0, "no_table"),
    ]
    files = materialize(
        with_digests(delivered_files)
        .join(content_counts, "file_id", "left")
        .join(decode_errors, "file_id", "left")
        .fillna(0, [*_COUNT_COLUMNS, "bare_pages"])
        .withColumn("status", first_match(status_rules, "read")),
        "files",
    )

    status = col("status")
    dedup_keys = ["state_name", "file_digest", "status"]
    first_id = min_by("file_id", struct("file_name", "file_id")).alias("first_id")
    originals = (
        files.where(status == "read")
        .groupBy(*dedup_keys)
        .agg(first_id, count("*").alias("copies"))
    )
    is_decoded_pdf = (col("file_format") == "pdf") & status.isin("read", "no_table")
    return join_materialized(
        files, materialize(originals.where(col("copies") > 1), "copies"), dedup_keys
    ).select(
        "file_id",
        col("file_name").alias("file_path"),
        "state_name",
        "file_format",
        "status",
        *_COUNT_COLUMNS,
        when(is_decoded_pdf, col("bare_pages")).alias("pages_without_table"),
        nullif("first_id", "file_id").alias("duplicate_of"),
    )
