"""Streaming jobs whose results are independent of arrival order, batch size and restarts.

Each job processes the new files of its input table and returns its output table. Rerun it with the
same ``out_dir`` to resume from the checkpoint. ``files_per_batch`` limits the micro-batch size, and
``every`` sets a trigger interval, such as ``1 minute``, that keeps the job running.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, struct, trunc
from pyspark.sql.types import StructType

from backpay.agencies import texas, whole_files
from backpay.agencies.catalog import rows_of, to_canonical
from backpay.agencies.claim_rows import CLAIM_SETTINGS
from backpay.analysis import coverage
from backpay.analysis.intake import summarize_daily_intake
from backpay.operators.normalize import Normalizer
from backpay.operators.validate import (
    filter_valid,
    apply_types,
    count_failures,
    filter_rejected,
)
from backpay.plans.inputs import load_value_maps
from backpay.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from backpay.sources.outputs import Outputs
from backpay.sources.tables import stream_table
from backpay.streaming.sinks import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    MergingTable,
    RunningCounts,
    StreamSpec,
    append_once,
    cached,
    upsert_by,
    run_streams,
    upsert,
)


def _append_validated_batch(out: Outputs, marked: DataFrame, batch_id: int) -> None:
    with cached(marked) as batch_df:
        append_once(out, "canonical", filter_valid(batch_df), batch_id)
        append_once(out, "problems/rejected_rows", filter_rejected(batch_df), batch_id)


def _monitor_duplicates(
    out: Outputs, name: str, rows: DataFrame, column: str
) -> StreamSpec:
    """Build a stream that tracks the column's duplicate values and their counts in ``problems/<name>``."""
    counts = rows.dropna(subset=column).groupBy(column).agg(count("*").alias("n_rows"))
    duplicates = counts.where(col("n_rows") > 1)
    return StreamSpec(
        duplicates,
        RunningCounts(out, f"problems/{name}", duplicates.schema, [column]).add,
        LARGE_STATE_CONF,
    )


def stream_normalize_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Normalize agency records as they arrive and append them to the canonical table.

    A redelivered record produces duplicate ids, which are reported in ``problems/repeated_ids``.
    """
    out = Outputs(spark, "stream_normalize_claims", out_dir)
    normalizer = Normalizer(CLAIM_SETTINGS, load_value_maps(spark, data_dir))
    normalized = normalizer.normalize(
        stream_table(spark, data_dir, "claim_rows", files_per_batch)
    )
    streams = {
        "claims": StreamSpec(normalized, partial(_append_validated_batch, out)),
        "ids": _monitor_duplicates(out, "repeated_ids", normalized, "violation_uuid"),
    }
    run_streams(out, streams, every)
    return out.read("canonical", filter_valid(normalized).schema)


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode and normalize workbooks, CSV files and web pages as agencies deliver them.

    A redelivered ``file_id`` produces duplicate row ids and is reported in ``problems/repeated_files``.
    """
    out = Outputs(spark, "stream_export_files", out_dir)
    recipes = whole_files.RECIPES
    value_maps = load_value_maps(spark, data_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(whole_files.decode(batch_df, recipes)) as decoded:
            records, problems = whole_files.extract_decoded(decoded, recipes)
            append_once(out, "problems/files", problems, batch_id)
            _append_validated_batch(
                out, to_canonical(records, recipes, lambda: value_maps), batch_id
            )

    export_files = rows_of(
        stream_table(spark, data_dir, "export_files", files_per_batch), recipes
    )
    duplicate_monitor = _monitor_duplicates(
        out, "repeated_files", export_files, "file_id"
    )
    run_streams(
        out,
        {"files": StreamSpec(export_files, write_batch), "ids": duplicate_monitor},
        every,
    )
    key_schema = StructType.fromDDL("file_id bigint, sheet_no int, row_no bigint")
    return out.read("canonical", StructType([*key_schema, *CANONICAL_SCHEMA]))


def stream_validation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate the rows of state files as they arrive and incrementally update the failure report.

    The report matches ``validation_report``, with the minimum and maximum ``row_id`` of each failure.
    Every violation id is kept in RocksDB without a watermark, so duplicates are detected however late
    they arrive, even across restarts. A strict run stops after storing the first batch with a failure,
    and keeps failing as long as the report is non-empty.
    """
    out = Outputs(spark, "stream_validation_report", out_dir, strict)
    state_outputs = stream_table(
        spark, data_dir, "state_outputs", files_per_batch, required=CANONICAL_COLUMNS
    )
    failures = count_failures(apply_types(state_outputs), position="row_id")
    report = RunningCounts(
        out, "report", failures.schema, ["check_name", "column_name", "bad_value"]
    )

    def enforce_strict_mode() -> None:
        if strict:
            out.report("failed_checks", report.read())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report.add(batch_df, batch_id)
        enforce_strict_mode()

    run_streams(
        out, {"checks": StreamSpec(failures, write_batch, LARGE_STATE_CONF)}, every
    )
    enforce_strict_mode()
    return report.read()


def stream_intake_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals per agency of records, unmapped statuses and amounts claimed.

    No watermark is used: the streaming state is only one row per agency and day, so late records are never dropped.
    """
    out = Outputs(spark, "stream_intake_monitor", out_dir)
    claims = stream_table(spark, data_dir, "claim_rows", files_per_batch)
    daily_counts = summarize_daily_intake(claims, load_value_maps(spark, data_dir))
    month = trunc("received_day", "month")
    merge = upsert_by("state_name", "received_day")
    upsert_daily_counts = partial(
        upsert, out, "daily_counts", partition=month, merge=merge
    )
    quarantine_undated = partial(append_once, out, "problems/no_receipt_time")
    streams = {
        "days": StreamSpec(daily_counts, upsert_daily_counts, SMALL_STATE_CONF),
        "undated": StreamSpec(claims.where(isnull("received_at")), quarantine_undated),
    }
    run_streams(out, streams, every)
    return out.read("daily_counts", daily_counts.schema)


def stream_first_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of awarded Texas claims, keeping the earliest export row of each.

    Rows with a null claim id are treated as one claim. The stored table is the only state, so executor
    memory does not grow with the number of claims, and a late row adds just one stored row.
    """
    out = Outputs(spark, "stream_first_claims", out_dir)
    detail_columns = ("row_id", "owner_corp_nm", texas.STATUS_CODE, "is_paid")
    awarded_claims = (
        texas.filter_awarded_rows(
            stream_table(spark, data_dir, "coded_claims", files_per_batch)
        )
        .withColumn("is_paid", texas.is_paid())
        .select("wage_claim_id", *detail_columns, lit(1).cast("bigint").alias("n_rows"))
    )

    def deduplicate_claims(claims: DataFrame) -> DataFrame:
        earliest_row = min_by(struct(*detail_columns), "row_id").alias("first")
        deduplicated = claims.groupBy("wage_claim_id").agg(
            earliest_row, F.sum("n_rows").alias("n_rows")
        )
        return deduplicated.select("wage_claim_id", "first.*", "n_rows")

    table = MergingTable(out, "claims", awarded_claims.schema, deduplicate_claims)
    run_streams(out, {"claims": StreamSpec(awarded_claims, table.add)}, every)
    return table.read()


def stream_coverage_by_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each state's column coverage, which outcomes depend on, as violations arrive."""
    out = Outputs(spark, "stream_coverage_by_state", out_dir)
    state_coverage = coverage.violation_coverage(
        stream_table(spark, data_dir, "violations", files_per_batch)
    )
    upsert_coverage = partial(
        upsert, out, "coverage", partition=lit(0), merge=upsert_by("state_name")
    )
    run_streams(
        out,
        {"states": StreamSpec(state_coverage, upsert_coverage, SMALL_STATE_CONF)},
        every,
    )
    return out.read("coverage", state_coverage.schema)
