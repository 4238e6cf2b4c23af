"""Jobs that build, validate, update and export the national table of violations.

Per-state canonical files come from the ``state_outputs`` table or, given ``files_dir``, from a
directory of CSV files.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from backpay.functions.dates import timestamp_ntz_lit
from backpay.operators.enrich import replace_nans_with_null
from backpay.operators.layout import nullify_blanks
from backpay.operators.ordered import keep_first
from backpay.operators.validate import (
    REJECTED_FOR_COLUMN,
    filter_valid,
    apply_types,
    restore_raw_text,
    count_failures,
    failed_checks,
    mark_invalid,
    mark_duplicate_ids,
    filter_rejected,
    write_and_validate,
)
from backpay.plans.publishing import write_national_file
from backpay.schema import CANONICAL_COLUMNS, ID_COLUMNS, TEXT_COLUMNS
from backpay.session import run_concurrently
from backpay.sources.csv_tables import (
    STATE_FOLDER,
    read_csv,
    read_csv_with_row_ids,
    state_folder,
)
from backpay.sources.outputs import Outputs
from backpay.sources.storage import CompletionMarker
from backpay.sources.tables import read_table, get_table_path, tables_fingerprint

LAST_BUILD_DATE = datetime(2022, 12, 1)


def _load_typed_state_rows(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    if files_dir:
        return apply_types(read_csv_with_row_ids(spark, files_dir, CANONICAL_COLUMNS))
    # Read without an explicit schema so that a missing column raises instead of being filled with nulls.
    return apply_types(spark.read.parquet(get_table_path(data_dir, "state_outputs")))


def _store_state_rows(
    out: Outputs, data_dir: str, files_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    flagged = mark_invalid(_load_typed_state_rows(out.spark, data_dir, files_dir))
    return write_and_validate(flagged, partial(out.table, "typed"))


def check_state_rows(
    out: Outputs, data_dir: str, files_dir: str | None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cast, validate and persist the rows of the state files. Return the rows and the problems to report."""
    stored, check_counts = _store_state_rows(out, data_dir, files_dir)
    checked = mark_duplicate_ids(stored)
    rejected = restore_raw_text(filter_rejected(checked)).select(
        "row_id", "file_name", *CANONICAL_COLUMNS, REJECTED_FOR_COLUMN
    )
    return checked, {
        "rejected_rows": rejected,
        "failed_checks": failed_checks(check_counts),
    }


def rows_of_changed_states(checked: DataFrame, last_build: datetime) -> DataFrame:
    """Return all valid rows of the states that have a valid row from a file newer than the last build."""
    incoming = filter_valid(checked)
    # Valid rows belong to one of the 50 states, which bounds the broadcast size.
    changed_states = (
        incoming.where(col("written_at") > timestamp_ntz_lit(last_build))
        .select("state_name")
        .distinct()
    )
    return incoming.join(broadcast(changed_states), "state_name", "semi")


def stage_state_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Write the state files to a typed table and count the rows that fail each check in the same pass.

    This is a lightweight quality check for a delivery: nothing is shuffled or read twice. Use
    ``validation_report`` to also list the invalid values and detect duplicate IDs.
    """
    out = Outputs(spark, "stage_state_outputs", out_dir, strict)
    _, check_counts = _store_state_rows(out, data_dir, files_dir)
    out.report("failed_checks", failed_checks(check_counts))
    return check_counts


def validation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Validate the combined state files against the canonical schema and count each kind of failure."""
    failures = count_failures(_load_typed_state_rows(spark, data_dir, files_dir))
    if strict or out_dir:
        Outputs(spark, "validation_report", out_dir, strict).report(
            "failed_checks", failures
        )
    return failures


def merge_state_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
) -> DataFrame:
    """Union the per-state files, cast and validate their rows, and publish the national table."""
    out = Outputs(spark, "merge_state_outputs", out_dir, strict)
    checked, problems = check_state_rows(out, data_dir, files_dir)
    out.publish(problems, lambda: write_national_file(out, filter_valid(checked)))
    return filter_valid(checked).select("row_id", *CANONICAL_COLUMNS)


def refresh_changed_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    last_build: datetime = LAST_BUILD_DATE,
) -> DataFrame:
    """Overwrite the national table's partitions for states that have files newer than the last build.

    The table is seeded once, partitioned by state. The set of changed states depends only on the
    incoming files, so rerunning an interrupted job overwrites the same partitions again.
    """
    out = Outputs(spark, "refresh_changed_states", out_dir, strict)

    def tag_with_origin(origin: str, df: DataFrame) -> DataFrame:
        partition_col = state_folder().alias(STATE_FOLDER)
        return df.select(
            lit(origin).alias("origin"), "row_id", *CANONICAL_COLUMNS, partition_col
        )

    stored = tag_with_origin("stored", read_table(spark, data_dir, "violations"))
    seed_marker = CompletionMarker(
        spark, out.path("_seeded"), tables_fingerprint(spark, data_dir, "violations")
    )
    _, (checked, problems) = run_concurrently(
        spark,
        [
            lambda: seed_marker.run(
                lambda: out.table("national", stored, STATE_FOLDER)
            ),
            lambda: check_state_rows(out, data_dir, files_dir),
        ],
    )
    updates = tag_with_origin("incoming", rows_of_changed_states(checked, last_build))
    out.publish(
        problems, lambda: out.replace_partitions("national", updates, STATE_FOLDER)
    )
    return out.read("national", stored.schema).drop(STATE_FOLDER)


def export_violations_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the national table as gzipped CSV partitioned by state, then read it back and return it."""
    violations = nullify_blanks(
        replace_nans_with_null(read_table(spark, data_dir, "violations")), TEXT_COLUMNS
    )
    out = Outputs(spark, "export_violations_csv", out_dir)
    out.csv("states", violations, by_state=True, compress=True)
    return read_csv(spark, out.path("states"), violations.schema)


def dedupe_ignoring_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate violations on all non-ID columns, keeping the first occurrence."""
    dedup_keys = [name for name in CANONICAL_COLUMNS if name not in ID_COLUMNS]
    violations = replace_nans_with_null(read_table(spark, data_dir, "violations"))
    # A hash as the leading sort key distinguishes rows without comparing all twelve columns.
    hashed = violations.withColumn("_hash", xxhash64(*dedup_keys))
    return keep_first(hashed, ["_hash", *dedup_keys]).drop("_hash")
