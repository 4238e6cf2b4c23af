"""Jobs that enrich violations with outcome, amount owed and case duration."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backpay.agencies.texas import LEDGER_AMOUNT_COLUMNS
from backpay.operators.enrich import (
    add_amount_owed,
    decide_outcome,
    enrich,
    has_unknown_status,
)
from backpay.plans.inputs import load_cases_with_reasons, load_won_amounts
from backpay.schema import REASON_COLUMN, WON_COLUMN
from backpay.session import run_concurrently
from backpay.sources.buckets import write_bucketed
from backpay.sources.outputs import Outputs
from backpay.sources.tables import read_table, require_columns, get_table_path

# Tables that the analyses and reports read in addition to violations.
_AUXILIARY_TABLES = (
    "amount_ledger",
    "coded_claims",
    "felony_thresholds",
    "state_rents",
    "state_facts",
)


def enrich_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Add the outcome, outcome reason, amount owed and case duration to every row of the national table."""
    out = Outputs(spark, "enrich_violations", out_dir, strict)
    violations = read_table(spark, data_dir, "violations")
    unknown_statuses = (
        violations.where(has_unknown_status())
        .groupBy("state_name", "case_status")
        .count()
    )
    enriched = enrich(violations)
    out.publish(
        {"unknown_statuses": unknown_statuses}, lambda: out.table("enriched", enriched)
    )
    return out.read("enriched", enriched.schema)


def bucket_national_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the enriched table bucketed and sorted by case, so downstream analyses avoid a shuffle.

    The small auxiliary tables are copied too, so ``<out_dir>/bucket_national_table`` can be used as the
    data directory for any analysis or report. Returns the case table read back from that directory.
    """
    out = Outputs(spark, "bucket_national_table", out_dir)
    enriched = enrich(read_table(spark, data_dir, "violations"))
    write_task = partial(
        write_bucketed,
        enriched,
        get_table_path(out.folder, "violations"),
        "case_uuid",
        "row_id",
        "overwrite",
    )
    copy_tasks = (
        partial(out.table, f"{name}.parquet", read_table(spark, data_dir, name))
        for name in _AUXILIARY_TABLES
    )
    run_concurrently(spark, [write_task, *copy_tasks])
    return case_table(spark, out.folder)


def enrich_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    amounts: Sequence[str] = LEDGER_AMOUNT_COLUMNS,
) -> DataFrame:
    """Add the amount owed to the Texas ledger and write it as compressed CSV.

    ``amounts`` names the ledger's claimed, assessed and paid columns.
    """
    ledger = spark.read.parquet(get_table_path(data_dir, "amount_ledger"))
    require_columns(ledger, amounts)
    enriched = add_amount_owed(ledger, *amounts)
    Outputs(spark, "enrich_ledger", out_dir).csv("ledger", enriched, compress=True)
    return enriched


def decide_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the claimant won each violation, and which rule decided the outcome."""
    outcomes = decide_outcome(read_table(spark, data_dir, "violations"))
    return outcomes.select("row_id", "state_name", WON_COLUMN, REASON_COLUMN)


def case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the enriched violations by case, keeping the first row of each."""
    return load_cases_with_reasons(spark, data_dir)


def amount_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort used for all monetary metrics: won cases, with Texas rows taken from the ledger."""
    return load_won_amounts(spark, data_dir)
