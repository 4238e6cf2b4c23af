"""Incremental refresh of the stored analysis when states deliver new files."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import backpay
from backpay.functions.conditions import is_true
from backpay.operators.ordered import keep_first
from backpay.plans.inputs import load_characteristics, load_ledger
from backpay.plans.national import ANALYSIS_TABLES
from backpay.plans.national_table import (
    LAST_BUILD_DATE,
    check_state_rows,
    rows_of_changed_states,
)
from backpay.plans.stages import StageRunner
from backpay.plans.state_results import (
    Ledger,
    analyze_states,
    count_cases,
    enrich_states,
    report_states,
)
from backpay.schema import CANONICAL_COLUMNS
from backpay.session import run_concurrently
from backpay.sources.csv_tables import STATE_FOLDERS, in_folders, state_folder
from backpay.sources.outputs import Outputs
from backpay.sources.state_store import StateFingerprints, content_digests
from backpay.sources.storage import CompletionMarker, compute_fingerprint, materialize
from backpay.sources.tables import read_table, tables_fingerprint

_COUNT_COLUMNS = ("violation_rows", "cases", "won_cases")
_AMOUNT_STAT_COLUMNS = ("total_amount", "q1_amount", "median_amount", "q3_amount")


def refresh_national_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    files_dir: str | None = None,
    last_build: datetime = LAST_BUILD_DATE,
) -> DataFrame:
    """Incrementally refresh the enriched table, the national tables and the state reports.

    The first run builds all outputs from ``violations``. Every run then validates the state files and
    overwrites each state that has a valid row newer than ``last_build`` with all of its valid rows. Only
    those states are enriched, aggregated and reported again, and the outputs match those of a clean run.
    Earlier updates in the same ``out_dir`` are preserved, and applying an update is idempotent.

    Returns one row per state plus a ``total`` row, with a changed flag, row, case and win counts, the total
    and quartiles of the amount owed, and the number of cases that reach the felony threshold.
    """
    stages = StageRunner(Outputs(spark, "refresh_national_analysis", out_dir, strict))
    incoming_out = stages.outputs("incoming")
    pipeline = _RefreshStages(stages, data_dir)

    def prepare_updates() -> tuple[DataFrame, dict[str, str]]:
        checked, problems = check_state_rows(incoming_out, data_dir, files_dir)
        incoming_out.publish(problems)
        updates = rows_of_changed_states(checked, last_build).select(
            "row_id", *CANONICAL_COLUMNS
        )
        # Materialize so that each pass over the updates does not rescan the rows of all state files.
        updates = materialize(updates, "update")
        digests = content_digests(updates, state_folder())
        return updates, {
            partition: compute_fingerprint(backpay.__version__, digest)
            for partition, digest in digests.items()
        }

    _, (updates, changed) = run_concurrently(
        spark, [pipeline.build_once, prepare_updates]
    )
    pipeline.apply(updates, changed)
    return _build_summary(stages, changed)


def load_stored_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Load the enriched cases from the last refresh, without employer columns, for downstream analyses."""
    return (
        StageRunner(Outputs(spark, "refresh_national_analysis", out_dir))
        .store("enrichment")
        .read("cases")
    )


class _RefreshStages:
    """Runs the enrichment, analysis and report stages of a refresh on the tables in a data directory."""

    def __init__(self, stages: StageRunner, data_dir: str):
        self._stages = stages
        self._data_dir = data_dir
        spark = stages.spark
        tables = ("violations", "state_rents", "state_facts", *ANALYSIS_TABLES)
        fingerprints = run_concurrently(
            spark,
            (partial(tables_fingerprint, spark, data_dir, name) for name in tables),
        )
        self._stamps = dict(zip(tables, fingerprints))
        self._first = compute_fingerprint(
            backpay.__version__, self._stamps["violations"]
        )
        self._violations = read_table(spark, data_dir, "violations")

    def build_once(self) -> None:
        """Build every state from ``violations``, unless already built for the current version of that table."""
        build = partial(
            self._run,
            dict.fromkeys(STATE_FOLDERS, self._first),
            self._violations.limit(0),
            {},
        )
        CompletionMarker(
            self._stages.spark, self._stages.root.path("_built"), self._first
        ).run(build)

    def apply(self, updates: DataFrame, changed: StateFingerprints) -> None:
        """Overwrite the changed states. States left incomplete by an interrupted run revert to ``violations``."""
        stamps = (
            dict.fromkeys(STATE_FOLDERS, self._first)
            | self._stages.store("enrichment").finished()
        )
        self._run(stamps | changed, updates, changed)

    def _run(
        self, stamps: StateFingerprints, updates: DataFrame, changed: StateFingerprints
    ) -> None:
        stages = self._stages
        spark = self._stages.spark
        data_dir = self._data_dir
        ledger = Ledger(load_ledger(spark, data_dir), self._stamps["amount_ledger"])

        def get_violations(partitions: Collection[str]) -> DataFrame:
            unchanged = self._violations.where(
                in_folders(set(partitions) - set(changed))
            )
            return unchanged.unionByName(updates.where(in_folders(partitions)))

        def run_analysis(out: Outputs) -> None:
            extra_inputs = (
                read_table(spark, data_dir, name)
                for name in ("coded_claims", "felony_thresholds")
            )
            analyze_states(out, stages.store("enrichment"), ledger, *extra_inputs)

        def run_reports(out: Outputs) -> None:
            report_states(
                out,
                stages.store("enrichment"),
                ledger,
                load_characteristics(spark, data_dir),
            )

        deduplicate = partial(keep_first, keys=["case_uuid", "state_name"])
        stages.run(
            "enrichment",
            lambda out: enrich_states(out, stamps, get_violations, deduplicate),
            stamps,
        )
        downstream = {"analysis": run_analysis, "reports": run_reports}
        run_concurrently(
            spark,
            (
                partial(stages.run, *stage, self._stamps, ["enrichment"])
                for stage in downstream.items()
            ),
        )


def _build_summary(stages: StageRunner, changed: StateFingerprints) -> DataFrame:
    analyzed = stages.store("analysis")
    counts = count_cases(stages.store("enrichment"), analyzed).withColumn(
        "changed", is_true(in_folders(changed))
    )
    state_stats = counts.join(
        analyzed.read("spreads").select("state_name", *_AMOUNT_STAT_COLUMNS),
        "state_name",
        "left",
    )
    national_stats = analyzed.out.read("nation").select(*_AMOUNT_STAT_COLUMNS)
    total = counts.unionByName(national_stats, allowMissingColumns=True).agg(
        lit("total").alias("state_name"),
        lit(bool(changed)).alias("changed"),
        *(
            F.sum(name).alias(name)
            for name in (*_COUNT_COLUMNS, *_AMOUNT_STAT_COLUMNS, "n_reaching")
        ),
    )
    summary = state_stats.unionByName(total).fillna(
        0, [*_COUNT_COLUMNS, "total_amount", "n_reaching"]
    )
    return summary.select(
        "state_name", "changed", *_COUNT_COLUMNS, *_AMOUNT_STAT_COLUMNS, "n_reaching"
    )
