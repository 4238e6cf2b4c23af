"""Resumable end-to-end pipeline from raw exports to national tables and state reports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from backpay.agencies.catalog import RECIPES
from backpay.operators.enrich import deduplicate_cases
from backpay.operators.normalize import DEFAULT_CUTOFF
from backpay.plans.harmonize import merge_states, transform_states
from backpay.plans.national import ANALYSIS_TABLES
from backpay.plans.origins import FileSource, InputSource, TableSource
from backpay.plans.reports import store_characteristics
from backpay.plans.stages import StageRunner
from backpay.plans.state_results import (
    Ledger,
    analyze_states,
    count_cases,
    enrich_states,
    report_states,
)
from backpay.session import run_concurrently
from backpay.sources.outputs import Outputs
from backpay.sources.raw_files import read_raw_files


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    cutoff: datetime = DEFAULT_CUTOFF,
    files_dir: str | None = None,
) -> DataFrame:
    """Run transform, merge, enrichment, lookups, reports and analysis; return a summary per state.

    Each stage writes to its own directory. A rerun with the same ``out_dir`` skips the stages and
    states already completed for the same inputs. With ``files_dir``, all inputs except the value
    maps are read from that directory of raw files, as in ``rebuild_from_files``.
    """
    stages = StageRunner(Outputs(spark, "full_rebuild", out_dir, strict))
    if files_dir:
        origin = _decode(stages, read_raw_files(spark, data_dir, files_dir))
    else:
        origin = TableSource(stages.outputs("transform"), data_dir, RECIPES)
    return _rebuild(stages, origin, data_dir, cutoff).drop("n_reaching", "rent_months")


def rebuild_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    cutoff: datetime = DEFAULT_CUTOFF,
    files_dir: str | None = None,
) -> DataFrame:
    """Build the national tables and reports from raw agency files and manually maintained CSV files.

    Files are read from the ``raw_files`` table or from ``files_dir``. When a file, value map or recipe
    changes, only its state (in every stage) and the national tables are recomputed. The per-state summary
    also includes the number of cases that reach the felony threshold and the median amount in months of rent.
    """
    stages = StageRunner(Outputs(spark, "rebuild_from_files", out_dir, strict))
    return _rebuild(
        stages,
        _decode(stages, read_raw_files(spark, data_dir, files_dir)),
        data_dir,
        cutoff,
    )


def _decode(stages: StageRunner, files: DataFrame) -> FileSource:
    return FileSource(stages.outputs("decode"), files, RECIPES)


def _rebuild(
    stages: StageRunner, origin: InputSource, data_dir: str, cutoff: datetime
) -> DataFrame:
    def run_lookups(out: Outputs) -> None:
        store_characteristics(out, origin.characteristics(out))

    def run_enrichment(out: Outputs) -> None:
        enrich_states(
            out,
            transformed.store.finished(),
            transformed.violations,
            _first_row_per_case,
        )

    def get_ledger() -> Ledger:
        return Ledger(origin.table("amount_ledger"), ledger_fingerprint)

    def run_reports(out: Outputs) -> None:
        characteristics = stages.outputs("lookups").read("characteristics")
        report_states(out, stages.store("enrichment"), get_ledger(), characteristics)

    def run_analysis(out: Outputs) -> None:
        analyze_states(
            out,
            stages.store("enrichment"),
            get_ledger(),
            origin.table("coded_claims"),
            origin.thresholds(out),
        )

    def run_downstream_stages() -> None:
        stages.run("enrichment", run_enrichment, transformed.store.finished())
        reports_task = partial(
            stages.run,
            "reports",
            run_reports,
            ledger_fingerprint,
            ["enrichment", "lookups"],
        )
        analysis_task = partial(
            stages.run,
            "analysis",
            run_analysis,
            origin.stamp(*ANALYSIS_TABLES),
            ["enrichment"],
        )
        run_concurrently(stages.spark, [reports_task, analysis_task])

    transformed, ledger_fingerprint, _ = run_concurrently(
        stages.spark,
        [
            partial(
                transform_states, stages.outputs("transform"), origin, data_dir, cutoff
            ),
            partial(origin.stamp, "amount_ledger"),
            lambda: stages.run(
                "lookups", run_lookups, origin.stamp("state_rents", "state_facts")
            ),
        ],
    )
    merge_task = partial(
        stages.run,
        "merge",
        partial(merge_states, transformed=transformed),
        transformed.stamp,
    )
    stages.root.publish_after([merge_task], [run_downstream_stages])
    return _build_summary(stages)


def _first_row_per_case(enriched: DataFrame) -> DataFrame:
    """Deduplicate to one row per case, shuffling only the states that can have multi-row cases.

    These are the states whose agencies list several violations in one cell.
    """
    has_delimiter = col("state_name").isin(
        *(recipe.state for recipe in RECIPES if recipe.delimiter)
    )
    return enriched.where(~has_delimiter).union(
        deduplicate_cases(enriched.where(has_delimiter), order="piece")
    )


def _build_summary(stages: StageRunner) -> DataFrame:
    """Build the summary from the per-state aggregates that the stages have persisted."""
    # A report's amounts cover won cases only, unless the state has none.
    has_wins = ~col("no_wins")
    counts = count_cases(stages.store("enrichment"), stages.store("analysis"))
    return counts.join(stages.store("reports").read("figures"), "state_name").select(
        "state_name",
        "violation_rows",
        "cases",
        "won_cases",
        coalesce(when(has_wins, col("total_amount")), lit(0.0)).alias("total_amount"),
        when(has_wins, col("median_amount")).alias("median_amount"),
        "has_report",
        "n_reaching",
        "rent_months",
    )
