"""Jobs that generate the state reports and compute their metrics."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from backpay.analysis import cohorts, state_figures
from backpay.analysis.characteristics import (
    LIVING_COST_COLUMNS,
    NAME_FIELDS,
    add_living_costs,
)
from backpay.analysis.report_text import ReportTemplate, render_reports
from backpay.errors import SettingsError
from backpay.functions.text import snake_case
from backpay.plans.inputs import load_cases, load_characteristics, load_ledger
from backpay.schema import DURATION_COLUMN, OWED_COLUMN, WON_COLUMN
from backpay.session import run_concurrently
from backpay.sources.csv_tables import STATE_FOLDER, state_slug
from backpay.sources.outputs import Outputs
from backpay.sources.storage import materialize

# These agencies provide no amounts, so their states never get a report.
UNREPORTED_STATES = ("Colorado", "West Virginia")


def compute_report_metrics(
    cases: DataFrame,
    ledger: DataFrame,
    characteristics: DataFrame,
    stored: bool = False,
) -> DataFrame:
    """Return one row per state with all report metrics and a ``has_report`` flag.

    Set ``stored`` if ``cases`` is already persisted, to skip materializing it again.
    """
    has_report = col("has_amounts") & ~col("state_name").isin(*UNREPORTED_STATES)
    figures = add_living_costs(
        state_figures.compute_all_figures(cases, ledger, stored), characteristics
    )
    return figures.withColumn("has_report", has_report)


def write_reports(
    out: Outputs,
    figures: DataFrame,
    states: Collection[str] | None = None,
    wording: ReportTemplate | None = None,
) -> DataFrame:
    """Write a report for each state in the persisted ``figures`` with ``has_report``, and return the reports.

    Overwrites all existing reports, or only the partitions in ``states`` if given.
    """
    reports = render_reports(figures.where("has_report"), wording or ReportTemplate())
    partition_col = snake_case(col("state_name")).alias(STATE_FOLDER)
    out.documents(
        "reports",
        reports.select(partition_col, col("report").alias("text")),
        ".md",
        states,
    )
    return reports


def write_skipped_states(out: Outputs, figures: DataFrame) -> None:
    """Write a CSV listing the states that have no report."""
    skipped = figures.where(~col("has_report")).select(
        "state_name", "report_cases", "has_amounts"
    )
    out.csv("skipped_states", skipped.coalesce(1))


def write_state_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    states: Sequence[str] | None = None,
    wording: ReportTemplate | None = None,
) -> DataFrame:
    """Write a Markdown report for every state with amounts, or only for ``states`` (e.g. ``new_york``)."""
    out = Outputs(spark, "write_state_reports", out_dir)
    slug = snake_case(col("state_name"))
    cases = load_cases(spark, data_dir)
    requested = set(map(state_slug, states or ()))
    cases = cases.where(slug.isin(*requested)) if requested else cases
    figures = compute_report_metrics(
        cases, load_ledger(spark, data_dir), load_characteristics(spark, data_dir)
    )
    figures = out.table("figures", figures)
    if requested and (
        unknown := requested - set(figures.agg(collect_set(slug)).first()[0])
    ):
        raise SettingsError(f"no cases from {', '.join(sorted(unknown))}")
    write_task = partial(write_reports, out, figures, requested or None, wording)
    return run_concurrently(
        spark, [write_task, partial(write_skipped_states, out, figures)]
    )[0]


def build_state_characteristics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the six manually maintained state lookups into one typed table and write it as CSV."""
    out = Outputs(spark, "build_state_characteristics", out_dir)
    return store_characteristics(out, load_characteristics(spark, data_dir))


def store_characteristics(out: Outputs, characteristics: DataFrame) -> DataFrame:
    """Write the combined lookups as a typed table for downstream jobs and as a human-readable CSV."""
    table = out.table("characteristics", characteristics)
    out.csv("state_characteristics", table.sortWithinPartitions("line_no"))
    return table


def report_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases that each state's report covers, so that its metrics can be audited."""
    output_columns = ("case_uuid", "state_name", OWED_COLUMN, DURATION_COLUMN)
    cases = materialize(
        load_cases(spark, data_dir).select(*output_columns, WON_COLUMN), "cases"
    )
    return cohorts.select_report_cases(cases).select(*output_columns, "no_wins")


def report_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which cases each state's report covers and which metrics its data supports."""
    return state_figures.compute_availability(
        load_cases(spark, data_dir), load_ledger(spark, data_dir)
    )


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's case count, earliest date, total and median amount owed, and median duration in days."""
    return state_figures.compute_totals(
        load_cases(spark, data_dir), load_ledger(spark, data_dir)
    )


def report_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's payment rate, amount paid and paid-in-full rate."""
    return state_figures.payments(
        load_cases(spark, data_dir), load_ledger(spark, data_dir)
    )


def report_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's histograms of amount owed and case duration, with seven bins each."""
    return state_figures.compute_histograms(
        load_cases(spark, data_dir), load_ledger(spark, data_dir)
    )


def living_cost_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each state's median amount owed in terms of income, rent, mortgage payments and groceries."""
    medians = state_figures.compute_median_amounts(
        load_cases(spark, data_dir), load_ledger(spark, data_dir)
    )
    text_columns = (f"{name}_text" for name in LIVING_COST_COLUMNS)
    living_costs = add_living_costs(medians, load_characteristics(spark, data_dir))
    return living_costs.select(
        "state_name", *NAME_FIELDS, "median_amount", *LIVING_COST_COLUMNS, *text_columns
    )
