"""Jobs that run the full national analysis or compute its individual tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backpay.analysis import (
    coverage,
    distributions,
    estimates,
    felony,
    outcomes,
    payments,
)
from backpay.analysis.headline import compute_headline_figures
from backpay.analysis.tally import tally_cases
from backpay.errors import SettingsError
from backpay.operators.enrich import mark_wins
from backpay.plans.inputs import (
    load_cases,
    load_cases_with_reasons,
    load_ledger,
    load_won_amounts,
)
from backpay.schema import EMPLOYER_COLUMNS, OWED_COLUMN
from backpay.session import run_concurrently
from backpay.sources.outputs import Outputs
from backpay.sources.storage import CompletionMarker, materialize
from backpay.sources.tables import read_table, tables_fingerprint

# Tables that the analysis reads in addition to the cases.
ANALYSIS_TABLES = ("amount_ledger", "coded_claims", "felony_thresholds")


def write_analysis(
    out: Outputs,
    get_tally: Callable[[], DataFrame],
    get_state_stats: Callable[[], DataFrame],
    measures: DataFrame,
    coded_claims: DataFrame,
) -> DataFrame:
    """Write every national table as CSV and return the headline figures.

    ``get_tally`` and ``get_state_stats`` run concurrently and return the small, persisted per-state outputs
    of ``tally_cases`` and ``describe_states``. The case ``measures`` are scanned once, for national quartiles.
    """

    def compute_counts() -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
        # The tally has only a few rows per state, so coalesce to one partition to avoid downstream shuffles.
        tally = get_tally().coalesce(1)
        recovery = materialize(
            payments.recovery_by_state(tally, coded_claims), "recovery"
        ).coalesce(1)
        felony_counts = felony.count_by_state(tally)
        tables = {
            **distributions.build_histograms(tally),
            "coverage_by_state": coverage.by_state(tally),
            "coverage_overall": coverage.national_coverage(tally),
            "outcome_counts": outcomes.count_reasons(tally),
            "paid_split": payments.paid_split(recovery),
            "recovery_by_state": recovery,
            "felony_share": felony.national_share(felony_counts),
        }
        return compute_headline_figures(tally), felony_counts, tables

    def compute_summaries() -> dict[str, DataFrame]:
        state_stats = get_state_stats()
        national_stats = out.table(
            "nation", distributions.describe_nation(measures, state_stats)
        )
        return distributions.build_summary_tables(state_stats, national_stats)

    def write_csv(name: str, df: DataFrame) -> None:
        has_state_col = "state_name" in df.columns
        out.csv(
            name,
            df.coalesce(1).sortWithinPartitions("state_name") if has_state_col else df,
        )

    (headline, felony_counts, count_tables), summary_tables = run_concurrently(
        out.spark, [compute_counts, compute_summaries]
    )
    out.publish(
        _felony_problems(felony_counts),
        *(
            partial(write_csv, *entry)
            for entry in (count_tables | summary_tables).items()
        ),
        partial(out.csv, "felony_by_state", felony.build_crosstab(felony_counts)),
        partial(out.table, "headline", headline),
    )
    return out.read("headline", headline.schema)


def national_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the full national analysis, write its tables and return the headline figures."""
    unused_cols = ("row_id", "violation_uuid", "violation_category", *EMPLOYER_COLUMNS)
    cases = materialize(
        load_cases_with_reasons(spark, data_dir).drop(*unused_cols), "cases"
    )
    ledger, coded_claims, thresholds = (
        read_table(spark, data_dir, name) for name in ANALYSIS_TABLES
    )
    out = Outputs(spark, "national_analysis", out_dir, strict)
    measures = distributions.select_measures(cases, ledger)
    return write_analysis(
        out,
        lambda: out.table("tally", tally_cases(cases, ledger, thresholds)),
        lambda: out.table("spreads", distributions.describe_states(measures)),
        measures,
        coded_claims,
    )


def won_amounts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of won cases and the total and median amount owed per state."""
    return outcomes.wins_by_state(load_cases(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, wins and amount owed by state and violation category."""
    return outcomes.wins_by_category(
        mark_wins(read_table(spark, data_dir, "violations"))
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decided cases by outcome reason."""
    return outcomes.count_reasons(tally_cases(load_cases_with_reasons(spark, data_dir)))


def outcome_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-state effect of treating zero payments as losses and the paid date as the case end date."""
    return outcomes.compare_methods(load_cases(spark, data_dir))


def coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of six key columns per state, for all cases and for won cases."""
    return coverage.by_state(tally_cases(load_cases(spark, data_dir)))


def coverage_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of six key columns nationwide, for all cases and for won cases."""
    return coverage.national_coverage(tally_cases(load_cases(spark, data_dir)))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amount owed nationwide: total, mean, spread and exact quartiles."""
    return distributions.describe_amounts(load_won_amounts(spark, data_dir))


def amount_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amount owed per state: total, mean, spread and exact quartiles."""
    return distributions.describe_amounts(
        load_won_amounts(spark, data_dir), ["state_name"]
    )


def amount_percentiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of the amount owed, per state and nationwide, using persisted sketches.

    The amounts and one sketch per state are cached in ``out_dir``. While the input is unchanged, computing
    other percentiles takes a single pass over the cached amounts. States with no amounts are omitted.
    """
    if not percents or not all(0 <= percent <= 100 for percent in percents):
        raise SettingsError("name at least one percentile, from 0 to 100")
    out = Outputs(spark, "amount_percentiles", out_dir)

    def write_amounts_and_sketches() -> None:
        amounts = (
            load_won_amounts(spark, data_dir)
            .select("state_name", OWED_COLUMN)
            .dropna(subset=OWED_COLUMN)
        )
        out.table(
            "sketches", distributions.sketch_amounts(out.table("amounts", amounts))
        )

    CompletionMarker(
        spark,
        out.path("_sketched"),
        tables_fingerprint(spark, data_dir, "violations", "amount_ledger"),
    ).run(write_amounts_and_sketches)
    return distributions.amount_percentiles(
        out.read("amounts"), out.read("sketches"), percents
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count won cases nationwide in eleven bins of amount owed."""
    return distributions.bin_amounts(load_won_amounts(spark, data_dir))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the open-to-close duration of won cases nationwide."""
    return distributions.describe_durations(load_cases(spark, data_dir))


def duration_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the open-to-close duration of won cases per state."""
    return distributions.describe_durations_by_state(load_cases(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count won cases nationwide in seven bins of case duration."""
    return distributions.bin_durations(load_cases(spark, data_dir))


def recovery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of won cases that were paid and the amount recovered per state."""
    coded_claims = read_table(spark, data_dir, "coded_claims")
    return payments.recovery_by_state(
        tally_cases(load_cases(spark, data_dir)), coded_claims
    )


def paid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid and unpaid won cases in states that report payments."""
    return payments.paid_split(recovery_by_state(spark, data_dir))


def texas_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of Texas claims paid according to status codes and to the ledger."""
    paid_by_code = payments.count_paid_by_code(
        read_table(spark, data_dir, "coded_claims")
    )
    return paid_by_code.unionByName(
        payments.count_paid_by_amount(load_ledger(spark, data_dir))
    )


def _load_felony_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    thresholds = read_table(spark, data_dir, "felony_thresholds")
    return load_cases(spark, data_dir), load_ledger(spark, data_dir), thresholds


def _count_felonies(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        felony.count_by_state(tally_cases(*_load_felony_inputs(spark, data_dir))),
        "felony-counts",
    )


def _felony_problems(counts: DataFrame) -> dict[str, DataFrame]:
    return {"states_without_threshold": felony.find_states_without_threshold(counts)}


def felony_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every case with its state's felony threshold and a flag for whether its amount meets it."""
    return felony.flag_felonies(*_load_felony_inputs(spark, data_dir))


def felony_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Count the cases nationwide whose amount would qualify as a felony if treated as property theft."""
    counts = _count_felonies(spark, data_dir)
    Outputs(spark, "felony_share", out_dir, strict).publish(_felony_problems(counts))
    return felony.national_share(counts)


def felony_by_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish a crosstab of each state's cases below versus at or above its felony threshold, with a total."""
    counts = _count_felonies(spark, data_dir)
    crosstab = felony.build_crosstab(counts)
    out = Outputs(spark, "felony_by_state", out_dir, strict)
    out.publish(_felony_problems(counts), partial(out.csv, "felony_by_state", crosstab))
    return crosstab


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the amount owed per state and nationwide; cheaper than exact quartiles."""
    return estimates.amount_quartiles(load_won_amounts(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct case and employer counts per state and nationwide, to estimate the size of a load."""
    return estimates.distinct_counts(read_table(spark, data_dir, "violations"))
