"""Incremental per-state updates of the enriched table, the national tables and the state reports.

No case spans states, and an outcome depends only on its own state's rows. Each stage therefore partitions
its results by state, fingerprints each state's inputs, and recomputes only the states whose fingerprint changed.

The national tables are then built from small per-state aggregates: counts and sums are added, means and
dispersion statistics are pooled, and sketches are merged. Only the six national quartiles require rescanning
the cases, in one narrow pass that counts values around the bounds given by the sketches.
"""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

import backpay
from backpay.agencies import texas
from backpay.analysis import distributions, felony
from backpay.analysis.tally import tally_cases
from backpay.operators.enrich import (
    enrich,
    has_award,
    has_unknown_status,
    replace_nans_with_null,
)
from backpay.operators.joins import LookupTable
from backpay.plans.national import write_analysis
from backpay.plans.reports import (
    compute_report_metrics,
    write_reports,
    write_skipped_states,
)
from backpay.schema import EMPLOYER_COLUMNS, REASON_COLUMN, WON_COLUMN
from backpay.sources.csv_tables import state_folder, state_slug
from backpay.sources.outputs import Outputs
from backpay.sources.state_store import (
    StateFingerprints,
    StatePartitionedStore,
    content_digests,
)
from backpay.sources.storage import compute_fingerprint, materialize

_LEDGER_FOLDER = state_slug(texas.STATE)


class Ledger(NamedTuple):
    """The Texas amount ledger and its fingerprint for change detection."""

    rows: DataFrame
    stamp: str

    def rows_of(self, states: Collection[str]) -> DataFrame:
        """Return all rows if ``states`` includes Texas, otherwise an empty DataFrame."""
        return self.rows if _LEDGER_FOLDER in states else self.rows.limit(0)


def enrich_states(
    out: Outputs,
    stamps: StateFingerprints,
    get_violations: Callable[[Collection[str]], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> StatePartitionedStore:
    """Write the ``enriched``, ``cases`` and ``sizes`` tables for every state whose fingerprint has changed.

    ``get_violations`` returns the rows of the given state partitions, and ``deduplicate`` reduces enriched
    rows to one per case. Unknown statuses are reported; a strict run that finds any overwrites nothing.
    """
    store = StatePartitionedStore(out)
    changed = store.due(stamps)
    violations = get_violations(changed)
    counts = _count_rows(violations)
    row_counts = counts.drop("has_award")

    def build_tables() -> dict[str, DataFrame]:
        enriched = enrich(violations, awards=counts)
        cases = deduplicate(enriched.drop(*EMPLOYER_COLUMNS))
        return {
            "enriched": enriched,
            "cases": cases,
            "sizes": _repartition_by_state(row_counts),
        }

    if out.strict:
        out.report("unknown_statuses", row_counts.dropna(subset="case_status"))
    store.replace(changed, build_tables)
    out.report("unknown_statuses", store.read("sizes").dropna(subset="case_status"))
    return store


def analyze_states(
    out: Outputs,
    enriched: StatePartitionedStore,
    ledger: Ledger,
    coded_claims: DataFrame,
    thresholds: DataFrame,
) -> StatePartitionedStore:
    """Write the ``tally`` and ``spreads`` tables for the states whose cases, ledger or felony threshold have
    changed, then rewrite all national tables."""
    store = StatePartitionedStore(out)
    changed = store.due(_stamps(enriched, ledger, felony.parse_thresholds(thresholds)))

    def build_tables() -> dict[str, DataFrame]:
        cases = enriched.read("cases", changed)
        amounts = ledger.rows_of(changed)
        state_stats = distributions.describe_states(
            distributions.select_measures(cases, amounts), stored=True
        )
        return {
            "tally": _repartition_by_state(tally_cases(cases, amounts, thresholds)),
            "spreads": _repartition_by_state(state_stats),
        }

    def read_tally() -> DataFrame:
        """Read the tally once so that each derived table does not reopen every state's file."""
        return LookupTable(
            store.read("tally"), ["state_name", "in_ledger", WON_COLUMN, REASON_COLUMN]
        ).table

    store.replace(changed, build_tables)
    measures = distributions.select_measures(enriched.read("cases"), ledger.rows)
    write_analysis(
        out, read_tally, partial(store.read, "spreads"), measures, coded_claims
    )
    return store


def report_states(
    out: Outputs,
    enriched: StatePartitionedStore,
    ledger: Ledger,
    characteristics: DataFrame,
) -> StatePartitionedStore:
    """Write the ``figures`` table and the reports for the states whose cases, ledger or lookups have changed."""
    store = StatePartitionedStore(out)
    changed = store.due(_stamps(enriched, ledger, characteristics))

    def build_tables() -> dict[str, DataFrame]:
        cases = enriched.read("cases", changed)
        amounts = ledger.rows_of(changed)
        figures = materialize(
            compute_report_metrics(cases, amounts, characteristics, stored=True),
            "figures",
        )
        write_reports(out, figures, changed)
        return {"figures": _repartition_by_state(figures)}

    store.replace(changed, build_tables)
    write_skipped_states(out, store.read("figures"))
    return store


def count_cases(
    enriched: StatePartitionedStore, analyzed: StatePartitionedStore
) -> DataFrame:
    """Return ``violation_rows``, ``cases``, ``won_cases`` and ``n_reaching`` for each state with rows or awards."""
    tally = analyzed.read("tally")
    case_count = when(~col("in_ledger"), col("n")).otherwise(0)
    row_counts = (
        enriched.read("sizes")
        .groupBy("state_name")
        .agg(F.sum("count").alias("violation_rows"))
    )
    won_cases = F.sum(when(col(WON_COLUMN), case_count).otherwise(0))
    return (
        tally.groupBy("state_name")
        .agg(F.sum(case_count).alias("cases"), won_cases.alias("won_cases"))
        .join(row_counts, "state_name", "left")
        .fillna(0, "violation_rows")
        .join(
            felony.count_by_state(tally).select("state_name", "n_reaching"),
            "state_name",
            "left",
        )
    )


def _count_rows(violations: DataFrame) -> DataFrame:
    """Count rows by state and unknown status in one pass, setting ``has_award`` for groups with any award."""
    unknown_status = when(has_unknown_status(), col("case_status")).alias("case_status")
    grouped = replace_nans_with_null(violations).groupBy("state_name", unknown_status)
    counts = grouped.agg(
        count("*").alias("count"), bool_or(has_award()).alias("has_award")
    )
    # There are only a few rows per state, so coalesce to one partition to avoid downstream shuffles.
    return materialize(counts, "row-counts").coalesce(1)


def _stamps(
    enriched: StatePartitionedStore, ledger: Ledger, lookup: DataFrame
) -> dict[str, str]:
    """Return a fingerprint per state covering its cases, its rows in ``lookup`` and, for Texas, the ledger."""
    case_fingerprints = enriched.finished()
    lookup_digests = content_digests(lookup, state_folder())
    ledger_fingerprints = {_LEDGER_FOLDER: ledger.stamp}
    return {
        partition: compute_fingerprint(
            backpay.__version__,
            case_fingerprints.get(partition),
            lookup_digests.get(partition),
            ledger_fingerprints.get(partition),
        )
        for partition in case_fingerprints | ledger_fingerprints
    }


def _repartition_by_state(summary: DataFrame) -> DataFrame:
    """Repartition a small summary so that each state gets one file and the files are written in parallel."""
    return summary.repartition(
        summary.sparkSession.sparkContext.defaultParallelism, "state_name"
    )
