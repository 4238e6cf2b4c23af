"""Tests for scan counts and edge-case handling in the stages that store results per state."""

import math
from functools import partial

import pytest
from pyspark.sql import DataFrame

from backpay.operators import quantiles, summaries
from backpay.operators.enrich import enrich
from backpay.operators.joins import has_at_most_rows
from backpay.operators.ordered import keep_first
from backpay.plans import state_results
from backpay.plans.inputs import load_characteristics, load_ledger
from backpay.plans.state_results import (
    Ledger,
    analyze_states,
    enrich_states,
    report_states,
)
from backpay.schema import REASON_COLUMN, WON_COLUMN
from backpay.sources.csv_tables import STATE_FOLDERS
from backpay.sources.outputs import Outputs
from backpay.sources.state_store import StatePartitionedStore
from backpay.sources.storage import materialize
from backpay.sources.tables import read_table
from tests.support import (
    with_row_counter,
    get_physical_plan,
    rows,
    violations,
    write_tables,
)

EDGE_CASE_ROWS = violations(
    {"amount_claimed": 5.0},
    {"amount_paid": 7.0, "case_status": "unheard of"},
    {"amount_paid": 10.0, "case_uuid": "twice", "violation_uuid": "twice", "row_id": 3},
    {"amount_paid": 10.0, "case_uuid": "twice", "violation_uuid": "twice", "row_id": 3},
    {"amount_paid": 30.0, "case_uuid": None},
    {"amount_claimed": 5.0, "amount_paid": math.nan, "state_name": "Iowa"},
    {"amount_claimed": 5.0, "state_name": None},
    {"amount_paid": 9.0, "state_name": None},
)


def enrich_all(df: DataFrame) -> StatePartitionedStore:
    outputs = Outputs(df.sparkSession, "enrichment", None)
    versions = dict.fromkeys(STATE_FOLDERS, "a")
    return enrich_states(
        outputs,
        versions,
        lambda _: df,
        partial(keep_first, keys=["case_uuid", "state_name"]),
    )


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path, violations=EDGE_CASE_ROWS, amount_ledger=[{"award_am": 70.0}, {}]
    )


def test_counts_rows_and_finds_states_reporting_awards_in_one_pass(spark, tables):
    violations_df = read_table(spark, tables, "violations")
    instrumented_df, row_counter = with_row_counter(violations_df)
    store = enrich_all(instrumented_df)
    # One scan for the counts, plus one for each of the two row-level tables.
    assert row_counter.value == 3 * len(EDGE_CASE_ROWS)
    assert rows(store.read("sizes")) == [
        (None, None, 2),
        ("Iowa", None, 1),
        ("Ohio", None, 4),
        ("Ohio", "unheard of", 1),
    ]
    assert rows(store.read("enriched"), "row_id", WON_COLUMN, REASON_COLUMN) == rows(
        enrich(violations_df), "row_id", WON_COLUMN, REASON_COLUMN
    )
    assert rows(
        store.read("cases").where("amount_claimed = 5"), "state_name", REASON_COLUMN
    ) == [
        (None, "undeterminable"),
        ("Iowa", "undeterminable"),
        ("Ohio", "assessment_missing"),
    ]


def test_empty_input_produces_empty_tables(spark, tables):
    store = enrich_all(read_table(spark, tables, "violations").limit(0))
    assert [rows(store.read(name)) for name in ("enriched", "cases", "sizes")] == [
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("ranked_rows", [1, quantiles.RANKED_ROWS])
def test_stored_cases_are_not_rematerialized_and_tally_is_scanned_once(
    spark, tables, monkeypatch, ranked_rows
):
    materialized_labels, tally_dfs = [], []

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        materialized_labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(quantiles, "RANKED_ROWS", ranked_rows)
    monkeypatch.setattr(summaries, "materialize", materialize_spy)
    monkeypatch.setattr(
        state_results,
        "write_analysis",
        lambda outputs, get_tally, *_: tally_dfs.append(get_tally()),
    )
    enriched_store = enrich_all(read_table(spark, tables, "violations"))
    ledger = Ledger(load_ledger(spark, tables), "a")
    other_input_dfs = (
        read_table(spark, tables, name)
        for name in ("coded_claims", "felony_thresholds")
    )
    analysis_store = analyze_states(
        Outputs(spark, "analysis", None), enriched_store, ledger, *other_input_dfs
    )
    report_store = report_states(
        Outputs(spark, "reports", None),
        enriched_store,
        ledger,
        load_characteristics(spark, tables),
    )
    assert "values" not in materialized_labels
    assert "FileScan" not in get_physical_plan(tally_dfs[0]) and rows(
        tally_dfs[0]
    ) == rows(analysis_store.read("tally"))
    median_columns = ("state_name", "median_amount")
    assert rows(analysis_store.read("spreads"), *median_columns) == [
        (None, None),
        ("Ohio", 20.0),
        ("Texas", 70.0),
    ]
    assert rows(report_store.read("figures"), *median_columns) == [
        (None, None),
        ("Iowa", 5.0),
        ("Ohio", 20.0),
    ]


def test_row_limit_check_does_not_scan_later_partitions(spark):
    df = spark.range(100, numPartitions=10)
    assert not has_at_most_rows(df.where("assert_true(id < 90) IS NULL"), 5)
    assert [has_at_most_rows(df, limit) for limit in (0, 99, 100)] == [
        False,
        False,
        True,
    ]
    assert has_at_most_rows(df.limit(0), 0)
