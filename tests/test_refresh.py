"""Tests for incrementally refreshing the stored analysis by state partition."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from backpay.errors import DataQualityError
from backpay.plans import refresh, state_results
from backpay.plans.national_table import rows_of_changed_states
from backpay.plans.refresh import refresh_national_analysis, load_stored_cases
from backpay.plans.reports import write_state_reports
from backpay.sources.csv_tables import read_csv, state_slug
from backpay.sources.outputs import Outputs
from backpay.sources.state_store import StatePartitionedStore
from backpay.statements import has_sql_query, render_sql_query
from tests.support import (
    assert_matches_sql,
    with_row_counter,
    connect_duckdb,
    get_file_mtimes,
    make_df,
    rows,
    violations,
    write_tables,
)

NEW = datetime(2022, 12, 2)
NEVER = datetime(2099, 1, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


def get_output_mtimes(directory) -> dict:
    return get_file_mtimes(directory) | {
        path: path.stat().st_mtime_ns for path in directory.rglob("*.md")
    }


def read_reports(directory) -> dict[str, str]:
    return {path.name: path.read_text() for path in directory.rglob("*.md")}


def test_refresh_rewrites_only_changed_states_and_matches_full_rebuild(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "refresh_national_analysis"
    updated_dir = tmp_path / "updated"
    assert (
        refresh_national_analysis(spark, data_dir, str(tmp_path), last_build=NEVER)
        .where("changed")
        .isEmpty()
    )
    mtimes_before = get_output_mtimes(output_dir)
    summary_df = refresh_national_analysis(spark, data_dir, str(tmp_path))
    changed_partitions = {
        f"state={state_slug(name)}"
        for (name,) in rows(summary_df.where("changed"), "state_name")
    }
    mtimes_after = get_output_mtimes(output_dir)
    rewritten_partitions = {
        part
        for path, _ in mtimes_before.items() ^ mtimes_after.items()
        for part in path.parts
        if "state=" in part
    }
    assert (
        rewritten_partitions == changed_partitions - {"state=total"}
        and 0 < len(rewritten_partitions) < summary_df.count() - 1
    )
    assert rows(refresh_national_analysis(spark, data_dir, str(tmp_path))) == rows(
        summary_df
    )
    assert {
        path.relative_to(output_dir).parts[0]
        for path, _ in mtimes_after.items() ^ get_output_mtimes(output_dir).items()
    } == {"incoming"}

    updated_dir.mkdir()
    for name in (
        "amount_ledger",
        "coded_claims",
        "felony_thresholds",
        "state_rents",
        "state_facts",
    ):
        shutil.copyfile(f"{data_dir}/{name}.parquet", updated_dir / f"{name}.parquet")
    updated_violations = connect_duckdb(data_dir).sql(
        f"SELECT * EXCLUDE (origin) FROM ({render_sql_query('refresh_changed_states')})"
    )
    updated_violations.write_parquet(str(updated_dir / "violations.parquet"))
    enriched_df = spark.read.parquet(str(output_dir / "enrichment/enriched")).drop(
        "state"
    )
    assert_matches_sql(
        enriched_df, str(updated_dir), render_sql_query("enrich_violations")
    )
    cases_df = load_stored_cases(spark, str(tmp_path))
    assert_matches_sql(
        cases_df,
        str(updated_dir),
        f"SELECT {', '.join(cases_df.columns)} FROM ({render_sql_query('case_table')})",
    )
    headline_df = spark.read.parquet(str(output_dir / "analysis/headline"))
    assert_matches_sql(
        headline_df, str(updated_dir), render_sql_query("national_analysis")
    )
    published_tables = [
        path.name
        for path in (output_dir / "analysis").iterdir()
        if has_sql_query(path.name)
    ]
    assert len(published_tables) == 13
    for name in published_tables:
        schema = from_arrow_schema(
            connect_duckdb(str(updated_dir))
            .sql(render_sql_query(name))
            .to_arrow_table()
            .schema
        )
        assert_matches_sql(
            read_csv(spark, str(output_dir / "analysis" / name), schema),
            str(updated_dir),
            render_sql_query(name),
        )
    write_state_reports(spark, str(updated_dir), str(tmp_path))
    assert (
        read_reports(output_dir) == read_reports(tmp_path / "write_state_reports") != {}
    )


def test_refresh_resumes_after_crash_and_removes_stale_reports(
    spark, tmp_path, monkeypatch
):
    existing_rows = violations(
        {"case_uuid": "shared", "amount_paid": 10.0},
        {"case_uuid": "shared", "amount_paid": 20.0, "state_name": "Iowa"},
        {"case_uuid": "shared", "amount_paid": 30.0, "state_name": "Nowhere"},
    )
    incoming_rows = violations(
        {"state_name": "Iowa", "written_at": NEW},
        {
            "state_name": "Utah",
            "written_at": NEW,
            "amount_paid": "50",
            "case_uuid": "shared",
        },
        {"written_at": NEW, "case_status": "unheard of"},
    )
    states = ("Ohio", "Iowa", "Nowhere", "Utah", "Texas")
    thresholds = [
        {"state_name": state, "felony_theft_threshold": "25"} for state in states
    ]
    input_dir = write_tables(
        tmp_path / "in",
        violations=existing_rows,
        state_outputs=incoming_rows,
        amount_ledger=[{"award_am": 70.0}],
        felony_thresholds=thresholds,
    )
    with pytest.raises(DataQualityError, match="unheard of"):
        refresh_national_analysis(spark, input_dir, str(tmp_path), strict=True)
    assert set(read_reports(tmp_path)) == {"ohio.md", "iowa.md", "nowhere.md"}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(state_results, "tally_cases", stop)
        patch.setattr(state_results, "write_reports", stop)
        refresh_national_analysis(spark, input_dir, str(tmp_path))
    assert rows(refresh_national_analysis(spark, input_dir, str(tmp_path))) == [
        ("Iowa", True, 1, 1, 0, 0.0, None, None, None, 0),
        ("Nowhere", False, 1, 1, 1, 30.0, 30.0, 30.0, 30.0, 1),
        ("Ohio", False, 1, 1, 1, 10.0, 10.0, 10.0, 10.0, 0),
        ("Texas", False, 0, 0, 0, 70.0, 70.0, 70.0, 70.0, 1),
        ("Utah", True, 1, 1, 1, 50.0, 50.0, 50.0, 50.0, 1),
        ("total", True, 4, 4, 3, 160.0, 25.0, 40.0, 55.0, 3),
    ]
    assert set(read_reports(tmp_path)) == {"ohio.md", "utah.md", "nowhere.md"}


def test_changed_state_rows_are_computed_once(spark, tmp_path, monkeypatch):
    incoming_rows = violations(
        {"written_at": NEW, "amount_paid": "50", "violation_uuid": "twice"},
        {"written_at": NEW, "amount_paid": "999", "violation_uuid": "twice"},
        {"written_at": None, "amount_paid": "30"},
        {"written_at": NEW, "state_name": None},
        {"written_at": None, "amount_paid": "999", "state_name": "Iowa"},
    )
    existing_rows = violations(
        {"amount_paid": 10.0}, {"amount_paid": 20.0, "state_name": "Iowa"}
    )
    row_counters = []

    def select_and_count_changed_rows(*args):
        changed_df, row_counter = with_row_counter(rows_of_changed_states(*args))
        row_counters.append(row_counter)
        return changed_df

    monkeypatch.setattr(
        refresh, "rows_of_changed_states", select_and_count_changed_rows
    )
    summary_df = refresh_national_analysis(
        spark,
        write_tables(tmp_path, violations=existing_rows, state_outputs=incoming_rows),
    )
    assert rows(
        summary_df, "state_name", "changed", "violation_rows", "total_amount"
    ) == [
        ("Iowa", False, 1, 20.0),
        ("Ohio", True, 2, 80.0),
        ("total", True, 3, 100.0),
    ]
    assert [row_counter.value for row_counter in row_counters] == [2]


def test_store_recovers_from_crash_and_truncated_manifest(spark, tmp_path):
    def open_store() -> StatePartitionedStore:
        return StatePartitionedStore(Outputs(spark, "store", str(tmp_path)))

    df = make_df(spark, [("Ohio", 1), ("Iowa", 2)], "state_name string, n int")
    open_store().replace({"Ohio": "a", "Iowa": "a"}, lambda: {"rows": df})
    with pytest.raises(SimulatedCrash):
        open_store().replace({"Iowa": "b"}, stop)
    assert open_store().finished() == {"ohio": "a"} and rows(
        open_store().read("rows")
    ) == [("Ohio", 1)]

    open_store().replace({"Iowa": "b"}, lambda: {"rows": df.where(lit(False))})
    assert rows(spark.read.parquet(str(tmp_path / "store/rows"))) == [
        ("Ohio", 1, "ohio")
    ]
    max(
        (tmp_path / "store").glob("_states_*"), key=lambda path: path.stat().st_mtime_ns
    ).write_text("")
    assert open_store().outdated({"Ohio": "a", "Iowa": "b"}) == {"Iowa": "b"}
