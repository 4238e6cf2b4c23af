"""Tests for the national table bucketed by case."""

import pytest

from backpay.errors import SettingsError
from backpay.operators import joins
from backpay.plans import enrichment, national, reports
from backpay.sources.buckets import read_first_rows, write_bucketed
from backpay.sources.tables import read_table
from backpay.statements import render_sql_query
from tests.support import assert_matches_sql, make_df, get_physical_plan, rows


@pytest.fixture(scope="module")
def bucketed_dir(spark, data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("buckets") / "it's 100% new"
    for _ in range(2):
        enrichment.bucket_national_table(spark, data_dir, str(output_dir))
    return str(output_dir / "bucket_national_table")


def test_new_session_builds_case_table_without_shuffle(spark, data_dir, bucketed_dir):
    cases = enrichment.case_table(spark.newSession(), bucketed_dir)
    assert "Exchange" not in get_physical_plan(
        cases
    ) and "Exchange" in get_physical_plan(enrichment.case_table(spark, data_dir))
    assert_matches_sql(cases, data_dir, render_sql_query("case_table"))
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "job",
    [
        national.coverage_by_state,
        national.felony_cases,
        national.category_breakdown,
        reports.report_totals,
    ],
)
def test_analysis_jobs_accept_bucketed_input(spark, data_dir, bucketed_dir, job):
    assert_matches_sql(
        job(spark, bucketed_dir), data_dir, render_sql_query(job.__name__)
    )


def test_analysis_avoids_shuffle_by_case_and_unbucketed_read_returns_all_rows(
    spark, data_dir, bucketed_dir
):
    assert "hashpartitioning(case_uuid" not in get_physical_plan(
        national.coverage_by_state(spark, bucketed_dir)
    )
    bucketed_df, original_df = (
        read_table(spark, folder, "violations") for folder in (bucketed_dir, data_dir)
    )
    assert bucketed_df.columns == original_df.columns and rows(
        bucketed_df, "row_id"
    ) == rows(original_df, "row_id")


def test_hot_key_stores_only_first_row_in_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    data = [("huge" if n % 3 else f"c{n // 6}", n) for n in range(600)] + [
        (None, 700),
        (None, 701),
    ]
    df = make_df(spark, data, "id string, n bigint")
    path = str(tmp_path / "table")
    write_bucketed(df, path, "id", "n")
    assert dict(rows(read_first_rows(spark, path, "id", "n"))) == dict(reversed(data))
    written_df = spark.read.parquet(path)
    assert rows(written_df, "id", "n") == rows(df)
    assert rows(written_df.where("id = 'huge' AND stored = 'in_buckets'"), "n") == [
        (1,)
    ]
    assert read_first_rows(spark, path, "n", "n") is None
    with pytest.raises(SettingsError, match="already exists"):
        write_bucketed(df, path, "id", "n")
