"""Tests that streaming jobs match batch results in any arrival order and are idempotent on micro-batch replay."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backpay.plans import transforms
from backpay.schema import CANONICAL_COLUMNS
from backpay.sources.outputs import Outputs
from backpay.statements import render_sql_query
from backpay.streaming import jobs, sinks
from tests.mangling import fuzz_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    read_tables,
    rows,
    violations,
)


@pytest.fixture
def deliver(spark, small_data_dir, tmp_path, monkeypatch):
    """Return a function that streams a table to a job as three files of shuffled rows, injecting one
    failure between writing a micro-batch and committing it."""
    tables = fuzz_tables(read_tables(small_data_dir))
    pq.write_table(
        make_arrow_table("value_maps", tables["value_maps"]),
        tmp_path / "value_maps.parquet",
    )
    original_run_streams = jobs.run_streams

    def inject_failure(write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        return write_and_fail

    def run_streams_with_failure(outputs, streams, trigger_interval):
        failing_streams = {
            name: s._replace(write=inject_failure(s.write))
            for name, s in streams.items()
        }
        original_run_streams(outputs, failing_streams, trigger_interval)

    def run_with_restart(job, table_name: str):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir()
        shuffled_rows = random.Random(0).sample(
            tables[table_name], len(tables[table_name])
        )

        def write_input_file(index: int):
            pq.write_table(
                make_arrow_table(table_name, shuffled_rows[index::3]),
                table_dir / f"{index}.parquet",
            )

        write_input_file(0)
        write_input_file(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(jobs, "run_streams", run_streams_with_failure)
            job(spark, str(tmp_path), str(tmp_path), files_per_batch=1)
        write_input_file(2)
        return job(spark, str(tmp_path), str(tmp_path), files_per_batch=1)

    return run_with_restart


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_normalize_claims, "claim_rows"),
        (jobs.stream_first_claims, "coded_claims"),
        (jobs.stream_coverage_by_state, "violations"),
    ],
)
def test_stream_output_matches_reference_sql(deliver, tmp_path, job, table):
    assert_matches_sql(
        deliver(job, table), str(tmp_path), render_sql_query(job.__name__)
    )


def test_late_claims_are_merged_without_rewriting_existing_rows(spark, tmp_path):
    table_dir = tmp_path / "coded_claims.parquet"
    table_dir.mkdir()

    def ingest_claims(file_name: str, claim_ids: range, row_id_offset: int):
        claims = [
            {"row_id": row_id_offset + n, "wage_claim_id": n, "awarded": "YES"}
            for n in claim_ids
        ]
        pq.write_table(make_arrow_table("coded_claims", claims), table_dir / file_name)
        return jobs.stream_first_claims(spark, str(tmp_path), str(tmp_path))

    ingest_claims("bulk.parquet", range(100_000), row_id_offset=500_000)
    mtimes_before = get_file_mtimes(tmp_path).items()
    result_df = ingest_claims(
        "late.parquet", range(0, 100_000, 25_000), row_id_offset=0
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path, _ in get_file_mtimes(tmp_path).items() - mtimes_before
        )
        == 4
    )
    assert rows(result_df.where("n_rows = 2"), "row_id") == [
        (0,),
        (25_000,),
        (50_000,),
        (75_000,),
    ]
    assert result_df.count() == 100_000


@pytest.mark.parametrize("stopped_batch", [2, 3])
def test_crash_during_batch_or_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, stopped_batch
):
    monkeypatch.setattr(sinks, "SEGMENTS_PER_MERGE", 2)
    batch_df = make_df(spark, [("a", 1)], "key string, n bigint")
    table = sinks.MergingTable(
        Outputs(spark, "job", str(tmp_path)),
        "t",
        batch_df.schema,
        lambda df: df.groupBy("key").sum().toDF("key", "n"),
    )
    for batch_id in range(6):
        if batch_id == stopped_batch:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(sinks, "write_text", lambda *_: 1 / 0)
                table.add(batch_df, batch_id)
            assert rows(table.read()) == [("a", batch_id)]
            table.add(batch_df, batch_id)
        table.add(batch_df, batch_id)
    assert rows(table.read()) == [("a", 6)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }


class TestValueMapsTooLargeToBroadcast:
    @pytest.mark.parametrize(
        "job", [jobs.stream_normalize_claims, jobs.stream_intake_monitor]
    )
    def test_salted_join_matches_reference_sql(
        self, spark, small_data_dir, tiny_limits, job
    ):
        assert_matches_sql(
            job(spark, small_data_dir), small_data_dir, render_sql_query(job.__name__)
        )


def test_intake_monitor_counts_late_rows_and_quarantines_undated_rows(
    spark, deliver, tmp_path
):
    daily_counts_df = deliver(jobs.stream_intake_monitor, "claim_rows")
    assert_matches_sql(
        daily_counts_df, str(tmp_path), render_sql_query("stream_intake_monitor")
    )
    undated_df = spark.read.parquet(
        str(tmp_path / "stream_intake_monitor/problems/no_receipt_time")
    )
    claims = pq.read_table(tmp_path / "claim_rows.parquet").to_pylist()
    assert (
        rows(undated_df, "row_id")
        == sorted((c["row_id"],) for c in claims if not c["received_at"])
        != []
    )


def test_export_files_are_processed_exactly_once(spark, deliver, tmp_path):
    streamed_df = deliver(jobs.stream_export_files, "export_files")
    columns = ("file_id", "row_no", *CANONICAL_COLUMNS)
    batch_jobs = (
        transforms.transform_colorado,
        transforms.transform_maine_maryland,
        transforms.transform_michigan,
        transforms.transform_minnesota,
    )
    expected = [
        row for job in batch_jobs for row in rows(job(spark, str(tmp_path)), *columns)
    ]
    assert expected
    assert_same_rows(rows(streamed_df, *columns), expected)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    table_dir = tmp_path / "violations.parquet"
    table_dir.mkdir()
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_coverage_by_state,
            spark,
            str(tmp_path),
            every="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for n in range(2):
                pq.write_table(
                    make_arrow_table("violations", violations({})),
                    tmp_path / "arriving",
                )
                (tmp_path / "arriving").rename(table_dir / f"{n}.parquet")
                while (
                    query.isActive
                    and sum(p.numInputRows for p in query.recentProgress) <= n
                ):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result(), "state_name", "total_rows") == [("Ohio", 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
