"""Tests for stateful stream validation across micro-batches and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backpay.errors import DataQualityError, SettingsError
from backpay.statements import render_sql_query
from backpay.streaming import jobs
from backpay.streaming.sinks import RunningCounts
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    rows,
    violations,
    write_tables,
)


def deliver(input_dir: Path, table_name: str, table: pa.Table) -> str:
    """Append a Parquet file to the named table and return the input directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(input_dir)


def test_report_is_unaffected_by_arrival_order_batching_and_crash(
    spark, data_dir, tmp_path, monkeypatch
):
    state_outputs = pq.read_table(f"{data_dir}/state_outputs.parquet")
    shuffled_indices = random.Random(1).sample(
        range(len(state_outputs)), len(state_outputs)
    )
    for file_index in (0, 1):
        input_dir = deliver(
            tmp_path / "in",
            "state_outputs",
            state_outputs.take(shuffled_indices[file_index::3]),
        )
    original_add = RunningCounts.add

    def add_and_fail_before_commit(self, changes, batch_id):
        original_add(self, changes, batch_id)
        assert batch_id == 0

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningCounts, "add", add_and_fail_before_commit)
        jobs.stream_validation_report(
            spark, input_dir, str(tmp_path), files_per_batch=1
        )
    deliver(
        tmp_path / "in", "state_outputs", state_outputs.take(shuffled_indices[2::3])
    )
    report_df = jobs.stream_validation_report(
        spark, input_dir, str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(
        report_df, data_dir, render_sql_query("stream_validation_report")
    )
    assert list(
        (tmp_path / "stream_validation_report/_checkpoints").rglob("*.changelog")
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_duplicate_id_after_restart_fails_strict_mode(spark, tmp_path):
    def run_validation(*records: dict, strict: bool = True):
        if records:
            deliver(
                tmp_path / "in",
                "state_outputs",
                make_arrow_table("state_outputs", violations(*records)),
            )
        return rows(
            jobs.stream_validation_report(
                spark, str(tmp_path / "in"), str(tmp_path), strict
            )
        )

    assert run_validation({"row_id": 7}, {"row_id": 8}) == []
    for records in ([{"row_id": 3, "case_status": "odd"}], []):
        with pytest.raises(DataQualityError):
            run_validation(*records)
    assert run_validation(strict=False) == [
        ("domain", "case_status", "odd", 1, 3, 3),
        ("unique", "violation_uuid", "v0", 2, 3, 7),
    ]


def test_rejects_file_missing_canonical_column(spark, tmp_path):
    valid_table = make_arrow_table("state_outputs", violations({}))
    deliver(tmp_path, "state_outputs", valid_table)
    input_dir = deliver(
        tmp_path, "state_outputs", valid_table.drop_columns("employer_city")
    )
    with pytest.raises(
        SettingsError, match="missing column employer_city in .*1.parquet"
    ):
        jobs.stream_validation_report(spark, input_dir)


def test_redelivered_record_is_reported_as_duplicate(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/value_maps.parquet").symlink_to(
        Path(write_tables(tmp_path / "empty"), "value_maps.parquet")
    )
    for row_ids in ([1, 2], [2, 3]):
        records = make_arrow_table(
            "claim_rows", [{"row_id": n, "state_name": "Ohio"} for n in row_ids]
        )
        jobs.stream_normalize_claims(
            spark, deliver(tmp_path / "in", "claim_rows", records), str(tmp_path)
        )
    duplicates_df = spark.read.parquet(
        str(tmp_path / "stream_normalize_claims/problems/repeated_ids")
    )
    assert rows(duplicates_df, "violation_uuid", "n_rows") == [("Ohio/record/2#0", 2)]
