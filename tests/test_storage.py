"""Tests for scratch tables, CSV tables and broadcast size checks."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length, lit, struct

from backpay.operators import joins
from backpay.sources.csv_tables import read_csv_with_row_ids, write_csv
from backpay.sources.storage import materialize_and_clean_up, materialize
from tests.support import rows


def test_materialize_and_clean_up_removes_only_intermediate_tables(spark):
    existing_df = materialize(spark.range(3), "trial-earlier")

    def build():
        inner_df = materialize_and_clean_up(
            lambda: materialize(existing_df, "trial-deep"), "trial-inner"
        )
        return materialize(inner_df.union(existing_df), "trial-interim")

    assert materialize_and_clean_up(build, "trial-result").count() == 6
    remaining_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "backpay/trial-*"
    )
    assert sorted(path.name.split("-")[1] for path in remaining_paths) == [
        "earlier",
        "result",
    ]


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    lookup = joins.LookupTable(
        spark.range(2).withColumn("wide", struct(lit("x" * 600).alias("text"))), ["id"]
    )
    assert not lookup.is_small
    assert rows(lookup.attach_to(spark.range(1, 3)), "id", length("wide.text")) == [
        (1, 600),
        (2, None),
    ]


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_assigns_csv_row_ids_across_files_and_splits_without_sorting(
    spark, tmp_path, capsys
):
    for name, numbers in (
        ("a.csv", range(500)),
        ("b.csv", range(500, 510)),
        ("c.csv", range(510, 2_000)),
    ):
        (tmp_path / name).write_text(
            "Line No.\n" + "".join(f"{number}\n" for number in numbers)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    numbered_df = read_csv_with_row_ids(session, str(tmp_path))
    assert rows(numbered_df, "row_id", "`Line No.`") == [
        (number, str(number)) for number in range(2_000)
    ]
    numbered_df.explain()
    assert "Sort" not in capsys.readouterr().out
