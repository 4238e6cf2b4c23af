"""Tests for the CLI and for scratch output locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from backpay.cli import main
from backpay.errors import SettingsError
from backpay.sources.storage import materialize, new_scratch_path
from tests.support import rows, violations, write_tables


def test_job_writes_and_prints_result(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "in", violations=violations({"amount_assessed": 5.0})
    )
    assert (
        main(["won_amounts_by_state", "--data", input_dir, "--out", str(tmp_path)]) == 0
    )
    assert "Ohio" in capsys.readouterr().out
    result = spark.read.parquet(str(tmp_path / "won_amounts_by_state/result"))
    assert rows(result) == [("Ohio", 1, 1, 1.0, 5.0, 5.0)]


def test_strict_mode_fails_with_error_message(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, violations=violations({"case_status": "lost"}))
    assert main(["enrich_violations", "--data", input_dir, "--strict"]) == 1
    assert "unknown_statuses" in capsys.readouterr().err


def test_job_rejects_unsupported_options():
    with pytest.raises(SystemExit):
        main(["parse_dates", "--data", "unused", "--strict"])


def test_does_not_overwrite_unmanaged_output_directory(spark, tmp_path):
    existing_file = tmp_path / "enrich_ledger/ledger/notes.txt"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("keep")
    assert (
        main(
            [
                "enrich_ledger",
                "--data",
                write_tables(tmp_path / "in"),
                "--out",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert existing_file.read_text() == "keep"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "scratch")
