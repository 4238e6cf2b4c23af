"""Tests that a rebuild from raw files matches a rebuild from the tables decoded from those files."""

import csv
import io
from pathlib import Path

import pytest

from backpay.agencies import whole_files
from backpay.errors import DataQualityError
from backpay.plans import deliveries
from backpay.plans.harmonize import harmonize_sources
from backpay.plans.rebuild import full_rebuild, rebuild_from_files
from tests.sample_files import blanked, write_folder
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    get_file_mtimes,
    read_tables,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(small_data_dir) -> dict[str, list[dict]]:
    return read_tables(small_data_dir)


@pytest.fixture(scope="module")
def folder(spark, small_data_dir, inputs, tmp_path_factory) -> Path:
    """Return a directory with the sample's raw files and the outputs of a rebuild from them."""
    folder = tmp_path_factory.mktemp("from_files")
    write_folder(
        folder / "raw",
        {file["file_path"]: file["file_bytes"] for file in inputs["raw_files"]},
    )
    run_rebuild(spark, small_data_dir, folder)
    return folder


def run_rebuild(spark, data_dir: str, work_dir: Path):
    return rebuild_from_files(
        spark, data_dir, str(work_dir), files_dir=str(work_dir / "raw")
    )


def write_decoded_tables(spark, data_dir: str, inputs: dict, work_dir: Path) -> str:
    def read_reference_csvs(prefix: str) -> list[list[dict]]:
        matches = sorted(
            (f["file_path"], f["file_bytes"])
            for f in raw_files
            if f["file_path"].startswith(prefix)
        )
        return [
            list(csv.DictReader(io.StringIO(data.decode("utf-8-sig"))))
            for _, data in matches
        ]

    raw_files = inputs["raw_files"]
    rents, *other_lookups = read_reference_csvs("hand/lookups/")
    deliveries.load_texas_workbooks(spark, data_dir, str(work_dir))
    texas_tables = {
        name: spark.read.parquet(f"{work_dir}/load_texas_workbooks/{name}.parquet")
        .toArrow()
        .to_pylist()
        for name in ("coded_claims", "amount_ledger")
    }
    return write_tables(
        work_dir / "tables",
        export_rows=deliveries.stack_export_files(spark, data_dir)
        .toArrow()
        .to_pylist(),
        export_files=[
            file
            | {
                "state_name": recipe.state,
                "file_format": file["file_path"].lower().partition(".")[2],
            }
            for recipe in whole_files.RECIPES
            for file in raw_files
            if file["file_path"].startswith(f"{recipe.state.lower()}/")
        ],
        state_rents=rents,
        state_facts=[
            {
                "state_name": record["state_name"],
                "field_name": name,
                "field_value": value,
            }
            for lookup in other_lookups
            for record in lookup
            for name, value in record.items()
        ],
        felony_thresholds=read_reference_csvs("hand/felony_thresholds.csv")[0],
        value_maps=inputs["value_maps"],
        **texas_tables,
    )


def test_file_and_table_rebuilds_produce_same_metrics_and_reports(
    spark, small_data_dir, inputs, folder
):
    from_files_df = run_rebuild(spark, small_data_dir, folder)
    from_tables_df = full_rebuild(
        spark, write_decoded_tables(spark, small_data_dir, inputs, folder), str(folder)
    )
    assert_same_rows(rows(from_files_df, *from_tables_df.columns), rows(from_tables_df))
    reports = [
        {path.name: path.read_text() for path in (folder / job).rglob("*.md")}
        for job in ("rebuild_from_files", "full_rebuild")
    ]
    assert len(reports[0]) > 20 and reports[0] == reports[1]

    felony_rows = read_csv_folder(folder / "full_rebuild/analysis/felony_by_state")[:-1]
    assert rows(from_files_df, "state_name", "n_reaching") == [
        (r["state_name"], int(r["n_reaching"])) for r in felony_rows
    ]
    metrics_df = spark.read.parquet(str(folder / "full_rebuild/reports/figures"))
    assert rows(from_files_df, "state_name", "rent_months") == rows(
        metrics_df, "state_name", "rent_months"
    )


def test_new_file_reprocesses_only_its_state_and_downstream_stages(
    spark, small_data_dir, folder
):
    root = folder / "rebuild_from_files"
    mtimes_before = get_file_mtimes(root).items()
    case_counts = dict(
        rows(run_rebuild(spark, small_data_dir, folder), "state_name", "cases")
    )
    assert get_file_mtimes(root).items() == mtimes_before

    write_folder(folder / "raw", {"illinois/0.csv": b"header\n1/1/2020,Prairie Co\n"})
    case_counts["Illinois"] += 1
    assert (
        dict(rows(run_rebuild(spark, small_data_dir, folder), "state_name", "cases"))
        == case_counts
    )
    written_paths = {
        path.relative_to(root).parts
        for path, _ in get_file_mtimes(root).items() - mtimes_before
    }
    assert {parts[0] for parts in written_paths} == {
        "decode",
        "transform",
        "merge",
        "enrichment",
        "reports",
        "analysis",
    }
    assert {
        parts[2] for parts in written_paths if parts[0] in ("decode", "transform")
    } == {"state=illinois"}
    assert {
        part for parts in written_paths for part in parts if part.startswith("state=")
    } == {"state=illinois"}


def test_rerun_does_not_read_unchanged_raw_files(spark, small_data_dir, folder):
    summary_rows = rows(run_rebuild(spark, small_data_dir, folder))
    with blanked(folder / "raw"):
        assert rows(run_rebuild(spark, small_data_dir, folder)) == summary_rows


def test_strict_mode_raises_on_unreadable_file(spark, small_data_dir, tmp_path):
    raw_dir = write_folder(tmp_path, {"iowa/a.xlsx": b""})
    with pytest.raises(DataQualityError, match="iowa/a.xlsx"):
        harmonize_sources(
            spark, small_data_dir, strict=True, states=["Iowa"], files_dir=raw_dir
        )
