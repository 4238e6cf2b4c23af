"""Tests for source harmonization and the full rebuild, including crash recovery and changed inputs."""

import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from backpay.agencies import kentucky, spreadsheets
from backpay.agencies.catalog import RECIPES
from backpay.agencies.versions import recipe_version
from backpay.errors import SettingsError
from backpay.jobs import JOBS
from backpay.plans import harmonize, rebuild
from backpay.plans.harmonize import harmonize_sources
from backpay.schema import CANONICAL_COLUMNS
from backpay.sources.csv_tables import read_csv
from backpay.statements import has_sql_query, render_sql_query
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_folder,
    connect_duckdb,
    get_file_mtimes,
    read_tables,
    rows,
    make_sheet_rows,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


class TestFullRebuild:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, small_data_dir, tmp_path_factory):
        """Return a directory with the inputs and outputs of a rebuild interrupted before the reports stage."""
        folder = tmp_path_factory.mktemp("rebuild")
        input_dir = write_tables(folder / "in", **read_tables(small_data_dir))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(rebuild, "report_states", stop)
            patch.setattr(rebuild, "analyze_states", stop)
            rebuild.full_rebuild(spark, input_dir, str(folder))
        return folder

    @staticmethod
    def rerun(spark, folder):
        """Rerun the rebuild and return its summary and the names of the stages that wrote files."""
        root = folder / "full_rebuild"
        mtimes_before = get_file_mtimes(root).items()
        summary_df = rebuild.full_rebuild(spark, str(folder / "in"), str(folder))
        return summary_df, {
            path.relative_to(root).parts[0]
            for path, _ in get_file_mtimes(root).items() - mtimes_before
        }

    def test_national_table_is_union_of_all_transforms(self, spark, folder):
        input_dir, expected = str(folder / "in"), []
        for name in (name for name in JOBS if name.startswith("transform_")):
            if has_sql_query(name):
                expected += (
                    connect_duckdb(input_dir)
                    .sql(render_sql_query(name))
                    .select(*CANONICAL_COLUMNS)
                    .fetchall()
                )
            else:
                expected += rows(JOBS[name](spark, input_dir), *CANONICAL_COLUMNS)
        enriched_df = spark.read.parquet(
            str(folder / "full_rebuild/enrichment/enriched")
        )
        assert_same_rows(rows(enriched_df, *CANONICAL_COLUMNS), expected)
        assert len(read_csv_folder(folder / "full_rebuild/merge/national")) == len(
            expected
        )
        sources = read_csv_folder(folder / "full_rebuild/merge/sources")
        rejected_rows = read_csv_folder(
            folder / "full_rebuild/merge/problems/rejected_rows"
        )
        assert sum(int(source["kept_rows"]) for source in sources) == len(expected)
        assert (
            sum(int(source["rejected_rows"]) for source in sources)
            == len(rejected_rows)
            > 0
        )
        assert len(list((folder / "full_rebuild/merge/states").glob("state=*"))) == 26

    def test_reruns_only_incomplete_and_stale_stages(self, spark, folder):
        resumed_df, written_stages = self.rerun(spark, folder)
        summary_rows = rows(resumed_df)
        assert written_stages == {"reports", "analysis"}
        assert self.rerun(spark, folder)[1] == set()
        (folder / "in/state_rents.parquet").touch()
        updated_df, written_stages = self.rerun(spark, folder)
        assert written_stages == {"lookups", "reports"}
        assert rows(updated_df) == summary_rows

    def test_outputs_match_reference_sql_on_national_table(self, spark, folder):
        summary_df, _ = self.rerun(spark, folder)
        root = folder / "full_rebuild"
        input_dir = shutil.copytree(
            folder / "in", folder / "as_input", ignore=shutil.ignore_patterns("viol*")
        )
        national_df = spark.read.parquet(str(root / "enrichment/enriched"))
        national_df = national_df.select(
            col("piece").alias("row_id"), *CANONICAL_COLUMNS
        )
        national_df.write.parquet(str(input_dir / "violations.parquet"))
        assert_matches_sql(
            summary_df, str(input_dir), render_sql_query("state_summary")
        )
        headline_df = spark.read.parquet(str(root / "analysis/headline"))
        assert_matches_sql(
            headline_df, str(input_dir), render_sql_query("national_analysis")
        )
        output_names = [
            path.name
            for path in (root / "analysis").iterdir()
            if has_sql_query(path.name)
        ]
        assert len(output_names) == 13
        for name in output_names:
            schema = from_arrow_schema(
                connect_duckdb(str(input_dir))
                .sql(render_sql_query(name))
                .to_arrow_table()
                .schema
            )
            output_df = read_csv(spark, str(root / "analysis" / name), schema)
            assert_matches_sql(output_df, str(input_dir), render_sql_query(name))
        assert len(list(root.rglob("*.md"))) == summary_df.where("has_report").count()


def test_harmonize_reprocesses_only_incomplete_or_changed_states(
    spark, tmp_path, monkeypatch
):
    illinois_rows = make_sheet_rows(
        "Illinois", [["header"], ["1/1/2020", "Prairie Co"]]
    )
    texas_rows = [{"wage_claim_id": 1, "owner_corp_nm": "Star Co", "awarded": "YES"}]
    input_dir = write_tables(
        tmp_path / "in", export_rows=illinois_rows, coded_claims=texas_rows
    )

    def run(*states):
        return rows(
            harmonize_sources(spark, input_dir, str(tmp_path), states=states),
            "employer_name",
        )

    original_extract = harmonize.extract
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            harmonize,
            "extract",
            lambda t, r: (stop if r[0].state == "Texas" else original_extract)(t, r),
        )
        run("illinois", "Texas")
    illinois_partition = tmp_path / "harmonize_sources/checked/state=illinois"
    mtimes_before = get_file_mtimes(illinois_partition)
    assert run("illinois", "Texas") == [("Prairie Co",), ("Star Co",)]
    assert mtimes_before and get_file_mtimes(illinois_partition) == mtimes_before

    write_tables(tmp_path / "in", coded_claims=texas_rows)
    assert run("Texas") == [("Prairie Co",), ("Star Co",)]
    assert run("illinois") == [("Star Co",)]


def test_changed_row_value_map_or_recipe_reprocesses_only_affected_state(
    spark, tmp_path, monkeypatch
):
    iowa_rows = make_sheet_rows("Iowa", [["Account DBA Name"], ["Corn Co"]], file_id=2)
    iowa_partition = tmp_path / "harmonize_sources/checked/state=iowa"

    def run(employer: str, status: str):
        map_entry = {
            "state_name": "Illinois",
            "column_name": "case_status",
            "raw_label": "C",
            "canonical": status,
        }
        illinois_rows = make_sheet_rows(
            "Illinois", [["header"], ["1/1/2020", employer, "C", "9"]]
        )
        input_dir = write_tables(
            tmp_path / "in",
            export_rows=illinois_rows + iowa_rows,
            value_maps=[map_entry],
        )
        result_df = harmonize_sources(
            spark, input_dir, str(tmp_path), states=["Illinois", "Iowa"]
        )
        return rows(result_df, "state_name", "employer_name", "case_status")

    assert run("Prairie Co", "open") == [
        ("Illinois", "Prairie Co", "open"),
        ("Iowa", "Corn Co", None),
    ]
    mtimes_before = get_file_mtimes(iowa_partition)
    assert run("Lake Co", "open")[0] == ("Illinois", "Lake Co", "open")
    assert run("Lake Co", "closed")[0] == ("Illinois", "Lake Co", "closed")
    monkeypatch.setitem(spreadsheets.ILLINOIS.layouts[0].columns, "employer_name", 3)
    assert run("Lake Co", "closed") == [
        ("Illinois", "9", "closed"),
        ("Iowa", "Corn Co", None),
    ]
    assert mtimes_before and get_file_mtimes(iowa_partition) == mtimes_before


def test_recipe_versions_change_on_edit_and_are_stable_across_processes(monkeypatch):
    versions = list(map(recipe_version, RECIPES))
    script = "from backpay.agencies import catalog, versions\n"
    script += "print(*map(versions.recipe_version, catalog.RECIPES))"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parent.parent, text=True
    )
    assert stdout.split() == versions
    monkeypatch.setitem(kentucky._HEADERS, "employer", "Firm")
    assert [
        r.state for r, version in zip(RECIPES, versions) if recipe_version(r) != version
    ] == ["Kentucky"]


def test_unknown_source_raises(spark):
    with pytest.raises(SettingsError, match="no recipe for oregon"):
        harmonize_sources(spark, "unused", states=["Oregon"])
