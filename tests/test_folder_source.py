"""Tests for the data source that lists a folder on the executors. All files are synthetic."""

import hashlib
import os

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, In, Not

from backpay.errors import SettingsError
from backpay.plans import deliveries, exports, transforms
from backpay.sources import folder_source
from backpay.sources.folder_source import ListingReader, can_open
from tests.sample_files import blanked, write_folder
from tests.support import get_physical_plan, rows

HTML_PAGE = b"<table><tr><th>Date<th>Employer<tr><td>May 1, 2020<td>Peak Co</table>"
FILES = {
    "colorado/a.html": HTML_PAGE,
    "colorado/2021/q 1/100%.html": HTML_PAGE,
    "colorado/.hidden.html": HTML_PAGE,
    "ohio/empty.csv": b"",
    "Ohio/b.csv": b"x",
    "utah": b"a file, not a folder",
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_folder(tmp_path / "raw", FILES | {"ohio/.empty.csv.crc": b"crc"})


def collect_listing(reader: ListingReader) -> list[tuple]:
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return sorted(
        (row["shelf"], row["file_path"])
        for batch in batches
        for row in batch.to_pylist()
    )


@pytest.mark.parametrize("tasks", [1, 5, 40])
def test_each_file_is_listed_once_regardless_of_partitioning(folder, tasks):
    reader = ListingReader(folder, ["colorado", "ohio", "utah"], tasks)
    expected_shelves = ["colorado"] * 3 + ["ohio", "other", "other"]
    assert (
        collect_listing(reader) == sorted(zip(expected_shelves, FILES))
        and len(reader.partitions()) > tasks
    )


@pytest.mark.parametrize(
    "filters, shelves",
    [
        ([EqualTo(("shelf",), "ohio")], {"ohio"}),
        (
            [
                In(("shelf",), ("other", "ohio", "utah")),
                Not(EqualTo(("shelf",), "ohio")),
            ],
            {"other"},
        ),
        ([EqualTo(("shelf",), "Ohio")], set()),
    ],
)
def test_pushes_down_shelf_filters_and_returns_unsupported_filters(
    folder, filters, shelves
):
    reader = ListingReader(folder, ["colorado", "ohio", "utah"], 4)
    unsupported_filters = [
        GreaterThan(("file_size",), 0),
        EqualTo(("file_path",), "utah"),
        Not(In(("shelf",), ("ohio", None))),
    ]
    assert (
        list(reader.pushFilters([*filters, *unsupported_filters]))
        == unsupported_filters
    )
    assert {shelf for shelf, _ in collect_listing(reader)} == shelves


def test_data_source_loads_through_spark_read(spark, folder):
    folder_source.register(spark)
    ohio_df = (
        spark.read.format("file_listing")
        .load(folder, shelves="ohio,colorado")
        .where("shelf = 'ohio'")
    )
    assert rows(ohio_df) == [
        ("ohio", "ohio/empty.csv", 0, os.stat(f"{folder}/ohio/empty.csv").st_mtime_ns)
    ]
    assert "= ohio" not in get_physical_plan(ohio_df)


def test_single_state_job_prunes_other_state_folders(spark, folder):
    # The non-UTF-8 name makes any attempt to list the ohio folder fail.
    os.mkdir(f"{folder}/ohio/".encode() + b"\xff")
    with pytest.raises(UnicodeError):
        collect_listing(ListingReader(folder, [], 1))
    assert (
        rows(
            transforms.transform_colorado(spark, "unused", files_dir=folder),
            "employer_name",
        )
        == [("Peak Co",)] * 3
    )
    assert (
        exports.extract_html_tables(
            spark, "unused", strict=True, files_dir=folder, states=["colorado"]
        ).count()
        == 6
    )
    with pytest.raises(SettingsError, match="kolorado"):
        exports.read_workbooks(spark, "unused", files_dir=folder, states=["Kolorado"])


def test_inventory_hashes_only_new_and_modified_files(spark, folder, tmp_path):
    def run_inventory() -> dict[str, str]:
        inventory_df = deliveries.inventory_files(
            spark, "unused", str(tmp_path), files_dir=folder
        )
        return dict(rows(inventory_df, "file_path", "file_digest"))

    def compute_digests(files: dict[str, bytes]) -> dict[str, str]:
        return {path: hashlib.sha256(data).hexdigest() for path, data in files.items()}

    assert run_inventory() == compute_digests(FILES)
    with blanked(tmp_path / "raw"):
        changed_files = {"Ohio/b.csv": b"y", "iowa/new.csv": b"z"}
        write_folder(tmp_path / "raw", changed_files)
        assert run_inventory() == compute_digests(FILES | changed_files)


def test_can_open_rejects_hadoop_only_file_systems_and_missing_paths(folder):
    assert (
        can_open(f"file:{folder}")
        and not can_open(f"viewfs://cluster{folder}")
        and not can_open(f"{folder}/none")
    )
