"""Tests for jobs that take raw file bytes or PDF pages as input.

Employers and corrupt files are synthetic.
"""

import gzip
import re
import unicodedata
from datetime import datetime

import pytest

from backpay.errors import DataQualityError
from backpay.functions.text import BLANK_TOKENS
from backpay.plans import exports, transforms
from tests.mangling import fuzz_tables
from tests.sample_files import make_sheet_xml, make_workbook, write_folder
from tests.support import (
    read_csv_folder,
    read_tables,
    rows,
    make_sheet_rows,
    write_tables,
)

DAY = datetime(2020, 5, 1)
MARYLAND_CSV_GZ = gzip.compress(b"Monies Collected,CompanyName\n$5,Crab Co\n")
MICHIGAN_XLSX = make_workbook(
    {
        "Claims": make_sheet_xml(
            [
                ["OPEN_OR_CLOSED", "EMPLOYER_NAME", "PAYMENT_RECIEVED"],
                ["C", "Lake Co", "7"],
                ["?", "X"],
            ]
        ),
        "Notes": make_sheet_xml([["EMPLOYER_NAME"], ["Ignored"]]),
    }
)
MINNESOTA_XLSX = make_workbook(
    {
        "Cover": make_sheet_xml([["Legal Name"], ["Ignored"]]),
        "Dataset2 - Current Database": make_sheet_xml(
            [["DBA Name", "Legal Name"], ["Loon", "North Co"]]
        ),
    }
)
FILES = [
    ("Maine", "csv", b"INDATE,EMPLOYERNAME,WDWAGESDUE\n5/1/20,Pine Co,1k\n,\n"),
    ("Maine", "csv", b"EMPLOYERNAME\nfine\n\xff"),
    ("Maryland", "csv.gz", MARYLAND_CSV_GZ),
    ("Maryland", "csv.gz", MARYLAND_CSV_GZ),
    ("Maryland", "csv.gz", MARYLAND_CSV_GZ[:-4]),
    ("Michigan", "xlsx", MICHIGAN_XLSX),
    ("Michigan", "xlsx", MICHIGAN_XLSX[:200]),
    ("Michigan", "csv", b"EMPLOYER_NAME\nWrong Format\n"),
    ("Minnesota", "xlsx", MINNESOTA_XLSX),
    (
        "Colorado",
        "html",
        b"<table><tr><th>Date<th>Employer<tr><td>May 1, 2020<td>N/A</table>",
    ),
    ("Colorado", "html", b"<p>No rulings</p>"),
]


@pytest.fixture
def tables(tmp_path):
    files = [
        dict(zip(("state_name", "file_format", "file_bytes"), file)) for file in FILES
    ]
    base_mapping = {
        "state_name": "Michigan",
        "column_name": "case_status",
        "raw_label": "C",
    }
    return write_tables(
        tmp_path / "in",
        export_files=files,
        value_maps=[base_mapping | {"canonical": "closed"}],
    )


def read_file_problems(output_dir) -> dict[int, str]:
    records = read_csv_folder(output_dir / "problems")
    records = [record for record in records if "problem" in record]
    return {
        int(record["file_id"]): record["problem"].split(":")[0] for record in records
    }


@pytest.mark.parametrize("buffered", [1, 1000])
def test_corrupt_csv_files_are_skipped_and_reported(
    spark, tables, tmp_path, monkeypatch, buffered
):
    monkeypatch.setattr("backpay.sources.files.BUFFERED_ROWS", buffered)
    result = exports.read_csv_exports(spark, tables, str(tmp_path))
    assert rows(result.groupBy("file_id").count()) == [(1, 3), (3, 2), (4, 2), (8, 2)]
    assert read_file_problems(tmp_path / "read_csv_exports") == {
        2: "unreadable",
        5: "unreadable",
    }


def test_corrupt_workbook_larger_than_buffer_returns_no_partial_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("backpay.sources.files.BUFFERED_ROWS", 2)
    data = make_workbook({"Good": make_sheet_xml([["a"]] * 5), "Bad": "<row>"})
    file = {
        "state_name": "Michigan",
        "file_name": "q1.xlsx",
        "file_format": "xlsx",
        "file_bytes": data,
    }
    assert exports.read_workbooks(
        spark, write_tables(tmp_path, export_files=[file]), str(tmp_path)
    ).isEmpty()
    (problem,) = read_csv_folder(tmp_path / "read_workbooks/problems")
    assert problem["file_name"] == "q1.xlsx"


def test_strict_mode_raises_on_missing_header(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        export_rows=make_sheet_rows("California", [["Banner"], ["DIR Case Name"]]),
    )
    with pytest.raises(DataQualityError, match="no header in sheet 0"):
        transforms.transform_california(spark, input_dir, strict=True)


def test_strict_mode_raises_on_missing_html_table(spark, tables):
    with pytest.raises(DataQualityError, match="no table"):
        exports.extract_html_tables(spark, tables, strict=True)


@pytest.mark.parametrize(
    "sheets, expected",
    [(None, ["Claims", "Notes"]), ([0], ["Claims"]), (["Notes"], ["Notes"])],
)
def test_workbook_sheets_can_be_selected_by_index_or_name(
    spark, tables, sheets, expected
):
    result = exports.read_workbooks(spark, tables, sheets=sheets).where(
        "file_id = 6 and row_no = 0"
    )
    assert [name for (name,) in rows(result, "sheet_name")] == expected


def test_transform_maine_maryland(spark, tables):
    result = transforms.transform_maine_maryland(spark, tables)
    columns = (
        "file_id",
        "row_no",
        "employer_name",
        "date_opened",
        "amount_assessed",
        "amount_paid",
    )
    assert rows(result, *columns) == [
        (1, 1, "Pine Co", DAY, 1000, None),
        (1, 2, None, None, None, None),
        (3, 1, "Crab Co", None, None, 5),
        (4, 1, "Crab Co", None, None, 5),
    ]


def test_transform_michigan(spark, tables, tmp_path):
    result = transforms.transform_michigan(spark, tables, out_dir=str(tmp_path))
    assert rows(result, "employer_name", "case_status", "amount_paid") == [
        ("Lake Co", "closed", 7)
    ]
    output_dir = tmp_path / "transform_michigan"
    assert read_file_problems(output_dir) == {7: "unreadable", 8: "unexpected format"}
    (rejected_row,) = read_csv_folder(output_dir / "problems/rejected_rows")
    assert (rejected_row["case_status"], rejected_row["rejected_for"]) == (
        "?",
        "domain: case_status",
    )


def test_transform_minnesota(spark, tables, tmp_path):
    result = transforms.transform_minnesota(spark, tables, out_dir=str(tmp_path))
    assert rows(result, "sheet_no", "employer_name", "employer_dba_name") == [
        (1, "North Co", "Loon")
    ]
    assert read_file_problems(tmp_path / "transform_minnesota") == {9: "missing sheet"}


def test_transform_colorado(spark, tables):
    result = transforms.transform_colorado(spark, tables)
    assert rows(result, "file_id", "row_no", "employer_name", "date_closed") == [
        (10, 1, None, DAY)
    ]


def test_reads_files_from_folder(spark, tmp_path):
    (tmp_path / "maryland").mkdir()
    (tmp_path / "maryland/2020.q1.CSV.gz").write_bytes(MARYLAND_CSV_GZ)
    result = transforms.transform_maine_maryland(
        spark, "unused", files_dir=str(tmp_path)
    )
    assert rows(result, "state_name", "employer_name") == [("Maryland", "Crab Co")]


@pytest.mark.parametrize("python_can_open", [True, False])
def test_every_file_in_folder_is_read_or_reported(
    spark, tmp_path, monkeypatch, python_can_open
):
    monkeypatch.setattr("backpay.sources.raw_files.can_open", lambda _: python_can_open)
    csv_bytes = b"EMPLOYERNAME\nPine Co\n"
    files = {
        "maine/2021/second try/b.csv": csv_bytes,
        "maine/a.csv": b"",
        "maine/_c.csv": csv_bytes,
        "d.csv": csv_bytes,
    }
    raw_dir = write_folder(tmp_path / "raw 100%", files | {"Maine/e.csv": csv_bytes})
    result = transforms.transform_maine_maryland(
        spark, "unused", out_dir=str(tmp_path), files_dir=raw_dir
    )
    assert rows(result, "state_name", "employer_name") == [("Maine", "Pine Co")] * (
        1 + python_can_open
    )
    hidden_file_problems = {} if python_can_open else {"maine/_c.csv": "unreadable"}
    problem_records = read_csv_folder(
        tmp_path / "transform_maine_maryland/problems/files"
    )
    assert {
        record["file_name"]: record["problem"].split(":")[0]
        for record in problem_records
    } == {
        "maine/a.csv": "empty",
        "d.csv": "no state",
        "Maine/e.csv": "no state",
        **hidden_file_problems,
    }
    with pytest.raises(DataQualityError):
        exports.read_csv_exports(spark, "unused", strict=True, files_dir=raw_dir)


def test_repair_and_transform_kentucky(spark, tmp_path):
    header = [
        "Employer",
        "",
        None,
        "City State",
        "Violation",
        "",
        "DateClosed",
        "Amountaction_taken",
    ]
    first_row = [
        "BA",
        "NA",
        "NA\xa0Co",
        "SpringﬁeldKY",
        "Over",
        "time",
        "5/1/20",
        "$1,000.50Sent",
        "x",
    ]
    page_rows = make_sheet_rows("Kentucky", [header, first_row, ["N/", "A"]])
    page_rows += make_sheet_rows(
        "Kentucky", [["Page 2"], [None, "B", None, "Paris Ky"]], sheet_no=1
    )
    page_rows += make_sheet_rows("Kentucky", [header, first_row], file_id=2, sheet_no=1)
    base_mapping = {
        "state_name": "Kentucky",
        "column_name": "violation_category",
        "raw_label": "Overtime",
    }
    input_dir = write_tables(
        tmp_path,
        export_rows=page_rows,
        value_maps=[base_mapping | {"canonical": "overtime"}],
    )
    assert rows(exports.repair_pdf_pages(spark, input_dir)) == [
        (
            2,
            "BANANA Co",
            "Springfield",
            "KY",
            "Overtime",
            "5/1/20",
            "$1,000.50",
            "Sent",
        ),
        (3, *[None] * 7),
        (5, "B", "Paris Ky", *[None] * 5),
        (7, *[None] * 7),
    ]
    result = transforms.transform_kentucky(spark, input_dir)
    canonical_rows = rows(
        result,
        "row_id",
        "employer_city",
        "violation_category",
        "date_closed",
        "amount_paid",
    )
    assert len(canonical_rows) == 4
    assert canonical_rows[0] == (2, "Springfield", "overtime", DAY, 1000.5)


def test_kentucky_page_repair_matches_reference_implementation(
    spark, data_dir, tmp_path
):
    kentucky_rows = [
        row
        for row in fuzz_tables(read_tables(data_dir))["export_rows"]
        if row["state_name"] == "Kentucky"
    ]
    headers = {
        row["file_id"]: row["cells"]
        for row in kentucky_rows
        if row["sheet_no"] == row["row_no"] == 0
    }

    def repair_row(row: dict) -> tuple:
        columns = [["", ""]]
        for name, text in zip(headers.get(row["file_id"], ()), row["cells"]):
            if name and name not in BLANK_TOKENS:
                columns.append([name, ""])
            columns[-1][1] += text or ""
        fields = dict(reversed(columns))
        location = fields.get("City State", "")
        amount_action = fields.get("Amountaction_taken", "")
        state_code = location.rstrip()[-2:]
        city_state = (
            [location.rstrip()[:-2].rstrip(), state_code]
            if re.fullmatch("[A-Z]{2}", state_code)
            else [location, ""]
        )
        parts = re.split(r"(\$?[0-9.,]+)", amount_action)
        values = [
            fields.get("Employer", ""),
            *city_state,
            fields.get("Violation", ""),
            fields.get("DateClosed", ""),
        ]
        values += ["".join(parts[1:2]), "".join(parts[::2])]
        normalized = (unicodedata.normalize("NFKC", text) for text in values)
        return row["row_id"], *(
            None if text in BLANK_TOKENS else text for text in normalized
        )

    repaired_df = exports.repair_pdf_pages(
        spark, write_tables(tmp_path, export_rows=kentucky_rows)
    )
    assert rows(repaired_df) == sorted(
        repair_row(row) for row in kentucky_rows if row["row_no"] > 0
    )
