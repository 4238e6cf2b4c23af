"""Tests for jobs that ingest a folder of raw files. Employers and corrupt files are synthetic."""

from datetime import datetime

import pytest

from backpay.errors import DataQualityError, SettingsError
from backpay.plans import deliveries, transforms
from tests.sample_files import (
    make_pdf_page,
    make_pdf,
    make_sheet_xml,
    make_workbook,
    write_folder,
)
from tests.support import read_csv_folder, rows, write_tables

DAY = datetime(2020, 5, 1)
AMOUNTS_PAGE = make_pdf_page(
    (40, 700, b"Case"),
    (120, 700, b"Amount A"),
    (200, 700, b"Amount B"),
    (280, 700, b"Amount C"),
)
NOTE_PAGE = make_pdf_page((40, 700, b"Only a closing note"))


def raw_files(tmp_path, files: dict[str, bytes]) -> str:
    """Write the files to a ``raw_files`` table, with IDs starting at 1, and return the data directory."""
    records = [{"file_path": path, "file_bytes": data} for path, data in files.items()]
    return write_tables(tmp_path / "in", raw_files=records)


def make_data_workbook(*sheet_rows: list[str]) -> bytes:
    return make_workbook(
        {
            "Data": make_sheet_xml(list(sheet_rows)),
            "Notes": make_sheet_xml([["x"], ["ignored"]]),
        }
    )


def problems(output_dir) -> list[tuple[str, str]]:
    return sorted(
        (record["file_name"], record["problem"])
        for record in read_csv_folder(output_dir / "problems/files")
    )


def test_raw_files_can_be_stacked_and_then_transformed(spark, tmp_path):
    ohio_rows = [["banner"]] * 5 + [["InDate", "FolderName"], ["5/1/20", "Buckeye Co"]]
    files = {
        "ohio/folders 2020.xlsx": make_workbook({"S": make_sheet_xml(ohio_rows)}),
        "ohio/old.xls": b"\xd0\xcf\x11\xe0",
        "utah/amounts.pdf": make_pdf(
            AMOUNTS_PAGE,
            make_pdf_page((40, 700, b"U1"), (150, 700, b"200"), (310, 700, b"150")),
        ),
        "utah/dates-1.pdf": make_pdf(
            make_pdf_page((40, 700, b"U1"), (120, 700, b"5/1/20"))
        ),
        "utah/dates-2.pdf": make_pdf(
            make_pdf_page((40, 700, b"U1"), (120, 700, b"6/1/20"))
        ),
        "washington/a.csv": b"Banner\n\n\n\nAmount Claimed,Employer\n7,Fir Co\n",
        "wyoming/a.csv": b"Title\nOPENED DATE,CLOSED DATE,AMOUNT RECOVERED\n1/2/2020,5/1/2020,500\n",
    }
    raw_dir = write_folder(tmp_path / "raw", files)
    stacked_df = deliveries.stack_export_files(
        spark, "unused", str(tmp_path), files_dir=raw_dir
    )
    expected_kinds = ["folders"] * 7 + ["amounts"] * 2 + ["dates"] * 2 + ["claims"] * 6
    assert rows(stacked_df, "row_id", "file_kind") == list(enumerate(expected_kinds))
    assert problems(tmp_path / "stack_export_files") == [
        ("ohio/old.xls", "unexpected format: unknown")
    ]

    input_dir = write_tables(
        tmp_path / "in", export_rows=stacked_df.toArrow().to_pylist()
    )
    amount_columns = ("amount_claimed", "amount_assessed", "amount_paid")
    assert rows(
        transforms.transform_utah(spark, input_dir), "date_opened", *amount_columns
    ) == [(DAY, 200, None, 150)]
    assert rows(transforms.transform_ohio(spark, input_dir), "employer_name") == [
        ("Buckeye Co",)
    ]
    banner_sheets_df = transforms.transform_banner_sheets(spark, input_dir)
    assert rows(banner_sheets_df, "employer_name", "date_closed", *amount_columns) == [
        (None, DAY, None, None, 500),
        ("Fir Co", None, 7, None, None),
    ]


def test_pdf_tables_are_detected_from_text_positions(spark, tmp_path):
    table_page = make_pdf_page(
        (40, 760, b"A title that runs across all of the columns"),
        (40, 700, b"Case"),
        (120, 700, b"Name"),
        (264, 700, b"Amount"),
        (282, 686, b"$10"),
        (40, 686, b"U1"),
        (120, 686.5, b"Salt"),
        (150, 686, b"C"),
        (156, 686, b"o"),
        (40, 672, b"U2"),
        (246, 672, b"$1,000.00"),
        (40, 658, b"U3"),
        (140, 40, b"Page 1 of 2"),
    )
    pdf_bytes = make_pdf(table_page, NOTE_PAGE, b"/Fm1 Do")
    input_dir = raw_files(
        tmp_path, {"utah/a.pdf": pdf_bytes, "utah/b.pdf": pdf_bytes[:300]}
    )
    result = deliveries.extract_pdf_tables(spark, input_dir, str(tmp_path))
    assert rows(result, "file_id", "sheet_no", "row_no", "cells") == [
        (1, 0, 0, ["Case", "Name", "Amount"]),
        (1, 0, 1, ["U1", "Salt Co", "$10"]),
        (1, 0, 2, ["U2", None, "$1,000.00"]),
        (1, 0, 3, ["U3", None, None]),
    ]
    assert problems(tmp_path / "extract_pdf_tables") == [
        ("utah/a.pdf", "page without a table: 2"),
        ("utah/a.pdf", "page without a table: 3"),
        ("utah/a.pdf", "unread content: a form or image on page 3"),
        ("utah/b.pdf", "unreadable: ValueError: the file is cut off"),
    ]


def test_pdf_gap_thresholds_determine_cell_and_table_boundaries(spark, tmp_path):
    # Each character is 6 units wide at font size 10.
    table_page = make_pdf_page(
        (40, 741, b"Far title"),
        (40, 720, b"Near"),
        (40, 700, b"A"),
        (100, 700, b"B"),
        (116, 700, b"C"),
        (200, 700, b"D"),
        (230, 700, b"E"),
        (200, 686, b"Bridge"),
        (300, 672, b"Alone"),
    )
    result = deliveries.extract_pdf_tables(
        spark, raw_files(tmp_path, {"utah/a.pdf": make_pdf(table_page)})
    )
    assert [cells for _, cells in rows(result, "row_no", "cells")] == [
        ["Near", None, None, None, None],
        ["A", "B", "C", "D E", None],
        [None, None, None, "Bridge", None],
        [None, None, None, None, "Alone"],
    ]


def test_pdf_outside_state_folders_is_parsed_and_reported(spark, tmp_path):
    result = deliveries.extract_pdf_tables(
        spark,
        raw_files(tmp_path, {"misc/a.pdf": make_pdf(AMOUNTS_PAGE)}),
        str(tmp_path),
    )
    assert rows(result, "state_name", "row_no") == [(None, 0)]
    assert problems(tmp_path / "extract_pdf_tables") == [("misc/a.pdf", "no state")]


def test_strict_mode_raises_on_skipped_page(spark, tmp_path):
    with pytest.raises(DataQualityError, match="page without a table: 2"):
        deliveries.stack_export_files(
            spark,
            raw_files(tmp_path, {"utah/a.pdf": make_pdf(AMOUNTS_PAGE, NOTE_PAGE)}),
            strict=True,
        )


def test_audit_reports_status_of_every_delivered_file(spark, tmp_path):
    files = {
        "ohio/b.csv": b"a,,c\n\n1\n",
        "ohio/2021/a.CSV": b"a,,c\n\n1\n",
        "iowa/a.csv": b"a,,c\n\n1\n",
        "inbox/a.csv": b"",
        "ohio/empty.txt": b"",
        "ohio/letter.txt": b"Dear",
        "ohio/cut.xlsx": make_data_workbook(["a"])[:99],
        "new_york/two.xlsx": make_data_workbook(["a", "b"]),
        "colorado/none.html": b"<p>No rulings</p>",
        "utah/amounts.pdf": make_pdf(NOTE_PAGE, AMOUNTS_PAGE, b""),
        "utah/letter.pdf": make_pdf(NOTE_PAGE),
        "utah/cut.pdf": make_pdf(NOTE_PAGE)[:99],
        "hand/felony_thresholds.csv": b"a\n",
    }
    assert [
        row[2:]
        for row in rows(deliveries.audit_deliveries(spark, raw_files(tmp_path, files)))
    ] == [
        ("Ohio", "csv", "read", 1, 2, 3, None, 2),
        ("Ohio", "csv", "read", 1, 2, 3, None, None),
        ("Iowa", "csv", "read", 1, 2, 3, None, None),
        (None, "csv", "no_state", 0, 0, 0, None, None),
        ("Ohio", None, "empty", 0, 0, 0, None, None),
        ("Ohio", None, "unknown_format", 0, 0, 0, None, None),
        ("Ohio", "xlsx", "unreadable", 0, 0, 0, None, None),
        ("New York", "xlsx", "read", 2, 3, 4, None, None),
        ("Colorado", "html", "no_table", 0, 0, 0, None, None),
        ("Utah", "pdf", "read", 1, 1, 4, 2, None),
        ("Utah", "pdf", "no_table", 0, 0, 0, 1, None),
        ("Utah", "pdf", "unreadable", 0, 0, 0, None, None),
    ]


def test_texas_workbooks_are_cast_without_dropping_rows(spark, tmp_path):
    header = [
        "FK_VCMPLNT_STSCD",
        "WAGE_CLAIM_ID",
        "OWNER_CORP_NM",
        "DBA_NM",
        "FILG_DT",
        "STS_DT",
        "PAID",
    ]
    files = {
        "texas/b.xlsx": make_data_workbook(
            header,
            [" 950.00 ", "+7", " Star Co", "N/A", "soon", "", "5"],
            ["3000000000", "7.5"],
        ),
        "texas/a.xlsx": make_data_workbook(
            header + ["AWARDED"], ["1e3", ".0", *[""] * 5, "YES"]
        ),
        "texas/ledger.xlsx": make_data_workbook(
            ["PAID", "FILE_DATE", "CLAIMED", "AWARD_AM"], ["-5", "5/1/20", "$1k"]
        ),
        "texas/dates.xlsx": make_data_workbook(header, ["1"]),
    }
    result = deliveries.load_texas_workbooks(
        spark, raw_files(tmp_path, files), str(tmp_path)
    )
    assert rows(result) == [
        (1, 1, "claims", 7, " Star Co", None, "soon", None, None, 950, *[None] * 4),
        (1, 2, "claims", *[None] * 11),
        (2, 1, "claims", 0, *[None] * 4, "YES", *[None] * 5),
        (3, 1, "ledger", *[None] * 7, DAY, 1000, None, -5),
    ]
    output_dir = tmp_path / "load_texas_workbooks"
    claims = rows(
        spark.read.parquet(str(output_dir / "coded_claims.parquet")),
        "row_id",
        "wage_claim_id",
    )
    assert [claim_id for _, claim_id in claims] == [0, 7, None]
    assert rows(spark.read.parquet(str(output_dir / "amount_ledger.parquet"))) == [
        (DAY, 1000, None, -5)
    ]
    assert problems(output_dir) == [
        ("texas/b.xlsx", "missing column: AWARDED"),
        ("texas/dates.xlsx", "unexpected kind: dates"),
    ]


def test_lookup_files_are_joined_with_inferred_types(spark, tmp_path):
    files = {
        "hand/lookups/2.csv": b"Pop.,state_name,open,since,notes\n5,Ohio,Y,5/1/20,\n6,Ohio,no,,\nmany,,1,,\n",
        "hand/lookups/1.csv": b'state_name,Pop.\nOhio,"$1,200"\n,3\n',
        "hand/lookups/0.csv": b"state,rent\nOhio,1\n",
        "hand/lookups/3.csv": b"",
    }
    result = deliveries.join_lookup_files(
        spark, raw_files(tmp_path, files), str(tmp_path)
    )
    assert [row[2:] for row in rows(result.where("state_name = 'Ohio'"))] == [
        (1, 0, "Pop.", "text", "5", None, None, None),
        (1, 2, "open", "boolean", "Y", True, None, None),
        (1, 3, "since", "date", "5/1/20", None, None, DAY),
        (1, 4, "notes", "empty", None, None, None, None),
        (2, 1, "Pop.", "number", "$1,200", None, 1200, None),
    ]
    assert rows(result.where("row_no = 2"), "text_value") == [(None,)] * 4 + [("3",)]
    output_dir = tmp_path / "join_lookup_files"
    assert read_csv_folder(output_dir / "state_lookups")[0] == {
        "row_no": "1",
        "state_name": "Ohio",
        "Pop.": "1200.0",
        "Pop. #2": "5",
        "open": "true",
        "since": "2020-05-01 00:00:00",
        "notes": "",
    }
    assert problems(output_dir) == [
        ("hand/lookups/0.csv", "no state_name column"),
        ("hand/lookups/3.csv", "empty"),
    ]


def test_new_agencies_use_their_own_formats_and_value_maps(spark, tmp_path):
    value_maps_csv = b"""state_name,column_name,raw_label,canonical
Oregon,amount_claimed,nil,
Oregon,amount_claimed,nil,0
Oregon,violation_category,Other,drop
Oregon,date_opened,old,1/5/2020
Vermont,employer_name,withheld,drop
"""
    oregon_csv = b"""Lodged,Firm,Cents Claimed,Issue
 1/5/2020 ,A,1234,tips
2020-05-01,B,$5,
old,C,nil,
,D,,Other
,E,,?
"""
    files = {
        "oregon/a.csv": oregon_csv,
        "vermont/a.csv": b"Payer,Paid On,Sum Paid\nwithheld,5/1/20,$2k\n",
    }
    input_dir = raw_files(
        tmp_path, files | {"hand/new_agency_maps.csv": value_maps_csv}
    )
    result = deliveries.normalize_new_agencies(spark, input_dir, str(tmp_path))
    columns = (
        "file_id",
        "row_no",
        "employer_name",
        "date_opened",
        "amount_claimed",
        "date_paid",
        "amount_paid",
    )
    assert rows(result, *columns) == [
        (1, 1, "A", DAY, 12.34, None, None),
        (1, 2, "B", None, None, None, None),
        (1, 3, "C", DAY, 0, None, None),
        (2, 1, "drop", None, None, DAY, 2000),
    ]
    (rejected_row,) = read_csv_folder(
        tmp_path / "normalize_new_agencies/problems/rejected_rows"
    )
    assert rejected_row["employer_name"] == "E"
    files_with_invalid_map = files | {
        "hand/new_agency_maps.csv": value_maps_csv + b"Vermont,case_status,C,closed\n"
    }
    with pytest.raises(
        SettingsError, match="Vermont has a value map for unmapped case_status"
    ):
        deliveries.normalize_new_agencies(
            spark, raw_files(tmp_path, files_with_invalid_map)
        )


@pytest.mark.parametrize(
    "job",
    [
        "stack_export_files",
        "audit_deliveries",
        "load_texas_workbooks",
        "join_lookup_files",
        "normalize_new_agencies",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert getattr(deliveries, job)(spark, raw_files(tmp_path, {})).collect() == []
