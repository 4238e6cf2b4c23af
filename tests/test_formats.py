"""Tests for the CSV, HTML, XLSX and PDF parsers."""

import csv
import gzip
import html
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from backpay.sources.formats.delimited import parse_csv_rows, parse_csv_sheet
from backpay.sources.formats.pdf_text import extract_pdf_fragments
from backpay.sources.formats.web_page import parse_html_rows
from backpay.sources.formats.workbook import Workbook
from tests.sample_files import make_pdf, make_sheet_xml, make_workbook


def table_strategy(cell_strategy):
    return st.lists(
        st.lists(cell_strategy, min_size=3, max_size=3), min_size=1, max_size=5
    )


@given(table_strategy(st.text('a ,"\\\r\né')))
def test_csv_round_trip(table):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(table)
    assert list(parse_csv_rows(buffer.getvalue().encode(), blanks=())) == table


def test_csv_records_are_padded_or_truncated_to_header_width():
    data = '\ufeffa,b\r\n\n1\n"N/A", x ,extra\n""\nlone\rreturn,\\\n'.encode()
    expected = [
        ["a", "b"],
        ["1", None],
        [None, " x "],
        [None, None],
        ["lone\rreturn", "\\"],
    ]
    assert list(parse_csv_rows(data, blanks={"", "N/A"})) == expected


def test_csv_sheet_matches_equivalent_workbook():
    table = [["Banner"], [], ["a", "", "N/A", ""], ["", ""], ["1", " ", "3", "4", "5"]]
    csv_bytes = "\r\n".join(map(",".join, table)).encode()
    expected = list(Workbook(make_workbook({"S": make_sheet_xml(table)})).rows(0))
    assert (
        list(parse_csv_sheet(csv_bytes))
        == list(parse_csv_sheet(gzip.compress(csv_bytes), compressed=True))
        == expected
    )
    assert expected[1] == (2, ["a", None, "N/A"])


def test_csv_has_no_field_size_limit():
    assert list(parse_csv_rows(b"a\n" + b"x" * 200_000, blanks=()))[1] == [
        "x" * 200_000
    ]


@given(table_strategy(st.text('a<>&é"', min_size=1)))
def test_html_round_trip(table):
    html_rows = (
        "<tr>" + "".join(f"<td>{html.escape(cell)}</td>" for cell in row)
        for row in table
    )
    assert parse_html_rows(f"<table>{''.join(html_rows)}</table>".encode()) == table


def test_html_rowspan_and_colspan_repeat_cell_values():
    page = b"""<TABLE><tr><th colspan=2>a<th rowspan="3">b
        <tr><td rowspan=9 colspan=x>c</td><td>d</td><td>e</td><tr></table>"""
    assert parse_html_rows(page) == [
        ["a", "a", "b"],
        ["c", "d", "b", "e"],
        ["c", None, "b"],
    ]


def test_html_rowspan_is_limited_only_by_row_group_or_table():
    grouped_table = (
        b"<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>"
    )
    assert parse_html_rows(grouped_table) == [["a", "b"], ["a", "c"], ["d"]]
    assert parse_html_rows(b"<table><tr><td rowspan=70000>a" + b"<tr><td>b" * 69_999)[
        -1
    ] == ["a", "b"]


def test_html_colspan_is_expanded_or_rejected_but_never_truncated():
    assert len(parse_html_rows(b"<table><tr><td colspan=1500>a")[0]) == 1500
    with pytest.raises(ValueError, match="spans 999999999 columns"):
        parse_html_rows(b"<table><tr><td colspan=999999999>a")


def test_html_table_index_excludes_commented_out_and_nested_tables():
    page = b"""<!-- <table><tr><td>old</td></tr></table> --><table><caption>c</caption>
        <tr><td> a&nbsp;<b>&amp;</b><br/>b <table><tr><td>in</td></tr></table>side</td><td> </td>
        </table><table><tr><td>N/A</td></tr></table>"""
    assert parse_html_rows(page) == [["a & b inside", None]]
    assert parse_html_rows(page, table_no=1) == [["N/A"]]
    assert parse_html_rows(page, table_no=2) == []


@given(table_strategy(st.text("a <&é\n", min_size=1)))
def test_workbook_round_trip(table):
    assert list(Workbook(make_workbook({"S": make_sheet_xml(table)})).rows(0)) == list(
        enumerate(table)
    )


def test_workbook_cell_types():
    shared_strings = (
        "<si><r><t>Ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    xml = """<row r="2"><c r="A2" t="s"><v>1</v></c></row><row r="5">
        <c r="B5" t="s"><v>0</v></c><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c>
        <c><f>1+1</f><v>2.50</v></c><c s="3"><v>44000</v></c><c r="AA5" s="1"/></row>"""
    workbook = Workbook(make_workbook({"Cover": "", "Data": xml}, shared_strings))
    assert workbook.sheet_names == ["Cover", "Data"]
    assert list(workbook.rows(1)) == [
        (4, [None, "Rich ", "FALSE", "#N/A", "2.50", "44000"])
    ]


def test_workbook_date_systems():
    xml = '<row><c s="1"><v>43831.9999999</v></c><c s="2"><v>1.5</v></c><c s="1"><v>1e9</v></c></row>'
    workbook_1900, workbook_1904 = (
        Workbook(make_workbook({"S": xml}, date1904=flag)) for flag in (False, True)
    )
    assert next(workbook_1900.rows(0))[1] == [
        "2020-01-02 00:00:00",
        "1900-01-01 12:00:00",
        "1e9",
    ]
    assert next(workbook_1904.rows(0))[1] == [
        "2024-01-03 00:00:00",
        "1904-01-02 12:00:00",
        "1e9",
    ]


def test_pdf_text_positions():
    first_page = (
        rb"q 2 0 0 2 10 0 cm BT /F1 5 Tf 7 TL 20 50 Td (a\(\351\\) Tj (b(c)) ' ET Q"
    )
    second_page = b"BT /F1 1 Tf 10 0 0 10 0 30 Tm [(x) -2000 <79>] TJ 1 -2 TD (z) Tj ET"
    assert list(extract_pdf_fragments(make_pdf(first_page, second_page))) == [
        (0, 50, 74, 100, 10, "a(é\\"),
        (0, 50, 74, 86, 10, "b(c)"),
        (1, 0, 6, 30, 10, "x"),
        (1, 26, 32, 30, 10, "y"),
        (1, 10, 16, 10, 10, "z"),
    ]


def test_pdf_unsupported_content_is_reported():
    unsupported_page = b"BT /F1 10 Tf 0 1 -1 0 9 9 Tm (a) Tj (b) Tj ET /Fm1 Do"
    assert list(extract_pdf_fragments(make_pdf(unsupported_page))) == [
        (0, None, None, None, None, None),
        "unread content: rotated text on page 1",
        "unread content: a form or image on page 1",
    ]
