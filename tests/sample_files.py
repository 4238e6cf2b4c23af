"""Helpers for building small XLSX workbooks and PDF files."""

import io
import os
import zipfile
import zlib
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 and 2 are a built-in and a custom date format. Style 3 is a number format whose
# date letters appear only in a quoted literal and a color code.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; usd&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def make_sheet_xml(rows: list[list[str]]) -> str:
    """Build worksheet row XML with inline strings and no cell references."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(c)) for c in row)}</row>"
        for row in rows
    )


def make_workbook(
    sheets: dict[str, str], shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for name, n in part_numbers.items()
    )
    relationships = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet{n}.xml"/>'
        for n in part_numbers.values()
    )
    parts = {
        "workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{date1904:d}"/><sheets>{sheet_elements}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    for name, xml in sheets.items():
        sheet = f"<worksheet {_MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
        parts[f"worksheets/sheet{part_numbers[name]}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under ``folder`` and return the folder path."""
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    return str(folder)


def make_pdf_page(*text_items: tuple[float, float, bytes]) -> bytes:
    """Build a PDF page content stream from ``(x, y, text)`` tuples."""
    return (
        b"BT /F1 10 Tf "
        + b" ".join(b"1 0 0 1 %g %g Tm (%s) Tj" % item for item in text_items)
        + b" ET"
    )


def make_pdf(*content_streams: bytes) -> bytes:
    """Build a PDF in the Courier font with one page per content stream.

    Objects are written in reverse order, and the font is stored in an object stream.
    """
    page_refs = b" ".join(b"%d 0 R" % (4 + 2 * n) for n in range(len(content_streams)))
    objects = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[%s]>>" % page_refs,
        b"<</Type/ObjStm/N 1/First 5>>stream\n99 0 <</Type/Font/BaseFont/Courier>>\nendstream",
    ]
    for content in content_streams:
        objects += [
            b"<</Type/Page/Resources<</Font<</F1 99 0 R>>>>/Contents[%d 0 R]>>"
            % (len(objects) + 2),
            b"<</Filter/FlateDecode>>stream\r\n%s\nendstream" % zlib.compress(content),
        ]
    body = b"".join(
        reversed([b"%d 0 obj %s endobj\n" % item for item in enumerate(objects, 1)])
    )
    return b"%PDF-1.4\n" + body + b"trailer <</Root 1 0 R>>\n%%EOF"


@contextmanager
def blanked(folder: Path):
    """Temporarily zero-fill all files, preserving sizes and timestamps, so that any read is detectable."""

    def overwrite_preserving_timestamps(path: Path, data: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(data)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {
        path: path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }
    for path, data in original_contents.items():
        overwrite_preserving_timestamps(path, bytes(len(data)))
    try:
        yield
    finally:
        for path, data in original_contents.items():
            overwrite_preserving_timestamps(path, data)
