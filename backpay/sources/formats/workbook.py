"""Read XLSX workbooks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# The parts of a format code that are literal text or that set a color, condition or locale.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")
_MAX_COLUMNS = 16_384


class Workbook:
    """An open XLSX workbook. ``sheet_names`` lists its sheets in tab order."""

    def __init__(self, data: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(data))
        workbook = self._xml("xl/workbook.xml")
        self._ns = workbook.tag.removesuffix("workbook")
        relationships = list(self._xml("xl/_rels/workbook.xml.rels"))
        paths_by_id = {
            rel.get("Id"): posixpath.join("xl", rel.attrib["Target"])
            for rel in relationships
        }
        paths_by_type = {
            posixpath.basename(rel.get("Type", "")): paths_by_id[rel.get("Id")]
            for rel in relationships
        }

        sheets = workbook.findall("{*}sheets/{*}sheet")
        self.sheet_names = [sheet.get("name") for sheet in sheets]
        self._sheet_paths = [
            paths_by_id[v]
            for sheet in sheets
            for k, v in sheet.items()
            if k.endswith("}id")
        ]
        self._is_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        shared_strings = self._xml(
            paths_by_type.get("sharedStrings", "xl/sharedStrings.xml"), optional=True
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._date_styles = _date_styles(
            self._xml(paths_by_type.get("styles", "xl/styles.xml"), True)
        )

    def rows(self, sheet_no: int) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the zero-based row number and cell values of each non-empty row in a sheet."""
        row_no = -1
        parse_column = cache(_parse_column_letters)
        for _, row in ElementTree.iterparse(self._open(self._sheet_paths[sheet_no])):
            if row.tag != f"{self._ns}row":
                continue
            row_no = int(row.get("r", row_no + 2)) - 1
            values, column = {}, -1
            for cell in row.iter(f"{self._ns}c"):
                letters = cell.get("r", "").rstrip("0123456789")
                column = parse_column(letters) if letters else column + 1
                if value := self._value(cell):
                    values[column] = value
            row.clear()
            if values:
                yield row_no, [values.get(column) for column in range(max(values) + 1)]

    def _open(self, path: str):
        return self._archive.open(posixpath.normpath(path).lstrip("/"))

    def _xml(self, path: str, optional: bool = False) -> ElementTree.Element:
        if optional and path.lstrip("/") not in self._archive.namelist():
            return ElementTree.Element("absent")
        return ElementTree.parse(self._open(path)).getroot()

    def _text(self, item: ElementTree.Element) -> str:
        """Return a string item's plain text and rich text runs, excluding phonetic hints."""
        text = item.findtext(f"{self._ns}t", "")
        for run in item.findall(f"{self._ns}r"):
            text += run.findtext(f"{self._ns}t", "")
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._ns}is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._date(raw_value)
        return raw_value

    def _date(self, stored: str) -> str:
        try:
            serial = float(stored)
            # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = (
                (1904, 1, 1) if self._is_1904 else (1899, 12, 31 if serial < 60 else 30)
            )
            return (
                datetime(*epoch) + timedelta(seconds=round(serial * 86_400))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return stored


def _parse_column_letters(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"bad column {letters}")
    return number - 1


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the styles with a date or time format, as strings to match cell attributes."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", format_code.lower())
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }
