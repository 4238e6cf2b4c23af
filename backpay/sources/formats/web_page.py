"""Parse tables from HTML pages."""

import re
from bisect import bisect_right
from html.parser import HTMLParser

# Python's \s also matches four control characters that are not Unicode whitespace.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

# The spreadsheet column limit. A page with a larger colspan is treated as malformed.
_MAX_COLUMN_SPAN = 16_384

_Cell = tuple[list[str], int, int]


def _span(attributes: list[tuple[str, str | None]], name: str) -> int:
    value = next((value or "" for key, value in attributes if key == name), "").strip()
    return int(value) if value.isdecimal() else 1


class _TableParser(HTMLParser):
    """Collects the text, colspan and rowspan of each cell in one top-level table.

    ``group_ends`` holds the number of rows before each row group (thead, tbody, tfoot) boundary.
    """

    def __init__(self, table_no: int):
        super().__init__()
        self.tables_ahead = table_no + 1
        self.depth = 0
        self.rows: list[list[_Cell]] = []
        self.group_ends: list[int] = []
        self.in_row = self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables_ahead -= self.depth == 0
            self.depth += 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in ("thead", "tbody", "tfoot"):
            self.handle_endtag(tag)
        elif tag in ("tr", "td", "th") and self.depth == 1 and self.tables_ahead == 0:
            if tag == "tr" or not self.in_row:
                self.rows.append([])
            self.in_row, self.in_cell = True, tag != "tr"
            if self.in_cell:
                self.rows[-1].append(
                    ([], _span(attrs, "colspan"), _span(attrs, "rowspan"))
                )

    def handle_endtag(self, tag):
        if self.depth == 1 and tag in ("td", "th"):
            self.in_cell = False
        elif self.depth == 1 and tag in ("tr", "thead", "tbody", "tfoot", "table"):
            self.in_row = self.in_cell = False
            if tag != "tr":
                self.group_ends.append(len(self.rows))
        if tag == "table" and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1][0].append(data)


def parse_html_rows(data: bytes, table_no: int = 0) -> list[list[str | None]]:
    """Return the rows of one table in a UTF-8 page, repeating merged cells in every position they span.

    A rowspan is clipped to the end of the table. A rowspan of zero extends to the end of its row group.
    """
    parser = _TableParser(table_no)
    parser.feed(data.decode("utf-8-sig"))
    parser.close()
    grid: list[dict[int, str | None]] = [{} for _ in parser.rows]
    group_ends = [*parser.group_ends, len(grid)]
    for row_no, cells in enumerate(parser.rows):
        column = 0
        for text_parts, colspan, rowspan in cells:
            if colspan > _MAX_COLUMN_SPAN:
                raise ValueError(f"a cell spans {colspan} columns")
            end_row = (
                row_no + rowspan
                if rowspan
                else group_ends[bisect_right(group_ends, row_no)]
            )
            text = _WHITE_SPACE.sub(" ", "".join(text_parts)).strip(" ") or None
            while column in grid[row_no]:
                column += 1
            for row in grid[row_no:end_row]:
                row.update(dict.fromkeys(range(column, column + max(colspan, 1)), text))
    return [
        [row.get(column) for column in range(max(row, default=-1) + 1)] for row in grid
    ]
