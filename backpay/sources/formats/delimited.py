"""Streaming CSV parsers that never hold a fully decompressed file in memory."""

import csv
import gzip
import io
import re
from collections.abc import Container, Iterator

# Only LF and CRLF terminate a record, but the csv module also treats a lone CR as a terminator. Lone CRs
# are therefore temporarily replaced with a placeholder that cannot occur in valid UTF-8.
_LONE_CR = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"
_MAX_FIELD_SIZE = 2**31 - 1


def _records(data: bytes, compressed: bool) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    stream = gzip.open(io.BytesIO(data)) if compressed else io.BytesIO(data)
    lines = io.TextIOWrapper(stream, "utf-8-sig", newline="\n")
    reached_eof = False

    def iter_lines() -> Iterator[str]:
        nonlocal reached_eof
        yield from (_LONE_CR.sub(_CR_PLACEHOLDER, line) for line in lines)
        reached_eof = True

    for record in csv.reader(iter_lines()):
        # The reader only reads ahead inside a quoted field, so reaching EOF here means an unclosed quote.
        if reached_eof:
            raise csv.Error("it ends inside quotes")
        yield [field.replace(_CR_PLACEHOLDER, "\r") for field in record]


def parse_csv_rows(
    data: bytes, blanks: Container[str], compressed: bool = False
) -> Iterator[list[str | None]]:
    """Yield the records of a UTF-8 CSV file, padded or truncated to the header width, skipping empty lines."""
    width = None
    for record in filter(None, _records(data, compressed)):
        width = width or len(record)
        cells = [None if field in blanks else field for field in record[:width]]
        yield cells + [None] * (width - len(cells))


def parse_csv_sheet(
    data: bytes, compressed: bool = False
) -> Iterator[tuple[int, list[str | None]]]:
    """Parse a spreadsheet exported as CSV into the same rows its workbook would produce.

    Rows are not truncated to the width of the first line, and blank tokens are preserved. Empty lines
    are skipped but still count toward row numbers, so a header at a fixed row keeps its position.
    """
    for row_no, record in enumerate(_records(data, compressed)):
        while record and not record[-1]:
            record.pop()
        if record:
            yield row_no, [field or None for field in record]
