"""Fuzz the input tables with edge-case values, duplicate keys and missing rows.

All of the corrupted values here are synthetic test data.
"""

import random
from datetime import datetime

from tests.support import make_arrow_table

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "N/A",
    "nan",
    "\xa0",
    "drop",
    "open",
    "closed",
    "paid",
    "tips",
    "Yes",
    " on ",
    "YES",
    "Vacated",
    "Notes",
    "Total",
    "tips,,overtime , tips",
    "a\nb",
    'say "hi", \\',
    "é\u2003",
    "0",
    "-5",
    "1.1k",
    "$900 to $1,000",
    "1.2.3",
    "12345678.9",
    " 7. ",
    "(5)",
    "1e3",
    "2020",
    "2021-03-14 02:30:00",
    "2021-02-30",
    "3/4/69",
    "1/2/2023 0:00",
    "9-mar-2021",
    "May 5, 1677",
    "20200229",
    "2020-01-01T24:00:00",
    "Sept",
    "feb",
    "Salem,\xa0MA",
    "Paris KY\n",
]
_EDGE_CASE_VALUES = {
    "string": EDGE_CASE_STRINGS,
    "double": [None, float("nan"), 0.0, -0.0, -12.5, 100.0, 500.0, 0.125, 1e6, 3e14],
    "timestamp[us]": [
        None,
        datetime(2021, 3, 14, 2, 30),
        datetime(1999, 12, 31, 23, 59, 59, 999999),
    ],
    "int64": [None, 1],
    "int32": [None, 950, 975],
}
_PROTECTED_COLUMNS = {
    "row_id",
    "line_no",
    "file_id",
    "sheet_no",
    "row_no",
    "file_kind",
    "file_name",
    "written_at",
    "column_name",
    "raw_label",
    "field_name",
    "lookup_name",
}
_EDGE_CASE_STATES = [
    "Texas",
    "New York",
    "Massachusetts",
    "Nebraska",
    "Guam",
    "texas",
    "NA",
]


def fuzz_tables(tables: dict[str, list[dict]], seed: int = 0) -> dict[str, list[dict]]:
    """Mutate about a tenth of the values and drop a few rows, preserving the tables' invariants."""
    rng = random.Random(seed)
    for name in tables.keys() - {"export_files", "raw_files"}:
        rng.seed(f"{seed}{name}")
        column_types = {
            field.name: str(field.type) for field in make_arrow_table(name, []).schema
        }
        for row in tables[name]:
            for column in row:
                if column == "cells":
                    row[column] = [
                        rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.08 else c
                        for c in row[column]
                    ]
                elif column in _PROTECTED_COLUMNS or rng.random() > 0.08:
                    continue
                elif column == "state_name":
                    row[column] = (
                        row[column]
                        if name == "export_rows"
                        else rng.choice(_EDGE_CASE_STATES)
                    )
                elif name == "violations" and column.endswith("uuid"):
                    row["case_uuid"] = rng.choice(
                        ["hot", "", rng.choice(tables[name])["case_uuid"]]
                    )
                else:
                    row[column] = rng.choice(_EDGE_CASE_VALUES[column_types[column]])
        tables[name] = rng.sample(tables[name], len(tables[name]) * 97 // 100)
    return tables
