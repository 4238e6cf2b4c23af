"""Declarative definitions of agency exports, and helpers to read multiple exports in one pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, when

from backpay.functions.conditions import all_of, first_match
from backpay.operators.layout import (
    HEADER_COLUMN,
    SHEET_KEY,
    attach_header,
    extract_fields,
    find_header_positions,
)
from backpay.sources.files import DecodeOptions


@dataclass(frozen=True)
class SheetLayout:
    """Column mapping and header location for one type of sheet.

    Attributes:
        columns: maps each field to its header or, if headers are unreliable, to its column index.
        header_row: zero-based index of the header row. Records start on the next row.
        where: equality filters on grid columns, such as ``file_kind``, that select this layout.
        header_holds: a header name that distinguishes this layout from those listed after it.
    """

    columns: Mapping[str, str] | Mapping[str, int]
    header_row: int = 0
    where: Mapping[str, object] = field(default_factory=dict)
    header_holds: str | None = None

    @property
    def is_positional(self) -> bool:
        """Whether the fields are mapped by column index."""
        return all(isinstance(column_ref, int) for column_ref in self.columns.values())


class ExtractResult(NamedTuple):
    """Raw records with canonical column names, plus problems for files that could not be processed."""

    records: DataFrame
    problems: DataFrame | None = None


@dataclass(frozen=True)
class Reader:
    """Extracts records from an input table. Recipes that share a reader are read together."""

    table: str
    extract: Callable[[DataFrame, Sequence["Recipe"]], ExtractResult]
    key: tuple[str, ...] = ("row_id",)


@dataclass(frozen=True)
class Recipe:
    """Ingestion configuration for one state's export.

    Attributes:
        keep: returns the filter condition that rows must satisfy.
        derive: returns string-typed expressions for derived columns, keyed by column name.
        delimiter: the category separator, if the agency lists multiple categories in one cell.
        paid_flag: the column that indicates whether a case was paid in full.
        decoding: options for decoding each file, if the export arrives as raw files.
    """

    state: str
    reader: Reader
    layouts: Sequence[SheetLayout] = ()
    keep: Callable[[], Column] | None = None
    derive: Callable[[], Mapping[str, Column]] | None = None
    delimiter: str | None = None
    paid_flag: str | None = None
    decoding: DecodeOptions | None = None


def read_sheets(
    grid: DataFrame,
    recipes: Sequence[Recipe],
    scope: Sequence[str] = SHEET_KEY,
    raw: bool = False,
) -> DataFrame:
    """Return the data rows below the headers, with a string column for each field in any layout.

    Blank cells become null unless ``raw`` is set. If ``scope`` is the file key, the first sheet's
    header applies to every sheet in the file.
    """
    layouts = [
        (
            all_of(
                col(k) == v for k, v in {"state_name": r.state, **layout.where}.items()
            ),
            layout,
        )
        for r in recipes
        for layout in r.layouts
    ]
    fields = list(
        dict.fromkeys(name for _, layout in layouts for name in layout.columns)
    )
    by_position, by_header = [], []
    for condition, layout in layouts:
        if layout.header_holds:
            condition &= array_contains("cells", layout.header_holds)
        column_refs = lit([layout.columns.get(name) for name in fields])
        (by_position if layout.is_positional else by_header).append(
            (condition, column_refs)
        )

    header_row = first_match(
        (condition, layout.header_row) for condition, layout in layouts
    )
    if "sheet_no" not in scope:
        header_row = when(col("sheet_no") == 0, header_row).otherwise(-1)
    row_no = col("row_no")
    if by_header:
        positions = find_header_positions(first_match(by_header), col("cells"))
        grid = attach_header(grid, row_no == header_row, positions, scope)
    positions = first_match(by_position, col(HEADER_COLUMN) if by_header else None)
    return extract_fields(grid.where(row_no > header_row), fields, positions, raw)


def apply_rules(records: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Apply each recipe's ``keep`` filter and then its ``derive`` expressions to its state's rows."""
    state = col("state_name")
    row_filter = first_match(
        ((state == r.state, r.keep()) for r in recipes if r.keep), True
    )
    derived: dict[str, list[tuple[Column, Column]]] = {}
    for recipe in recipes:
        for name, value in recipe.derive().items() if recipe.derive else ():
            derived.setdefault(name, []).append((state == recipe.state, value))
    return records.where(row_filter).withColumns(
        {
            name: first_match(rules, col(name) if name in records.columns else None)
            for name, rules in derived.items()
        }
    )
