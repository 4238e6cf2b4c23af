"""Map raw agency labels to the canonical vocabularies."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    split,
    struct,
    when,
)

from backpay.functions.text import strip
from backpay.operators.joins import LookupTable
from backpay.operators.ordered import number_sorted
from backpay.sources.tables import named

# Sentinel target in a value map that marks a row for removal.
DROP_LABEL = "drop"

MAP_KEY = ("state_name", "column_name", "raw_label")


def get_latest_entries(value_maps: DataFrame) -> DataFrame:
    """Deduplicate entries by ``MAP_KEY``, keeping the highest ``line_no``. Empty targets become null."""
    canonical = nullif(max_by("canonical", "line_no"), lit(""))
    return value_maps.groupBy(*MAP_KEY).agg(canonical.alias("canonical"))


class ValueMaps:
    """Lookup over the manually maintained label mappings of all states."""

    def __init__(self, value_maps: DataFrame):
        self._lookup = LookupTable(
            get_latest_entries(value_maps).withColumn("is_mapped", lit(True)), MAP_KEY
        )
        self.entries = self._lookup.table

    def look_up(self, labels: DataFrame) -> DataFrame:
        """Add ``canonical`` and ``is_mapped`` to rows that have the ``MAP_KEY`` columns."""
        return self._lookup.attach_to(labels).fillna({"is_mapped": False})

    def translated_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the given canonical columns that have a mapping in at least one state."""
        mapped_columns = self.entries.where(col("column_name").isin(*columns)).select(
            "column_name"
        )
        return sorted(name for (name,) in mapped_columns.distinct().collect())

    def add_entry(
        self, df: DataFrame, column: str, raw_label: Column, output_col: str
    ) -> DataFrame:
        """Add the struct ``output_col`` with ``is_mapped`` and ``canonical`` for a raw label of ``column``."""
        keyed = df.withColumns({"column_name": lit(column), "raw_label": raw_label})
        entry = struct("is_mapped", "canonical").alias(output_col)
        return self._lookup.attach_to(keyed).select(*map(named, df.columns), entry)

    def recode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace exact matches with their canonical label. Unmapped labels pass through for validation to catch."""
        keyed = df.withColumns({"column_name": lit(column), "raw_label": col(column)})
        label = when(col("is_mapped"), col("canonical")).otherwise(col(column))
        other_columns = (name for name in df.columns if name != column)
        return self._lookup.attach_to(keyed).select(*other_columns, label.alias(column))


def count_labels(occurrences: DataFrame, value_maps: ValueMaps) -> DataFrame:
    """Return each distinct label with its occurrence count, mapping status and 1-based sort position."""
    counts = occurrences.groupBy(*MAP_KEY).agg(count("*").alias("n_uses"))
    numbered = number_sorted(
        counts, ["state_name", "column_name"], ["raw_label"], "sort_no"
    )
    sort_no = (col("sort_no") + 1).alias("sort_no")
    return value_maps.look_up(numbered).select(*MAP_KEY, "n_uses", "is_mapped", sort_no)


def split_list(text: Column, delimiter: str | None) -> Column:
    """Split delimited text into an array, keeping empty items. Return null if no delimiter is given."""
    return (
        split(text, re.escape(delimiter))
        if delimiter
        else lit(None).cast("array<string>")
    )


def explode_items(df: DataFrame, column: str, items: Column) -> DataFrame:
    """Explode ``items`` into rows, with the stripped item in ``column`` and its 0-based index in ``piece``.

    Rows where ``items`` is null keep their original value and get ``piece`` 0.
    """
    exploded = df.select("*", posexplode_outer(items).alias("piece", "_item"))
    updates = {
        column: coalesce(strip(col("_item")), column),
        "piece": coalesce("piece", lit(0)),
    }
    return exploded.withColumns(updates).drop("_item")
