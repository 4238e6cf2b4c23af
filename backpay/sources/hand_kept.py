"""Read the manually maintained reference CSVs: state lookups, felony thresholds and value mappings."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from backpay.errors import SettingsError
from backpay.operators.joins import join_materialized
from backpay.operators.layout import (
    HEADER_COLUMN,
    attach_header,
    cell,
    extract_fields,
    find_header_positions,
)
from backpay.operators.ordered import keep_first
from backpay.operators.profile import PARSERS, infer_types
from backpay.sources.files import (
    CSV_FORMATS,
    DecodeOptions,
    decode_files,
    get_decoded_rows,
    get_file_problems,
)
from backpay.sources.raw_files import REFERENCE_DIR, is_under_folder
from backpay.sources.stacking import DecodedFiles
from backpay.sources.storage import materialize
from backpay.sources.tables import build_literal_array

LOOKUPS_DIR = f"{REFERENCE_DIR}lookups/"
FELONY_THRESHOLDS_PATH = f"{REFERENCE_DIR}felony_thresholds.csv"
NEW_AGENCY_MAPS_PATH = f"{REFERENCE_DIR}new_agency_maps.csv"

# The spreadsheet column limit.
_MAX_FIELDS = 16_384
_FIELD_SCHEMA = "file_id bigint, column_no int, field_name string, field_type string"
_VALUE_COLUMNS = {
    "boolean": "flag_value",
    "number": "number_value",
    "date": "date_value",
}


def _decode(files: DataFrame) -> DecodedFiles:
    decoded = materialize(decode_files(files, DecodeOptions(CSV_FORMATS)), "hand-kept")
    return DecodedFiles(
        get_decoded_rows(decoded).drop("state_name"), get_file_problems(decoded)
    )


def read_reference_file(
    files: DataFrame, path: str, columns: Sequence[str]
) -> DecodedFiles:
    """Read ``columns`` from the file at ``path`` as strings, with a ``line_no`` that sorts in file order."""
    rows, problems = _decode(files.where(col("file_name") == path))
    positions = find_header_positions(lit(list(columns)), col("cells"))
    rows_with_header = attach_header(
        rows, col("row_no") == 0, positions, ["file_id", "sheet_no"]
    )
    records = extract_fields(
        rows_with_header.where(col("row_no") > 0), columns, col(HEADER_COLUMN)
    )
    return DecodedFiles(
        records.select(struct("file_id", "row_no").alias("line_no"), *columns), problems
    )


class JoinedLookups:
    """All CSV files under ``LOOKUPS_DIR``, joined on ``state_name``.

    The first file by path is the base table. Each of its records is left-joined to the first record
    for the same state in every other file. ``fields`` lists the non-key columns in file and column
    order, each with a type inferred from all its values. ``problems`` lists the skipped files.
    """

    def __init__(self, files: DataFrame):
        files = files.where(is_under_folder(LOOKUPS_DIR))
        rows, decode_problems = _decode(files)
        key_index = (
            (array_position("cells", "state_name") - 1).cast("int").alias("key_no")
        )
        headers = rows.where(col("row_no") == 0).select("file_id", "cells", key_index)
        headers = materialize(
            headers.join(files.select("file_id", "file_name"), "file_id"), "headers"
        )
        missing_key = headers.where(col("key_no") < 0).withColumn(
            "problem", lit("no state_name column")
        )
        self.problems = decode_problems.unionByName(
            missing_key.drop("cells", "key_no"), allowMissingColumns=True
        )

        valid_headers = headers.where(col("key_no") >= 0)
        records = (
            join_materialized(
                rows.where(col("row_no") > 0),
                valid_headers.select("file_id", "key_no"),
                ["file_id"],
            )
            .dropna(subset="key_no")
            .select(
                "file_id", "row_no", cell(col("key_no")).alias("state_name"), "cells"
            )
        )
        self.fields = _infer_fields(valid_headers, records)
        self._base = valid_headers.agg(
            min_by("file_id", struct("file_name", "file_id"))
        ).first()[0]
        is_base = col("file_id") == lit(self._base)
        other_lookups = (
            keep_first(records.where(~is_base), ["file_id", "state_name"], "row_no")
            .groupBy("state_name")
            .agg(
                map_from_entries(collect_list(struct("file_id", "cells"))).alias(
                    "others"
                )
            )
        )
        self._records = (
            records.where(is_base)
            .drop("file_id")
            .join(other_lookups, "state_name", "left")
        )

    def _text(self, file_id: Column, column_no: Column) -> Column:
        matched_cells = try_element_at("others", file_id.cast("bigint"))
        return get(
            when(file_id == lit(self._base), col("cells")).otherwise(matched_cells),
            column_no,
        )

    def cells(self) -> DataFrame:
        """Return one row per base record and field, with the value as text and in the column for its type."""
        fields = build_literal_array(
            (field.asDict() for field in self.fields), _FIELD_SCHEMA
        )
        text = self._text(col("file_id"), col("column_no"))
        typed_columns = {
            name: when(
                col("field_type") == field_type, PARSERS[field_type](col("text_value"))
            )
            for field_type, name in _VALUE_COLUMNS.items()
        }
        exploded = self._records.select(
            "row_no", "state_name", "cells", "others", inline(fields)
        )
        return (
            exploded.withColumn("text_value", text)
            .withColumns(typed_columns)
            .drop("cells", "others")
        )

    def table(self) -> DataFrame:
        """Return one row per base record and one typed column per field. Duplicate names get ``#2``, ``#3``, etc."""
        name_counts = Counter(["row_no", "state_name"])
        columns = []
        for field in self.fields:
            name = field.field_name or "unnamed"
            name_counts[name.lower()] += 1
            suffix = (
                f" #{name_counts[name.lower()]}"
                if name_counts[name.lower()] > 1
                else ""
            )
            text = self._text(lit(field.file_id), lit(field.column_no))
            typed_value = (
                PARSERS[field.field_type](text) if field.field_type in PARSERS else text
            )
            columns.append(typed_value.alias(name + suffix))
        return self._records.select("row_no", "state_name", *columns)

    def texts(self, names: Sequence[str]) -> DataFrame:
        """Return one row per base record with the first field matching each name as text, or null if none does."""
        positions = {
            field.field_name: (field.file_id, field.column_no)
            for field in reversed(self.fields)
        }
        columns = (
            self._text(*map(lit, positions.get(name, (None, -1)))).alias(name)
            for name in names
        )
        return self._records.select(
            col("row_no").alias("line_no"), "state_name", *columns
        )


def _infer_fields(headers: DataFrame, records: DataFrame) -> list:
    cells = records.select("file_id", posexplode("cells").alias("column_no", "text"))
    field_type = coalesce("inferred_type", lit("empty")).alias("field_type")
    fields = (
        headers.select("*", posexplode("cells").alias("column_no", "field_name"))
        .where(col("column_no") != col("key_no"))
        .join(
            infer_types(cells, ["text"], by=["file_id", "column_no"]),
            ["file_id", "column_no"],
            "left",
        )
        .orderBy("file_name", "file_id", "column_no")
        .select("file_id", "column_no", "field_name", field_type)
        .take(_MAX_FIELDS + 1)
    )
    if len(fields) > _MAX_FIELDS:
        raise SettingsError(f"the lookups have more than {_MAX_FIELDS} columns in all")
    return fields
