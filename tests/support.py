"""Helpers for building small input tables and comparing results."""

import csv
import gzip
import io
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backpay.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_df(spark: SparkSession, data: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an input table from partial records. Missing values are null; a leading bigint ID auto-increments."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    if columns[0][1] == "bigint":
        records = [
            {columns[0][0]: row_number, **row}
            for row_number, row in enumerate(records, 1)
        ]
    return pa.Table.from_pylist(records, schema)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read all input tables from ``data_dir`` in the format ``write_tables`` accepts."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, leaving unspecified ones empty, and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_sheet_rows(
    state: str, cell_rows: list[list], file_id=1, sheet_no=0, **overrides
) -> list[dict]:
    """Build the ``export_rows`` records for one sheet."""
    defaults = {
        "state_name": state,
        "file_id": file_id,
        "sheet_no": sheet_no,
        "file_kind": "claims",
    }
    return [
        {**defaults, **overrides, "row_no": n, "cells": cells}
        for n, cells in enumerate(cell_rows)
    ]


def violations(*records: dict) -> list[dict]:
    """Build ``violations`` records, each defaulting to a separate Ohio case."""
    return [
        {"case_uuid": f"c{n}", "violation_uuid": f"v{n}", "state_name": "Ohio", **row}
        for n, row in enumerate(records)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> list:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}") if value == value else math.inf
        return _row_sort_key(value) if isinstance(value, list) else value

    return [(value is not None, normalize_value(value)) for value in row]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-11)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that a result has the same column names and rows as a DuckDB query."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).execute(sql)
    assert result.column_names == [column[0] for column in expected.description]
    assert_same_rows(
        [tuple(row.values()) for row in result.to_pylist()], expected.fetchall()
    )


def read_csv_folder(folder: Path) -> list[dict]:
    """Read the records of all plain and gzipped CSV part files under ``folder``, in file order."""
    records = []
    for path in sorted(folder.rglob("part-*")):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline=""
        ) as file:
            records += csv.DictReader(file)
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each part file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}
