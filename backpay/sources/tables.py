"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bit_xor,
    col,
    concat,
    count,
    from_json,
    inline,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from backpay.errors import SettingsError
from backpay.functions.conditions import first_match
from backpay.schema import CANONICAL_SCHEMA
from backpay.sources.storage import compute_fingerprint

_CANONICAL_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA
)
_CANONICAL_STRING_DDL = ", ".join(f"{name} string" for name in CANONICAL_SCHEMA.names)
_RENT_COLUMNS_DDL = ", ".join(
    f"fair_market_rent_{bedrooms}br string" for bedrooms in range(5)
)
_MISSING_COLUMN_SENTINEL = "(backpay: this column is not in the file)"

SCHEMAS = {
    "violations": f"row_id bigint, {_CANONICAL_DDL}",
    "state_outputs": (
        f"row_id bigint, file_name string, written_at timestamp_ntz, {_CANONICAL_STRING_DDL}"
    ),
    "claim_rows": (
        "row_id bigint, received_at timestamp_ntz, state_name string, employer string, dba string, "
        "city string, raw_category string, raw_status string, raw_opened string, "
        "raw_paid_date string, raw_closed string, raw_claimed string, raw_assessed string, "
        "raw_paid string, paid_in_full string"
    ),
    "export_rows": (
        "row_id bigint, file_id bigint, state_name string, file_kind string, sheet_no int, "
        "sheet_name string, row_no bigint, cells array<string>"
    ),
    "export_files": (
        "file_id bigint, state_name string, file_name string, file_format string, file_bytes binary"
    ),
    "raw_files": "file_id bigint, file_path string, file_bytes binary",
    "coded_claims": (
        "row_id bigint, wage_claim_id bigint, owner_corp_nm string, dba_nm string, filg_dt string, "
        "sts_dt string, awarded string, fk_vcmplnt_stscd int"
    ),
    "amount_ledger": "file_date timestamp_ntz, claimed double, award_am double, paid double",
    "value_maps": (
        "line_no bigint, state_name string, column_name string, raw_label string, canonical string"
    ),
    "felony_thresholds": (
        "line_no bigint, state_name string, felony_theft_threshold string, year_last_updated string"
    ),
    "state_rents": f"line_no bigint, state_name string, {_RENT_COLUMNS_DDL}, est_population string",
    "state_facts": (
        "line_no bigint, lookup_name string, state_name string, field_name string, "
        "field_value string"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any undeclared partition columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    column_defs = SCHEMAS[name].split(", ")
    return (
        df
        if len(df.columns) == len(column_defs)
        else df.select(*(c.split()[0] for c in column_defs))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    If a file is missing one of the ``required`` string columns, the stream fails instead of reading nulls.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    for column in required:
        # Parquet readers substitute this default when the column is missing from a file.
        schema[column].metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. The braces form a glob that also matches a single file.
    df = reader.parquet(get_table_path(data_dir, f"{{{name}}}"))
    missing_column = first_match(
        (col(column) == _MISSING_COLUMN_SENTINEL, column) for column in required
    )
    message = concat(
        lit("missing column "), missing_column, lit(" in "), col("_metadata.file_path")
    )
    return (
        df.where(isnull(assert_true(isnull(missing_column), message)))
        if required
        else df
    )


def build_literal_array(
    records: Iterable[Mapping[str, object]], schema_ddl: str
) -> Column:
    """Build a literal array of structs from a small set of records."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema_ddl}>>")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so that reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(build_literal_array(records, schema_ddl))
    )


def tables_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Fingerprint the tables' files by path, size and modification time, without reading their contents."""
    paths = [get_table_path(data_dir, name) for name in names]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return compute_fingerprint(*files.agg(count("*"), digest).first())


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, as in ``Amt. Paid``."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SettingsError`` if the DataFrame is missing any of the given columns."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise SettingsError(f"missing columns: {', '.join(missing)}")
