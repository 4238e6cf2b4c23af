"""Corpus table readers and column expressions shared by several operators."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)

from backpay.sources.storage import file_size
from backpay.sources.tables import named, get_table_path

_MIN_TASK_BYTES = 256 << 10
_MAX_TASK_BYTES = 16 << 20
_INPUT_PREFIX = "given_"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files to use idle cores. Larger tables are returned unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(files) >= n_cores:
        return df
    n_bytes = sum(file_size(spark, file) for file in files)
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > len(files) and n_bytes <= n_cores * _MAX_TASK_BYTES
        else df
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but equivalent only on pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions, in linear time.

    The array is bound to a lambda variable first. Otherwise, a filter on the result would make Spark
    inline the array expression and re-evaluate it for every element.
    """

    def remove(array: Column) -> Column:
        all_positions = transform(array, lambda _, position: position)
        return transform(
            array_except(all_positions, positions), lambda position: array[position]
        )

    return transform(F.array(items), remove)[0]


def prefix_input_columns(df: DataFrame) -> list[Column]:
    """Alias the input columns as ``given_<name>`` to avoid name collisions with intermediate columns.

    Unlike struct fields, unused top-level columns are pruned before a shuffle.
    """
    return [named(name).alias(_INPUT_PREFIX + name) for name in df.columns]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null), a ``row_key`` derived from both, and the prefixed input columns."""
    text = coalesce("text", lit(""))
    row_key = concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64(text)))
    return docs.select(
        "doc_id",
        text.alias("text"),
        row_key.alias("row_key"),
        *prefix_input_columns(docs)
    )


def unpack_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the prefixed input columns and append ``new_columns``, replacing inputs of the same name."""
    input_names = (
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    )
    retained = [name for name in input_names if name.lower() not in new_columns]
    # Rename after the select, as a lambda would resolve a name to a lateral alias instead of the intermediate column.
    return df.select(
        *(named(_INPUT_PREFIX + name) for name in retained), *new_columns.values()
    ).toDF(*retained, *new_columns)
