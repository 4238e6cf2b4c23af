"""Tables bucketed and sorted by key, so that deduplicating on that key needs no shuffle.

The directory is plain Parquet for any reader. A small metadata file records the bucket spec, which Spark
would otherwise keep only in a metastore, so that later sessions can use it.

Each bucket is read by a single task. To avoid skew, only the first row of a hot key is stored in its
bucket; the remaining rows go to splittable overflow files.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from backpay.errors import SettingsError
from backpay.functions.conditions import is_true
from backpay.operators import joins
from backpay.operators.ordered import keep_first
from backpay.session import run_concurrently
from backpay.sources.storage import (
    exists,
    qualify_path,
    is_folder,
    is_missing_or_empty,
    materialize,
    read_text,
    write_text,
)

ROWS_PER_BUCKET = 2_000_000
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000

_LAYOUT = "_buckets.json"
_BUCKETED = "stored=in_buckets"
_OVERFLOW = "stored=aside"


def write_bucketed(
    df: DataFrame, path: str, key: str, order: str, mode: str = "errorifexists"
) -> None:
    """Write a table bucketed by ``key``, one file per bucket, sorted by ``key`` and the integer ``order``.

    As in Spark, an existing table is an error by default. Only tables written by this function can be overwritten.
    """
    spark = df.sparkSession
    if not is_missing_or_empty(spark, path) and not (
        mode == "overwrite" and exists(spark, f"{path}/{_LAYOUT}")
    ):
        raise SettingsError(f"{path} already exists")
    write_text(spark, f"{path}/{_LAYOUT}", "")
    key_stats_df = df.groupBy(key).agg(
        when(count("*") > joins.HOT_ROWS, F.min(order)).alias("_first")
    )
    hot_keys_df, n_rows = run_concurrently(
        spark, [lambda: materialize(key_stats_df.dropna(), "hot-keys"), df.count]
    )
    n_buckets = max(
        math.ceil(n_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    joined_df = joins.join_materialized(df, hot_keys_df, [key])
    is_overflow = is_true(col(order) > col("_first"))

    joined_df.where(is_overflow).select(df.columns).write.mode(mode).parquet(
        f"{path}/{_OVERFLOW}"
    )
    # Repartitioning and bucketing use the same hash, so each task writes one bucket.
    writer = (
        joined_df.where(~is_overflow)
        .select(df.columns)
        .repartition(n_buckets, key)
        .write.mode(mode)
    )
    with _temp_table_name(spark) as table_name:
        location = qualify_path(spark, f"{path}/{_BUCKETED}")
        writer.bucketBy(n_buckets, key).sortBy(key, order).saveAsTable(
            table_name, "parquet", path=location
        )
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key,
        "order": order,
        "n_buckets": n_buckets,
    }
    write_text(spark, f"{path}/{_LAYOUT}", json.dumps(layout))


def read_first_rows(
    spark: SparkSession, path: str, key: str, order: str
) -> DataFrame | None:
    """Return the row with the lowest ``order`` for each ``key``, without a shuffle.

    Returns None unless ``write_bucketed`` wrote the table at ``path`` with the same ``key`` and ``order``.
    """
    layout = json.loads(
        is_folder(spark, path) and read_text(spark, f"{path}/{_LAYOUT}") or "{}"
    )
    if (layout.get("key"), layout.get("order")) != (key, order):
        return None
    location = (
        qualify_path(spark, f"{path}/{_BUCKETED}")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet CLUSTERED BY (`{key}`) "
            f"SORTED BY (`{key}`, `{order}`) INTO {layout['n_buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return keep_first(spark.table(table_name), [key], order)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
    table_name = f"backpay_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
