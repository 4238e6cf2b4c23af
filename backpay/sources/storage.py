"""Utilities for the cluster's shared file system: scratch tables, completion markers and fingerprints."""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from backpay.errors import SettingsError

_scratch_tables: ContextVar[list[str]] = ContextVar("interim_tables")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == 0


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as it appears in file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the full path and size of every file under a directory, including files that Spark ignores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        child_path = status.getPath().toString()
        yield from (
            list_files(spark, child_path)
            if status.isDirectory()
            else [(child_path, status.getLen())]
        )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file at exactly the given path, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def name_files_after_partitions(spark: SparkSession, path: str, suffix: str) -> None:
    """Rename the single newly written part file in each ``key=value`` directory to ``<value><suffix>``."""
    fs, part_file_glob = _resolve_hadoop_path(spark, f"{path}/*=*/part-*")
    for status in fs.globStatus(part_file_glob) or ():
        partition_dir = status.getPath().getParent()
        fs.rename(
            status.getPath(),
            partition_dir.suffix(
                f"/{partition_dir.getName().partition('=')[2]}{suffix}"
            ),
        )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="backpay-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/backpay/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a scratch table that survives executor loss, and read it back.

    The table is written to a new directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then immediately delete the intermediate scratch tables it created."""
    intermediate_paths: list[str] = []
    token = _scratch_tables.set(intermediate_paths)
    try:
        df = build_df()
    finally:
        _scratch_tables.reset(token)
    result = materialize(df, label)
    for path in intermediate_paths:
        fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)
    return result


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if the path does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def compute_fingerprint(*parts: object) -> str:
    """Compute a short hash of the given settings and other fingerprints."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


class CompletionMarker:
    """A marker file that records the input fingerprint for which a step completed.

    It is cleared before the step starts and written after the step succeeds, so partial output
    from an interrupted run is never treated as complete.
    """

    def __init__(self, spark: SparkSession, path: str, fingerprint: str):
        self.spark = spark
        self.path = path
        self.stamp = fingerprint

    def is_done(self) -> bool:
        """Return whether the step has completed for the current inputs."""
        return read_text(self.spark, self.path) == self.stamp

    def begin(self) -> None:
        """Invalidate the marker before the output is modified."""
        if exists(self.spark, self.path):
            write_text(self.spark, self.path, "")

    def finish(self) -> None:
        """Mark the output as complete."""
        write_text(self.spark, self.path, self.stamp)

    def run(self, step: Callable[[], object]) -> None:
        """Run the step unless it has already completed."""
        if not self.is_done():
            self.begin()
            step()
            self.finish()
