"""A Spark data source that lists a directory's files on the executors.

Spark's built-in file sources list on the driver and skip empty files and names that start with a dot
or an underscore. This source returns one row per file without opening any of them::

    register(spark)
    spark.read.format("file_listing").option("shelves", "ohio,utah").load(folder).where("shelf = 'ohio'")

``shelf`` acts as a partition column: it is the file's top-level directory if that is listed in the
``shelves`` option, and ``other`` otherwise. Filters on it are pushed down to prune directories before
listing them. The ``tasks`` option sets the target parallelism.
"""

import os
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    Not,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT_NAME = "file_listing"
OTHER_FOLDER = "other"

_REGISTERED_CONF_KEY = f"backpay.{FORMAT_NAME}.registered"
_COLUMNS = ("shelf", "file_path", "file_size", "modified_ns")
_FILES_PER_BATCH = 10_000
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path, which is not percent-encoded, to an Arrow filesystem and path."""
    scheme, _, remainder = uri.partition(":")
    if uri.startswith("/") or scheme == "file":
        return LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    authority, _, path = remainder.removeprefix("//").partition("/")
    base_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{quote(authority, safe='@:')}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = FileSystem.from_uri(base_uri)
    fs, root = _filesystem_cache[base_uri]
    return fs, f"{root.rstrip('/')}/{path}"


def can_open(uri: str) -> bool:
    """Return whether Python can access the directory without Hadoop's connectors and credentials."""
    try:
        fs, path = resolve_filesystem(uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def open_file(uri: str) -> pa.NativeFile:
    """Open a listed file as a raw byte stream, without decompressing it."""
    fs, path = resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None)


def register(spark: SparkSession) -> None:
    """Register the ``FORMAT_NAME`` data source and enable filter pushdown for Python data sources."""
    if spark.conf.get(_REGISTERED_CONF_KEY, None) is not None:
        return
    # Spark rejects a name already registered in the thread's active session, so temporarily activate this one.
    jvm_session_cls = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(FileListingDataSource)
    finally:
        jvm_session_cls.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.conf.set(_REGISTERED_CONF_KEY, True)


class FileListingDataSource(DataSource):
    """Lists the ``shelf``, relative ``file_path``, ``file_size`` and ``modified_ns`` of every file."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return "shelf string, file_path string, file_size bigint, modified_ns bigint"

    def reader(self, schema: object) -> "ListingReader":
        shelves = filter(None, self.options.get("shelves", "").split(","))
        return ListingReader(
            self.options["path"], shelves, int(self.options.get("tasks", 8))
        )


class ListingReader(DataSourceReader):
    """Plans partitions from the top level only. Each task recursively lists one hash shard of a directory."""

    def __init__(self, uri: str, shelves: Iterable[str], tasks: int):
        self.uri = uri
        self.shelves = frozenset(shelves)
        self.tasks = tasks
        self.wanted = self.shelves | {OTHER_FOLDER}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            condition = predicate.child if isinstance(predicate, Not) else predicate
            if isinstance(condition, (EqualTo, In)) and tuple(condition.attribute) == (
                "shelf",
            ):
                values = (
                    set(condition.value)
                    if isinstance(condition, In)
                    else {condition.value}
                )
                if None not in values:
                    self.wanted = (
                        self.wanted - values
                        if isinstance(predicate, Not)
                        else self.wanted & values
                    )
                    continue
            yield predicate

    def partitions(self) -> list[InputPartition]:
        fs, root = resolve_filesystem(self.uri)
        include_other = OTHER_FOLDER in self.wanted
        entries = fs.get_file_info(
            FileSelector(root)
            if include_other
            else [f"{root}/{s}" for s in self.wanted]
        )
        folders = sorted(
            e.base_name
            for e in entries
            if _is_folder(e) and self._shelf(e.base_name) in self.wanted
        )
        n_shards = -(-self.tasks // max(len(folders), 1))
        partition_specs = [
            (name, shard, n_shards) for name in folders for shard in range(n_shards)
        ]
        # The last partition covers files directly under the root directory.
        return [InputPartition(spec) for spec in (*partition_specs, ("", 0, 1))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder, shard, n_shards = partition.value
        shelf = self._shelf(folder)
        files = self._walk(folder, shard, n_shards)
        while shelf in self.wanted and (batch := list(islice(files, _FILES_PER_BATCH))):
            paths, sizes, mtimes = zip(*batch)
            columns = [
                [shelf] * len(batch),
                paths,
                pa.array(sizes, pa.int64()),
                pa.array(mtimes, pa.int64()),
            ]
            yield pa.record_batch(columns, _COLUMNS)

    def _shelf(self, folder: str) -> str:
        return folder if folder in self.shelves else OTHER_FOLDER

    def _walk(
        self, folder: str, shard: int, n_shards: int
    ) -> Iterator[tuple[str, int, int]]:
        fs, root = resolve_filesystem(self.uri)
        entries = fs.get_file_info(FileSelector(f"{root}/{folder}" if folder else root))
        stack = [
            (f"{folder}/" if folder else "", entry)
            for entry in entries
            if zlib.crc32(entry.base_name.encode()) % n_shards == shard
            and (folder or not _is_folder(entry))
        ]
        while stack:
            parent, entry = stack.pop()
            path = parent + entry.base_name
            if _is_folder(entry):
                stack += (
                    (f"{path}/", child)
                    for child in fs.get_file_info(FileSelector(entry.path))
                )
            elif not _is_checksum_file(entry.base_name):
                yield path, entry.size, entry.mtime_ns


def _is_folder(entry: FileInfo) -> bool:
    return entry.type == FileType.Directory


def _is_checksum_file(name: str) -> bool:
    """Return whether this is a checksum sidecar, which Hadoop writes for each local file but never lists."""
    return name.startswith(".") and name.endswith(".crc")
