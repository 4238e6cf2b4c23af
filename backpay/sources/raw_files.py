"""List raw input files and derive metadata from their paths.

Agency files are stored at any depth under a folder named for their state, such as ``new_york``.
Manually maintained reference files are under ``hand``. The ``raw_files`` table holds the same data,
one row per file.
"""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_substr,
    sha2,
    shiftrightunsigned,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from backpay.errors import SettingsError
from backpay.functions.text import ascii_lower, look_up
from backpay.schema import STATES
from backpay.sources import folder_source
from backpay.sources.csv_tables import STATE_FOLDER, state_folder, state_slug
from backpay.sources.files import repartition_files, is_path_listing
from backpay.sources.folder_source import OTHER_FOLDER, can_open, open_file
from backpay.sources.outputs import Outputs
from backpay.sources.storage import count_files, qualify_path, list_files, materialize
from backpay.sources.tables import read_table

# In addition to states, a job can select the reference files (HAND) and files in no known folder (STRAY).
HAND, STRAY = "hand", OTHER_FOLDER
REFERENCE_DIR = f"{HAND}/"

_STATES_BY_SLUG = {state_slug(state): state for state in STATES}
_FORMAT_PATTERN = r"(?<=\.)(?:xlsx|csv|csv\.gz|html|pdf)\z"
# File kinds that Ohio, Utah and Texas send in addition to the default "claims".
_OTHER_KINDS_PATTERN = r"\A(?:folders|amounts|dates|employers|ledger)"

_FILE_VERSION_COLUMNS = ["file_name", "file_size", "modified_ns"]
_DIGEST_SCHEMA = (
    "file_name string, file_size bigint, modified_ns bigint, file_digest string"
)


def read_raw_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Return one row per file in ``files_dir``, or in the ``raw_files`` table if no folder is given.

    ``only`` restricts the scan to the folders of the given states, ``HAND`` or ``STRAY``.

    All rows have ``file_id``, ``state_name``, ``file_name``, ``file_format`` and ``file_kind``.
    ``file_name`` is the relative path; ``state_name`` and ``file_format`` are null if they cannot be
    derived from it. Rows from the table also have ``file_bytes``. Rows from a folder have ``file_uri``,
    ``file_size`` and ``modified_ns`` instead, and each file is opened lazily by the task that needs it.
    """
    if not files_dir:
        files = _with_top_level_folder(read_table(spark, data_dir, "raw_files"))
    elif can_open(root := qualify_path(spark, files_dir).rstrip("/")):
        files = _list_folder(spark, root)
    else:
        files = _with_top_level_folder(_load_with_hadoop(spark, root))
    if only is not None:
        selected_folders = set(map(state_slug, only))
        if unknown_folders := selected_folders - {HAND, STRAY, *_STATES_BY_SLUG}:
            raise SettingsError(
                f"no state is called {', '.join(sorted(unknown_folders))}"
            )
        files = files.where(col("shelf").isin(*selected_folders))
    if is_path_listing(files):
        # Snapshot the listing so every step of a job sees the same files, even if new ones arrive mid-run.
        files = materialize(files, "listing")
    path = col("file_path")
    file_kind = regexp_substr(substring_index(path, "/", -1), lit(_OTHER_KINDS_PATTERN))
    return files.select(
        "file_id",
        look_up(col("shelf"), _STATES_BY_SLUG).alias("state_name"),
        path.alias("file_name"),
        regexp_substr(ascii_lower(path), lit(_FORMAT_PATTERN)).alias("file_format"),
        coalesce(file_kind, lit("claims")).alias("file_kind"),
        *(
            name
            for name in files.columns
            if name not in ("file_id", "file_path", "shelf")
        ),
    )


def is_under_folder(folder: str) -> Column:
    """Return whether a file's path starts with ``folder``, which must end in a slash."""
    return col("file_name").startswith(folder)


def filter_agency_files(files: DataFrame) -> DataFrame:
    """Return the files sent by agencies, excluding reference files."""
    return files.where(~is_under_folder(REFERENCE_DIR))


def find_misplaced_files(agency_files: DataFrame) -> DataFrame:
    """Return a problem row for each agency file that is not in a state folder."""
    misplaced = agency_files.where(isnull("state_name"))
    return misplaced.select(
        "state_name", "file_id", "file_name", lit("no state").alias("problem")
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Return the files with ``file_size`` and a SHA-256 ``file_digest``, and without ``file_bytes``."""
    if not is_path_listing(files):
        size = octet_length("file_bytes").cast("long")
        return files.withColumns(
            {"file_size": size, "file_digest": sha2("file_bytes", 256)}
        ).drop("file_bytes")

    def hash_file(uri: str) -> str:
        with open_file(uri) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    @arrow_udf("string")
    def hash_files(uris: pa.Array) -> pa.Array:
        return pa.array(map(hash_file, uris.to_pylist()), pa.string())

    return repartition_files(files).withColumn("file_digest", hash_files("file_uri"))


def with_cached_digests(outputs: Outputs, files: DataFrame) -> DataFrame:
    """Like ``with_digests``, but cache a folder listing's digests in ``outputs``, keyed by path, size and mtime."""
    if not is_path_listing(files):
        return with_digests(files)

    def read_cache() -> DataFrame:
        return outputs.read(
            "file_digests", StructType.fromDDL(_DIGEST_SCHEMA)
        ).dropDuplicates(_FILE_VERSION_COLUMNS)

    if not (
        uncached := files.join(read_cache(), _FILE_VERSION_COLUMNS, "anti")
    ).isEmpty():
        digests = with_digests(uncached).select(
            *_FILE_VERSION_COLUMNS, "file_digest", state_folder().alias(STATE_FOLDER)
        )
        outputs.append(
            "file_digests", digests.hint("rebalance", STATE_FOLDER), STATE_FOLDER
        )
    return files.join(read_cache(), _FILE_VERSION_COLUMNS)


def _with_top_level_folder(files: DataFrame) -> DataFrame:
    folder = regexp_extract("file_path", r"\A([^/]*)/", 1)
    return files.withColumn(
        "shelf", when(folder.isin(HAND, *_STATES_BY_SLUG), folder).otherwise(STRAY)
    )


def _file_id_from_path() -> Column:
    """Hash the relative path to get a file ID that stays stable as other files are added or removed."""
    return shiftrightunsigned(xxhash64("file_path"), 1)


def _list_folder(spark: SparkSession, root: str) -> DataFrame:
    folder_source.register(spark)
    options = {
        "shelves": ",".join([HAND, *_STATES_BY_SLUG]),
        "tasks": spark.sparkContext.defaultParallelism,
    }
    listing = spark.read.format(folder_source.FORMAT_NAME).load(root, **options)
    return listing.withColumns(
        {
            "file_id": _file_id_from_path(),
            "file_uri": concat(lit(f"{root}/"), "file_path"),
        }
    )


def _load_with_hadoop(spark: SparkSession, root: str) -> DataFrame:
    """Load files from a file system that Python cannot open. Listing runs on the driver, as for any Spark file source.

    Spark skips empty files and names that start with a dot or an underscore. These are listed separately,
    with null content unless they are empty, so they are reported rather than silently dropped.
    """
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = binary_files.select(substr("path", lit(len(root) + 2)), "content").toDF(
        "file_path", "file_bytes"
    )
    if binary_files.count() < count_files(spark, root):
        file_sizes = [
            (path[len(root) + 1 :], size) for path, size in list_files(spark, root)
        ]
        listing = spark.createDataFrame(file_sizes, "file_path string, size bigint")
        skipped_files = listing.join(
            files.select("file_path"), "file_path", "left_anti"
        )
        files = files.union(
            skipped_files.select("file_path", when(col("size") == 0, lit(b"")))
        )
    return files.withColumn("file_id", _file_id_from_path())
