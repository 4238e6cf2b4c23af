"""Write a job's output tables and data quality reports."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from backpay.errors import DataQualityError, SettingsError
from backpay.session import run_concurrently
from backpay.sources.csv_tables import (
    STATE_FOLDER,
    STATE_FOLDERS,
    read_csv,
    state_folder,
    write_csv,
)
from backpay.sources.storage import (
    exists,
    is_missing_or_empty,
    name_files_after_partitions,
    new_scratch_path,
    read_parquet_or_empty,
    write_text,
)

log = logging.getLogger(__name__)

_MAX_EXAMPLES = 3
_OWNER_MARKER_FILE = "_written_by_backpay"


class Outputs:
    """The folder ``<out_dir>/<job>``, or a new one under ``spark.checkpoint.dir`` without one.

    A rerun writes the job's own tables anew and leaves everything else in ``out_dir`` alone. A folder
    of the job's name that something else made is refused, so nobody else's files are ever replaced.
    """

    def __init__(
        self, spark: SparkSession, job: str, out_dir: str | None, strict: bool = False
    ):
        self.spark = spark
        self.strict = strict
        self.folder = f"{out_dir}/{job}" if out_dir else new_scratch_path(spark, job)
        if out_dir and not exists(spark, self.path(_OWNER_MARKER_FILE)):
            if not is_missing_or_empty(spark, self.folder):
                raise SettingsError(
                    f"{self.folder} holds files that this job did not write"
                )
            write_text(spark, self.path(_OWNER_MARKER_FILE), "")
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        self._parquet(name, df, partition_cols, "static")
        return self.read(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, *partition_cols: str
    ) -> None:
        """Overwrite only the partitions of a Parquet table that are present in ``df``."""
        self._parquet(name, df, partition_cols, "dynamic")

    def append(self, name: str, df: DataFrame, *partition_cols: str) -> None:
        """Append rows to a Parquet table."""
        df.write.mode("append").partitionBy(*partition_cols).parquet(self.path(name))

    def _parquet(
        self,
        name: str,
        df: DataFrame,
        partition_cols: tuple[str, ...],
        overwrite_mode: str,
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_cols).parquet(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a previously written Parquet table. If ``schema`` is given, the table may be missing or empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return read_parquet_or_empty(self.spark, self.path(name), schema)

    def replace_states(self, name: str, df: DataFrame, states: Collection[str]) -> None:
        """Overwrite the Parquet partitions for ``states`` with ``df``, leaving other partitions untouched."""

        def write(output_df: DataFrame, table_name: str, overwrite_mode: str) -> None:
            self._parquet(table_name, output_df, (STATE_FOLDER,), overwrite_mode)

        self._by_state(name, df.withColumn(STATE_FOLDER, state_folder()), states, write)

    def csv(
        self,
        name: str,
        df: DataFrame,
        by_state: bool = False,
        compress: bool = False,
        states: Collection[str] | None = None,
    ) -> None:
        """Write a CSV table. If ``states`` is given, partition by state and overwrite only those partitions."""

        def write(output_df: DataFrame, table_name: str, overwrite_mode: str) -> None:
            write_csv(
                output_df,
                self.path(table_name),
                by_state or states is not None,
                compress,
                "overwrite",
                overwrite_mode,
            )

        self._by_state(
            name,
            df if states is None else df.withColumn(STATE_FOLDER, state_folder()),
            states,
            write,
        )

    def documents(
        self,
        name: str,
        df: DataFrame,
        suffix: str,
        states: Collection[str] | None = None,
    ) -> None:
        """Write each row's ``text`` to ``state=<state>/<state><suffix>``, optionally only for ``states``."""

        def write(output_df: DataFrame, table_name: str, overwrite_mode: str) -> None:
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.partitionBy(STATE_FOLDER).text(self.path(table_name))

        self._by_state(
            name,
            df.repartition(STATE_FOLDER).select(STATE_FOLDER, "text"),
            states,
            write,
        )
        name_files_after_partitions(self.spark, self.path(name), suffix)

    def _by_state(
        self, name: str, df: DataFrame, states: Collection[str] | None, write: Callable
    ) -> None:
        """Overwrite the partitions for ``states``, or the whole table if it is None.

        Dynamic partition overwrite only replaces partitions that have rows, so states with no rows are
        cleared separately.
        """
        if states is None or set(states) >= set(STATE_FOLDERS):
            write(df, name, "static")
        elif not exists(self.spark, self.path(name)):
            write(df, name, "dynamic")
        elif states:
            observation = Observation()
            write(
                df.observe(observation, collect_set(STATE_FOLDER).alias("folders")),
                name,
                "dynamic",
            )
            for folder in (
                set(STATE_FOLDERS)
                .intersection(states)
                .difference(observation.get["folders"])
            ):
                if exists(
                    self.spark,
                    self.path(partition_dir := f"{name}/{STATE_FOLDER}={folder}"),
                ):
                    write(df.limit(0), partition_dir, "static")

    def report(
        self,
        name: str,
        problems: DataFrame,
        fatal: bool = False,
        states: Collection[str] | None = None,
    ) -> None:
        """Write a problem report to ``problems/<name>``, optionally only the partitions for ``states``.

        In strict mode, or if ``fatal`` is set, raise ``DataQualityError`` if the report is not empty.
        """
        path = self.path(f"problems/{name}")
        self.csv(f"problems/{name}", problems, states=states)
        if self.strict or fatal:
            examples = read_csv(self.spark, path, problems.schema).take(_MAX_EXAMPLES)
            if examples:
                example_dicts = [row.asDict() for row in examples]
                raise DataQualityError(
                    f"{name}, such as {example_dicts}; all are listed in {path}"
                )

    def publish(
        self, problems: Mapping[str, DataFrame], *writes: Callable[[], object]
    ) -> None:
        """Report problems and run ``writes``. In strict mode, any problem raises before ``writes`` run."""
        self.publish_after(
            [
                partial(self.report, name, problem_df)
                for name, problem_df in problems.items()
            ],
            writes,
        )

    def publish_after(
        self,
        reports: Sequence[Callable[[], object]],
        writes: Sequence[Callable[[], object]],
    ) -> None:
        """Like ``publish``, but takes arbitrary callables that report problems."""
        if self.strict:
            run_concurrently(self.spark, reports)
            run_concurrently(self.spark, writes)
        else:
            run_concurrently(self.spark, [*writes, *reports])
