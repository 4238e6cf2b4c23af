"""The final publishing step shared by all jobs that produce canonical rows."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from backpay.operators.date_formats import AMBIGUOUS
from backpay.operators.validate import (
    filter_valid,
    failed_checks,
    filter_rejected,
    write_and_validate,
)
from backpay.schema import CANONICAL_COLUMNS
from backpay.sources.outputs import Outputs


def write_state_files(
    out: Outputs, valid: DataFrame, states: Collection[str] | None = None
) -> None:
    """Write the canonical columns as CSV partitioned by state, optionally only for ``states``."""
    out.csv("states", valid.select(*CANONICAL_COLUMNS), by_state=True, states=states)


def write_national_file(
    out: Outputs, valid: DataFrame, states: Collection[str] | None = None
) -> None:
    """Write the canonical columns as compressed CSV, optionally replacing only the output for ``states``."""
    out.csv("national", valid.select(*CANONICAL_COLUMNS), compress=True, states=states)


def publish_date_formats(out: Outputs, date_profiles: DataFrame) -> None:
    """Write each date column's formats and unparsed values, and report the ambiguous columns."""
    table = date_profiles.withColumn("formats", array_join("formats", " | "))
    ambiguous = table.where(col("day_order") == AMBIGUOUS)
    out.publish({"ambiguous_dates": ambiguous}, partial(out.csv, "date_columns", table))


def publish_by_state(
    out: Outputs, flagged: DataFrame, file_problems: DataFrame | None = None
) -> DataFrame:
    """Persist the validated rows and report rejected rows, failed checks and any ``file_problems``.
    Write the valid rows partitioned by state and return them."""
    stored, check_counts = write_and_validate(flagged, partial(out.table, "checked"))
    problems = {
        "rejected_rows": filter_rejected(stored),
        "failed_checks": failed_checks(check_counts),
    }
    problems |= {} if file_problems is None else {"files": file_problems}
    out.publish(problems, lambda: write_state_files(out, filter_valid(stored)))
    return filter_valid(stored)
