"""Row validation against the canonical schema."""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from backpay.functions.dates import parse_date
from backpay.functions.numbers import plain_number
from backpay.operators.joins import join_materialized
from backpay.operators.layout import nullify_blanks
from backpay.schema import (
    AMOUNT_COLUMNS,
    CANONICAL_COLUMNS,
    DATE_COLUMNS,
    REQUIRED_COLUMNS,
    VOCABULARIES,
)
from backpay.sources.storage import materialize
from backpay.sources.tables import create_literal_df, require_columns

# Null for valid rows; otherwise lists the failed checks, such as "domain: case_status".
REJECTED_FOR_COLUMN = "rejected_for"

_PARSERS = dict.fromkeys(DATE_COLUMNS, parse_date) | dict.fromkeys(
    AMOUNT_COLUMNS, plain_number
)


class _Check(NamedTuple):
    name: str
    column: str
    failed: Column


def _raw_column_name(column: str) -> str:
    return f"{column}_text"


@cache
def _value_checks() -> tuple[_Check, ...]:
    open_but_paid = (col("case_status") == "open") & (col("amount_paid") != 0)
    return (
        *(_Check("not_null", name, isnull(name)) for name in REQUIRED_COLUMNS),
        *(
            _Check("domain", name, ~col(name).isin(*allowed))
            for name, allowed in VOCABULARIES.items()
        ),
        _Check("open_paid", "amount_paid", open_but_paid),
    )


def _row_checks(df: DataFrame) -> list[_Check]:
    """Return the row-level checks. Type checks apply only to columns whose raw text is available."""
    type_checks = (
        _Check("type", name, isnull(name) & isnotnull(_raw_column_name(name)))
        for name in _PARSERS
        if _raw_column_name(name) in df.columns
    )
    return [*type_checks, *_value_checks()]


def apply_types(raw_df: DataFrame) -> DataFrame:
    """Parse the canonical date and amount columns from strings, keeping each raw value as ``<column>_text``."""
    require_columns(raw_df, CANONICAL_COLUMNS)
    parsed_columns = {
        name: parse(col(_raw_column_name(name))) for name, parse in _PARSERS.items()
    }
    return (
        nullify_blanks(raw_df, CANONICAL_COLUMNS)
        .withColumnsRenamed({name: _raw_column_name(name) for name in _PARSERS})
        .withColumns(parsed_columns)
    )


def restore_raw_text(typed_df: DataFrame) -> DataFrame:
    """Undo ``apply_types`` so that reports show the raw text that failed to parse."""
    return typed_df.drop(*_PARSERS).withColumnsRenamed(
        {_raw_column_name(n): n for n in _PARSERS}
    )


def mark_invalid(df: DataFrame) -> DataFrame:
    """Validate typed canonical rows and list the failed checks in ``REJECTED_FOR_COLUMN``."""
    reasons = (
        when(check.failed, f"{check.name}: {check.column}") for check in _row_checks(df)
    )
    validated_df = df.withColumn(REJECTED_FOR_COLUMN, concat_ws("; ", *reasons))
    return validated_df.replace("", None, REJECTED_FOR_COLUMN)


def mark_duplicate_ids(validated_df: DataFrame, order: str = "row_id") -> DataFrame:
    """Reject all but the first of the valid rows that share a ``violation_uuid``.

    Only the IDs are shuffled to find duplicates, which are then joined back. This scans ``validated_df``
    twice, so it should be materialized.
    """
    duplicates_df = (
        filter_valid(validated_df)
        .groupBy("violation_uuid")
        .agg(when(count("*") > 1, F.min(order)).alias("_first"))
        .dropna(subset="_first")
    )
    reason = when(col(order) > col("_first"), "unique: violation_uuid")
    joined_df = join_materialized(
        validated_df, materialize(duplicates_df, "repeated-ids"), ["violation_uuid"]
    )
    return joined_df.withColumn(
        REJECTED_FOR_COLUMN, coalesce(REJECTED_FOR_COLUMN, reason)
    ).select(validated_df.columns)


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed all checks."""
    return validated_df.where(isnull(REJECTED_FOR_COLUMN)).drop(REJECTED_FOR_COLUMN)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed any check, with their rejection reasons."""
    return validated_df.where(isnotnull(REJECTED_FOR_COLUMN))


def write_and_validate(
    df: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Write typed rows with ``write_fn`` and count the failures for each check in the same pass.

    Returns the result of ``write_fn`` and one row per check with ``check_name``, ``column_name``, ``n_rows``
    (failures) and ``n_checked``. ID uniqueness is not checked, since it cannot be evaluated row by row.
    """
    checks = _row_checks(df)
    observation = Observation()
    metrics = [
        count("*").alias("all"),
        *(count_if(c.failed).alias(f"n{n}") for n, c in enumerate(checks)),
    ]
    written_df = write_fn(df.observe(observation, *metrics))
    counts = observation.get
    records = (
        {
            "check_name": c.name,
            "column_name": c.column,
            "n_rows": counts[f"n{n}"],
            "n_checked": counts["all"],
        }
        for n, c in enumerate(checks)
    )
    schema = "check_name string, column_name string, n_rows bigint, n_checked bigint"
    return written_df, create_literal_df(df.sparkSession, records, schema)


def failed_checks(counts_df: DataFrame) -> DataFrame:
    """Filter the counts from ``write_and_validate`` to checks with at least one failure."""
    return counts_df.where(col("n_rows") > 0)


def count_failures(df: DataFrame, position: str | None = None) -> DataFrame:
    """Count failing rows by check, column and invalid value. All checks run on every row, in batch or streaming.

    If ``position`` is given, its min and max are added as ``first_<position>`` and ``last_<position>``.
    """
    range_aggs = (
        {f"first_{position}": F.min(position), f"last_{position}": F.max(position)}
        if position
        else {}
    )
    # Treat every non-null ID as a potential duplicate; unique IDs are filtered out after aggregation.
    checks = [
        *_row_checks(df),
        _Check("unique", "violation_uuid", isnotnull("violation_uuid")),
    ]

    def get_bad_value(check: _Check) -> Column:
        column = (
            _raw_column_name(check.column)
            if _raw_column_name(check.column) in df.columns
            else check.column
        )
        return when(check.failed, coalesce(col(column).cast("string"), lit("")))

    check_no = col("check_no")
    return (
        df.select(
            "*",
            posexplode(array(*map(get_bad_value, checks))).alias(
                "check_no", "bad_value"
            ),
        )
        .dropna(subset="bad_value")
        .groupBy(check_no, "bad_value")
        .agg(
            count("*").alias("n_rows"),
            *(expr.alias(name) for name, expr in range_aggs.items()),
        )
        .select(
            get(lit([check.name for check in checks]), check_no).alias("check_name"),
            get(lit([check.column for check in checks]), check_no).alias("column_name"),
            "bad_value",
            "n_rows",
            *range_aggs,
        )
        .where((col("check_name") != "unique") | (col("n_rows") > 1))
    )
