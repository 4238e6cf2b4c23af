"""Cleaning of implausible values and derivation of fields that agencies do not report directly."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, when

from backpay.functions.conditions import is_true
from backpay.functions.dates import timestamp_ntz_lit
from backpay.functions.numbers import exact_difference
from backpay.functions.text import parse_flag
from backpay.schema import AMOUNT_COLUMNS, DATE_COLUMNS

REPAIRS = ("inverted_dates", "future_dates", "negative_amounts")


def repair_values(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Null out all of a row's dates if any are inverted or after the cutoff, and all of its amounts
    if any is negative, since the incorrect value cannot be identified.

    The flag columns listed in ``REPAIRS`` record which repairs were applied.
    """
    is_inverted = is_true(least("date_paid", "date_closed") < col("date_opened"))
    is_future = ~is_inverted & is_true(
        greatest(*DATE_COLUMNS) > timestamp_ntz_lit(cutoff)
    )
    is_negative = is_true(least(*AMOUNT_COLUMNS) < 0)
    flagged_df = df.withColumns(
        dict(zip(REPAIRS, (is_inverted, is_future, is_negative)))
    )
    has_valid_dates = ~(col("inverted_dates") | col("future_dates"))
    has_valid_amounts = ~col("negative_amounts")
    return flagged_df.withColumns(
        {name: when(has_valid_dates, col(name)) for name in DATE_COLUMNS}
        | {name: when(has_valid_amounts, col(name)) for name in AMOUNT_COLUMNS}
    )


def clear_status_if_paid(status: Column, paid: Column) -> Column:
    """Null out the status if a payment is recorded, since some agencies stop updating it after payment."""
    return when(paid.isNull(), status)


def paid_from_flag(flag: Column, amount: Column) -> Column:
    """Return the full amount if the paid-in-full flag parses as true, otherwise 0."""
    return when(parse_flag(flag), amount).otherwise(0.0)


def assessed_from_finding(finding: Column, claimed: Column) -> Column:
    """Return the claimed amount if the agency found that wages are owed, otherwise null."""
    return when(parse_flag(finding), claimed)


def paid_from_balance(owed: Column, outstanding: Column) -> Column:
    """Return the amount owed minus any positive outstanding balance."""
    return when(outstanding > 0, exact_difference(owed, outstanding)).otherwise(owed)
