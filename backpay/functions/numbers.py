"""Parsing of monetary amounts, and arithmetic that is independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    sort_array,
    transform,
    try_sum,
    when,
)

from backpay.functions.text import WHITESPACE, full_match_pattern

_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = full_match_pattern(f"([+-]?{_DIGITS})")
_AMOUNT_TOKEN = rf"(?<![^${WHITESPACE}])[0-9,.]+[km]?"
_TOKEN_REWRITES = {",": "", "k": "e3", "m": "e6"}


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass a ``> 0`` check."""
    return nanvl(number, lit(None))


def plain_number(text: Column) -> Column:
    """Parse optionally signed digits with at most one decimal point. Return null for anything else."""
    return when(
        text.rlike(_PLAIN_NUMBER), regexp_extract(text, _PLAIN_NUMBER, 1).cast("double")
    )


def currency_number(text: Column) -> Column:
    """Parse a plain number, ignoring dollar signs and thousands separators."""
    return plain_number(replace(replace(text, lit("$")), lit(",")))


def whole_number(text: Column, kind: str) -> Column:
    """Parse a number like ``950.00`` as the integer type ``kind``. Return null if fractional or out of range."""
    integer_pattern = full_match_pattern(r"([+-]?)(?:([0-9]++)\.?+0*+|\.(0++))")
    return when(
        text.rlike(integer_pattern),
        regexp_replace(text, integer_pattern, "$1$2$3").try_cast(kind),
    )


def parse_cents(text: Column) -> Column:
    """Parse optionally signed digits as cents and convert to dollars. Return null for anything else."""
    cents_pattern = full_match_pattern("([+-]?[0-9]++)")
    return when(
        text.rlike(cents_pattern),
        regexp_replace(text, cents_pattern, "$1e-2").cast("double"),
    )


def parse_amount(text: Column, lexical: bool = False) -> Column:
    """Parse a dollar amount from free text, using the lower bound of a range.

    ``$900 to $1,000`` returns 900 and ``1.1k`` returns 1100. The result can only be negative if the
    entire value is a number. Text with no number, or a malformed one such as ``1.2.3``, returns null.
    ``lexical`` selects the lexicographically smallest number (1000 above), as some legacy tools do.
    """

    def parse_token(token: Column) -> Column:
        for old, new in _TOKEN_REWRITES.items():
            token = replace(token, lit(old), lit(new))
        return token.try_cast("double")

    tokens = regexp_extract_all(text, lit(_AMOUNT_TOKEN), 0)
    # A malformed token casts to null, which sorts first and makes the result null.
    min_amount = get(sort_array(transform(tokens, parse_token)), 0)
    if lexical:
        min_token = array_min(transform(tokens, lambda token: replace(token, lit(","))))
        min_amount = when(min_amount.isNotNull(), parse_token(min_token))
    return coalesce(plain_number(text), min_amount)


def number_text(number: Column) -> Column:
    """Format a double as a string that round-trips exactly, without scientific notation."""
    default_str = number.cast("string")
    fixed_point_str = call_function("format_number", number, lit("0.0" + "#" * 340))
    return when(default_str.contains("E"), fixed_point_str).otherwise(default_str)


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract using decimal arithmetic, so that 0.3 - 0.1 is 0.2.

    Operands are never rounded: if either exceeds 1e17 or 20 decimal places, doubles are used instead.
    """
    minuend, subtrahend = (
        operand.try_cast("decimal(37,20)") for operand in (left, right)
    )
    is_lossless = (minuend.cast("double") == left) & (
        subtrahend.cast("double") == right
    )
    return when(is_lossless, (minuend - subtrahend).cast("double")).otherwise(
        left - right
    )


def exact_sum(number: Column) -> Column:
    """Aggregate function: sum with decimal precision, rounding once. Return null if there are no values.

    Typical amounts are summed as integer cents. Only large or sub-cent amounts take the much slower
    decimal path. Whatever decimals cannot represent (beyond 1e18 or nine places) is summed as doubles.
    """
    cents = rint(number * 100)
    fits_cents = (F.abs(cents) < 1e7) & (cents / 100 == number)
    as_decimal = number.try_cast("decimal(27,9)")
    cents_sum = try_sum(when(fits_cents, cents).when(~fits_cents, 0).cast("bigint"))
    decimal_sum = try_sum(coalesce(when(~fits_cents, as_decimal), lit(0)))
    residual_sum = F.sum(
        when(fits_cents, 0).otherwise(
            number - coalesce(as_decimal.cast("double"), lit(0))
        )
    )
    exact_total = cents_sum * lit(Decimal("0.01")) + decimal_sum
    return coalesce(exact_total.cast("double") + residual_sum, F.sum(number))


def total(number: Column) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no values."""
    return coalesce(exact_sum(number), lit(0.0))
