"""Display formatting for numbers and dates. Rounding is half-even, and null input returns null."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    date_format,
    format_number,
    format_string,
    get,
    lit,
    when,
)

_TENTHS = [str(Fraction(n, 10)) for n in range(11)]


def grouped(number: Column, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``12,345``."""
    return format_number(bround(number, decimals), decimals)


def dollars(amount: Column) -> Column:
    """Format an amount as dollars and cents, e.g. ``$1,234.50``."""
    return concat(lit("$"), grouped(amount, 2))


def percent(share: Column, decimals: int = 0) -> Column:
    """Format a proportion as a percentage, e.g. 0.45 as ``45%``."""
    return concat(format_number(bround(share, decimals + 2) * 100, decimals), lit("%"))


def month_and_year(moment: Column) -> Column:
    """Format a timestamp as its month and year, e.g. ``March 2010``."""
    return date_format(moment, "MMMM yyyy")


def human_ratio(ratio: Column) -> Column:
    """Format a ratio as an integer or, below 1, as a fraction such as ``1/2``. Return null if negative."""
    tenths = bround(bround(ratio, 1) * 10).try_cast("int")
    integer_str = format_string("%.0f", bround(ratio))
    return when(ratio >= 1, integer_str).when(ratio >= 0, get(lit(_TENTHS), tenths))
