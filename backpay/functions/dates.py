"""Date parsing and date arithmetic. All timestamps are timezone-naive."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    floor,
    lit,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    when,
)

from backpay.functions.conditions import first_match
from backpay.functions.text import ascii_lower, look_up, strip, full_match_pattern

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Matches years 1678 to 2261, the range that fits the nanosecond timestamps of downstream tools.
YEAR_PATTERN = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

# Maps the regex for each supported format to a replacement in year-month-day order.
_NUMERIC_FORMATS = {
    full_match_pattern(rf"({YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?)"): "$1",
    full_match_pattern(rf"(\d\d?)/(\d\d?)/{YEAR_PATTERN}( \d\d?:\d\d)?"): "$3-$1-$2$4",
    full_match_pattern(r"(\d\d?)/(\d\d?)/(69|[7-9]\d)"): "19$3-$1-$2",
    full_match_pattern(r"(\d\d?)/(\d\d?)/(\d\d)"): "20$3-$1-$2",
    full_match_pattern(rf"{YEAR_PATTERN}(\d\d)(\d\d)"): "$1-$2-$3",
}
_NAMED_MONTH_FORMATS = {
    full_match_pattern(rf"(\d\d?)-([A-Za-z]{{3}})-{YEAR_PATTERN}"): "$3-$2-$1",
    full_match_pattern(rf"([A-Za-z]++) (\d\d?), {YEAR_PATTERN}"): "$3-$1-$2",
}

_SECONDS_PER_DAY = 86_400


def _normalize_format(
    text: Column, formats: dict[str, str], otherwise: Column | None = None
) -> Column:
    rules = (
        (text.rlike(pattern), regexp_replace(text, pattern, repl))
        for pattern, repl in formats.items()
    )
    return first_match(rules, otherwise)


def _month_name_to_number(date_str: Column) -> Column:
    """Replace a full or three-letter English month name in a year-month-day string with its number."""
    month_numbers = {
        name: str(n) for n, month in enumerate(MONTHS, 1) for name in (month, month[:3])
    }

    def replace_month(part: Column, index: Column) -> Column:
        return coalesce(
            when(index == 1, look_up(ascii_lower(part), month_numbers)), part
        )

    return array_join(transform(split(date_str, "-"), replace_month), "-")


def parse_date(text: Column) -> Column:
    """Parse a date in any format used by the agencies. Return null for other text or invalid dates.

    Supported formats are ``2021-03-09`` and ``2021-03-09 14:05:00`` (or with ``T``), ``3/9/2021`` and
    ``3/9/2021 14:05``, ``3/9/21`` (years 69 to 99 map to 19xx), ``20210309``, ``9-Mar-2021``,
    ``Mar 9, 2021`` and ``March 9, 2021``.
    """
    named_month_date = _month_name_to_number(
        _normalize_format(text, _NAMED_MONTH_FORMATS)
    )
    return _normalize_format(
        text, _NUMERIC_FORMATS, otherwise=named_month_date
    ).try_cast("timestamp_ntz")


def parse_day_first(text: Column) -> Column:
    """Parse a day-first date, e.g. ``9/3/2021`` as March 9. Return null for any other format."""
    return _normalize_format(
        text, {full_match_pattern(rf"(\d\d?)/(\d\d?)/{YEAR_PATTERN}"): "$3-$2-$1"}
    ).try_cast("timestamp_ntz")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a midnight timestamp from three string columns. The month may be a number or a name."""
    date_str = _month_name_to_number(
        concat(strip(year), lit("-"), strip(month), lit("-"), strip(day))
    )
    return regexp_substr(
        date_str, lit(full_match_pattern(rf"{YEAR_PATTERN}-\d\d?-\d\d?"))
    ).try_cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional 24-hour days."""
    seconds = (end - start).cast("decimal(20,6)").cast("double")
    return seconds / _SECONDS_PER_DAY


def whole_days(start: Column, end: Column) -> Column:
    """Return elapsed days rounded down. Unlike ``datediff``, 23:00 to 01:00 the next day is 0."""
    return floor(elapsed_days(start, end))


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
