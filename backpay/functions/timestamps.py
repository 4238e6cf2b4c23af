"""Timestamp parsing with caller-supplied formats. All timestamps are timezone-naive.

Formats use Spark's datetime pattern letters: ``yyyy`` and ``yy``; ``M``, ``MM``, ``MMM`` and
``MMMM``; ``d`` and ``dd``; ``H`` and ``HH``; ``h`` or ``hh`` with ``a``; ``mm`` and ``ss``. Other letters
must be single-quoted, as in ``yyyy-MM-dd'T'HH:mm``. Unlike Spark's parser, this one never raises on a
bad value, maps years 69 to 99 to 19xx, and does not shift times in a DST gap of the session time zone.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    get,
    isnotnull,
    pmod,
    regexp_replace,
    split,
    substring,
    transform,
    try_make_timestamp_ntz,
    when,
)

from backpay.errors import SettingsError
from backpay.functions.dates import MONTHS, YEAR_PATTERN
from backpay.functions.text import ascii_lower, look_up, full_match_pattern

_FIELDS = ("year", "month", "day", "hour", "minute", "second", "half")
_ONE_OR_TWO, _TWO = r"(\d\d?)", r"(\d\d)"

# Maps each format token to the field it represents and the regex that matches it.
_FORMAT_TOKENS = {
    "yyyy": ("year", YEAR_PATTERN),
    "yy": ("year", _TWO),
    "M": ("month", _ONE_OR_TWO),
    "MM": ("month", _TWO),
    "MMM": ("month", f"((?i:{'|'.join(month[:3] for month in MONTHS)}))"),
    "MMMM": ("month", f"((?i:{'|'.join(MONTHS)}))"),
    "d": ("day", _ONE_OR_TWO),
    "dd": ("day", _TWO),
    "H": ("hour", _ONE_OR_TWO),
    "HH": ("hour", _TWO),
    "h": ("hour", "(1[0-2]|0?[1-9])"),
    "hh": ("hour", "(1[0-2]|0[1-9])"),
    "mm": ("minute", r"([0-5]\d)"),
    "ss": ("second", r"([0-5]\d)"),
    "a": ("half", "([AaPp])[Mm]"),
}
_TWO_DIGIT_YEAR_START = 1969


class _CompiledFormat(NamedTuple):
    pattern: str
    rewrite: str


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first format that succeeds, ignoring surrounding whitespace.

    Returns null for unmatched text, invalid dates and times, and years outside 1678 to 2261.
    """
    return first_parsed(parse_with_each_format(text, formats))


def make_timestamp_cleaner(*formats: str) -> Callable[[Column], Column]:
    """Return a ``SourceSpec`` column cleaner that calls ``parse_timestamp`` with the given formats."""
    return lambda text: parse_timestamp(text, formats)


def parse_with_each_format(
    text: Column, formats: Sequence[str], only: Column | None = None
) -> Column:
    """Return an array with one parse result per format. If the array ``only`` is given, skip formats not in it."""

    def extract_fields(name: str) -> Column:
        pattern, replacement = _compile_format(name)
        is_match = text.rlike(full_match_pattern(pattern))
        should_parse = (
            is_match if only is None else array_contains(only, name) & is_match
        )
        return when(
            should_parse,
            split(regexp_replace(text, full_match_pattern(pattern), replacement), ","),
        )

    return transform(
        array(*map(extract_fields, formats)).cast("array<array<string>>"),
        _timestamp_from_fields,
    )


def first_parsed(candidates: Column) -> Column:
    """Return the first non-null timestamp in a ``parse_with_each_format`` result."""
    return get(array_compact(candidates), 0)


def matches_any_format(text: Column, formats: Sequence[str]) -> Column:
    """Check whether the text matches the pattern of any format, using a single regex search."""
    return text.rlike(
        full_match_pattern("|".join(_compile_format(name).pattern for name in formats))
    )


@cache
def _compile_format(name: str) -> _CompiledFormat:
    """Compile a format into a regex and a replacement that rewrites a match as comma-separated ``_FIELDS``."""
    pattern, fields, letters = "", [], []
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", name):
        if token[2] is None:
            pattern += re.escape(token[0] if token[1] is None else token[1])
        elif token[0] in _FORMAT_TOKENS:
            field, field_pattern = _FORMAT_TOKENS[token[0]]
            pattern, fields, letters = (
                pattern + field_pattern,
                [*fields, field],
                [*letters, token[2]],
            )
        else:
            raise SettingsError(f"{token[0]} in {name} is no part of a date")
    if (
        len(set(fields)) < len(fields)
        or not set(_FIELDS[:3]) <= set(fields)
        or ("h" in letters) != ("a" in letters)
    ):
        raise SettingsError(
            f"{name} needs a year, a month and a day, no part twice, and both or neither of h and a"
        )
    return _CompiledFormat(
        pattern,
        ",".join(
            f"${fields.index(field) + 1}" if field in fields else "0"
            for field in _FIELDS
        ),
    )


def _timestamp_from_fields(fields: Column) -> Column:
    year, month, day, hour, minute, second = (
        get(fields, index).try_cast("int") for index in range(6)
    )
    month_numbers = {name[:3]: str(number) for number, name in enumerate(MONTHS, 1)}
    month_from_name = look_up(
        ascii_lower(substring(get(fields, 1), 1, 3)), month_numbers
    ).cast("int")
    am_pm = get(fields, _FIELDS.index("half"))
    timestamp = try_make_timestamp_ntz(
        when(
            year < 100, _TWO_DIGIT_YEAR_START + pmod(year - _TWO_DIGIT_YEAR_START, 100)
        ).otherwise(year),
        coalesce(month, month_from_name),
        day,
        when(am_pm.isin("A", "a"), hour % 12)
        .when(am_pm.isin("P", "p"), hour % 12 + 12)
        .otherwise(hour),
        minute,
        second,
    )
    return when(isnotnull(fields), timestamp)
