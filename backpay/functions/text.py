"""Cleaning and normalization of string columns."""

import unicodedata
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

# Null markers used by spreadsheets and database dumps. A single space does not count as one.
BLANK_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

WHITESPACE = r"\p{IsWhite_Space}"

# Accepted boolean strings, in lowercase.
TRUE_WORDS = ("y", "yes", "t", "true", "on", "1")
FALSE_WORDS = ("n", "no", "f", "false", "off", "0", "")

_MONEY_TOKEN = r"\$?[0-9.,]+"


def _words(values: Iterable[str]) -> Column:
    """Build a constant array from a single literal. ``lit`` would make a JVM call per element."""
    return split(lit(",".join(values)), ",")


def look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small static mapping, or return null. Entries must not contain commas."""
    return try_element_at(
        map_from_arrays(_words(mapping), _words(mapping.values())), key
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. The first use of ``lower`` takes seconds to initialize per JVM."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def _is_blank_token(text: Column) -> Column:
    # This runs on many columns at once, and ``isin`` would generate several times as much code.
    return array_contains(_words(BLANK_TOKENS), text)


def is_blank(text: Column) -> Column:
    """Check whether a value is null or one of ``BLANK_TOKENS``."""
    return coalesce(_is_blank_token(text), lit(True))


def blank_to_null(text: Column) -> Column:
    """Replace blank values with null."""
    return when(~_is_blank_token(text), text)


def full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A{WHITESPACE}*+(?:{pattern}){WHITESPACE}*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Plain ``trim`` removes only spaces."""
    return regexp_extract(text, rf"(?s)[^{WHITESPACE}](?:.*[^{WHITESPACE}])?", 0)


def normalize_join_key(text: Column) -> Column:
    """Strip and lowercase a manually entered case number for use as a join key. Return null if empty."""
    return nullif(lower(strip(text)), lit(""))


def name_key(name: Column) -> Column:
    """Normalize the case and whitespace of a name for matching. Return null if the result is empty."""
    return nullif(lower(trim(regexp_replace(name, f"{WHITESPACE}+", " "))), lit(""))


def snake_case(name: Column) -> Column:
    """Convert a header or state name to snake case, e.g. ``EE(s) Amt`` to ``ee_s_amt``."""
    return ascii_lower(btrim(regexp_replace(name, "[^A-Za-z0-9]+", "_"), lit("_")))


def parse_flag(text: Column) -> Column:
    """Parse a yes/no string as a boolean. Empty strings are false; null and unrecognized values are null."""
    true_pattern, false_pattern = (
        full_match_pattern("(?i)" + "|".join(words))
        for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return when(text.rlike(true_pattern), True).when(text.rlike(false_pattern), False)


def replace_if_contains(text: Column, substring: str, replacement: str) -> Column:
    """Replace the entire value with ``replacement`` if it contains ``substring``, ignoring case."""
    return when(text.rlike(rf"(?i)\Q{substring}\E"), replacement).otherwise(text)


def fill_blank(text: Column, default: str, unknown: str = "N/A") -> Column:
    """Fill blank values with ``default``, except for the ``unknown`` token, which becomes null."""
    return when(text == unknown, None).when(is_blank(text), default).otherwise(text)


def split_amount_text(text: Column) -> tuple[Column, Column]:
    """Split a combined value into its first money token and the text with all money tokens removed."""
    amount = nullif(regexp_extract(text, _MONEY_TOKEN, 0), lit(""))
    return amount, regexp_replace(text, _MONEY_TOKEN, "")


def split_city_state(text: Column) -> tuple[Column, Column]:
    """Split ``Paris KY`` or ``ParisKY`` into city and state code. With no code, the whole value is the city."""
    state_pattern = rf"(?<!{WHITESPACE}){WHITESPACE}*+([A-Z]{{2}}){WHITESPACE}*+\z"
    return regexp_replace(text, state_pattern, ""), nullif(
        regexp_extract(text, state_pattern, 1), lit("")
    )


def city_before_comma(text: Column) -> Column:
    """Extract the stripped city from a value like ``Salem, MA``. Values with no state suffix are only stripped."""
    return strip(regexp_replace(text, rf",{WHITESPACE}[A-Z]{{2}}\z", ""))


def normalize_unicode(text: Column) -> Column:
    """Apply NFKC normalization, which replaces the ligatures and non-breaking spaces found in PDF text.

    Spark has no built-in for this. ASCII text is already normalized and is not sent to the Python
    UDF, which normalizes each distinct non-ASCII value once per batch.
    """

    @arrow_udf(StringType())
    def to_nfkc(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFKC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, values.type).take(encoded.indices)

    return coalesce(to_nfkc(when(octet_length(text) > length(text), text)), text)
