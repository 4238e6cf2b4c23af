"""Detect which text columns hold dates and infer their formats from the values alone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from backpay.functions.conditions import first_match
from backpay.functions.text import is_blank
from backpay.functions.timestamps import (
    first_parsed,
    matches_any_format,
    parse_with_each_format,
)
from backpay.operators.joins import join_materialized

MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"
AMBIGUOUS = "ambiguous"
EITHER = "either"

# Date formats used by agencies, and the time suffixes that may follow a slash-separated date.
_TIME_SUFFIXES = ("", " H:mm", " H:mm:ss", " h:mm a", " h:mm:ss a")
KNOWN_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyyMMdd",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    *(
        f"{order}/{year}{time}"
        for order in ("M/d", "d/M")
        for year in ("yyyy", "yy")
        for time in _TIME_SUFFIXES
    ),
)

# A format that starts with a numeric day and month implies one order, so it is excluded from the other.
_EXCLUSION_PATTERNS = {MONTH_FIRST: r"d+\W*MM?(?!M)", DAY_FIRST: r"MM?\W*d"}


def infer_formats(
    values: DataFrame,
    group_by: Sequence[str],
    candidates: Sequence[str] = KNOWN_FORMATS,
) -> DataFrame:
    """Return one row per date column, defined as a group in which over half of the ``text`` values parse.

    ``day_order`` is the order that parses more values. Ties are parsed month first and reported as
    ``ambiguous`` if the orders disagree on any value, or ``either`` otherwise. ``formats`` is a small subset
    of the candidates, chosen by greedy set cover, that parses every value this order can parse.
    ``n_values`` counts the values and ``n_unread`` those left unparsed. Blank text is ignored.

    Text that matches no candidate's pattern is counted but not parsed. Other distinct values are parsed once.
    """
    text, n = col("text"), col("n")
    formats_by_order = {
        order: lit(
            [fmt for fmt in candidates if not re.match(exclusion_pattern, fmt)]
        ).cast("array<string>")
        for order, exclusion_pattern in _EXCLUSION_PATTERNS.items()
    }
    all_formats = lit(list(candidates))

    def parse_as(order: str) -> Column:
        dates = zip_with(
            "read",
            all_formats,
            lambda date, fmt: when(array_contains(formats_by_order[order], fmt), date),
        )
        return first_parsed(dates)

    def count_parsed(order: str) -> Column:
        return F.sum(
            when(arrays_overlap("fits", formats_by_order[order]), n).otherwise(0)
        )

    matching_formats = F.filter(
        all_formats, lambda _, index: isnotnull(get("read", index))
    ).alias("fits")
    day_order = first_match(
        [
            (count_parsed(DAY_FIRST) > count_parsed(MONTH_FIRST), DAY_FIRST),
            (count_parsed(DAY_FIRST) < count_parsed(MONTH_FIRST), MONTH_FIRST),
            (bool_or("differs"), AMBIGUOUS),
        ],
        EITHER,
    )
    allowed_formats = when(
        col("day_order") == DAY_FIRST, formats_by_order[DAY_FIRST]
    ).otherwise(formats_by_order[MONTH_FIRST])
    return (
        values.where(~is_blank(text))
        .groupBy(
            *group_by, when(matches_any_format(text, candidates), text).alias("text")
        )
        .agg(count("*").alias("n"))
        .withColumn("read", parse_with_each_format(text, candidates))
        .groupBy(*group_by, matching_formats)
        .agg(
            F.sum(n).alias("n"),
            bool_or(~parse_as(MONTH_FIRST).eqNullSafe(parse_as(DAY_FIRST))).alias(
                "differs"
            ),
        )
        .groupBy(*group_by)
        .agg(
            day_order.alias("day_order"),
            collect_list(struct("fits", n)).alias("kinds"),
            F.sum(n).alias("n_values"),
            F.sum(when(size("fits") > 0, n)).alias("n_readable"),
            (
                F.sum(n) - greatest(count_parsed(MONTH_FIRST), count_parsed(DAY_FIRST))
            ).alias("n_unread"),
        )
        .where(2 * col("n_readable") > col("n_values"))
        .select(
            *group_by,
            "day_order",
            _greedy_set_cover(col("kinds"), allowed_formats).alias("formats"),
            "n_values",
            "n_unread",
        )
    )


def parse_date_values(
    values: DataFrame,
    date_columns: DataFrame,
    group_by: Sequence[str],
    candidates: Sequence[str] = KNOWN_FORMATS,
) -> DataFrame:
    """Return the values of the materialized ``date_columns``, with ``day_order`` and the parsed ``date_value``."""
    text = col("text")
    with_formats = join_materialized(
        values.where(~is_blank(text)),
        date_columns.select(*group_by, "day_order", "formats"),
        group_by,
    )
    date = first_parsed(parse_with_each_format(text, candidates, only=col("formats")))
    return (
        with_formats.dropna(subset="day_order")
        .withColumn("date_value", date)
        .drop("formats")
    )


def _greedy_set_cover(value_groups: Column, formats: Column) -> Column:
    """Select formats by greedy set cover. Each group counts the ``n`` values that match the same formats (``fits``)."""

    def add_best_format(selected: Column, _: Column) -> Column:
        def marginal_gain(fmt: Column, index: Column) -> Column:
            newly_covered = F.filter(
                value_groups,
                lambda g: array_contains(g.fits, fmt)
                & ~arrays_overlap(g.fits, selected),
            )
            n = aggregate(newly_covered, lit(0).cast("long"), lambda acc, g: acc + g.n)
            return when(
                n > 0, struct(n.alias("n"), (-index).alias("rank"), fmt.alias("format"))
            )

        return array_compact(
            array_append(
                selected, array_max(transform(formats, marginal_gain))["format"]
            )
        )

    return aggregate(value_groups, array().cast("array<string>"), add_best_format)
