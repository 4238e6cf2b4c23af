"""Profiling and type inference for raw columns before schema mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from backpay.functions.conditions import first_match
from backpay.functions.dates import parse_date
from backpay.functions.numbers import currency_number
from backpay.functions.text import blank_to_null, is_blank, parse_flag
from backpay.sources.tables import named

# In order of precedence: a column of ones and zeros is boolean, and values like 20210309 are numbers.
PARSERS = {"boolean": parse_flag, "number": currency_number, "date": parse_date}


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the type of each string column per group by counting the values that parse as each type.

    All rows are scanned, so a single unparseable value makes a column fall back to ``text``.
    """
    value = col("_value")
    has_value = ~is_blank(value)
    counts_df = (
        df.unpivot(list(by), list(map(named, columns)), "column_name", "_value")
        .groupBy(*by, "column_name")
        .agg(
            count_if(has_value).alias("n_filled"),
            *(
                count(when(has_value, parse(value))).alias(f"n_{t}")
                for t, parse in PARSERS.items()
            ),
        )
    )
    n_filled = col("n_filled")
    type_rules = [
        (n_filled == 0, "empty"),
        *((col(f"n_{t}") == n_filled, t) for t in PARSERS),
    ]
    return counts_df.withColumn("inferred_type", first_match(type_rules, "text"))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls."""
    non_null_counts = df.agg(*(count(named(name)) for name in df.columns)).first()
    return df.drop(*(name for name, n in zip(df.columns, non_null_counts) if n == 0))


def cast_inferred(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column to its inferred type, converting blanks to null."""
    types = dict(
        infer_types(df, columns).select("column_name", "inferred_type").collect()
    )
    cleaned = {name: blank_to_null(named(name)) for name in columns}
    parsed = {
        name: PARSERS[dtype](cleaned[name])
        for name, dtype in types.items()
        if dtype in PARSERS
    }
    return df.withColumns(cleaned | parsed)
