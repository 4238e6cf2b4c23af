"""Tests for the column functions that parse, clean, sum and format values."""

import random
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql.functions import col, struct

from backpay.functions import dates, formatting, numbers, text
from tests.support import make_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, data_type: str = "string"):
        inputs = [value if isinstance(value, tuple) else (value,) for value in expected]
        column_names = [f"c{n}" for n in range(len(inputs[0]))]
        df = make_df(
            spark, inputs, ", ".join(f"{name} {data_type}" for name in column_names)
        )
        result = column_fn(*map(col, column_names))
        result = struct(*result) if isinstance(result, tuple) else result
        assert (
            dict(zip(expected, (row[0] for row in df.select(result).collect())))
            == expected
        )

    return assert_outputs


def test_parse_amount(check):
    valid_cases = {
        "$1,250.50": 1250.5,
        "$900 to $1,000": 900,
        "1.1k": 1100,
        "2K": 2,
        "0.07m": 70000,
        "-5": -5,
        "-$5": 5,
        "about 40": 40,
        "\xa0+.5\t": 0.5,
        "5.": 5,
        "1e3": 1,
        "3km": 3000,
    }
    invalid_inputs = [
        "(5)",
        "1.2.3",
        "NaN",
        "none",
        "",
        None,
        "5 or .",
        "$,",
        "x5",
        "٣",
        "Infinity",
    ]
    check(numbers.parse_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_amount_supports_lexical_comparison(check):
    expected = {"$900 to $1,000": 1000, "$1,500 or 1200": 1200, "5 or 6.7.8": None}
    check(lambda column: numbers.parse_amount(column, lexical=True), expected)


def test_parse_amount_matches_reference_implementation(check):
    def parse_amount_reference(cell: str) -> float | None:
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cell.strip()):
            return float(cell)
        matches = (
            re.match(r"([\d,.]+)([km]?)", token)
            for token in cell.replace("$", " ").split()
        )
        multipliers = {"": 1, "k": 10**3, "m": 10**6}
        try:
            amounts = [
                Decimal(match[1].replace(",", "")) * multipliers[match[2]]
                for match in matches
                if match
            ]
        except InvalidOperation:
            return None
        return float(min(amounts)) if amounts else None

    rng = random.Random(1)
    cells = {
        "".join(rng.choices("00179$,. \xa0km-x", k=rng.randint(1, 9)))
        for _ in range(3000)
    }
    check(numbers.parse_amount, {cell: parse_amount_reference(cell) for cell in cells})


def test_number_text_avoids_scientific_notation(check):
    expected = {
        12345678.9: "12345678.9",
        1e-5: "0.00001",
        1e21: "1" + "0" * 21 + ".0",
        -2.5: "-2.5",
    }
    check(numbers.number_text, expected | {None: None}, "double")


def test_exact_difference_avoids_floating_point_error(check):
    check(
        numbers.exact_difference,
        {(0.3, 0.1): 0.2, (1e30, 1.0): 1e30, (None, 1.0): None},
        "double",
    )
    check(
        numbers.exact_difference,
        {(1.0, 1.0000000000001): -1e-13, (0.0, 1e-30): -1e-30},
        "double",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_of_cents_are_exact_under_any_partitioning(spark, partitions):
    cents = random.Random(2).choices(range(-(10**4), 10**9), k=5000)
    df = make_df(spark, [(value / 100,) for value in cents], "x double").repartition(
        partitions
    )
    assert df.agg(numbers.exact_sum(col("x"))).first()[0] == sum(cents) / 100


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_for_large_and_high_precision_amounts(
    spark, partitions
):
    rng = random.Random(3)
    groups = [
        [Decimal(rng.randrange(10**13)) / rng.choice([100, 10**9]) for _ in range(3)]
        for _ in range(300)
    ]
    values = [
        (key, float(amount)) for key, amounts in enumerate(groups) for amount in amounts
    ]
    df = make_df(spark, values, "key int, x double").repartition(partitions)
    sums = df.groupBy("key").agg(numbers.exact_sum(col("x"))).collect()
    assert dict(sums) == {
        key: float(sum(amounts)) for key, amounts in enumerate(groups)
    }


def test_exact_sum_handles_decimal_overflow(spark):
    df = make_df(
        spark,
        [(1, 1e300), (1, 1e300), (2, float("inf")), (2, 1.0), (3, None)],
        "key int, x double",
    )
    sums = df.groupBy("key").agg(numbers.exact_sum(col("x"))).collect()
    assert dict(sums) == {1: 2e300, 2: float("inf"), 3: None}


def test_exact_sum_preserves_fractional_cents(spark):
    df = make_df(spark, [(0.004,), (0.003,), (None,)], "x double")
    assert df.agg(numbers.exact_sum(col("x"))).first()[0] == pytest.approx(0.007)


def test_parse_date(check):
    expected_date = datetime(2021, 3, 9)
    equivalent_inputs = [
        "2021-03-09",
        "3/9/2021",
        "03/09/21",
        "9-MAR-2021",
        "March 9, 2021",
        "mar 09, 2021",
        "20210309",
        "\xa02021-03-09\n",
    ]
    edge_cases = {
        "2021-03-14T02:30:59": datetime(2021, 3, 14, 2, 30, 59),
        "3/9/2021 7:05": datetime(2021, 3, 9, 7, 5),
        "1/1/69": datetime(1969, 1, 1),
        "1/1/68": datetime(2068, 1, 1),
        "1678-01-01": datetime(1678, 1, 1),
        "12/31/2261": datetime(2261, 12, 31),
    }
    invalid_inputs = [
        "2021-02-29",
        "2021-3-9",
        "3/9/21 7:05",
        "3/9/2021 24:00",
        "9-March-2021",
        "Sept 9, 2021",
        "1677-12-31",
        "22620101",
        "2021-03-09 10:00",
        "2021-03-09 23:59:60",
        "2021",
        "",
        None,
    ]
    check(
        dates.parse_date,
        dict.fromkeys(equivalent_inputs, expected_date)
        | edge_cases
        | dict.fromkeys(invalid_inputs),
    )


def test_date_from_parts(check):
    leap_day_inputs = [
        ("2020", "2", "29"),
        (" 2020", "FEB ", "29"),
        ("2020", "february", "29\t"),
    ]
    invalid_inputs = [
        ("2021", "2", "29"),
        ("20", "2", "1"),
        ("2020", None, "1"),
        ("2020", "1", "may"),
    ]
    expected = dict.fromkeys(leap_day_inputs, datetime(2020, 2, 29)) | dict.fromkeys(
        invalid_inputs
    )
    check(dates.date_from_parts, expected)


def test_whole_days_counts_24_hour_periods_not_calendar_days(check):
    start = datetime(2020, 1, 1, 23)
    days_by_end_time = {
        datetime(2020, 1, 2, 1): 0,
        datetime(2020, 1, 2, 22, 59, 59, 999999): 0,
        datetime(2020, 1, 2, 23): 1,
        datetime(2020, 1, 1, 22, 59, 59, 999999): -1,
        None: None,
    }
    check(
        dates.whole_days,
        {(start, end): days for end, days in days_by_end_time.items()},
        "timestamp_ntz",
    )


def test_parse_flag(check):
    valid_cases = {
        " ON ": True,
        "y": True,
        "1": True,
        "": False,
        "\t": False,
        "No": False,
    }
    check(
        text.parse_flag,
        valid_cases | dict.fromkeys(["maybe", "yes?", "N/A", "yeſ", None]),
    )


def test_text_cleaning_functions(check):
    check(
        text.strip,
        {
            "\u2003a \n b\xa0": "a \n b",
            " \t": "",
            "x": "x",
            "\x1fa": "\x1fa",
            None: None,
        },
    )
    check(text.blank_to_null, {"#N/A": None, "": None, " ": " ", "Null": "Null"})
    check(text.name_key, {" Café\xa0\tLLC ": "café llc", "\n": None})
    check(text.snake_case, {"EE(s) Amt": "ee_s_amt", "Name  ↑": "name", "%": ""})
    check(
        text.normalize_unicode,
        {"ﬁeld\xa0\u2010": "field \u2010", "e\u0301": "é", "a": "a", None: None},
    )
    check(
        text.city_before_comma,
        {" Salem, MA": "Salem", "Salem,MA": "Salem,MA", "A, MA\n": "A, MA"},
    )


def test_splits_concatenated_fields(check):
    city_state_cases = {
        "Paris  KY ": ("Paris", "KY"),
        "ParisKY": ("Paris", "KY"),
        "KY": ("", "KY"),
        "Paris Ky ": ("Paris Ky ", None),
        "LA GRANGE": ("LA GRAN", "GE"),
        None: (None, None),
    }
    check(text.split_city_state, city_state_cases)
    amount_text_cases = {
        "$1,200.5Sent in 3": ("$1,200.5", "Sent in "),
        "Sent": (None, "Sent"),
    }
    check(text.split_amount_text, amount_text_cases)


def test_formatters_round_half_to_even(check):
    ratios = {
        2.5: "2",
        3.5: "4",
        0.52: "1/2",
        0.35: "2/5",
        0.25: "1/5",
        0.96: "1",
        0.02: "0",
    }
    check(
        formatting.human_ratio,
        ratios | {12345.0: "12345", -0.01: None, None: None},
        "double",
    )
    check(
        formatting.dollars, {1234.5: "$1,234.50", 0.125: "$0.12", None: None}, "double"
    )
    check(
        formatting.percent,
        {0.125: "12%", 0.575: "58%", 1.0: "100%", None: None},
        "double",
    )
    check(
        formatting.month_and_year,
        {datetime(2010, 3, 31, 23): "March 2010"},
        "timestamp_ntz",
    )
