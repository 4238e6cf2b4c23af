"""Per-state living costs, agency name and records statute from manually maintained lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, try_divide

from backpay.functions.formatting import human_ratio
from backpay.functions.numbers import currency_number
from backpay.functions.text import blank_to_null
from backpay.operators.ordered import keep_first

_RENT_FIELDS = (
    *(f"fair_market_rent_{bedrooms}br" for bedrooms in range(5)),
    "est_population",
)
_FACT_FIELDS = (
    "median_monthly_mortgage",
    "median_income",
    "median_weekly_income",
    "agency_name",
    "statute_name",
    "grocery_millions",
    "grocery_total",
    "population",
    "grocery_per_capita",
    "grocery_weekly",
    "grocery_two_adults",
    "low_cost_plan_grocery_estimate",
)
FIELDS = (*_RENT_FIELDS, *_FACT_FIELDS)
NAME_FIELDS = ("agency_name", "statute_name")

# Maps each output ratio column to the cost column that the median amount is divided by.
LIVING_COST_COLUMNS = {
    "income_weeks": "median_weekly_income",
    "rent_months": "fair_market_rent_3br",
    "mortgage_months": "median_monthly_mortgage",
    "grocery_weeks": "low_cost_plan_grocery_estimate",
}


def combine_lookups(rents: DataFrame, facts: DataFrame) -> DataFrame:
    """Pivot ``facts`` on each field's first listed value, left join it onto ``rents`` and cast the result."""
    pivoted_facts = (
        facts.groupBy("state_name")
        .pivot("field_name", list(_FACT_FIELDS))
        .agg(min_by("field_value", "line_no"))
    )
    return cast_fields(rents.join(pivoted_facts, "state_name", "left"))


def cast_fields(raw_rows: DataFrame) -> DataFrame:
    """Parse the string columns in ``FIELDS`` as numbers, except ``NAME_FIELDS``, which remain strings."""
    parsers = {
        name: blank_to_null if name in NAME_FIELDS else currency_number
        for name in FIELDS
    }
    return raw_rows.select(
        "line_no",
        "state_name",
        *(parse(col(n)).alias(n) for n, parse in parsers.items()),
    )


def add_living_costs(states: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Add agency and statute names, and numeric and formatted ratios of ``median_amount`` to each living cost."""
    costs = keep_first(characteristics, ["state_name"], "line_no")
    return (
        states.join(costs, "state_name", "left")
        .select(
            *states.columns,
            *NAME_FIELDS,
            *(
                try_divide("median_amount", cost).alias(name)
                for name, cost in LIVING_COST_COLUMNS.items()
            ),
        )
        .withColumns(
            {f"{name}_text": human_ratio(col(name)) for name in LIVING_COST_COLUMNS}
        )
    )
