"""Derive the outcome, amount owed and case duration for each violation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull

from backpay.functions.conditions import first_match, is_true
from backpay.functions.dates import whole_days
from backpay.functions.numbers import nan_to_null
from backpay.operators.joins import LookupTable
from backpay.operators.ordered import keep_first
from backpay.schema import (
    AMOUNT_COLUMNS,
    DURATION_COLUMN,
    FINAL_STATUSES,
    INCOMPLETE_STATUSES,
    OWED_COLUMN,
    REASON_COLUMN,
    STATUSES,
    WON_COLUMN,
)
from backpay.sources.tables import named

# States whose export contains only awarded claims.
ALWAYS_WON_STATES = ("Texas",)

_Rule = tuple[Column, bool | None, str]


def replace_nans_with_null(
    df: DataFrame, amount_columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Replace NaN amounts with null, as downstream steps expect."""
    return df.withColumns({name: nan_to_null(named(name)) for name in amount_columns})


def amount_owed(claimed_col: str, assessed_col: str, paid_col: str) -> Column:
    """Return the best estimate of the amount owed: the assessed amount if it is zero or more, then
    the paid amount if it is positive, then the claimed amount."""
    candidates = [
        (named(assessed_col) >= 0, named(assessed_col)),
        (named(paid_col) > 0, named(paid_col)),
    ]
    return first_match(candidates, named(claimed_col))


def case_duration(ends: Sequence[str] = ("date_closed", "date_paid")) -> Column:
    """Return the number of whole days from ``date_opened`` to the first non-null end date."""
    return whole_days(col("date_opened"), coalesce(*ends))


def has_unknown_status() -> Column:
    """Return whether the row's status is outside the canonical vocabulary."""
    return ~col("case_status").isin(*STATUSES)


def has_award() -> Column:
    """Return whether the row has an assessed or paid amount."""
    return isnotnull("amount_assessed") | isnotnull("amount_paid")


def _status_rules(always_won_states: Sequence[str]) -> list[_Rule]:
    status = col("case_status")
    return [
        (has_unknown_status(), None, "unknown_status"),
        (col("state_name").isin(*always_won_states), True, "source_all_decided"),
        (status.isin(*INCOMPLETE_STATUSES), False, "incomplete_status"),
        (status.isin(*FINAL_STATUSES), True, "final_status"),
    ]


def _amount_rules() -> list[_Rule]:
    assessed = col("amount_assessed")
    return [
        (isnotnull("amount_paid"), True, "payment_recorded"),
        (isnull(coalesce(*AMOUNT_COLUMNS)), False, "no_amounts"),
        (assessed > 0, True, "assessed_positive"),
        (assessed <= 0, False, "assessed_not_positive"),
    ]


def _outcome(rules: list[_Rule], default: object = None) -> Column:
    return first_match(
        [(condition, outcome) for condition, outcome, _ in rules], default
    )


def is_win(always_won_states: Sequence[str] = ALWAYS_WON_STATES) -> Column:
    """Return whether the claimant won. The result is never null and depends only on the current row."""
    return is_true(_outcome([*_status_rules(always_won_states), *_amount_rules()]))


def is_documented_win(always_won_states: Sequence[str] = ALWAYS_WON_STATES) -> Column:
    """Apply a stricter ``is_win``: the assessment takes precedence over the payment, and a zero payment is a loss."""
    is_awarded = coalesce("amount_assessed", "amount_paid") > 0
    return is_true(_outcome(_status_rules(always_won_states), is_awarded))


def decide_outcome(
    violations: DataFrame,
    always_won_states: Sequence[str] = ALWAYS_WON_STATES,
    awards: DataFrame | None = None,
) -> DataFrame:
    """Add the outcome (true, false or null) and the name of the rule that produced it.

    A row with only a claimed amount is a loss in a state that reports awards, and undecided in one that
    never does. Identifying those states takes an extra scan, unless ``awards`` provides pre-aggregated
    ``state_name`` and ``has_award`` values for groups of rows.
    """
    df = replace_nans_with_null(violations)
    awards = (
        df.select("state_name", has_award().alias("has_award"))
        if awards is None
        else awards
    )
    state_coverage = awards.groupBy("state_name").agg(
        bool_or("has_award").alias("_reports_awards")
    )
    rules = [
        *_status_rules(always_won_states),
        *_amount_rules(),
        (col("_reports_awards"), False, "assessment_missing"),
    ]
    reason = first_match(
        [(condition, name) for condition, _, name in rules], "undeterminable"
    )
    with_coverage = LookupTable(state_coverage, ["state_name"]).attach_to(df)
    return with_coverage.select(
        *df.columns, _outcome(rules).alias(WON_COLUMN), reason.alias(REASON_COLUMN)
    )


def _with_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {OWED_COLUMN: amount_owed(*AMOUNT_COLUMNS), DURATION_COLUMN: case_duration()}
    )


def enrich(
    violations: DataFrame,
    always_won_states: Sequence[str] = ALWAYS_WON_STATES,
    awards: DataFrame | None = None,
) -> DataFrame:
    """Add the outcome, its reason, the amount owed and the duration. See ``decide_outcome`` for ``awards``."""
    return _with_measures(decide_outcome(violations, always_won_states, awards))


def mark_wins(
    violations: DataFrame, always_won_states: Sequence[str] = ALWAYS_WON_STATES
) -> DataFrame:
    """Enrich violations for analyses that count only wins: undecided becomes false and no reason is added.

    Unlike ``enrich``, this avoids the extra scan that determines which states report awards.
    """
    return _with_measures(
        replace_nans_with_null(violations).withColumn(
            WON_COLUMN, is_win(always_won_states)
        )
    )


def deduplicate_cases(enriched: DataFrame, order: str = "row_id") -> DataFrame:
    """Keep the first row per case. Amounts repeat across a case's violations, so call this before summing."""
    return keep_first(enriched, ["case_uuid"], order)


def add_amount_owed(
    ledger: DataFrame, claimed_col: str, assessed_col: str, paid_col: str
) -> DataFrame:
    """Add the amount owed to a table whose three amount columns have non-standard names."""
    df = replace_nans_with_null(ledger, (claimed_col, assessed_col, paid_col))
    return df.withColumn(OWED_COLUMN, amount_owed(claimed_col, assessed_col, paid_col))
