"""Case cohorts used by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from backpay.agencies import texas
from backpay.functions.conditions import is_true
from backpay.operators.enrich import add_amount_owed
from backpay.operators.joins import LookupTable
from backpay.schema import AMOUNT_COLUMNS, OWED_COLUMN, WON_COLUMN


def won(cases: DataFrame) -> DataFrame:
    """Filter to cases that the claimant won."""
    return cases.where(col(WON_COLUMN))


def exclude_texas(cases: DataFrame) -> DataFrame:
    """Exclude Texas, keeping the states that report case-level amounts."""
    return cases.where(col("state_name") != texas.STATE)


def is_amount_source() -> Column:
    """Match ledger rows (``in_ledger``) and non-Texas cases. The ledger replaces the Texas cases."""
    return col("in_ledger") | (col("state_name") != texas.STATE)


def is_won_amount() -> Column:
    """Match ledger rows (``in_ledger``) and won non-Texas cases, the same rows as ``get_won_amounts``."""
    return is_amount_source() & (col("in_ledger") | is_true(col(WON_COLUMN)))


def get_ledger_awards(ledger: DataFrame) -> DataFrame:
    """Return Texas ledger rows with an award, using canonical column names. They have no IDs or dates."""
    return (
        add_amount_owed(ledger, *texas.LEDGER_AMOUNT_COLUMNS)
        .withColumnsRenamed(dict(zip(texas.LEDGER_AMOUNT_COLUMNS, AMOUNT_COLUMNS)))
        .where(col("amount_assessed") > 0)
        .select(lit(texas.STATE).alias("state_name"), *AMOUNT_COLUMNS, OWED_COLUMN)
    )


def substitute_ledger(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return case amounts, replacing the Texas cases with ledger awards."""
    amounts = exclude_texas(cases).select(
        "case_uuid", "state_name", *AMOUNT_COLUMNS, OWED_COLUMN
    )
    return amounts.unionByName(get_ledger_awards(ledger), allowMissingColumns=True)


def get_won_amounts(cases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the input rows for all monetary metrics: won cases, with ledger awards for Texas."""
    return substitute_ledger(won(cases), ledger)


def select_report_cases(cases: DataFrame) -> DataFrame:
    """Select the cases for the state reports: won cases, or all cases for a state with no wins.

    This scans ``cases`` twice, so it should be materialized.
    """
    state_flags = cases.groupBy("state_name").agg(
        (count_if(WON_COLUMN) == 0).alias("no_wins")
    )
    return (
        LookupTable(state_flags, ["state_name"])
        .attach_to(cases)
        .where(col(WON_COLUMN) | col("no_wins"))
    )
