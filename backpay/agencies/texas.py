"""Extract Texas's coded claims. Amounts arrive in a separate ledger with no join key to the claims."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from backpay.agencies.recipe import ExtractResult, Reader, Recipe
from backpay.functions.conditions import is_true
from backpay.operators.ordered import keep_first

STATE = "Texas"

# The agency's status code column and its codes for paid and withdrawn claims.
STATUS_CODE = "fk_vcmplnt_stscd"
PAID_CODES = (950, 970, 999)
WITHDRAWN_CODE = 975

# Ledger columns for the claimed, assessed and paid amounts.
LEDGER_AMOUNT_COLUMNS = ("claimed", "award_am", "paid")

_CANONICAL_NAMES = {
    "owner_corp_nm": "employer_name",
    "dba_nm": "employer_dba_name",
    "filg_dt": "date_opened",
    "sts_dt": "date_closed",
}


def is_paid() -> Column:
    """Return whether the status code marks the claim as paid. The result is never null."""
    return is_true(col(STATUS_CODE).isin(*PAID_CODES))


def is_active_award(is_awarded: Column) -> Column:
    """Return whether a claim was awarded and not withdrawn. A paid code overrides the awarded flag."""
    return (is_paid() | is_awarded) & ~col(STATUS_CODE).eqNullSafe(WITHDRAWN_CODE)


def filter_awarded_rows(coded_claims: DataFrame) -> DataFrame:
    """Filter to awarded, non-withdrawn rows. The result may still contain multiple rows per claim."""
    return coded_claims.where(is_active_award(col("awarded").contains("YES")))


def _extract(coded_claims: DataFrame, _: Sequence[Recipe]) -> ExtractResult:
    claims = keep_first(filter_awarded_rows(coded_claims), ["wage_claim_id"])
    return ExtractResult(
        claims.withColumnsRenamed(_CANONICAL_NAMES).withColumn("state_name", lit(STATE))
    )


RECIPE = Recipe(STATE, Reader("coded_claims", _extract))
