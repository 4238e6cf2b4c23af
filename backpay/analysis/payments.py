"""Payment metrics for won cases. For Texas, status codes indicate payment more reliably than the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from backpay.agencies import texas
from backpay.analysis.cohorts import exclude_texas, won
from backpay.functions.numbers import total
from backpay.operators.enrich import replace_nans_with_null
from backpay.operators.ordered import keep_first
from backpay.operators.summaries import split_counts_by_flag


def _count_paid(claims: DataFrame, method: str, is_paid: Column) -> DataFrame:
    paid_count = count_if(is_paid)
    total_count = count("*")
    return claims.agg(
        lit(method).alias("method"),
        paid_count.alias("paid_claims"),
        (total_count - paid_count).alias("unpaid_claims"),
        total_count.alias("total_claims"),
        try_divide(paid_count, total_count).alias("paid_share"),
    )


def count_paid_by_code(coded_claims: DataFrame) -> DataFrame:
    """Return one row of paid and unpaid counts for awarded Texas claims, using each claim's first status code."""
    claims = keep_first(coded_claims.dropna(subset="wage_claim_id"), ["wage_claim_id"])
    awarded = claims.where(texas.is_active_award(col("awarded") == "YES"))
    return _count_paid(awarded, "status_code", texas.is_paid())


def count_paid_by_amount(ledger: DataFrame) -> DataFrame:
    """Return one row of paid and unpaid counts based on ledger payments, excluding zero-amount claims."""
    claimed_col, _, paid_col = texas.LEDGER_AMOUNT_COLUMNS
    claims = replace_nans_with_null(ledger, texas.LEDGER_AMOUNT_COLUMNS).where(
        ~col(claimed_col).eqNullSafe(0)
    )
    return _count_paid(claims, "ledger_amount", col(paid_col) != 0)


def has_payment_data() -> Column:
    """Return a tally aggregate that is true if a state reports both paid and claimed or assessed amounts."""
    return (F.sum("n_amount_paid") > 0) & (
        F.sum("n_amount_claimed") + F.sum("n_amount_assessed") > 0
    )


def recovery_by_state(tally: DataFrame, coded_claims: DataFrame) -> DataFrame:
    """Compute won cases, paid cases and the amount recovered for each state that reports payments."""
    non_texas_recovery = (
        exclude_texas(won(tally))
        .groupBy("state_name")
        .agg(
            F.sum("n").alias("total_cases"),
            F.sum("n_paid").alias("paid_cases"),
            total(col("total_paid")).alias("total_paid"),
            has_payment_data().alias("reports_payments"),
        )
        .where("reports_payments")
        .drop("reports_payments")
    )
    texas_recovery = count_paid_by_code(coded_claims).select(
        lit(texas.STATE).alias("state_name"),
        col("total_claims").alias("total_cases"),
        col("paid_claims").alias("paid_cases"),
    )
    recovery = non_texas_recovery.unionByName(texas_recovery, allowMissingColumns=True)
    return recovery.withColumn("paid_share", try_divide("paid_cases", "total_cases"))


def paid_split(recovery: DataFrame) -> DataFrame:
    """Count paid and unpaid cases nationwide from the output of ``recovery_by_state``."""
    return split_counts_by_flag(recovery, "is_paid", "paid_cases", "total_cases")
