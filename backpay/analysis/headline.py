"""National headline metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from backpay.analysis.cohorts import is_won_amount
from backpay.analysis.payments import has_payment_data
from backpay.functions.numbers import total
from backpay.schema import WON_COLUMN


def compute_headline_figures(tally: DataFrame) -> DataFrame:
    """Compute one row of national case counts and totals. Totals use won cases and the Texas ledger."""
    in_amount_cohort = col("for_money")
    n_rows = col("n")
    n_with_amounts = col("n_with_amounts")
    counts = {
        "total_cases": F.sum(when(~col("in_ledger"), n_rows)),
        "won_cases": F.sum(when(col(WON_COLUMN), n_rows)),
        "won_with_amounts": F.sum(when(col(WON_COLUMN), n_with_amounts)),
        "won_without_amounts": F.sum(when(in_amount_cohort, n_rows - n_with_amounts)),
        "over_limit_cases": F.sum("n_over_limit"),
    }
    sums = {
        "total_amount": when(in_amount_cohort, total(col("total_amount"))),
        "total_paid": when(
            in_amount_cohort & has_payment_data(), total(col("total_paid"))
        ),
    }
    return (
        tally.withColumn("for_money", is_won_amount())
        .groupBy("state_name", in_amount_cohort)
        .agg(*(metric.alias(name) for name, metric in (counts | sums).items()))
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
            *(total(col(name)).alias(name) for name in sums),
        )
        .select(
            "total_cases",
            "won_cases",
            try_divide("won_cases", "total_cases").alias("win_rate"),
            "won_with_amounts",
            "won_without_amounts",
            try_divide("won_without_amounts", "won_cases").alias(
                "without_amounts_share"
            ),
            "over_limit_cases",
            *sums,
        )
    )
