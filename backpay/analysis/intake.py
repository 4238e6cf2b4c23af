"""Daily intake metrics for records received from agencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from backpay.functions.numbers import parse_amount, total
from backpay.functions.text import blank_to_null
from backpay.operators.labels import ValueMaps
from backpay.schema import STATUSES


def summarize_daily_intake(claims: DataFrame, value_maps: ValueMaps) -> DataFrame:
    """Aggregate the record count, unmapped status count and total claimed by state and date received.

    This is a lookup followed by a single aggregation, so it also supports streaming DataFrames.
    """
    parsed_claims = claims.dropna(subset="received_at").select(
        "state_name",
        col("received_at").cast("date").alias("received_day"),
        lit("case_status").alias("column_name"),
        blank_to_null(col("raw_status")).alias("raw_label"),
        parse_amount(col("raw_claimed")).alias("claimed"),
    )
    claimed = col("claimed")
    needs_mapping = ~col("raw_label").isin(*STATUSES) & ~col("is_mapped")
    return (
        value_maps.look_up(parsed_claims)
        .groupBy("state_name", "received_day")
        .agg(
            count("*").alias("n_records"),
            count_if(needs_mapping).alias("n_unmapped"),
            total(when(claimed >= 0, claimed)).alias("total_claimed"),
        )
    )
