"""Loaders for the input tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backpay.analysis.characteristics import combine_lookups
from backpay.analysis.cohorts import get_won_amounts
from backpay.functions.conditions import is_true
from backpay.operators.enrich import enrich, deduplicate_cases, mark_wins
from backpay.operators.labels import ValueMaps
from backpay.schema import REASON_COLUMN, WON_COLUMN
from backpay.sources.buckets import read_first_rows
from backpay.sources.tables import read_table, get_table_path


def load_value_maps(spark: SparkSession, data_dir: str) -> ValueMaps:
    """Load the mappings from raw agency labels to canonical values."""
    return ValueMaps(read_table(spark, data_dir, "value_maps"))


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per case, with its win flag, amount owed and duration."""
    if (cases := _load_bucketed_cases(spark, data_dir)) is not None:
        return cases.drop(REASON_COLUMN).withColumn(
            WON_COLUMN, is_true(col(WON_COLUMN))
        )
    return deduplicate_cases(mark_wins(read_table(spark, data_dir, "violations")))


def load_cases_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_cases``, but distinguish lost from undecided cases and include the outcome reason."""
    if (cases := _load_bucketed_cases(spark, data_dir)) is not None:
        return cases
    return deduplicate_cases(enrich(read_table(spark, data_dir, "violations")))


def _load_bucketed_cases(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the cases without a shuffle, or return None if ``data_dir`` has no bucketed enriched table."""
    cases = read_first_rows(
        spark, get_table_path(data_dir, "violations"), "case_uuid", "row_id"
    )
    return cases if cases is not None and REASON_COLUMN in cases.columns else None


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Texas amount ledger."""
    return read_table(spark, data_dir, "amount_ledger")


def load_won_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the amounts of won cases, with Texas rows taken from the ledger."""
    return get_won_amounts(load_cases(spark, data_dir), load_ledger(spark, data_dir))


def load_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each state's cost of living, agency and public records law."""
    rents, facts = (
        read_table(spark, data_dir, name) for name in ("state_rents", "state_facts")
    )
    return combine_lookups(rents, facts)
