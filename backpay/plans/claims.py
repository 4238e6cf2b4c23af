"""Jobs that read ``claim_rows``: agency records with a repaired layout and raw, unparsed values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from backpay.agencies.by_settings import infer_date_cleaners
from backpay.agencies.claim_rows import CLAIM_COLUMNS, CLAIM_SETTINGS, PAID_FLAG
from backpay.functions.dates import parse_date
from backpay.functions.numbers import parse_amount
from backpay.functions.text import parse_flag
from backpay.operators.labels import ValueMaps, count_labels
from backpay.operators.normalize import (
    DEFAULT_CUTOFF,
    Normalizer,
    NormalizerSettings,
    SourceSpec,
)
from backpay.operators.profile import infer_types
from backpay.operators.validate import filter_rejected
from backpay.plans.inputs import load_value_maps
from backpay.plans.publishing import publish_by_state, publish_date_formats
from backpay.schema import AMOUNT_COLUMNS, DATE_COLUMNS
from backpay.sources.csv_tables import read_csv_with_row_ids, state_slug
from backpay.sources.outputs import Outputs
from backpay.sources.tables import read_table


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's three dollar amounts from free text."""
    amount_cols = (
        parse_amount(col(CLAIM_COLUMNS[name])).alias(name) for name in AMOUNT_COLUMNS
    )
    return read_table(spark, data_dir, "claim_rows").select("row_id", *amount_cols)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's three dates from mixed formats; invalid dates become null."""
    date_cols = (
        parse_date(col(CLAIM_COLUMNS[name])).alias(name) for name in DATE_COLUMNS
    )
    return read_table(spark, data_dir, "claim_rows").select("row_id", *date_cols)


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's paid-in-full flag as true, false or null (unknown)."""
    flag_col = parse_flag(col(PAID_FLAG)).alias("flag")
    return read_table(spark, data_dir, "claim_rows").select("row_id", flag_col)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw column (flag, number, date or text) per agency."""
    claims = read_table(spark, data_dir, "claim_rows")
    return infer_types(claims, [*CLAIM_COLUMNS.values(), PAID_FLAG], by=["state_name"])


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode category lists, map labels to canonical values, and filter out rows marked for dropping."""
    normalizer = Normalizer(CLAIM_SETTINGS, load_value_maps(spark, data_dir))
    return normalizer.recode(read_table(spark, data_dir, "claim_rows"))


def distinct_raw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each agency's distinct raw labels in order, to show which are missing from its value map."""
    labels = Normalizer(CLAIM_SETTINGS).raw_labels(
        read_table(spark, data_dir, "claim_rows")
    )
    return count_labels(labels, load_value_maps(spark, data_dir))


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per state: split, dropped, repaired, rejected and kept."""
    normalizer = Normalizer(CLAIM_SETTINGS, load_value_maps(spark, data_dir))
    return normalizer.audit(read_table(spark, data_dir, "claim_rows"))


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected by the normalizer, each with its failed validation checks."""
    normalizer = Normalizer(CLAIM_SETTINGS, load_value_maps(spark, data_dir))
    return filter_rejected(
        normalizer.normalize(read_table(spark, data_dir, "claim_rows"))
    )


def normalize_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    settings: NormalizerSettings = CLAIM_SETTINGS,
) -> DataFrame:
    """Normalize agency records to the canonical schema, write valid rows per state and report rejected rows."""
    normalizer = Normalizer(settings, load_value_maps(spark, data_dir))
    normalizer.refuse_stray_maps()
    out = Outputs(spark, "normalize_claims", out_dir, strict)
    return publish_by_state(
        out, normalizer.normalize(read_table(spark, data_dir, "claim_rows"))
    )


def normalize_csv(
    spark: SparkSession,
    path: str,
    state: str,
    spec: SourceSpec,
    value_maps: DataFrame | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    cutoff: datetime = DEFAULT_CUTOFF,
    infer_dates: bool = False,
) -> DataFrame:
    """Like ``normalize_claims``, but for the CSV files of a single agency that needs no recipe.

    With ``infer_dates``, date columns without a cleaner are parsed using formats inferred from their values.
    """
    out = Outputs(spark, f"normalize_{state_slug(state)}", out_dir, strict)
    records = read_csv_with_row_ids(spark, path).withColumn("state_name", lit(state))
    if infer_dates:
        specs, date_formats = infer_date_cleaners(records, {state: spec})
        publish_date_formats(out, date_formats)
        spec = specs[state]
    state_maps = value_maps and ValueMaps(value_maps.where(col("state_name") == state))
    normalizer = Normalizer(
        NormalizerSettings(default=spec, cutoff=cutoff), state_maps, origin="csv"
    )
    normalizer.refuse_stray_maps()
    return publish_by_state(out, normalizer.normalize(records))
