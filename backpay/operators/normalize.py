"""Shared normalizer that converts records from any agency to the canonical schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, lit, when

from backpay.errors import SettingsError
from backpay.functions.conditions import any_of, first_match
from backpay.functions.dates import parse_date
from backpay.functions.numbers import nan_to_null, parse_amount
from backpay.functions.text import blank_to_null
from backpay.operators.labels import DROP_LABEL, ValueMaps, explode_items, split_list
from backpay.operators.repair import REPAIRS, paid_from_flag, repair_values
from backpay.operators.validate import REJECTED_FOR_COLUMN, mark_invalid
from backpay.schema import (
    AMOUNT_COLUMNS,
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    DATE_COLUMNS,
    LABEL_COLUMNS,
    REPORTED_COLUMNS,
)
from backpay.sources.tables import named, require_columns

# End of the data collection period. Later dates are data entry errors.
DEFAULT_CUTOFF = datetime(2023, 1, 1)

Cleaner = Callable[[Column], Column]


@dataclass(frozen=True)
class SourceSpec:
    """Mapping from one agency's records to the canonical columns.

    Attributes:
        columns: Mapping of canonical column to input column. Unmapped columns are null.
        split_categories: Whether the category column holds a delimited list.
        delimiter: Separator between the items of that list.
        paid_flag: Input column indicating whether the case was paid in full. The paid amount is then
            derived from the assessed amount, or the claimed amount if no assessed amount is mapped.
        cleaners: Custom parsers that replace the default for canonical columns in an agency-specific
            format. Each receives the text after value mapping, with blanks converted to null.
    """

    columns: Mapping[str, str]
    split_categories: bool = False
    delimiter: str | None = None
    paid_flag: str | None = None
    cleaners: Mapping[str, Cleaner] = field(default_factory=dict)

    def __post_init__(self):
        unknown = sorted(set(self.columns) - set(REPORTED_COLUMNS))
        if unknown:
            raise SettingsError(f"not canonical columns: {', '.join(unknown)}")
        if unmapped := sorted(set(self.cleaners) - set(self.columns)):
            raise SettingsError(f"cleaners for unmapped columns: {', '.join(unmapped)}")
        if self.split_categories and not self.delimiter:
            raise SettingsError("splitting categories needs a delimiter")
        if self.split_categories and "violation_category" not in self.columns:
            raise SettingsError("splitting categories needs a category column")
        if self.paid_flag and not {"amount_assessed", "amount_claimed"} & set(
            self.columns
        ):
            raise SettingsError("a paid flag needs an assessed or a claimed amount")

    @property
    def full_payment(self) -> tuple[str, str] | None:
        """The paid flag column and the canonical amount column it refers to, or None if there is no flag."""
        amount_column = (
            "amount_assessed" if "amount_assessed" in self.columns else "amount_claimed"
        )
        return (self.paid_flag, amount_column) if self.paid_flag else None


@dataclass(frozen=True)
class NormalizerSettings:
    """Per-state source specs, the default spec for other states, and the latest valid date."""

    sources: Mapping[str, SourceSpec] = field(default_factory=dict)
    default: SourceSpec = SourceSpec({})
    cutoff: datetime = DEFAULT_CUTOFF


class Normalizer:
    """Normalizes records from multiple states in a single query plan, without shuffles or Python UDFs.

    Records must have ``state_name`` and the ``key`` columns, which identify a record within its state.
    IDs are derived from these columns and ``origin``, so they are deterministic and traceable to
    the input row.
    """

    def __init__(
        self,
        settings: NormalizerSettings,
        value_maps: ValueMaps | None = None,
        key: Sequence[str] = ("row_id",),
        origin: str = "record",
    ):
        self.settings = settings
        self.value_maps = value_maps
        self.key = key
        self.origin = origin
        specs = [settings.default, *settings.sources.values()]
        self._flags = sorted({spec.paid_flag for spec in specs if spec.paid_flag})
        self._inputs = {name for spec in specs for name in spec.columns.values()}
        self._splits = any(spec.split_categories for spec in specs)
        mapped = {name for spec in specs for name in spec.columns}
        self._labels = [name for name in LABEL_COLUMNS if name in mapped]
        self._cleaned_labels = [
            name for name in LABEL_COLUMNS if any(name in s.cleaners for s in specs)
        ]
        self._translated = (
            value_maps.translated_columns(mapped - set(LABEL_COLUMNS))
            if value_maps
            else []
        )

    def refuse_stray_maps(self) -> None:
        """Raise ``SettingsError`` if a state has a value map for a column that its spec does not map."""
        if self.value_maps is None:
            return
        is_used = self._per_state(
            lambda s: tuple(s.columns), lambda c: col("column_name").isin(*c)
        )
        for unused in self.value_maps.entries.where(~is_used).take(1):
            raise SettingsError(
                f"{unused.state_name} has a value map for unmapped {unused.column_name}"
            )

    def raw_labels(self, records: DataFrame) -> DataFrame:
        """Return one row per raw label occurrence: each record's status and each of its category items."""
        exploded_df = self._split(self._conform(records, LABEL_COLUMNS))
        labels_df = exploded_df.withColumn(
            "case_status", when(col("piece") == 0, col("case_status"))
        )
        return labels_df.unpivot(
            "state_name", LABEL_COLUMNS, "column_name", "raw_label"
        ).dropna()

    def recode(self, records: DataFrame) -> DataFrame:
        """Split and recode only the label columns, filtering out items marked as dropped."""
        labeled_df = self._label(self._conform(records, LABEL_COLUMNS))
        return labeled_df.where(~col("dropped")).select(
            *self.key, "piece", "state_name", *LABEL_COLUMNS
        )

    def normalize(self, records: DataFrame) -> DataFrame:
        """Return one canonical row per retained category item, with ``REJECTED_FOR_COLUMN`` added."""
        retained_df = self._trace(records).where(~col("dropped"))
        return retained_df.select(
            *self.key, "piece", *CANONICAL_COLUMNS, REJECTED_FOR_COLUMN
        )

    def audit(self, records: DataFrame) -> DataFrame:
        """Count input records and exploded rows per state, including dropped, rejected, kept and repaired rows."""
        is_retained = ~col("dropped")
        is_valid = isnull(REJECTED_FOR_COLUMN)
        return (
            self._trace(records)
            .groupBy("state_name")
            .agg(
                count_if(col("piece") == 0).alias("n_records"),
                count("*").alias("n_pieces"),
                count_if("dropped").alias("n_dropped"),
                count_if(is_retained & ~is_valid).alias("n_rejected"),
                count_if(is_retained & is_valid).alias("n_kept"),
                *(
                    count_if(is_retained & col(repair)).alias(f"n_{repair}")
                    for repair in REPAIRS
                ),
            )
        )

    def _trace(self, records: DataFrame) -> DataFrame:
        """Return all exploded rows with drop, repair and validation results. Values are parsed before the split."""
        amount_paid = self._per_state(lambda spec: spec.full_payment, _paid_amount)
        case_id = concat_ws("/", "state_name", lit(self.origin), *self.key)
        cases_df = self._conform(records, REPORTED_COLUMNS)
        cases_df = cases_df.withColumns(
            {"amount_paid": amount_paid, "case_uuid": case_id}
        ).drop(*self._flags)
        labeled_df = self._label(repair_values(cases_df, self.settings.cutoff))
        violation_id = concat_ws("#", "case_uuid", "piece")
        return mark_invalid(labeled_df.withColumn("violation_uuid", violation_id))

    def _conform(self, records: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Apply value maps and parse the columns. Labels are only selected here, as they must be split first."""
        require_columns(records, {"state_name", *self.key, *self._flags, *self._inputs})
        string_columns = {name for name, dtype in records.dtypes if dtype == "string"}
        recoded_columns = [name for name in columns if name in self._translated]
        for name in recoded_columns:
            raw_value = self._per_state(lambda spec: spec.columns.get(name), _as_text)
            records = self.value_maps.add_entry(
                records, name, raw_value, f"_entry_{name}"
            )

        def conform_column(name: str) -> Column:
            def get_config(spec: SourceSpec) -> tuple:
                return spec.columns.get(name), (
                    None if name in LABEL_COLUMNS else spec.cleaners.get(name)
                )

            def parse_source(source: str | None, cleaner: Cleaner | None) -> Column:
                value = _to_canonical_column(
                    source, name, source in string_columns, cleaner
                )
                if name not in recoded_columns or source is None:
                    return value
                entry = col(f"_entry_{name}")
                return when(
                    entry.is_mapped, _parse(entry.canonical, name, cleaner)
                ).otherwise(value)

            return self._per_state(
                get_config, lambda config: parse_source(*config)
            ).alias(name)

        return records.select(
            *self.key,
            "state_name",
            *map(named, self._flags),
            *map(conform_column, columns),
        )

    def _split(self, cases_df: DataFrame) -> DataFrame:
        if not self._splits:
            return cases_df.withColumn("piece", lit(0))
        items = self._per_state(
            lambda spec: spec.delimiter if spec.split_categories else None,
            lambda delimiter: split_list(col("violation_category"), delimiter),
        )
        return explode_items(cases_df, "violation_category", items)

    def _label(self, cases_df: DataFrame) -> DataFrame:
        df = self._split(cases_df)
        for column in self._labels if self.value_maps else ():
            df = self.value_maps.recode(df, column)
        df = df.withColumn(
            "dropped", any_of(col(c).eqNullSafe(DROP_LABEL) for c in self._labels)
        )
        for column in self._cleaned_labels:
            label = self._per_state(
                lambda spec: spec.cleaners.get(column),
                lambda cleaner: (
                    _parse(col(column), column, cleaner) if cleaner else col(column)
                ),
            )
            df = df.withColumn(column, label)
        return df

    def _per_state(
        self, get_setting: Callable, build_expr: Callable[..., Column]
    ) -> Column:
        """Build a CASE expression on the state, with one branch per distinct setting value."""
        default_value = get_setting(self.settings.default)
        overrides: dict[object, list[str]] = {}
        for state, spec in self.settings.sources.items():
            if get_setting(spec) != default_value:
                overrides.setdefault(get_setting(spec), []).append(state)
        rules = [
            (col("state_name").isin(*states), build_expr(value))
            for value, states in overrides.items()
        ]
        return first_match(rules, build_expr(default_value))


def _paid_amount(full_payment: tuple[str, str] | None) -> Column:
    if full_payment is None:
        return col("amount_paid")
    flag_column, amount_column = full_payment
    return paid_from_flag(named(flag_column).cast("string"), col(amount_column))


def _as_text(source: str | None) -> Column:
    return blank_to_null(
        (lit(None) if source is None else named(source)).cast("string")
    )


def _parse(text: Column, target: str, cleaner: Cleaner | None) -> Column:
    if cleaner:
        return cleaner(blank_to_null(text)).try_cast(CANONICAL_SCHEMA[target].dataType)
    if target in DATE_COLUMNS:
        return parse_date(text)
    return parse_amount(text) if target in AMOUNT_COLUMNS else blank_to_null(text)


@cache
def _to_canonical_column(
    source: str | None, target: str, is_text: bool, cleaner: Cleaner | None
) -> Column:
    """Convert an input column to its canonical type. Strings are parsed; typed values are cast.

    Cached because the parser expressions take hundreds of JVM calls to build and are shared by all agencies.
    """
    target_type = CANONICAL_SCHEMA[target].dataType
    if source is None:
        return lit(None).cast(target_type)
    if is_text or cleaner or target not in (*DATE_COLUMNS, *AMOUNT_COLUMNS):
        return _parse(named(source).cast("string"), target, cleaner)
    value = named(source).cast(target_type)
    return nan_to_null(value) if target in AMOUNT_COLUMNS else value
