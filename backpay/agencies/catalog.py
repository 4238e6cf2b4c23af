"""Registry of agency recipes and the steps that convert an export to validated canonical rows."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backpay.agencies import (
    california,
    kentucky,
    south_carolina,
    spreadsheets,
    texas,
    utah,
    whole_files,
)
from backpay.agencies.recipe import ExtractResult, Reader, Recipe, apply_rules
from backpay.errors import SettingsError
from backpay.operators.labels import ValueMaps
from backpay.operators.normalize import (
    DEFAULT_CUTOFF,
    Normalizer,
    NormalizerSettings,
    SourceSpec,
)
from backpay.schema import LABEL_COLUMNS, REPORTED_COLUMNS
from backpay.sources.csv_tables import state_slug

RECIPES = (
    *spreadsheets.RECIPES,
    *whole_files.RECIPES,
    california.RECIPE,
    kentucky.RECIPE,
    south_carolina.RECIPE,
    texas.RECIPE,
    utah.RECIPE,
)


def get_recipes(states: Iterable[str] | None = None) -> list[Recipe]:
    """Look up recipes by state name (``New York``) or slug (``new_york``); return all by default."""
    recipes_by_slug = {state_slug(recipe.state): recipe for recipe in RECIPES}
    requested = (
        recipes_by_slug if states is None else dict.fromkeys(map(state_slug, states))
    )
    unknown = [slug for slug in requested if slug not in recipes_by_slug]
    if unknown:
        raise SettingsError(f"no recipe for {', '.join(unknown)}")
    return [recipes_by_slug[slug] for slug in requested]


def group_by_reader(recipes: Iterable[Recipe]) -> list[list[Recipe]]:
    """Group recipes by reader so that each group can run in one pass over its input."""
    groups: dict[Reader, list[Recipe]] = {}
    for recipe in recipes:
        groups.setdefault(recipe.reader, []).append(recipe)
    return list(groups.values())


def rows_of(table: DataFrame, recipes: Sequence[Recipe]) -> DataFrame:
    """Filter an input table to the recipes' states, if it has a ``state_name`` column."""
    if "state_name" not in table.columns:
        return table
    return table.where(col("state_name").isin(*(recipe.state for recipe in recipes)))


def extract(table: DataFrame, recipes: Sequence[Recipe]) -> ExtractResult:
    """Extract tabular records from the raw exports of recipes that share a reader."""
    return recipes[0].reader.extract(rows_of(table, recipes), recipes)


def to_canonical(
    records: DataFrame,
    recipes: Sequence[Recipe],
    load_value_maps: Callable[[], ValueMaps],
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Apply recipe-specific rules to extracted records, then run the shared normalizer.

    The value maps are loaded only if the records have label columns.
    """
    records = apply_rules(records, recipes)
    columns = {name: name for name in REPORTED_COLUMNS if name in records.columns}
    specs = {
        r.state: SourceSpec(columns, bool(r.delimiter), r.delimiter, r.paid_flag)
        for r in recipes
    }
    settings = NormalizerSettings(specs, SourceSpec(columns), cutoff)
    value_maps = load_value_maps() if set(LABEL_COLUMNS) & set(columns) else None
    return Normalizer(settings, value_maps, recipes[0].reader.key, "export").normalize(
        records
    )
