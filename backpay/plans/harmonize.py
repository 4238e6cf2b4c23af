"""Harmonize the exports of all agencies into a single national table."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from backpay.agencies.catalog import group_by_reader, extract, get_recipes, to_canonical
from backpay.agencies.recipe import Recipe
from backpay.agencies.versions import recipe_version
from backpay.operators.normalize import DEFAULT_CUTOFF
from backpay.operators.validate import (
    REJECTED_FOR_COLUMN,
    filter_valid,
    count_failures,
    filter_rejected,
)
from backpay.plans.inputs import load_value_maps
from backpay.plans.origins import FileSource, InputSource, TableSource
from backpay.plans.publishing import write_national_file, write_state_files
from backpay.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from backpay.session import run_concurrently
from backpay.sources.csv_tables import state_folder, state_slug
from backpay.sources.files import FILE_PROBLEMS_SCHEMA
from backpay.sources.outputs import Outputs
from backpay.sources.raw_files import STRAY, read_raw_files
from backpay.sources.state_store import StatePartitionedStore, content_digests
from backpay.sources.storage import compute_fingerprint

_STORED_SCHEMAS = {
    "checked": StructType(list(CANONICAL_SCHEMA))
    .add("piece", "integer")
    .add(REJECTED_FOR_COLUMN, "string"),
    "unusable_files": FILE_PROBLEMS_SCHEMA,
}


class TransformResult(NamedTuple):
    """The store of all completed states, their file problems, and a fingerprint of the inputs to both."""

    store: StatePartitionedStore
    unusable_files: DataFrame
    stamp: str

    def violations(self, states: Iterable[str] | None = None) -> DataFrame:
        """Return the valid rows of all completed states, optionally limited to ``states``."""
        return filter_valid(self.store.read("checked", states))


def transform_states(
    out: Outputs, origin: InputSource, data_dir: str, cutoff: datetime
) -> TransformResult:
    """Run recipes concurrently for states that are incomplete or whose input, value map or recipe changed."""
    store = StatePartitionedStore(out, _STORED_SCHEMAS)
    value_maps = load_value_maps(out.spark, data_dir)
    input_fingerprints, map_digests = run_concurrently(
        out.spark,
        [
            origin.state_stamps,
            partial(content_digests, value_maps.entries, state_folder()),
        ],
    )
    fingerprints = {
        r.state: compute_fingerprint(
            input_fingerprints[r.state],
            map_digests.get(state_slug(r.state)),
            recipe_version(r),
            cutoff,
        )
        for r in origin.recipes
    }

    def extract_and_validate(recipes: Sequence[Recipe]) -> dict[str, DataFrame | None]:
        records, problems = extract(origin.table(recipes[0].reader.table), recipes)
        checked_df = to_canonical(records, recipes, lambda: value_maps, cutoff)
        return {"checked": checked_df, "unusable_files": problems}

    def refresh_partitions(recipes: Sequence[Recipe]) -> None:
        store.replace(
            {recipe.state: fingerprints[recipe.state] for recipe in recipes},
            partial(extract_and_validate, recipes),
        )

    stale_states = store.outdated(fingerprints)
    pending_recipes = (
        recipe for recipe in origin.recipes if recipe.state in stale_states
    )
    run_concurrently(
        out.spark,
        (
            partial(refresh_partitions, recipes)
            for recipes in group_by_reader(pending_recipes)
        ),
    )
    unread_reports, unread_fingerprint = origin.unread()
    problems = reduce(DataFrame.union, unread_reports, store.read("unusable_files"))
    return TransformResult(
        store, problems, compute_fingerprint(store.finished(), unread_fingerprint)
    )


def merge_states(out: Outputs, transformed: TransformResult) -> None:
    """Revalidate the combined rows, report each source's problems, and publish the valid rows.

    The merge is incremental: output is partitioned by state, and only states transformed since the last
    merge are read. IDs are prefixed with their state, so they cannot collide with those of unchanged states.
    """
    merged_store = StatePartitionedStore(Outputs(out.spark, "merged", out.folder))
    changed_states = merged_store.due(transformed.store.finished())
    checked_df = transformed.store.read("checked", changed_states)
    valid_df = transformed.violations(changed_states)
    report_tasks = [
        partial(
            out.report,
            "rejected_rows",
            filter_rejected(checked_df).hint("rebalance", "state_name"),
            states=changed_states,
        ),
        partial(out.report, "files", transformed.unusable_files),
    ]

    def validate_and_publish() -> dict[str, DataFrame]:
        out.report("stacked_table", count_failures(valid_df), fatal=True)
        write_tasks = [
            partial(write, out, valid_df, changed_states)
            for write in (write_state_files, write_national_file)
        ]
        out.publish_after(report_tasks, write_tasks)
        count_cols = [
            count_if(isnull(REJECTED_FOR_COLUMN)).alias("kept_rows"),
            count(REJECTED_FOR_COLUMN).alias("rejected_rows"),
        ]
        return {"counts": checked_df.groupBy("state_name").agg(*count_cols)}

    if changed_states:
        merged_store.replace(changed_states, validate_and_publish)
    else:
        out.publish_after(report_tasks, [])
    out.csv(
        "sources",
        _count_by_source(merged_store.read("counts"), transformed.unusable_files),
    )


def _count_by_source(row_counts: DataFrame, unusable_files: DataFrame) -> DataFrame:
    grouped = row_counts.unionByName(unusable_files, allowMissingColumns=True).groupBy(
        "state_name"
    )
    row_totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("kept_rows", "rejected_rows")
    )
    return grouped.agg(*row_totals, count("problem").alias("file_problems"))


def harmonize_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    states: Sequence[str] | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    files_dir: str | None = None,
) -> DataFrame:
    """Build one validated national table from the exports of all agencies, or of the given ``states``.

    A rerun with the same ``out_dir`` reprocesses only incomplete or stale states.
    States not listed in ``states`` keep the output that an earlier run completed there. If
    ``files_dir`` is set, the exports are decoded from that directory of raw files.
    """
    recipes = get_recipes(states)
    out = Outputs(spark, "harmonize_sources", out_dir, strict)
    if files_dir:
        files = read_raw_files(
            spark, data_dir, files_dir, only=[*(r.state for r in recipes), STRAY]
        )
        source = FileSource(Outputs(spark, "decode", out.folder), files, recipes)
    else:
        source = TableSource(out, data_dir, recipes)
    transformed = transform_states(out, source, data_dir, cutoff)
    merge_states(out, transformed)
    return transformed.violations().select(*CANONICAL_COLUMNS)
