"""Input sources for a rebuild: a directory of tables, or raw files.

Both provide the same input tables, plus per-state fingerprints for change detection.
"""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

import backpay
from backpay.agencies import texas, texas_workbooks, whole_files
from backpay.agencies.recipe import Recipe
from backpay.analysis import characteristics, felony
from backpay.functions.conditions import first_match
from backpay.plans.deliveries import publish_lookups
from backpay.plans.inputs import load_characteristics
from backpay.session import run_concurrently
from backpay.sources.csv_tables import OTHER_FOLDER, state_folder, state_slug
from backpay.sources.files import FILE_PROBLEMS_SCHEMA
from backpay.sources.hand_kept import (
    FELONY_THRESHOLDS_PATH,
    LOOKUPS_DIR,
    JoinedLookups,
    read_reference_file,
)
from backpay.sources.outputs import Outputs
from backpay.sources.raw_files import (
    REFERENCE_DIR,
    filter_agency_files,
    is_under_folder,
    find_misplaced_files,
    with_cached_digests,
)
from backpay.sources.stacking import to_export_rows, decode_agency_files
from backpay.sources.state_store import StatePartitionedStore, content_digests
from backpay.sources.storage import (
    CompletionMarker,
    compute_fingerprint,
    materialize,
    read_text,
    write_text,
)
from backpay.sources.tables import SCHEMAS, read_table, tables_fingerprint


class TableSource:
    """Input source backed by a directory of Parquet tables. Content digests are cached in ``out``."""

    def __init__(self, out: Outputs, data_dir: str, recipes: Sequence[Recipe]):
        self._out = out
        self._spark = out.spark
        self._data_dir = data_dir
        self.recipes = recipes

    def state_stamps(self) -> dict[str, str | None]:
        """Map each recipe's state to a digest of that state's rows in its input table."""
        tables = list(dict.fromkeys(recipe.reader.table for recipe in self.recipes))
        digests = dict(
            zip(
                tables,
                run_concurrently(
                    self._spark, (partial(self._digests, t) for t in tables)
                ),
            )
        )
        return {
            r.state: digests[r.reader.table].get(state_slug(r.state))
            for r in self.recipes
        }

    def stamp(self, *tables: str) -> str:
        """Return a combined fingerprint of the given tables."""
        return tables_fingerprint(self._spark, self._data_dir, *tables)

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self._spark, self._data_dir, name)

    def characteristics(self, out: Outputs) -> DataFrame:
        """Load each state's living costs, agency and records law."""
        return load_characteristics(out.spark, self._data_dir)

    def thresholds(self, out: Outputs) -> DataFrame:
        """Load each state's felony threshold."""
        return read_table(out.spark, self._data_dir, "felony_thresholds")

    def unread(self) -> tuple[list[DataFrame], str | None]:
        """Return no unprocessed files and no fingerprint, since a table source has no raw files."""
        return [], None

    def _digests(self, name: str) -> dict[str, str]:
        """Return a table's per-state digests, recomputing them only if its files changed since the last run."""
        cache_path = self._out.path(f"_digests/{name}")
        df = self.table(name)
        group_key = (
            state_folder()
            if "state_name" in df.columns
            else lit(state_slug(texas.STATE))
        )

        def cache_digests() -> None:
            write_text(
                self._spark,
                f"{cache_path}.json",
                json.dumps(content_digests(df, group_key)),
            )

        CompletionMarker(self._spark, cache_path, self.stamp(name)).run(cache_digests)
        return json.loads(read_text(self._spark, f"{cache_path}.json"))


class FileSource:
    """Input source backed by raw files, with the same interface as ``TableSource``.

    On construction, the files of each recipe's state are decoded into ``out`` if that state has changed.
    Row IDs are assigned per state, so one state's files never affect another's rows. A file from a
    directory is not reread as long as its path, size and modification time are unchanged.
    """

    # Source path of each table, relative to the raw files directory.
    _PARTS = {
        "amount_ledger": state_slug(texas.STATE),
        "coded_claims": state_slug(texas.STATE),
        "felony_thresholds": FELONY_THRESHOLDS_PATH,
        "state_rents": LOOKUPS_DIR,
        "state_facts": LOOKUPS_DIR,
    }

    def __init__(self, out: Outputs, files: DataFrame, recipes: Sequence[Recipe]):
        self._files = files
        self.recipes = [
            replace(r, reader=whole_files.DECODED_READER) if r.decoding else r
            for r in recipes
        ]
        self._decodings = {r.state: r.decoding for r in recipes if r.decoding}
        self._decodings[texas.STATE] = texas_workbooks.DECODING

        reference_rules = [
            (is_under_folder(path), path)
            for path in (LOOKUPS_DIR, FELONY_THRESHOLDS_PATH, REFERENCE_DIR)
        ]
        file_digests = with_cached_digests(out, files).select(
            "file_id", "state_name", "file_name", "file_digest"
        )
        self._digests = content_digests(
            file_digests, first_match(reference_rules, state_folder())
        )
        self._stamps = {
            recipe.state: self._stamp_of(recipe.state) for recipe in recipes
        }

        schemas = {
            "rows": StructType.fromDDL(SCHEMAS["export_rows"]),
            "unread": FILE_PROBLEMS_SCHEMA,
        }
        self._store = StatePartitionedStore(out, schemas)
        changed = self._store.outdated(self._stamps)
        self._store.replace(changed, partial(self._decode, list(changed)))

    def state_stamps(self) -> dict[str, str]:
        """Map each recipe's state to a fingerprint of its files."""
        return self._stamps

    def stamp(self, *tables: str) -> str:
        """Return a combined fingerprint of the source files of the given tables."""
        return compute_fingerprint(
            *(self._digests.get(self._PARTS[name]) for name in tables)
        )

    def table(self, name: str) -> DataFrame:
        """Return the decoded rows that correspond to the named input table."""
        if name == "coded_claims":
            return texas_workbooks.coded_claims(self._texas_rows)
        return (
            texas_workbooks.amount_ledger(self._texas_rows)
            if name == "amount_ledger"
            else self._rows
        )

    def characteristics(self, out: Outputs) -> DataFrame:
        """Publish the manually maintained lookups to ``out`` in full and return the fields that reports use."""
        lookups = JoinedLookups(self._files)
        publish_lookups(out, lookups)
        return characteristics.cast_fields(lookups.texts(characteristics.FIELDS))

    def thresholds(self, out: Outputs) -> DataFrame:
        """Load the manually maintained felony thresholds, reporting an unreadable file to ``out``."""
        df, problems = read_reference_file(
            self._files, FELONY_THRESHOLDS_PATH, ["state_name", felony.THRESHOLD_COLUMN]
        )
        out.report("files", problems)
        return df

    def unread(self) -> tuple[list[DataFrame], str | None]:
        """Return the files and pages that no recipe processed, and a fingerprint of the files with no state."""
        state_problems = self._store.read("unread")
        return [
            state_problems,
            find_misplaced_files(filter_agency_files(self._files)),
        ], self._digests.get(OTHER_FOLDER)

    def _stamp_of(self, state: str) -> str:
        files_digest = self._digests.get(state_slug(state))
        return compute_fingerprint(
            backpay.__version__, files_digest, self._decodings.get(state)
        )

    def _decode(self, states: list[str]) -> dict[str, DataFrame]:
        files = self._files.where(col("state_name").isin(*states))
        decoded = decode_agency_files(files, self._decodings)
        rows = to_export_rows(decoded.rows, files, by=["state_name"])
        texas_problems = texas_workbooks.find_layout_problems(
            rows.where(col("state_name") == texas.STATE), files
        )
        return {"rows": rows, "unread": decoded.problems.union(texas_problems)}

    @cached_property
    def _rows(self) -> DataFrame:
        return self._store.read("rows", self._stamps)

    @cached_property
    def _texas_rows(self) -> DataFrame:
        raw_rows = self._rows.where(col("state_name") == texas.STATE)
        return materialize(texas_workbooks.parse_typed_rows(raw_rows), "texas-rows")


InputSource = TableSource | FileSource
