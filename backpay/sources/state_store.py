"""Tables partitioned by US state, so that a rerun overwrites only the states that changed."""

import json
import threading
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from backpay.errors import SettingsError
from backpay.session import run_concurrently
from backpay.sources.csv_tables import STATE_FOLDER, STATE_FOLDERS, state_slug
from backpay.sources.outputs import Outputs
from backpay.sources.storage import compute_fingerprint, read_text, write_text

# Maps each state, by name or slug, to a fingerprint of its inputs.
StateFingerprints = Mapping[str, str]


def content_digests(df: DataFrame, group: Column) -> dict[str, str]:
    """Compute an order-independent digest of each group's rows. Groups must be few and rows distinct."""
    group_stats = df.groupBy(group).agg(
        count("*"), bit_xor(xxhash64(to_json(struct(*df.columns))))
    )
    return {
        name: compute_fingerprint(row_count, digest)
        for name, row_count, digest in group_stats.collect()
    }


class StatePartitionedStore:
    """Tables with one partition per state, and a manifest with the fingerprint of each committed state.

    A state is removed from the manifest before its partitions change and added back afterwards, so partial
    output from an interrupted run is never read. Manifest writes alternate between two files, so a crash can
    corrupt only the newer one. The manifest also records table schemas; ``schemas`` declares them for tables
    that may not have been written yet. Only one job may use a store at a time.
    """

    def __init__(self, out: Outputs, schemas: Mapping[str, StructType] | None = None):
        self.out = out
        self._declared = schemas or {}
        self._lock = threading.Lock()
        manifests = [{"version": 0, "stamps": {}, "schemas": {}}]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    json.loads(read_text(out.spark, self._manifest_path(slot)) or "")
                )
        self._manifest = max(manifests, key=lambda manifest: manifest["version"])

    def finished(self) -> dict[str, str]:
        """Return the fingerprint of each committed state, keyed by slug."""
        return dict(sorted(self._manifest["stamps"].items()))

    def outdated(self, fingerprints: StateFingerprints) -> dict[str, str]:
        """Return the fingerprints of states that are uncommitted or whose inputs have changed."""
        committed = self.finished()
        return {
            state: fingerprint
            for state, fingerprint in fingerprints.items()
            if committed.get(state_slug(state)) != fingerprint
        }

    def due(self, fingerprints: StateFingerprints) -> dict[str, str | None]:
        """Return the states to refresh, keyed by slug, given the fingerprints of all states the store should hold.

        If all of them are outdated, every partition is included so that the tables are fully rewritten.
        """
        changed = {
            state_slug(state): fingerprint
            for state, fingerprint in self.outdated(fingerprints).items()
        }
        return (
            dict.fromkeys(STATE_FOLDERS) | changed
            if len(changed) == len(fingerprints)
            else changed
        )

    def replace(
        self,
        fingerprints: Mapping[str, str | None],
        build_tables: Callable[[], Mapping[str, DataFrame | None]],
    ) -> None:
        """Overwrite the given states' partitions with the result of ``build_tables``. No-op if no states are given.

        Different states may be replaced concurrently.
        """
        if not (
            fingerprints_by_slug := {
                state_slug(state): fingerprint
                for state, fingerprint in fingerprints.items()
            }
        ):
            return
        self._record(dict.fromkeys(fingerprints_by_slug), {})
        tables = {
            name: (
                df.select(self._declared[name].names) if name in self._declared else df
            )
            for name, df in build_tables().items()
            if df is not None
        }
        writes = (
            partial(self.out.replace_states, name, df, fingerprints_by_slug)
            for name, df in tables.items()
        )
        run_concurrently(self.out.spark, writes)
        self._record(
            fingerprints_by_slug,
            {name: df.schema.jsonValue() for name, df in tables.items()},
        )

    def read(self, name: str, states: Iterable[str] | None = None) -> DataFrame:
        """Read a table's committed states, optionally limited to ``states``. Other partitions are pruned."""
        if name not in self._declared and name not in self._manifest["schemas"]:
            raise SettingsError(f"no {name} have been stored in {self.out.folder}")
        slugs = self.finished().keys() & (
            self.finished() if states is None else map(state_slug, states)
        )
        schema = self._declared.get(name) or StructType.fromJson(
            self._manifest["schemas"][name]
        )
        df = self.out.read(name, StructType(list(schema)).add(STATE_FOLDER, "string"))
        return df.where(col(STATE_FOLDER).isin(*slugs)).drop(STATE_FOLDER)

    def _record(
        self, fingerprints: Mapping[str, str | None], schemas: Mapping[str, dict]
    ) -> None:
        with self._lock:
            manifest = {
                "version": self._manifest["version"] + 1,
                "stamps": {
                    state: fingerprint
                    for state, fingerprint in (
                        self._manifest["stamps"] | fingerprints
                    ).items()
                    if fingerprint
                },
                "schemas": self._manifest["schemas"] | schemas,
            }
            write_text(
                self.out.spark,
                self._manifest_path(manifest["version"] % 2),
                json.dumps(manifest),
            )
            self._manifest = manifest

    def _manifest_path(self, slot: int) -> str:
        return self.out.path(f"_states_{slot}.json")
