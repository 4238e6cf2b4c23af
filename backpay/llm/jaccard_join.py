"""Similarity self-join and grouping of documents by the exact Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated by digest, keeping one representative.
2. A prefilter keeps the documents that share enough segment subsets with other documents.
3. These candidates are partitioned into blocks of bounded size, co-locating likely matches (a ``family``).
4. Each block's subset and one-token deletion signatures go into one distributed index. Every document
   selects its cheapest probes and is routed to the other blocks that they hit. When there are many
   routes, a sketch is sent first, and the text is shuffled only if the sketch allows a match.
5. Each task processes a tile: it joins a block with itself and with the documents routed to it, and
   verifies candidate pairs on their words.

For grouping, a task returns only a spanning forest, and a family too large for one block is first
split and linked piece by piece. Members of a resulting preliminary component (a ``party``) are not
routed to each other, which keeps the cost linear for a very large group of near duplicates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from backpay.errors import SettingsError
from backpay.llm.batches import Ragged, add_batch_columns, run_offsets, texts_to_bytes
from backpay.llm.jaccard_screen import screen_candidates
from backpay.llm.pigeonhole import SetMatcher, SegmentedSets, SignatureIndex, Sketches
from backpay.llm.words import hashed_shingle_sets, numbered_shingle_sets
from backpay.operators.components import connected_components
from backpay.operators.joins import HotKeys, join_materialized
from backpay.sources.storage import materialize_and_clean_up, materialize

BLOCK_BYTES = 2 << 20
_BYTES_PER_ROW = 256
# Members replicated to every piece of a large family take up about 1/N of a block.
_COMMON_PART = 8
# One in N blocks is sampled to detect hot signatures, which are those found in several sampled blocks.
SAMPLING_STRIDE = 1_000
_COMMON_IN_SAMPLE = 4
# Blocks share a ``side`` if they are pieces of one preliminary component; every other block has its own.
_BLOCK_KEYS = ["side", "piece"]
_SIGNATURE_COLUMNS = ["subsets", "deletions"]
_TILE_COLUMNS = ["doc_id", "group", "probing", "indexed"]
_EDGE_SCHEMA = "a bigint, b bigint"


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    A text's shingle set holds its distinct ``width``-word n-grams, split on ASCII whitespace and with A
    to Z lowercased; a shorter text is one shingle. Two documents are linked if their intersection is at
    least ``percent`` of their union, and ``component_id`` is the smallest id in the connected component.

    A text that is null or has no words matches nothing. Rows with the same ``doc_id`` are versions
    of one document and share all their edges. A row with a null id is not matched and has a null
    component. Other columns are ignored, and empty input gives empty output. Set sizes and exact
    duplicates are determined from 64-bit shingle hashes.
    """
    return materialize_and_clean_up(
        lambda: _group(*_prepare(docs, width, percent)), "groups"
    )


class SimilarityJoinResult(NamedTuple):
    """The ``pairs`` of similar representatives, and the ``membership`` mapping each row to its representative."""

    pairs: DataFrame
    membership: DataFrame


def join_similar(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarityJoinResult:
    """Return every similar pair as defined by ``group_similar``, with exact duplicates collapsed.

    ``membership`` has ``doc_id``, ``n_shingles`` and ``original``, the smallest id with the same shingle
    set, which is null for a row without an id or without words. ``pairs`` has two such representatives
    ``a`` < ``b`` and the sizes of their ``intersection`` and ``union``. The number of pairs is quadratic
    in the size of a near-duplicate group, so prefer ``group_similar`` when groups are large.
    """
    docs, kernel = _prepare(docs, width, percent)
    membership = _group_exact_duplicates(docs, kernel)

    def find_pairs() -> DataFrame:
        blocks = _assign_blocks(
            _find_candidates(docs, membership, kernel).withColumn(
                "party", lit(None).cast("long")
            )
        )
        tiles = _build_probe_tiles(blocks, _promising_visits(blocks, kernel))
        return _apply_per_tile(
            tiles, kernel.pairs, f"{_EDGE_SCHEMA}, intersection bigint, union bigint"
        ).distinct()

    return SimilarityJoinResult(
        materialize_and_clean_up(find_pairs, "pairs"), membership
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each ``group_similar`` group, and rows with a null id."""
    groups = group_similar(docs, width, percent)
    duplicates = (
        groups.where(col("doc_id") != col("component_id"))
        .select("doc_id", "component_id")
        .distinct()
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    flagged = join_materialized(rows, materialize(duplicates, "copies"), ["doc_id"])
    return flagged.where(isnull("component_id")).select("row.*")


@dataclass(frozen=True)
class _JoinKernel:
    """The join steps that run on executors, within a single task."""

    width: int
    percent: int

    def profile(self, texts: pa.Array) -> tuple:
        sets = hashed_shingle_sets(texts, self.width)
        return sets.sizes, [
            xxhash.xxh3_128_digest(sets.row(i)) for i in range(len(texts))
        ]

    def sketch(self, texts: pa.Array) -> tuple:
        sizes, bits = Sketches.of(hashed_shingle_sets(texts, self.width))
        return sizes, [row.tobytes() for row in bits]

    def _index(self, block: pa.Table) -> SignatureIndex:
        sets = hashed_shingle_sets(block["text"].combine_chunks(), self.width)
        return SignatureIndex(SegmentedSets(sets, self.percent))

    def entries(self, key: tuple, block: pa.Table) -> pa.Table:
        """Return each signature in a block, flagged by whether it occurs as a subset and as a deletion."""
        index = self._index(block)
        key_columns = [pa.repeat(value, len(index.signatures)) for value in key]
        has_postings = index.lengths.reshape(-1, 2).T > 0
        return pa.table(
            [*key_columns, index.signatures, *has_postings],
            [*_BLOCK_KEYS, "signature", *_SIGNATURE_COLUMNS],
        )

    def probes(
        self, key: tuple, block: pa.Table, external_lengths: pa.Table
    ) -> pa.Table:
        """Select the posting lists that a block's documents probe, given how many other blocks each contains."""
        index = self._index(block)
        lengths = np.zeros((len(index.signatures), 2), np.int64)
        positions = pd.Index(index.signatures).get_indexer(
            external_lengths["signature"].to_numpy()
        )
        lengths[positions] = np.column_stack(
            [external_lengths[name].to_numpy() for name in _SIGNATURE_COLUMNS]
        )
        probe_rows, list_ids = index.probes(lengths.ravel())
        order = np.argsort(list_ids)
        offsets = run_offsets(list_ids[order])
        signature_idx, is_deletion = np.divmod(list_ids[order[offsets[:-1]]], 2)
        doc_ids = Ragged(
            block["doc_id"].to_numpy()[probe_rows[order]], offsets
        ).to_arrow()
        key_columns = [pa.repeat(value, len(signature_idx)) for value in key]
        columns = [
            *key_columns,
            index.signatures[signature_idx],
            is_deletion == 1,
            doc_ids,
        ]
        return pa.table(
            columns, ["home", "home_piece", "signature", "is_deletion", "doc_ids"]
        )

    def admit(self, tile: pa.Table) -> pa.Table:
        """Return the probe-side rows in a tile of sketches that may match one of its indexed rows."""
        bits = (
            texts_to_bytes(tile["sketch"].combine_chunks())
            .values.view(np.uint64)
            .reshape(len(tile), -1)
        )
        sketches = Sketches(tile["n_shingles"].to_numpy(), bits)
        is_indexed = tile["indexed"].to_numpy()
        indexed_rows = np.flatnonzero(is_indexed)
        probe_rows = np.flatnonzero(~is_indexed)
        may_match = np.array(
            [len(sketches.near(row, indexed_rows, self.percent)) for row in probe_rows],
            bool,
        )
        return tile.select([*_BLOCK_KEYS, "doc_id"]).take(probe_rows[may_match])

    def links(self, tile: pa.Table) -> pa.Table:
        """Return an edge from each document to one member of its connected component within this tile.

        The rows are sorted first for determinism: mixing parts of two different spanning forests, from
        a failed task and its retry, could leave components disconnected.
        """
        tile = tile.sort_by([(name, "ascending") for name in (*_TILE_COLUMNS, "text")])
        initial_groups = tile["group"].to_numpy()
        groups = self._matcher(tile).merge(initial_groups)
        return pa.table([tile["doc_id"], groups], ["a", "b"]).filter(
            groups != initial_groups
        )

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Return the similar pairs of distinct documents in a tile; pairs of equal set size may appear twice."""
        matches = self._matcher(tile).pairs()
        a, b = np.sort(tile["doc_id"].to_numpy()[matches[:2]], axis=0)
        return pa.table(
            [a, b, *matches[2:]], ["a", "b", "intersection", "union"]
        ).filter(a < b)

    def _matcher(self, tile: pa.Table) -> SetMatcher:
        sets = numbered_shingle_sets(tile["text"].combine_chunks(), self.width)
        return SetMatcher(
            sets, tile["probing"].to_numpy(), tile["indexed"].to_numpy(), self.percent
        )


def _prepare(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, _JoinKernel]:
    if width < 1 or not 0 < percent <= 100:
        raise SettingsError(
            "shingles need at least one word, and the similarity 1 to 100 percent"
        )
    return docs.select(col("doc_id").cast("long"), "text"), _JoinKernel(width, percent)


def _group(docs: DataFrame, kernel: _JoinKernel) -> DataFrame:
    membership = _group_exact_duplicates(docs, kernel)
    candidates = _find_candidates(docs, membership, kernel)
    initial_edges = _apply_per_tile(
        _tile_large_families(candidates), kernel.links, _EDGE_SCHEMA
    )
    initial_components = connected_components(initial_edges).toDF("doc_id", "party")
    blocks = _assign_blocks(
        join_materialized(candidates, initial_components, ["doc_id"])
    )
    edges = _apply_per_tile(
        _build_probe_tiles(blocks, _promising_visits(blocks, kernel)),
        kernel.links,
        _EDGE_SCHEMA,
    )

    labels = _connected_components(
        edges.union(initial_components).union(membership.select("doc_id", "original"))
    )
    return join_materialized(membership, labels, ["doc_id"]).select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def _group_exact_duplicates(docs: DataFrame, kernel: _JoinKernel) -> DataFrame:
    """Materialize each row's shingle count and the smallest id with the same shingle set."""
    columns = "n_shingles bigint, digest binary"
    profiles = materialize(
        add_batch_columns(docs, col("text"), lambda: kernel.profile, columns, ["text"]),
        "sets",
    )
    digest_groups = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    joined = join_materialized(
        profiles,
        materialize(digest_groups.where(col("copies") > 1), "copies"),
        ["digest"],
    )
    representative = when(
        isnotnull("doc_id") & (col("n_shingles") > 0), coalesce("first", "doc_id")
    )
    return materialize(
        joined.select("doc_id", "n_shingles", representative.alias("original")),
        "membership",
    )


def _find_candidates(
    docs: DataFrame, membership: DataFrame, kernel: _JoinKernel
) -> DataFrame:
    """Materialize the representatives that pass the prefilter, with their text and ``family`` of likely matches."""
    docs = docs.dropna()
    n_shingles = membership.agg(F.sum("n_shingles")).first()[0] or 0
    screened = materialize(
        screen_candidates(docs, n_shingles, kernel.width, kernel.percent), "screened"
    )
    families = connected_components(screened.toDF("a", "b")).toDF("doc_id", "family")
    representatives = (
        membership.where(col("doc_id") == col("original")).select("doc_id").distinct()
    )
    candidates = (
        representatives.join(screened, "doc_id", "left_semi")
        .join(families, "doc_id", "left")
        .withColumn("family", coalesce("family", "doc_id"))
    )
    texts = (
        join_materialized(docs, materialize(candidates, "families"), ["doc_id"])
        .dropna(subset="family")
        .distinct()
    )
    return materialize(
        texts.withColumn("bytes", octet_length("text") + _BYTES_PER_ROW), "suspects"
    )


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Materialize the keys whose rows exceed the block size, with the number of ``pieces`` to split each into."""
    sizes = rows.groupBy(*keys).agg(ceil(F.sum("bytes") / BLOCK_BYTES).alias("pieces"))
    return materialize(sizes.dropna().where(col("pieces") > 1), "oversized")


def _salt(n_salts: Column, seed: str) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id", "bytes"), coalesce(n_salts, lit(1)))


def _all_salts() -> Column:
    return sequence(lit(0).cast("long"), coalesce("pieces", lit(1)) - 1)


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], columns: str
) -> DataFrame:
    projected = tiles.select("tile", *_TILE_COLUMNS, "text")
    return projected.groupBy("tile").applyInArrow(lambda tile: func(tile), columns)


def _tile_large_families(candidates: DataFrame) -> DataFrame:
    """Build one tile per piece of a large family. A few members are replicated to all pieces to connect them."""
    members = join_materialized(
        candidates, _find_skewed_keys(candidates, ["family"]), ["family"]
    ).dropna(subset="pieces")
    is_replicated = _salt(col("pieces") * _COMMON_PART, "common") == 0
    salts = when(is_replicated, _all_salts()).otherwise(
        array(_salt(col("pieces"), "family"))
    )
    role_columns = {"group": col("doc_id"), "probing": lit(True), "indexed": lit(True)}
    tile = concat_ws("/", "family", "piece")
    return members.withColumn("piece", explode(salts)).withColumns(
        {"tile": tile, **role_columns}
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Materialize each candidate with its block: a piece of a large component or family, or several small families."""
    n_mixed_blocks = max(
        1, math.ceil((candidates.agg(F.sum("bytes")).first()[0] or 0) / BLOCK_BYTES)
    )
    with_piece_counts = join_materialized(
        candidates, _find_skewed_keys(candidates, ["party"]), ["party"]
    )
    component_blocks = with_piece_counts.dropna(subset="pieces").withColumns(
        {"side": xxhash64("party"), "piece": _salt(col("pieces"), "party")}
    )
    unassigned = with_piece_counts.where(isnull("pieces")).drop("pieces")
    family_hash = xxhash64("family", _salt(col("pieces"), "family"))
    family_blocks = join_materialized(
        unassigned, _find_skewed_keys(unassigned, ["family"]), ["family"]
    ).withColumns(
        {
            "side": when(isnull("pieces"), pmod(family_hash, n_mixed_blocks)).otherwise(
                family_hash
            ),
            "piece": lit(0),
        }
    )
    group = coalesce("party", "doc_id").alias("group")
    assigned = component_blocks.unionByName(family_blocks).select(
        *_BLOCK_KEYS, "doc_id", group, "bytes", "text"
    )
    return materialize(assigned, "blocks")


def _entries(blocks: DataFrame, kernel: _JoinKernel) -> DataFrame:
    return (
        blocks.select(*_BLOCK_KEYS, "text")
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(
            lambda key, block: kernel.entries(key, block),
            "side bigint, piece bigint, signature bigint, subsets boolean, deletions boolean",
        )
    )


def _common_signatures(blocks: DataFrame, kernel: _JoinKernel) -> DataFrame:
    """Materialize the signatures estimated to occur in thousands of blocks. This only affects salting."""
    sample = blocks.where(pmod(xxhash64(*_BLOCK_KEYS), SAMPLING_STRIDE) == 0)
    frequent = (
        _entries(sample, kernel)
        .groupBy("signature")
        .count()
        .where(col("count") >= _COMMON_IN_SAMPLE)
    )
    return materialize(
        frequent.select("signature", lit(True).alias("is_common")), "common"
    )


def _build_shared_index(blocks: DataFrame, kernel: _JoinKernel) -> DataFrame:
    """Materialize the index entries whose signature is hot or spans several ``side`` values, at most one per block."""
    entries = join_materialized(
        _entries(blocks, kernel), _common_signatures(blocks, kernel), ["signature"]
    )
    window = Window.partitionBy(
        "signature", when(col("is_common"), xxhash64(*_BLOCK_KEYS))
    )
    is_shared = (F.min("side").over(window) < F.max("side").over(window)) & bool_or(
        "subsets"
    ).over(window)
    shared_entries = entries.withColumn("is_kept", col("is_common") | is_shared).where(
        "is_kept"
    )
    return materialize(
        shared_entries.select(*_BLOCK_KEYS, "signature", *_SIGNATURE_COLUMNS), "index"
    )


def _external_posting_lengths(index: DataFrame) -> DataFrame:
    """Count each posting list's blocks with a different ``side``, since a probe costs one route per such block."""
    with_counts = index
    for scope, keys in (("all", ["signature"]), ("own", ["signature", "side"])):
        counts = index.groupBy(*keys).agg(
            *(count_if(name).alias(f"{scope}_{name}") for name in _SIGNATURE_COLUMNS)
        )
        with_counts = HotKeys(keys, index).join(with_counts, counts)
    lengths = (
        (col(f"all_{name}") - col(f"own_{name}")).alias(name)
        for name in _SIGNATURE_COLUMNS
    )
    return with_counts.select(*_BLOCK_KEYS, "signature", *lengths)


def _visits(blocks: DataFrame, kernel: _JoinKernel) -> DataFrame:
    """Materialize the routes from each document to the blocks with a different ``side`` that its probes hit."""
    index = _build_shared_index(blocks, kernel)
    external_lengths = _external_posting_lengths(index)
    texts = blocks.select(*_BLOCK_KEYS, "doc_id", "text")
    with_lengths = texts.groupBy(*_BLOCK_KEYS).cogroup(
        external_lengths.groupBy(*_BLOCK_KEYS)
    )
    columns = "home bigint, home_piece bigint, signature bigint, is_deletion boolean, doc_ids array<bigint>"
    selected_probes = with_lengths.applyInArrow(
        lambda key, block, lengths: kernel.probes(key, block, lengths), columns
    )
    probes = materialize(selected_probes, "probes")

    probe_keys = ["home", "signature", "is_deletion"]
    has_posting = when(col("is_deletion"), col("deletions")).otherwise(col("subsets"))
    probed_lists = probes.select(*probe_keys).distinct()
    targets = HotKeys(["signature"], probed_lists, index).join(probed_lists, index)
    targets = targets.where((col("side") != col("home")) & has_posting)
    # Many posting lists connect the same pair of blocks, so deduplicate to send each document only once.
    distinct_doc_ids = array_distinct(flatten(collect_set("doc_ids"))).alias("doc_ids")
    routes = (
        probes.join(targets, probe_keys)
        .groupBy("home", "home_piece", *_BLOCK_KEYS)
        .agg(distinct_doc_ids)
    )
    return materialize(
        routes.select(*_BLOCK_KEYS, explode("doc_ids").alias("doc_id")), "visits"
    )


def _promising_visits(blocks: DataFrame, kernel: _JoinKernel) -> DataFrame:
    """Prune routes using sketches. Skipped unless routes outnumber texts, as shuffling the texts is then cheaper."""
    routes = _visits(blocks, kernel)
    if routes.count() <= blocks.count():
        return routes
    sketched = add_batch_columns(
        blocks,
        col("text"),
        lambda: kernel.sketch,
        "n_shingles bigint, sketch binary",
        ["text"],
    )
    sketches = materialize(
        sketched.withColumn("bytes", octet_length("sketch")), "sketches"
    )
    tiles = _build_probe_tiles(sketches, routes).groupBy("tile")
    filtered_routes = tiles.applyInArrow(
        lambda tile: kernel.admit(tile), "side bigint, piece bigint, doc_id bigint"
    )
    return materialize(filtered_routes.distinct(), "admitted")


def _build_probe_tiles(blocks: DataFrame, routes: DataFrame) -> DataFrame:
    """Build a tile from each block and the documents routed to it, salting skewed blocks into several tiles."""
    routed_docs = routes.join(blocks.drop(*_BLOCK_KEYS), "doc_id")
    skewed_blocks = _find_skewed_keys(routed_docs, _BLOCK_KEYS)
    probe_side = join_materialized(routed_docs, skewed_blocks, _BLOCK_KEYS).withColumns(
        {
            "shift": _salt(col("pieces"), "shift"),
            "probing": lit(True),
            "indexed": lit(False),
        }
    )
    build_side = (
        join_materialized(blocks, skewed_blocks, _BLOCK_KEYS)
        .withColumn("shift", explode(_all_salts()))
        .withColumns({"probing": col("shift") == 0, "indexed": lit(True)})
    )
    return build_side.unionByName(probe_side).withColumn(
        "tile", concat_ws("/", *_BLOCK_KEYS, "shift")
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Materialize each ``doc_id`` in ``edges`` with the smallest id in its connected component."""
    components = connected_components(edges)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id")),
        "smallest",
    )
    labelled = join_materialized(components, min_ids, ["component"])
    return materialize(
        labelled.select(col("node").alias("doc_id"), "component_id"), "labels"
    )
