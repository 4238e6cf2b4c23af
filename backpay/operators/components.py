"""Connected components by randomized contraction.

Edges are partitioned evenly across tasks rather than by node, so high-degree nodes cause no skew. Each
task finds the components of its own edges and picks the node with the lowest random priority as each
one's representative. Every node then merges into its best candidate, which shrinks even a long chain by
a constant factor. The number of iterations is therefore logarithmic in the size of the graph. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from backpay.operators.joins import join_materialized
from backpay.sources.storage import materialize

LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the connected components of an edge list with string or numeric endpoints ``a`` and ``b``.

    Returns ``node`` and ``component``, an arbitrary representative node of the same component. Nodes
    whose only edges are self-loops or have a null endpoint are omitted.
    """
    valid_edges = edges.where(col("a") != col("b"))
    normalized_edges = valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges = materialize(normalized_edges.distinct(), "links")
    tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    merged = materialize(_merge_neighbors(edges, tasks, seed), "merged")
    if tasks == 1:
        return merged

    for endpoint in ("a", "b"):
        joined = join_materialized(
            edges, merged.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    component_roots = connected_components(edges, seed + 1).toDF("component", "root")
    return materialize(
        join_materialized(merged, component_roots, ["component"]).select(
            "node", coalesce("root", "component").alias("component")
        ),
        "components",
    )


def _merge_neighbors(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    def find_local_components(batches):
        batches = list(batches)
        if not batches:
            return
        a, b, a_priority, b_priority = pa.Table.from_batches(batches).columns
        node_ids = pa.chunked_array(a.chunks + b.chunks)
        node_ids = (
            node_ids.cast(pa.large_string()) if pa.types.is_string(a.type) else node_ids
        )
        encoded = node_ids.combine_chunks().dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), np.int64)
        priority[endpoints] = np.concatenate([a_priority, b_priority])

        # Union-find: rank nodes by priority, then attach higher roots to lower ones until no edge spans two roots.
        priority_order = np.argsort(priority)
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        root = np.arange(len(priority))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = encoded.dictionary.take(priority_order).cast(a.type)
        columns = [nodes, nodes.take(root), priority[priority_order][root]]
        yield pa.record_batch(columns, ["node", "candidate", "priority"])

    node_type = edges.schema["a"].dataType.simpleString()
    # The last iteration is only correct if all remaining edges are in a single partition.
    partitioned = (
        edges.repartition(tasks, "a", "b") if tasks > 1 else edges.repartition(1)
    )
    return (
        partitioned.select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"{endpoint}_priority")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(
            find_local_components,
            f"node {node_type}, candidate {node_type}, priority bigint",
        )
        .groupBy("node")
        .agg(min_by("candidate", "priority").alias("component"))
    )
