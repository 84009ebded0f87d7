"""Connected components over integer node ids, using per-partition edge contraction."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import splitmix64
from milepost.llm.tasks import map_batches
from milepost.operators.skew import lookup
from milepost.storage.scratch import materialize


def find_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with the `root` node of its component.

    Each task contracts its edges to one root per local component. Nodes that appear in several
    partitions connect their local roots, forming a much smaller graph that is solved recursively.
    The result is correct for any partitioning, so Spark can split a high-degree node's edges, and
    each task shuffles only one row per node regardless of its degree.
    """
    contract_partition = partial(_find_local_components, seed=depth)
    local_roots = materialize(
        map_batches(
            edges.select("a", "b").hint("rebalance", "b"),
            contract_partition,
            "node long, root long",
        )
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
    )
    labels = local_roots.select("node", F.array_min("roots").alias("root"))
    boundary_nodes = local_roots.where(F.size("roots") > 1)
    if boundary_nodes.isEmpty():
        return labels
    root_edges = boundary_nodes.select(
        F.explode("roots").alias("a"), F.array_min("roots").alias("b")
    )
    root_components = find_connected_components(
        root_edges.where(F.col("a") != F.col("b")).distinct(), depth + 1
    )
    return materialize(remap_roots(labels, root_components))


def remap_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `root` with that node's root in `components`, if present."""
    root_mapping = components.select(
        F.col("node").alias("root"), F.col("root").alias("onward")
    )
    joined_df = lookup(df, root_mapping, "root", "left")
    return joined_df.withColumn("root", F.coalesce("onward", "root")).drop("onward")


def _find_local_components(batches, seed: int):
    """Contract a whole partition at once so that task retries produce the same roots."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    # Re-randomize the node order at each recursion level so chains shrink by a constant factor.
    ranks = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_idx, node_idx = np.unique(ranks, return_index=True, return_inverse=True)
    nodes, (a, b) = endpoints[first_idx], np.split(node_idx, 2)
    parents = np.arange(len(nodes))
    while not np.array_equal(a, b):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
    yield nodes, nodes[parents]
