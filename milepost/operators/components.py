"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.skew import lookup
from milepost.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a representative node of its `component`.

    Each iteration merges every node into its first-ranked neighbour under a new pseudo-random
    order. This removes a constant fraction of the nodes regardless of topology, so the iteration
    count is logarithmic in the size of the largest component, and the graph shrinks each time.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings: list[DataFrame] = []
    for seed in count():
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        labels = lookup(mapping, final_labels, "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
        labels = materialize(labels)
    return labels.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, ignoring direction."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("end"),
        )
        .groupBy("node")
        .agg(F.min("end")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their representatives."""
    for endpoint in ("a", "b"):
        joined_df = lookup(
            edges, representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(edges)
