"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.operators.rows import skew_join
from lanetally.scratch import materialize


def connected_components(
    edges: DataFrame, merge_targets: Callable[[DataFrame, int], DataFrame] | None = None
) -> DataFrame:
    """Return ``(node, component)`` for the bigint nodes of the undirected edges ``(a, b)``.

    A component's ID is one of its nodes. Each iteration merges every node into its neighbour
    with the smallest hash, which shrinks the graph by a constant factor: a chain of n nodes
    takes about log n iterations, versus n for label propagation. ``merge_targets`` overrides
    this step, e.g. to look beyond direct neighbours, and receives the edges and iteration number.
    """
    merges = []
    merge_targets = merge_targets or _merge_targets
    edges = materialize(edges.select("a", "b"))
    while not merges or not edges.isEmpty():
        merges.append(materialize(merge_targets(edges, len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1]))

    labels = merges.pop()
    while merges:
        labels = materialize(_compose_merges(merges.pop(), labels))
    return labels.withColumnRenamed("target", "component")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", "priority").alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("target", endpoint)
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _compose_merges(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Resolve each node's target through ``next_mapping``, keeping unmatched targets unchanged."""
    next_targets = next_mapping.select(
        F.col("node").alias("target"), F.col("target").alias("onward")
    )
    joined = skew_join(mapping, next_targets, on=["target"], spread_by=["node"])
    return joined.select("node", F.coalesce("onward", "target").alias("target"))
