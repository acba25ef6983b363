"""Cluster linked documents into connected components."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.tasks import ship_package
from lanetally.operators.components import connected_components


def find_connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``; a component id is one of its nodes.

    Each iteration hash-partitions the edges evenly, regardless of node degree, and a node can merge
    with any node reachable within a partition. This takes fewer iterations than merging neighbours.
    """
    ship_package(links.sparkSession)
    return connected_components(links, partial(_choose_merge_targets, links_per_task))


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = np.minimum(a[unmerged], b[unmerged]), np.maximum(
            a[unmerged], b[unmerged]
        )
        np.minimum.at(parents, b, a)
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
    return parents


def _choose_merge_targets(
    links_per_task: int, links: DataFrame, step: int
) -> DataFrame:
    n_tasks = max(1, math.ceil(links.count() / links_per_task))
    partitioned_links = links.select(
        F.pmod(F.xxhash64("a", "b"), F.lit(n_tasks)).alias("task"),
        "a",
        "b",
        *(
            F.xxhash64(F.lit(step), endpoint).alias(f"priority_{endpoint}")
            for endpoint in "ab"
        ),
    )
    proposals = partitioned_links.groupBy("task").applyInArrow(
        _propose_merge_targets, "node long, target long, priority long"
    )
    return proposals.groupBy("node").agg(F.min_by("target", "priority").alias("target"))


def _propose_merge_targets(links: pa.Table) -> pa.Table:
    """Map each node in one partition to the reachable node with the lowest priority value."""
    endpoints = np.concatenate([links[endpoint].to_numpy() for endpoint in "ab"])
    priorities = np.concatenate(
        [links[f"priority_{endpoint}"].to_numpy() for endpoint in "ab"]
    )
    # Hashing a bigint is injective, so a priority uniquely identifies its node.
    priorities, first_indices, local_ids = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_component_roots(len(first_indices), *np.split(local_ids, 2))
    return pa.table(
        {"node": nodes, "target": nodes[roots], "priority": priorities[roots]}
    )
