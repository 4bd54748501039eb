"""Connected components, computed locally within a task or distributed across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.sources.scratch import Store

EDGES_PER_TASK = 2_000_000


def min_connected_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each entry's component, given edges as indices into ``nodes``."""
    node_ids, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    left = node_indices[left]
    right = node_indices[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return node_ids[roots[node_indices]]


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each node in the (``node``, ``other``) edges with its ``component``'s minimum node.

    In each iteration a node takes its minimum neighbour as its parent. The parent edge is rewired
    to the grandparent, and every other edge to the parents of its endpoints. The edge count never
    grows, chain lengths halve, and no task has to collect all of a node's neighbours.
    """
    endpoints = ["greatest(node, other) AS node", "least(node, other) AS other"]
    edges = store(edges.filter("node <> other").selectExpr(*endpoints).distinct())
    # Edges are far smaller than the texts that the session's partitions are sized for.
    num_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_TASK,
    )
    while True:
        parents = store(
            edges.groupBy("node")
            .agg(F.min("other").alias("parent"))
            .coalesce(num_tasks)
        )
        rewired_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("other", "beyond"), "other", "left")
            .selectExpr(
                "if(other = parent, node, parent) AS node",
                "coalesce(beyond, other) AS other",
                "other <> parent OR beyond IS NOT NULL AS moved",
            )
        )
        state = store(
            rewired_edges.filter("node <> other")
            .selectExpr(*endpoints, "moved")
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_tasks)
        )
        edges = state.drop("moved")
        if state.filter("moved").isEmpty():
            roots = edges.select("other").distinct().select("other", "other")
            return edges.union(roots).toDF("node", "component")
