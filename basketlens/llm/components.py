"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, the minimum of its component.

    Roots are omitted from the output. The iteration count grows logarithmically with component
    size. Each iteration is materialized, and no adjacency list is collected into a single task.
    """
    directed = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(directed.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)).distinct())
    return edges


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, preserving connectivity. Runs inside a task."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        pairs = np.stack([root[left], root[right]])
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").isEmpty()
