"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first.

A tree is stored as three arrays: distinct unsigned ``values`` (root first), ``parents``, and
``edges``, each node's Hamming distance to its parent. A node has at most one child per distance.
"""

from __future__ import annotations

import numpy as np

NUM_DISTANCES = 65


def build_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and edge arrays of the tree built by inserting the values in order."""
    parents = np.zeros(len(values), np.int32)
    edges = np.zeros(len(values), np.int8)
    pending = np.arange(1, len(values))
    while pending.size:
        edges[pending] = np.bitwise_count(values[pending] ^ values[parents[pending]])
        edge_keys = parents[pending].astype(np.int64) * NUM_DISTANCES + edges[pending]
        # The first node per (parent, distance) becomes the child; the rest move into its subtree.
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_indices][inverse]
        has_collision = child != pending
        pending = pending[has_collision]
        parents[pending] = child[has_collision]
    return parents, edges


def search(
    values: np.ndarray,
    parents: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, value) pairs within Hamming distance ``radius``, as two parallel arrays.

    From a node at distance d, only the edges from d - radius to d + radius can lead to a match.
    """
    children = np.full((len(values), NUM_DISTANCES + 2 * radius), -1, np.int32)
    children[parents[1:], edges[1:].astype(np.int32) + radius] = np.arange(
        1, len(values)
    )
    edge_offsets = np.arange(2 * radius + 1)

    nodes = np.zeros(len(queries), np.int32)
    matches = [(queries[:0], values[:0])]
    while queries.size:
        distances = np.bitwise_count(queries ^ values[nodes])
        is_match = distances <= radius
        matches.append((queries[is_match], values[nodes[is_match]]))
        candidates = children[nodes[:, None], distances[:, None] + edge_offsets]
        query_indices, edge_indices = np.nonzero(candidates >= 0)
        queries = queries[query_indices]
        nodes = candidates[query_indices, edge_indices]
    matched_queries, matched_values = zip(*matches)
    return np.concatenate(matched_queries), np.concatenate(matched_values)
