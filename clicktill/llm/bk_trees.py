"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clicktill.llm.arrays import run_start_mask, expand_ranges

# Edges are encoded as parent index * _EDGES_PER_NODE + parent-child Hamming distance (1 to 64).
_EDGES_PER_NODE = 65
_VISIT_BATCH_SIZE = 2**16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, with each bucket's root first."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Bulk-load the fingerprints level by level. The result is independent of input order."""
    order = np.lexsort((fingerprints, buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    pending = np.flatnonzero(~run_start_mask(buckets))
    parents = np.searchsorted(buckets, buckets[pending])
    edge_to = np.full(len(buckets), -1)
    while len(pending):
        edges = parents * _EDGES_PER_NODE + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        edge_to[pending[first_indices]] = unique_edges
        parents = pending[first_indices][inverse]
        still_pending = parents != pending
        pending = pending[still_pending]
        parents = parents[still_pending]
    children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
    return Forest(buckets, fingerprints, edge_to[children], children)


def search(
    forest: Forest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, node) indices for same-bucket matches within ``radius``.

    By the triangle inequality, a query at distance d from a node can only match in subtrees whose
    edges are labelled d - radius to d + radius, so all other subtrees are pruned.
    """
    queries = np.flatnonzero(np.isin(buckets, forest.buckets))
    stack = [(queries, np.searchsorted(forest.buckets, buckets[queries]))]
    while stack:
        queries, nodes = stack.pop()
        distance = hamming_distance(fingerprints[queries], forest.fingerprints[nodes])
        is_match = distance <= radius
        yield queries[is_match], nodes[is_match]
        base = nodes * _EDGES_PER_NODE
        low = np.searchsorted(forest.edges, base + np.maximum(distance - radius, 0))
        high = np.searchsorted(
            forest.edges, base + np.minimum(distance + radius, 64), "right"
        )
        visits, edges = expand_ranges(low, high - low)
        for start in range(0, len(visits), _VISIT_BATCH_SIZE):
            batch = slice(start, start + _VISIT_BATCH_SIZE)
            stack.append((queries[visits[batch]], forest.children[edges[batch]]))
