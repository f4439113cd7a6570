"""Vectorised BK-trees over 64-bit fingerprints, stored in flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query
at distance ``d`` from a node can only match in subtrees keyed ``d - radius`` to ``d + radius``
(Burkhard and Keller, "Some approaches to best-match file searching", 1973).
"""

from dataclasses import dataclass

import numpy as np

from careloom.llm.arrays import concat_ranges

# An edge is encoded as ``parent * _SPAN + distance``. The span is large enough for any radius.
_SPAN = 256


@dataclass(frozen=True)
class BkForest:
    """A forest with one BK-tree per shard. Nodes are indices into ``fingerprints``.

    ``shards`` is sorted, and ``roots`` holds the root node of each shard. ``edges`` is sorted,
    and ``children`` holds the child node of each edge.
    """

    fingerprints: np.ndarray
    shards: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, shards: np.ndarray, fingerprints: np.ndarray) -> "BkForest":
        """Build all trees level by level, inserting each fingerprint into its shard's tree."""
        shard_ids, roots, tree_idx = np.unique(
            shards, return_index=True, return_inverse=True
        )
        pending = np.arange(len(shards))
        parents = roots[tree_idx]
        edges, children = [roots[:0]], [roots[:0]]
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            keys = parents * _SPAN + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_idx, edge_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = pending[first_idx][edge_idx]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(fingerprints, shard_ids, roots, edges[order], children[order])

    def search(
        self, shards: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all same-shard (query index, node) pairs within Hamming distance ``radius``."""
        tree_idx = np.searchsorted(self.shards, shards)
        queries = np.flatnonzero(self.shards.take(tree_idx, mode="clip") == shards)
        nodes = self.roots[tree_idx[queries]]
        matched_queries = [queries[:0]]
        matched_nodes = [nodes[:0]]
        while len(queries):
            distances = hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            matched_queries.append(queries[distances <= radius])
            matched_nodes.append(nodes[distances <= radius])
            edge_keys = nodes * _SPAN + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            counts = np.searchsorted(self.edges, edge_keys + radius, "right") - starts
            queries = np.repeat(queries, counts)
            nodes = self.children[concat_ranges(starts, counts)]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between each pair of signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
