"""Cover trees and dual-tree maximum inner product search (MIPS).

Each node has a centre and a radius that covers its points. Its children form an epsilon-net of
those points: the first shares the parent's centre, each covers a smaller radius, and their centres
are at least that far apart (Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor",
2006). The query and data trees are traversed together (Curtin and Ram, "Dual-tree fast exact
max-kernel search", 2014).
"""

import numpy as np

from careloom.llm.arrays import find_runs, lengths_to_offsets, concat_ranges

NO_SCORE = np.iinfo(np.int64).min

_LEAF_SIZE = 32
_MAX_CHILDREN = 16
_MAX_EXACT_DOUBLE = 2.0**52
_EPSILON = 1e-9


class CoverTree:
    """A cover tree over integer vectors, reordered so that each node spans a contiguous range.

    Each level halves the radius. In high dimensions that would make every point a child of the
    root, so splitting stops at a larger radius once a node has ``_MAX_CHILDREN`` children.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        spans, radii, n_children = [(0, len(ids))], [], []
        for start, size in spans:
            members = order[start : start + size]
            radius, child_order, child_sizes = _split_node(points[members])
            members[:] = members[child_order]
            radii.append(radius)
            n_children.append(len(child_sizes))
            spans.extend(
                zip(
                    start + lengths_to_offsets(child_sizes)[:-1],
                    child_sizes,
                    strict=True,
                )
            )
        self.order, self.ids = order, ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.starts, self.sizes = np.array(spans).T
        self.radii = np.array(radii)
        self.n_children = np.array(n_children)
        self.centres = self.points[self.starts]
        self.longest = np.linalg.norm(self.points, axis=1).max()
        self._first_children = 1 + lengths_to_offsets(self.n_children)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self._first_children[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the given nodes."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


def inner_product_upper_bound(
    centres: np.ndarray,
    radius: float,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Compute pairwise upper bounds on the inner products between two sets of bounding balls."""
    max_norms = np.linalg.norm(centres, axis=-1, keepdims=True) + radius
    other_norms = np.linalg.norm(other_centres, axis=1)
    padded_radii = other_radii + _EPSILON * (other_norms + other_radii)
    return centres @ other_centres.T + radius * other_norms + max_norms * padded_radii


class DualTreeSearch:
    """Find the top ``k`` data points per query, excluding self-matches. Ties go to the smaller id.

    ``min_scores`` holds each query's score threshold. Result rows follow the query tree's order and
    are padded with ``NO_SCORE``. ``n_scored`` counts the inner products computed between points.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, min_scores: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = min_scores[queries.order]
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.n_scored = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune the data nodes against a query node, then split the side with the larger radius."""
        queries, data = self._queries, self._data
        rows = queries.members(np.array([query_node]))
        radius = queries.radii[query_node]
        bounds = inner_product_upper_bound(
            queries.centres[query_node], radius, data.centres[nodes], data.radii[nodes]
        )
        is_candidate = bounds >= self._floors[rows].min()
        nodes, bounds = nodes[is_candidate], bounds[is_candidate]
        if not len(nodes):
            return []
        is_internal = data.n_children[nodes] > 0
        if queries.n_children[query_node] and radius > data.radii[
            nodes[is_internal]
        ].max(initial=0):
            return [
                (child, nodes) for child in queries.children(np.array([query_node]))
            ]
        if is_internal.any():
            child_nodes = data.children(nodes[is_internal])
            self._raise_floors(
                rows, data.starts[child_nodes], queries.centres[query_node]
            )
            return [(query_node, np.concatenate([nodes[~is_internal], child_nodes]))]

        leaf_order = np.argsort(-bounds)
        n_leaves = self._k
        while len(
            leaf_order := leaf_order[bounds[leaf_order] >= self._floors[rows].min()]
        ):
            self._offer(rows, data.members(nodes[leaf_order[:n_leaves]]))
            leaf_order = leaf_order[n_leaves:]
            n_leaves = 4 * n_leaves
        return []

    def _raise_floors(
        self, rows: np.ndarray, centres: np.ndarray, query_centre: np.ndarray
    ) -> None:
        """Tighten each query's score threshold using ``k + 1`` candidate points.

        At least ``k`` of them are not the query itself, so their minimum score is a lower bound.
        """
        if len(centres) > self._k:
            candidates = centres[
                np.argsort(-self._data.points[centres] @ query_centre)[: self._k + 1]
            ]
            min_scores = self._score(rows, candidates).min(axis=1)
            self._floors[rows] = np.maximum(self._floors[rows], min_scores)

    def _offer(self, rows: np.ndarray, points: np.ndarray) -> None:
        """Merge the points into each query's top k and raise its threshold to the k-th score."""
        scores = self._score(rows, points)
        ids = self._data.ids[points]
        is_candidate = (scores >= self._floors[rows, None]) & (
            ids != self._queries.ids[rows, None]
        )
        row_idx, col_idx = np.nonzero(is_candidate)
        scores = np.append(self.scores[rows], scores[row_idx, col_idx])
        ids = np.append(self.ids[rows], ids[col_idx])
        row_idx = np.append(np.repeat(np.arange(len(rows)), self._k), row_idx)
        order = np.lexsort((ids, ~scores, row_idx))
        top_k = order[find_runs(row_idx[order])[0][:, None] + np.arange(self._k)]
        self.scores[rows], self.ids[rows] = scores[top_k], ids[top_k]
        self._floors[rows] = np.maximum(self._floors[rows], self.scores[rows, -1])

    def _score(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        queries, data = self._queries, self._data
        self.n_scored += len(rows) * len(points)
        if queries.longest * data.longest < _MAX_EXACT_DOUBLE:
            return (queries.points[rows] @ data.points[points].T).astype(np.int64)
        return queries.vectors[rows] @ data.vectors[points].T


def _split_node(points: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the radius around the first point, point indices grouped by child, and child sizes.

    Centres are chosen by farthest-first traversal and sort first in their groups. Leaves have no
    children.
    """
    distances = np.linalg.norm(points - points[0], axis=1)
    radius = distances.max()
    assignments = np.zeros(len(points), np.int64)
    if len(points) <= _LEAF_SIZE or radius == 0:
        return radius, np.arange(len(points)), assignments[:0]
    for child in range(1, _MAX_CHILDREN):
        if distances.max() <= radius / 2:
            break
        new_distances = np.linalg.norm(points - points[distances.argmax()], axis=1)
        assignments[new_distances < distances] = child
        distances = np.minimum(distances, new_distances)
    return radius, np.lexsort((distances, assignments)), np.bincount(assignments)
