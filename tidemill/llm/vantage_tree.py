"""Vantage-point tree for batched maximum inner product search.

Adding one coordinate maps a shard's vectors onto a sphere, where a larger inner product with a query corresponds to a
shorter distance. Each node splits its points at their median distance from a vantage point. By the triangle inequality,
the gap between a query's distance and a subtree's distance range is a lower bound on the distance to any point in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Upper bounds on the floating-point error of inner products on the unit sphere and of the distances derived from them.
_PRODUCT_ERROR, _DISTANCE_ERROR = 1e-12, 1e-5
_PAIRS_PER_BATCH = 1 << 19


class _Node(NamedTuple):
    """A leaf with row indices, or an internal node with a vantage point and (subtree, min, max distance) per side."""

    rows: np.ndarray | None
    vantage: np.ndarray | None = None
    sides: tuple[tuple[_Node, float, float], ...] = ()


class Neighbours(NamedTuple):
    """(query, row) pairs sorted by query and then by descending score, plus the number of pairs compared."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    compared: int


def _products_to_distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


class VantageTree:
    """A balanced vantage-point tree over non-zero vectors, with at most ``leaf_rows`` rows per leaf."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int) -> None:
        self.vectors = vectors
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled * scaled).sum(axis=1)
        self.points = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        self.root = self._build(np.arange(len(vectors)), max(leaf_rows, 1))

    def _build(self, rows: np.ndarray, leaf_rows: int) -> _Node:
        if len(rows) <= leaf_rows:
            return _Node(rows)
        points = self.points[rows]
        # Use the point farthest from the centroid, since distances from an outlying point vary the most.
        vantage = points[np.argmin(points @ points.mean(axis=0))].copy()
        distances = _products_to_distances(points @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        sides = [
            (
                self._build(rows[half], leaf_rows),
                distances[half[0]],
                distances[half[-1]],
            )
            for half in halves
        ]
        return _Node(None, vantage, tuple(sides))

    def search(
        self, queries: np.ndarray, count: int, factor: float = 1.0
    ) -> Neighbours:
        """Return the top ``count`` rows by inner product for each query, breaking ties by lowest row index.

        A subtree is pruned if its lower bound exceeds the distance to the query's current k-th neighbour. ``factor``
        scales only the part of the bound not shared with the sibling subtree. Scaling the whole bound would prune both
        subtrees for a query far from every point, as all queries are when one vector has a much larger norm than the rest.
        """
        state = _SearchState(self, queries, count, factor)
        query_ids = np.arange(len(queries))
        state.descend(self.root, query_ids)
        state.backtrack(self.root, query_ids)
        return state.best()


class _SearchState:
    """State of one search: the current top-k inner products and the candidate pairs within rounding error of them."""

    def __init__(
        self, tree: VantageTree, queries: np.ndarray, count: int, factor: float
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._count = count
        self._factor = factor
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._points = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        self._top = np.full((len(queries), count), -np.inf)
        self._first_leaf = np.empty(len(queries), np.int64)
        self._pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._waiting = self._compared = 0

    def descend(self, node: _Node, query_ids: np.ndarray) -> None:
        """Scan the leaf that each query falls in to set its initial search radius."""
        if node.rows is not None:
            self._first_leaf[query_ids] = node.rows[0]
            self._scan(node.rows, query_ids)
        elif len(query_ids):
            (inner, _, median), (outer, _, _) = node.sides
            is_inside = (
                _products_to_distances(self._points[query_ids] @ node.vantage) <= median
            )
            self.descend(inner, query_ids[is_inside])
            self.descend(outer, query_ids[~is_inside])

    def backtrack(self, node: _Node, query_ids: np.ndarray) -> None:
        """Scan the remaining leaves that cannot be pruned by the triangle inequality."""
        if node.rows is not None:
            self._scan(
                node.rows, query_ids[self._first_leaf[query_ids] != node.rows[0]]
            )
        elif len(query_ids):
            distances = _products_to_distances(self._points[query_ids] @ node.vantage)
            gaps = [
                np.maximum(min_dist - distances, distances - max_dist).clip(0)
                for _, min_dist, max_dist in node.sides
            ]
            shared_gap = np.minimum(*gaps)
            for (child, _, _), gap in zip(node.sides, gaps):
                lower_bounds = (
                    shared_gap + self._factor * (gap - shared_gap) - _DISTANCE_ERROR
                )
                self.backtrack(
                    child,
                    query_ids[
                        lower_bounds <= _products_to_distances(self._top[query_ids, 0])
                    ],
                )

    def _scan(self, rows: np.ndarray, query_ids: np.ndarray) -> None:
        products = self._points[query_ids] @ self._tree.points[rows].T
        self._compared += products.size
        has_candidates = (
            products.max(axis=1) >= self._top[query_ids, 0] - _PRODUCT_ERROR
        )
        query_ids = query_ids[has_candidates]
        products = products[has_candidates]
        self._top[query_ids] = np.partition(
            np.hstack([self._top[query_ids], products]), len(rows)
        )[:, len(rows) :]
        query_pos, row_pos = np.nonzero(
            products >= self._top[query_ids, :1] - _PRODUCT_ERROR
        )
        self._pairs.append(
            (query_ids[query_pos], rows[row_pos], products[query_pos, row_pos])
        )
        self._waiting += len(query_pos)
        if self._waiting > _PAIRS_PER_BATCH:
            self.best()

    def best(self) -> Neighbours:
        """Re-rank the buffered candidate pairs by exact score and keep only the top k per query."""
        query_ids, rows, products = map(np.concatenate, zip(*self._pairs))
        is_candidate = products >= self._top[query_ids, 0] - _PRODUCT_ERROR
        query_ids = query_ids[is_candidate]
        rows = rows[is_candidate]
        products = products[is_candidate]
        # Sum in a fixed order so identical vectors get identical scores; matrix multiplication does not guarantee this.
        scores = np.zeros(len(rows))
        for query_coords, vector_coords in zip(self._queries.T, self._tree.vectors.T):
            scores += query_coords[query_ids] * vector_coords[rows]
        order = np.lexsort((rows, -scores, query_ids))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < self._count
        ]
        self._pairs, self._waiting = [
            (query_ids[top_k], rows[top_k], products[top_k])
        ], 0
        return Neighbours(query_ids[top_k], rows[top_k], scores[top_k], self._compared)
