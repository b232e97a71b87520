"""A vantage-point tree for batched maximum inner product search (MIPS).

Vectors are augmented with an extra dimension so that they all have the same norm. On the resulting sphere, a larger
inner product with a query means a smaller distance to it, and the triangle inequality applies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_SIZE = 128

# Floating-point tolerances for unit-vector inner products and distances, so no exact neighbour or tie is dropped.
INNER_PRODUCT_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-5


@dataclass
class _Node:
    """A leaf of points, or one vantage point with two shells, each a (min distance, max distance, subtree) tuple."""

    points: np.ndarray
    shells: list[tuple[float, float, _Node]] = field(default_factory=list)


class VantagePointTree:
    """A search index over a non-empty matrix of finite, non-zero vectors."""

    def __init__(self, vectors: np.ndarray, leaf_points: int = LEAF_SIZE):
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        self._points = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        ) / np.sqrt(squared_norms.max())
        self._leaf_points = max(2, leaf_points)
        self._root = self._build(np.arange(len(vectors)))
        self.comparisons = 0

    def search(
        self, queries: np.ndarray, k: int, relaxation: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and vector indices for the top `k` neighbours found per query, including ties with the k-th.

        A shell is pruned if the lower bound on its distance to the query, times `relaxation`, exceeds the distance
        to the current k-th neighbour. A factor of 1 gives an exact search; larger values trade recall for speed.
        """
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        queries = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        top_scores = np.full((len(queries), k), -np.inf)
        candidates = []

        def visit(node: _Node, active_ids: np.ndarray) -> None:
            scores = queries[active_ids] @ self._points[node.points].T
            self.comparisons += scores.size
            top_scores[active_ids] = np.partition(
                np.hstack([top_scores[active_ids], scores]), -k
            )[:, -k:]
            rows, columns = np.nonzero(
                scores >= top_scores[active_ids, :1] - INNER_PRODUCT_TOLERANCE
            )
            candidates.append(
                (active_ids[rows], node.points[columns], scores[rows, columns])
            )
            if not node.shells:
                return
            distance = _inner_product_to_distance(scores[:, 0])
            lower_bounds = [
                np.maximum(min_dist - distance, distance - max_dist)
                - DISTANCE_TOLERANCE
                for min_dist, max_dist, _ in node.shells
            ]
            # Visit the shell that is closer on average first, to tighten the pruning bounds for the other one.
            for shell_index in np.argsort([bound.mean() for bound in lower_bounds]):
                unpruned_ids = active_ids[
                    lower_bounds[shell_index] * relaxation
                    <= _inner_product_to_distance(top_scores[active_ids, 0])
                ]
                if len(unpruned_ids):
                    visit(node.shells[shell_index][2], unpruned_ids)

        visit(self._root, np.arange(len(queries)))
        query_ids, point_ids, candidate_scores = map(np.concatenate, zip(*candidates))
        is_top_k = (
            candidate_scores >= top_scores[query_ids, 0] - INNER_PRODUCT_TOLERANCE
        )
        return query_ids[is_top_k], point_ids[is_top_k]

    def _build(self, point_ids: np.ndarray) -> _Node:
        if len(point_ids) <= self._leaf_points:
            return _Node(point_ids)
        # Points arrive sorted by distance from the parent's vantage point, so the last one is the farthest.
        vantage = point_ids[-1:]
        remaining_ids = point_ids[:-1]
        distances = _inner_product_to_distance(
            self._points[remaining_ids] @ self._points[vantage[0]]
        )
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        return _Node(
            vantage,
            [
                (
                    distances[half[0]],
                    distances[half[-1]],
                    self._build(remaining_ids[half]),
                )
                for half in halves
            ],
        )


def _inner_product_to_distance(inner_products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * inner_products, 0))
