"""Ball tree for exact maximum inner product search over one shard of integer vectors (Ram and Gray, 2012)."""

from __future__ import annotations

import numpy as np

from halfstar.llm.matches import TopKMatches, inner_products

# Bounds are computed in floating point, so they are padded by a margin well above any rounding error.
_EPSILON = 1e-9


class BallNode:
    """A ball tree node: a bounding ball with either two children or, in a leaf, the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = distances.max()
        self.least_id = ids.min()
        self.longest = np.linalg.norm(self.centre) + self.radius
        self.halves: list[BallNode] = []
        if len(ids) <= leaf_size:
            self.ids, self.vectors = ids, vectors
            return
        left_pivot = vectors[distances.argmax()]
        right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
        order = np.lexsort((ids, vectors @ (right_pivot - left_pivot)))
        self.halves = [
            BallNode(ids[indices], vectors[indices], leaf_size)
            for indices in np.array_split(order, 2)
        ]

    def search(self, best: TopKMatches) -> None:
        """Update ``best`` with every candidate vector that could be in a query's top k."""
        all_queries = np.arange(len(best.queries))
        self._visit(best, all_queries, self._bounds(best, all_queries))

    def _bounds(self, best: TopKMatches, active: np.ndarray) -> np.ndarray:
        """Return each active query's upper bound on scores in this ball: ``query . centre + |query| * radius``."""
        return best.queries[active] @ self.centre + best.norms[active] * (
            self.radius + _EPSILON * self.longest
        )

    def _visit(self, best: TopKMatches, active: np.ndarray, bounds: np.ndarray) -> None:
        """Traverse the subtree for all active queries at once, each visiting the child with the higher bound first."""
        active = active[best.could_beat(active, bounds, self.least_id)]
        if not len(active):
            return
        if not self.halves:
            max_abs_score = best.norms[active].max() * self.longest
            best.offer(
                active,
                self.ids,
                inner_products(best.queries[active], self.vectors, max_abs_score),
            )
            return
        left, right = self.halves
        left_bounds = left._bounds(best, active)
        right_bounds = right._bounds(best, active)
        left_first = left_bounds >= right_bounds
        left._visit(best, active[left_first], left_bounds[left_first])
        right._visit(best, active, right_bounds)
        left._visit(best, active[~left_first], left_bounds[~left_first])
