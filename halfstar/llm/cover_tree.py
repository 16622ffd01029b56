"""Cover tree for top-k inner product search within a score range, over one shard of labelled integer vectors.

Each vector is augmented with one coordinate that places it on a sphere whose radius is the maximum norm
(Bachrach et al., 2014), and queries get a zero in that coordinate. Inner products are unchanged, but now depend
only on the angle. A node at level ``l`` is one of these points and covers all its descendants within ``1.3 ** l``.
Its children cover the same points at the next level and are separated by more than that level's radius
(Beygelzimer et al., 2006). A covering radius therefore defines a spherical cap, which gives lower and upper bounds
on the scores inside it.
"""

from __future__ import annotations

import math

import numpy as np

from halfstar.llm import arrays
from halfstar.llm.matches import TopKMatches, inner_products

_BASE = 1.3
# Children with fewer points are outliers and share one leaf, because bounding them costs as much as scoring them.
_MIN_CHILD_SIZE = 4
# After this many outliers, assume the level has no more clusters and add the remaining points to the outlier leaf.
_MAX_OUTLIERS = 32
# Deriving a sine from its cosine loses half the significant digits, so bounds are padded well beyond that error.
_EPSILON = 1e-6


class CoverTree:
    """Cover tree in which node ``n`` covers ``members[n]`` within ``radii[n]`` of ``centres[n]``. The root is 0."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, leaf_size: int
    ):
        self.ids = ids
        self.vectors = vectors
        self.labels = labels
        self._leaf_size = leaf_size
        squared_norms = (vectors**2).sum(axis=1)
        self.longest = math.sqrt(squared_norms.max())
        self.points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.centres = []
        self.radii = []
        self.members = []
        self.children = []
        id_order = np.argsort(ids)
        self._add(id_order[0], id_order)

        self._least_ids = np.array([ids[members].min() for members in self.members])
        self._label_ranges = np.array(
            [(labels[members].min(), labels[members].max()) for members in self.members]
        )
        half_chords = np.minimum(np.array(self.radii) / (2 * self.longest or 1), 1)
        self._cap_cosines = 1 - 2 * half_chords**2
        self._cap_sines = 2 * half_chords * np.sqrt(1 - half_chords**2)
        self._directions = vectors[self.centres] / (self.longest or 1)

    def search(self, best: TopKMatches, labels: np.ndarray, same_label: bool) -> None:
        """Update ``best`` with every candidate vector that could be in a query's top k.

        Candidates must have the query's label if ``same_label`` is true, and a different label otherwise. The search
        is best-first: each query expands the nodes with the highest upper bounds first. All queries advance together,
        and later iterations expand more nodes, so few iterations are needed even when little is pruned.
        """
        all_queries = np.arange(len(best.queries))
        frontier = np.full((len(all_queries), len(self.members)), -np.inf)
        frontier[:, :1] = self._promise(best, all_queries, [0], labels, same_label)
        n_to_expand = 1
        while len(active := np.flatnonzero(frontier.max(axis=1) > -np.inf)):
            nodes = np.argpartition(frontier[active], -n_to_expand)[
                :, -n_to_expand:
            ].ravel()
            queries = np.repeat(active, n_to_expand)
            upper, frontier[queries, nodes] = frontier[queries, nodes], -np.inf
            unpruned = np.flatnonzero(
                (upper > -np.inf)
                & best.could_beat(queries, upper, self._least_ids[nodes])
            )
            unpruned = unpruned[np.argsort(nodes[unpruned], kind="stable")]
            for node_group in np.split(
                unpruned, np.flatnonzero(arrays.changes(nodes[unpruned]))
            )[1:]:
                node = nodes[node_group[0]]
                query_idx = queries[node_group]
                if children := self.children[node]:
                    frontier[query_idx[:, None], children] = self._promise(
                        best, query_idx, children, labels, same_label
                    )
                else:
                    self._verify(
                        best, query_idx, self.members[node], labels, same_label
                    )
            n_to_expand = min(2 * n_to_expand, len(self.members))

    def bounds(
        self, queries: np.ndarray, nodes: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score within each node's spherical cap."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        cosines = (queries @ self._directions[nodes].T / np.maximum(norms, 1)).clip(
            -1, 1
        )
        cap_cosines = self._cap_cosines[nodes]
        cos_term = cosines * cap_cosines
        sin_term = np.sqrt(1 - cosines**2) * self._cap_sines[nodes]
        lower = np.where(cosines <= -cap_cosines, -1, cos_term - sin_term)
        upper = np.where(cosines >= cap_cosines, 1, cos_term + sin_term)
        return norms * self.longest * (lower - _EPSILON), norms * self.longest * (
            upper + _EPSILON
        )

    def _promise(
        self,
        best: TopKMatches,
        query_idx: np.ndarray,
        nodes: list[int],
        labels: np.ndarray,
        same_label: bool,
    ) -> np.ndarray:
        """Return upper bounds, with ``-inf`` for nodes pruned by a query's score range or label filter."""
        lower, upper = self.bounds(best.queries[query_idx], nodes)
        (min_label, max_label), rows = self._label_ranges[nodes].T, query_idx[:, None]
        query_label = labels[rows]
        has_label = (
            (min_label <= query_label) & (query_label <= max_label)
            if same_label
            else (min_label != query_label) | (max_label != query_label)
        )
        in_range = best.could_beat(
            rows, upper, self._least_ids[nodes]
        ) & best.could_fit(rows, lower)
        return np.where(has_label & in_range, upper, -np.inf)

    def _verify(
        self,
        best: TopKMatches,
        query_idx: np.ndarray,
        members: np.ndarray,
        labels: np.ndarray,
        same_label: bool,
    ) -> None:
        for rows in np.array_split(
            query_idx, 1 + len(query_idx) * len(members) // (1 << 20)
        ):
            scores = inner_products(
                best.queries[rows],
                self.vectors[members],
                best.norms[rows].max() * self.longest,
            )
            best.offer(
                rows,
                self.ids[members],
                scores,
                (labels[rows, None] == self.labels[members]) == same_label,
            )

    def _add(self, centre: int, members: np.ndarray, is_leaf: bool = False) -> int:
        """Add a node, recursively build its subtree, and return the node's index."""
        node = len(self.members)
        radius = self._distances(centre, members).max()
        self.centres.append(centre)
        self.radii.append(radius)
        self.members.append(members)
        self.children.append([])
        if is_leaf or len(members) <= self._leaf_size:
            return node
        if radius:
            covers, outliers = self._covers(centre, members, radius)
        else:
            # Split identical points by id, so the id tie-break can prune most of them when they tie with the k-th score.
            splits = np.array_split(members, math.ceil(len(members) / self._leaf_size))
            covers, outliers = [(centre, split) for split in splits], members[:0]
        self.children[node] = [self._add(*cover) for cover in covers]
        if covers and len(outliers):
            self.children[node].append(self._add(centre, outliers, is_leaf=True))
        return node

    def _covers(
        self, centre: int, members: np.ndarray, radius: float
    ) -> tuple[list[tuple], np.ndarray]:
        """Greedily cover a node's points at the first level below its radius, starting from its own centre."""
        level = math.ceil(math.log(radius, _BASE) - 1e-9) - 1
        covers, outliers = [], []
        while len(members) and len(outliers) < _MAX_OUTLIERS:
            is_covered = self._distances(centre, members) <= _BASE**level
            if is_covered.sum() >= _MIN_CHILD_SIZE:
                covers.append((centre, members[is_covered]))
            else:
                outliers.append(members[is_covered])
            members = members[~is_covered]
            centre = members[0] if len(members) else centre
        return covers, np.concatenate([*outliers, members])

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        diffs = self.points[members] - self.points[centre]
        return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
