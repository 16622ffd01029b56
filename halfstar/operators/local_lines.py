"""NumPy routines for local linear regression (LOESS) within a smoothing task.

Points must be sorted by group and x. Each point aggregates ``counts`` rows whose y values sum to ``y_sums``.
``weights`` equals ``counts``, except for quadrature nodes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from numpy.polynomial.chebyshev import chebpts2, chebvander

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# On either side of its centre, a tricube weight times a squared distance is a polynomial of degree 11.
N_QUADRATURE_NODES = 12


def window_size(n_rows, span: Fraction):
    """Return the number of rows in a window that covers the fraction ``span`` of a group."""
    # Use Python integers to avoid overflow when the span has a large numerator or denominator.
    sizes = (
        np.asarray(n_rows).astype(np.int64).astype(object)
        * span.numerator
        // span.denominator
    )
    return np.maximum(1, np.asarray(sizes, np.int64))


def compute_quadrature_nodes(
    x: np.ndarray, weights: np.ndarray, y_sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compress each row of points to 12 Chebyshev nodes that preserve weighted sums of polynomials up to degree 11."""
    nodes = chebpts2(N_QUADRATURE_NODES)
    lo = x.min(axis=1, keepdims=True)
    hi = x.max(axis=1, keepdims=True)
    basis = chebvander(
        2 * (x - lo) / np.where(hi > lo, hi - lo, 1) - 1, N_QUADRATURE_NODES - 1
    )
    node_values = (
        np.stack([weights, y_sums], axis=1)
        @ basis
        @ np.linalg.inv(chebvander(nodes, N_QUADRATURE_NODES - 1))
    )
    return (
        np.hstack([lo + (hi - lo) * (nodes[:-1] + 1) / 2, hi]),
        node_values[:, 0],
        node_values[:, 1],
    )


def find_nearest_windows(
    x, counts, group_starts, query_idx, span: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last point index of each query point's nearest-neighbour window, using binary search."""
    cumulative_counts = np.cumsum(counts)
    group_idx = np.searchsorted(group_starts, query_idx, side="right") - 1
    n_rows = np.add.reduceat(counts, group_starts)[group_idx]
    size = window_size(n_rows, span)

    def to_point_index(row_idx):
        return np.searchsorted(cumulative_counts, row_idx, side="right")

    lo = (cumulative_counts - counts)[group_starts][group_idx]
    hi = lo + n_rows - size
    while len(active := np.flatnonzero(lo < hi)):
        mid = (lo[active] + hi[active]) // 2
        shift_right = (
            x[to_point_index(mid)] + x[to_point_index(mid + size[active])]
            < 2 * x[query_idx[active]]
        )
        lo[active], hi[active] = np.where(shift_right, mid + 1, lo[active]), np.where(
            shift_right, hi[active], mid
        )
    return to_point_index(lo), to_point_index(lo + size - 1)


def fit_local_regressions(
    x, weights, y_sums, query_idx, first_idx, last_idx
) -> np.ndarray:
    """Fit a tricube-weighted linear regression to each window and evaluate it at the query point.

    Each half-window is summed over aligned blocks of 1, 2, 4, ... points, as in a segment tree, with large
    blocks compressed to quadrature nodes. This takes logarithmic time per point and, unlike prefix sums,
    does not lose precision when ratings are tightly clustered.
    """
    centre = x[query_idx]
    radius = np.maximum(centre - x[first_idx], x[last_idx] - centre)
    half_windows = [
        [first_idx + (centre - x[first_idx] >= radius), query_idx.copy()],
        [query_idx + 1, last_idx + (x[last_idx] - centre < radius)],
    ]
    sums = np.zeros((5, len(query_idx)))
    sums[0], sums[3] = weights[query_idx], y_sums[query_idx]

    def accumulate_blocks(window_idx, block_idx):
        offset = (blocks[0][block_idx] - centre[window_idx, None]) / radius[
            window_idx, None
        ]
        kernel_base = 1 - np.abs(offset * offset * offset)
        tricube = kernel_base * kernel_base * kernel_base
        w = tricube * blocks[1][block_idx]
        wy = tricube * blocks[2][block_idx]
        sums[:, window_idx] += [
            term.sum(axis=1)
            for term in (w, w * offset, w * offset * offset, wy, wy * offset)
        ]

    blocks = [values[:, None] for values in (x, weights, y_sums)]
    while any((lo < hi).any() for lo, hi in half_windows):
        for lo, hi in half_windows:
            unaligned = np.flatnonzero((lo < hi) & (lo % 2 == 1))
            accumulate_blocks(unaligned, lo[unaligned])
            lo[unaligned] += 1
            unaligned = np.flatnonzero((lo < hi) & (hi % 2 == 1))
            hi[unaligned] -= 1
            accumulate_blocks(unaligned, hi[unaligned])
            lo //= 2
            hi //= 2
        blocks = [
            values[: len(values) // 2 * 2].reshape(-1, 2 * values.shape[1])
            for values in blocks
        ]
        if blocks[0].shape[1] > N_QUADRATURE_NODES:
            blocks = compute_quadrature_nodes(*blocks)

    s0, s1, s2, t0, t1 = sums
    determinant = s0 * s2 - s1 * s1
    return np.divide(s2 * t0 - s1 * t1, determinant, out=t0 / s0, where=determinant > 0)
