"""Intersect the token end offsets of two tokenisations using galloping search (Bentley and Yao, 1976)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Search values are split into lanes of this many entries. All lanes advance together in vectorised steps.
_LANE_SIZE = 32


class Intersection(NamedTuple):
    """Masks of the token ends common to both sides, and the number of B ends that precede each A end."""

    a_is_common: np.ndarray
    b_is_common: np.ndarray
    a_ranks: np.ndarray


def intersect(
    a_ends: np.ndarray, a_offsets: np.ndarray, b_ends: np.ndarray, b_offsets: np.ndarray
) -> Intersection:
    """Intersect each text's two lists of token ends by looking up the shorter list in the longer one.

    Ends are cumulative byte offsets across all texts, so they are globally sorted. Both sides end each text at the
    same offset.
    """
    a_is_shorter = np.diff(a_offsets) <= np.diff(b_offsets)
    a_indices, ranks_in_b, a_found = _search_other_side(
        a_is_shorter, a_ends, a_offsets, b_ends, b_offsets
    )
    b_indices, ranks_in_a, b_found = _search_other_side(
        ~a_is_shorter, b_ends, b_offsets, a_ends, a_offsets
    )

    a_is_common = np.zeros(len(a_ends), bool)
    b_is_common = np.zeros(len(b_ends), bool)
    a_is_common[a_indices[a_found]] = a_is_common[ranks_in_a[b_found]] = True
    b_is_common[b_indices[b_found]] = b_is_common[ranks_in_b[a_found]] = True

    # For texts where B is shorter, each B end counts towards the rank of every A end greater than it.
    a_ranks = np.zeros(len(a_ends) + 1, np.int64)
    a_ranks[a_offsets] = b_offsets
    np.maximum.at(a_ranks, ranks_in_a + b_found, b_indices + 1)
    a_ranks[a_indices] = ranks_in_b
    return Intersection(a_is_common, b_is_common, np.maximum.accumulate(a_ranks[:-1]))


def galloping_search(
    needles: np.ndarray, haystack: np.ndarray, start_indices: np.ndarray
) -> np.ndarray:
    """Return, for each needle, the first index at or after its start index where ``haystack`` is >= the needle.

    Within a lane, each search resumes where the previous one ended, so its cost is logarithmic in the distance
    between them. Both arrays must be sorted in ascending order, and the last needle must not exceed the haystack's
    maximum.
    """
    indices = np.empty(len(needles), np.int64)
    cursors = start_indices[::_LANE_SIZE]
    for step in range(min(_LANE_SIZE, len(needles))):
        targets = needles[step::_LANE_SIZE].copy()
        indices[step::_LANE_SIZE] = cursors = _exponential_search(
            cursors[: len(targets)], targets, haystack
        )
    return indices


def _search_other_side(
    text_mask: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
    other_ends: np.ndarray,
    other_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the selected texts' ends, their ranks in ``other_ends``, and whether each was found."""
    lengths = np.diff(offsets)
    indices = np.flatnonzero(np.repeat(text_mask, lengths))
    needles = ends[indices]
    ranks = galloping_search(
        needles, other_ends, np.repeat(other_offsets[:-1], lengths * text_mask)
    )
    return indices, ranks, other_ends[ranks] == needles


def _exponential_search(
    cursors: np.ndarray, targets: np.ndarray, haystack: np.ndarray
) -> np.ndarray:
    """Double the stride until each target is bracketed, then binary search the last interval."""
    low = cursors.copy()
    high = cursors.copy()
    stride = 1
    active = np.flatnonzero(haystack[high] < targets)
    while len(active):
        prev_high = high[active]
        low[active] = prev_high + 1
        high[active] = next_high = np.minimum(prev_high + stride, len(haystack) - 1)
        active = active[haystack[next_high] < targets[active]]
        stride = 2 * stride
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) >> 1
        is_below = haystack[middle] < targets[unresolved]
        low[unresolved[is_below]], high[unresolved[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return low
