"""Weighted word shingles, their DartMinHash signatures, and their exact weighted Jaccard similarity."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm import arrays
from halfstar.llm.arrays import GOLDEN_GAMMA, mix64

_NO_DART = np.iinfo(np.uint64).max
_SHINGLE_BITS = np.uint64(48)
_COLUMN_BATCH_SIZE = 2048

# The Poisson(1) CDF, and an inverse-CDF lookup table that maps a 16-bit random value to a dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Sparse weighted sets: set ``owners[i]`` contains the hashed ``elements[i]`` with positive ``weights[i]``."""

    n_sets: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.n_sets)

    def strips(self) -> WeightedSets:
        """Split each element into strips of weight at most 1. For example, weight 2.5 becomes 1, 1 and 0.5."""
        n_strips = np.ceil(self.weights).astype(np.int64)
        level = arrays.concat_ranges(n_strips)
        strip_hashes = mix64(
            np.repeat(self.elements, n_strips) + level.view(np.uint64) * GOLDEN_GAMMA
        )
        weights = np.minimum(np.repeat(self.weights, n_strips) - level, 1)
        return WeightedSets(
            self.n_sets, np.repeat(self.owners, n_strips), strip_hashes, weights
        )


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, n_words: int) -> WeightedSets:
    """Build each text's set of ``n_words``-word shingles, weighted by count. A shorter text yields one shingle."""
    word_hashes, offsets = arrays.hash_words(*arrays.to_code_points(texts))
    lengths = np.diff(offsets)
    n_shingles = np.maximum(lengths - n_words + 1, np.minimum(lengths, 1))
    starts = arrays.concat_ranges(n_shingles, offsets[:-1])
    ends = np.repeat(offsets[1:], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(n_words):
        hashes = hashes * GOLDEN_GAMMA + word_hashes.take(starts + i, mode="clip") * (
            starts + i < ends
        )
    set_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), n_shingles)
    mask = (np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)
    keys, counts = arrays.unique_counts(set_ids << _SHINGLE_BITS | mix64(hashes) & mask)
    return WeightedSets(
        len(texts), (keys >> _SHINGLE_BITS).view(np.int64), keys & mask, counts
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` coordinates for each set, using DartMinHash (Christiani, 2020).

    Two sets match in a coordinate with probability equal to their weighted Jaccard similarity.

    Each element has a weight-by-rank plane in which hashing generates the same random points (darts) for every
    set, with a Poisson-distributed count per unit cell. A set includes the darts below its weight for that
    element. Each dart hashes to one coordinate, which keeps the dart with the lowest rank.

    About ``size * ln(size)`` darts fill all coordinates, so the cost is the sum of that and the set's weight
    rather than their product. Sets that still have an empty coordinate continue with the next range of ranks.
    """
    signatures = np.full((sets.n_sets, size), _NO_DART)
    _, set_ids, strips, weights = sets.strips()
    n_ranks = np.ceil(size * (math.log(size) + 1) / sets.totals()[set_ids]).astype(
        np.int64
    )
    n_rounds = 0
    while len(strips):
        strip_idx = np.repeat(np.arange(len(strips)), n_ranks)
        ranks = arrays.concat_ranges(n_ranks, n_rounds * n_ranks).view(np.uint64)
        cell_hashes = mix64(strips[strip_idx] + ranks * GOLDEN_GAMMA)
        n_darts = _DART_COUNT_LOOKUP[(cell_hashes >> np.uint64(48)).view(np.int64)]
        cell_idx, dart_number = np.flatnonzero(n_darts), 1
        while len(cell_idx):
            darts = mix64(cell_hashes[cell_idx] + np.uint64(dart_number))
            hit_idx = cell_idx
            if weights.min() < 1:
                is_below_weight = mix64(darts) < weights[strip_idx[cell_idx]] * 2.0**64
                darts = darts[is_below_weight]
                hit_idx = cell_idx[is_below_weight]
            coordinates = (darts & np.uint64(0xFFFFFF)).view(np.int64) * size >> 24
            dart_ranks = ranks[hit_idx] << np.uint64(40) | darts >> np.uint64(24)
            np.minimum.at(
                signatures.ravel(),
                set_ids[strip_idx[hit_idx]] * size + coordinates,
                dart_ranks,
            )
            cell_idx = cell_idx[n_darts[cell_idx] > dart_number]
            dart_number = dart_number + 1
        unfilled = (signatures == _NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[unfilled]
        strips = strips[unfilled]
        weights = weights[unfilled]
        n_ranks = n_ranks[unfilled]
        n_rounds += 1
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates to a signed 64-bit key, using a different seed per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinate in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, coordinate])
    return keys.view(np.int64)


def weighted_jaccard_similarities(
    sets: WeightedSets, is_probe: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between each probe and every set.

    Sets must be non-empty and have integer weights.
    """
    _, set_ids, strips, _ = sets.strips()
    order = np.argsort(strips)
    set_ids = set_ids[order]
    strip_ids = np.cumsum(arrays.changes(strips[order])) - 1
    # Only strips that a probe shares with another set contribute to an intersection.
    is_shared = (
        (np.bincount(strip_ids) > 1) & (np.bincount(strip_ids, is_probe[set_ids]) > 0)
    )[strip_ids]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(arrays.changes(strip_ids[is_shared])) - 1
    n_columns = columns.max(initial=-1) + 1
    overlap = np.zeros((is_probe.sum(), sets.n_sets))
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        membership = np.zeros(
            (sets.n_sets, min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        membership[set_ids[entries], columns[entries] - start] = 1
        overlap += membership[is_probe] @ membership.T
    totals = sets.totals()
    overlap[np.arange(len(overlap)), np.flatnonzero(is_probe)] = totals[is_probe]
    return overlap / (totals[is_probe, None] + totals - overlap)
