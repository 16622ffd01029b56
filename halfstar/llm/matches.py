"""Vector quantisation, exact integer inner products, and running top-k matches per query."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm import arrays

MAX_SCORE = np.iinfo(np.int64).max
SENTINEL_SCORE = -MAX_SCORE
SENTINEL_ID = np.iinfo(np.int64).max
# The largest double that fits in an int64.
MAX_SAFE_MAGNITUDE = 2**63 - 1024


def quantise(embeddings: DataFrame, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(vec_id, vector)`` and the ``keep`` columns, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components that would
    overflow int64 are clamped. Other columns are ignored.
    """
    # Also drops null components (the predicate evaluates to null) and NaN (Spark orders it above infinity).
    valid = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    vector_sql = f"transform(embedding, x -> floor(greatest(least({scale} * double(x), {MAX_SAFE_MAGNITUDE}D), -{MAX_SAFE_MAGNITUDE}D)))"
    return valid.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", f"{vector_sql} AS vector", *keep
    )


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width."""
    list_arrays = [arrays.as_single_array(column) for column in columns]
    lengths = [column.value_lengths().to_numpy() for column in list_arrays]
    width = max(length.max(initial=0) for length in lengths)
    padded = [np.zeros((len(column), width)) for column in list_arrays]
    for matrix, column, length in zip(padded, list_arrays, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return padded


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute all inner products, clipped to int64, in the fastest dtype that is exact for sums up to ``max_magnitude``."""
    if max_magnitude < 2.0**52:
        return (queries @ vectors.T).astype(np.int64)
    dtype = np.int64 if max_magnitude < 2.0**62 else object
    queries, vectors = (
        matrix.astype(np.int64).astype(dtype, copy=False)
        for matrix in (queries, vectors)
    )
    return (queries @ vectors.T).clip(SENTINEL_SCORE, MAX_SCORE).astype(np.int64)


class TopKMatches:
    """Running top ``k`` matches per query, ordered by score descending and then id ascending.

    Scores above a query's limit in ``ceilings`` are excluded. Each query starts with ``k`` placeholders at its
    threshold, the k-th best match known from other shards, so only matches that beat the threshold are kept.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        ceilings: np.ndarray | int = MAX_SCORE,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.norms = np.linalg.norm(queries, axis=1)
        self.ceilings = np.broadcast_to(ceilings, len(queries))
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.is_real = np.zeros(self.scores.shape, bool)
        self.n_scored = 0

    def could_beat(
        self,
        query_indices: np.ndarray,
        upper_bounds: np.ndarray,
        min_ids: np.ndarray | int,
    ) -> np.ndarray:
        """Check per query whether vectors with scores up to ``upper_bounds`` and ids from ``min_ids`` could enter its top k."""
        max_scores = np.minimum(
            _int64_upper_bound(upper_bounds), self.ceilings[query_indices]
        )
        thresholds = self.scores[query_indices, -1]
        return (max_scores > thresholds) | (max_scores == thresholds) & (
            min_ids <= self.ids[query_indices, -1]
        )

    def could_fit(
        self, query_indices: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Check per query whether vectors scoring at least ``lower_bounds`` could stay within its score ceiling."""
        return -_int64_upper_bound(-lower_bounds) <= self.ceilings[query_indices]

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray | bool = True,
    ) -> None:
        """Merge the ``allowed`` scores of the given queries against vectors ``ids`` into the top k, skipping self-matches."""
        self.n_scored += scores.size
        thresholds = self.scores[query_indices, -1:]
        threshold_ids = self.ids[query_indices, -1:]
        is_candidate = (scores > thresholds) | (scores == thresholds) & (
            ids <= threshold_ids
        )
        is_candidate &= (
            allowed
            & (scores <= self.ceilings[query_indices, None])
            & (ids != self.query_ids[query_indices, None])
        )
        if np.count_nonzero(is_candidate) > 2 * self.k * len(query_indices):
            is_candidate &= (
                scores
                >= np.partition(
                    np.where(is_candidate, scores, SENTINEL_SCORE), -self.k
                )[:, -self.k, None]
            )
        rows, columns = np.nonzero(is_candidate)
        updated, n_new = arrays.unique_counts(query_indices[rows])
        match_queries = np.concatenate(
            [np.repeat(updated, self.k), query_indices[rows]]
        )
        scores = np.concatenate([self.scores[updated].ravel(), scores[rows, columns]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[columns]])
        is_real = np.concatenate(
            [self.is_real[updated].ravel(), np.ones(len(rows), bool)]
        )
        top_k = np.lexsort((ids, -scores, match_queries))[
            arrays.lengths_to_offsets(n_new + self.k)[:-1, None] + np.arange(self.k)
        ]
        self.scores[updated], self.ids[updated], self.is_real[updated] = (
            scores[top_k],
            ids[top_k],
            is_real[top_k],
        )


def _int64_upper_bound(bounds: np.ndarray) -> np.ndarray:
    """Convert upper bounds on scores to int64 bounds that hold whether or not the scores were clipped."""
    return np.where(
        bounds < MAX_SAFE_MAGNITUDE,
        np.floor(bounds).clip(-MAX_SAFE_MAGNITUDE, MAX_SAFE_MAGNITUDE).astype(np.int64),
        MAX_SCORE,
    )
