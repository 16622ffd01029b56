"""Nearest-centroid language identification.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language has
several centroids, fitted with spherical k-means, so it can cover dissimilar registers and scripts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_distinct, row_number, xxhash64

from halfstar.llm import arrays
from halfstar.llm.tables import select_texts, clean_text
from halfstar.session import create_small_dataframe

UNDETERMINED = "und"
# The model is broadcast to every executor; this many centroids take 128 MB.
MAX_CENTROIDS = 1024

_MAX_NGRAM_SIZE = 3
_FEATURE_BITS = 15
_N_FEATURES = 1 << _FEATURE_BITS
_KMEANS_ITERATIONS = 10
# Reject a text whose cosine similarity is below this fraction of the language's 1st percentile in training.
_REJECTION_FRACTION = 0.5


class _SparseVectors(NamedTuple):
    """CSR matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` (indices) and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        row_bounds = pairwise(self.offsets.tolist())
        return np.array(
            [
                self.values[start:end] @ matrix.take(self.features[start:end], axis=0)
                for start, end in row_bounds
            ]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unit-length centroids stored as columns, each with a language and a radius (maximum accepted cosine distance)."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, n_centroids: int = 4, sample_size: int = 1000
    ) -> LanguageModel:
        """Fit a model on the ``(text, lang)`` rows that have a language label and at least one letter.

        The training set may be empty. Document frequencies are computed over all training rows. Each language
        is clustered on a hash-based sample of at most ``sample_size`` distinct texts, so neither duplicates
        nor a dominant language bias the clustering.
        """
        labelled = documents.select(clean_text().alias("text"), "lang").filter(
            col("lang").isNotNull()
        )
        max_languages = MAX_CENTROIDS // n_centroids
        language_counts = (
            labelled.groupBy("lang")
            .agg(count_distinct(xxhash64("text")))
            .take(max_languages + 1)
        )
        if len(language_counts) > max_languages:
            raise ValueError(
                f"With {n_centroids} centroids each, at most {max_languages} languages can be learned"
            )
        idf = _compute_idf(labelled)

        def fit_centroids(sample: pa.Table) -> pa.Table:
            return _fit_spherical_kmeans(sample.sort_by("draw"), n_centroids)

        sampled = _sample_vectors(labelled, language_counts, sample_size, idf)
        fitted = sampled.groupBy("lang").applyInArrow(
            fit_centroids, "lang STRING, radius DOUBLE, centroid ARRAY<FLOAT>"
        )
        model = fitted.toArrow().sort_by("lang")
        centroids = (
            arrays.as_single_array(model["centroid"])
            .flatten()
            .to_numpy()
            .reshape(-1, _N_FEATURES)
        )
        return cls(
            idf,
            centroids.T.copy(),
            model["lang"].to_pylist(),
            model["radius"].to_numpy(),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, nearest, cosine, language)`` for each row, based only on its full text.

        ``nearest`` is the language of the closest centroid, with ties broken by language name. ``language``
        equals ``nearest``, or ``und`` if the text falls outside that centroid's radius.

        Null texts and texts without letters get ``und`` in both columns and cosine 0, as do all texts if the
        model is empty. Each input row produces one output row, including duplicates and rows with a null id.
        Other columns are ignored, and empty input returns no rows.
        """
        # Prepend a zero centroid for "und". It is the nearest centroid only for texts without n-grams.
        centroids = np.column_stack([np.zeros(_N_FEATURES, np.float32), self.centroids])
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.idf, centroids)
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        radii = np.append(1.0, self.radii)

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            idf, centroid_matrix = broadcast_model.value
            for chunk in arrays.chunks(batches):
                vectors = _apply_tfidf(_count_ngrams(chunk["text"]), idf)
                cosines = vectors.times(centroid_matrix).astype(np.float64)
                cosines[np.diff(vectors.offsets) > 0, 0] = -1
                nearest = cosines.argmax(axis=1)
                cosine = cosines.max(axis=1).clip(0, 1)
                predicted = np.where(1 - cosine <= radii[nearest], nearest, 0)
                columns = [
                    chunk["doc_id"],
                    labels.take(nearest),
                    cosine,
                    labels.take(predicted),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "nearest", "cosine", "language"]
                )

        return select_texts(documents).mapInArrow(
            classify, "doc_id BIGINT, nearest STRING, cosine DOUBLE, language STRING"
        )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams of lower-cased letters, with a single separator between words and at each end of a text."""
    code_points, offsets = arrays.to_code_points(texts)
    letters = arrays.map_characters(
        code_points, lambda char: ord(char.lower()[0]) * char.isalpha(), np.uint32
    )
    has_letter = arrays.segment_sum(letters > 0, offsets) > 0
    symbols = np.insert(letters, np.repeat(offsets, 2)[1:-1], 0)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(offsets) + 2
    )
    keep_mask = (symbols > 0) | (np.roll(symbols, 1) > 0) | arrays.changes(row_indices)
    keep_mask &= np.repeat(has_letter, np.diff(offsets) + 2)
    symbols = symbols[keep_mask]
    row_indices = row_indices[keep_mask]
    keys = []
    hashes = np.ones(len(symbols) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ symbols[shift:]) * np.uint32(
            arrays.GOLDEN_GAMMA >> 32
        )
        is_same_row = row_indices[shift:] == row_indices[: len(hashes)]
        keys.append(
            (row_indices[shift:] << _FEATURE_BITS | hashes >> 32 - _FEATURE_BITS)[
                is_same_row
            ]
        )
    unique_keys, counts = arrays.unique_counts(np.concatenate(keys))
    row_offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    return _SparseVectors(
        row_offsets, (unique_keys & _N_FEATURES - 1).astype(np.int32), counts
    )


def _apply_tfidf(counts: _SparseVectors, idf: np.ndarray) -> _SparseVectors:
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(arrays.segment_sum(weights * weights, counts.offsets, np.float32))
    return counts._replace(values=weights / np.repeat(norms, np.diff(counts.offsets)))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the document count.
        doc_freqs = np.zeros(_N_FEATURES + 1, np.int64)
        for chunk in arrays.chunks(batches):
            counts = _count_ngrams(chunk["text"])
            doc_freqs += np.bincount(counts.features, minlength=len(doc_freqs))
            doc_freqs[-1] += np.count_nonzero(np.diff(counts.offsets))
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_frequencies, "feature BIGINT, n BIGINT")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    doc_freqs = np.zeros(_N_FEATURES + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_vectors(
    labelled: DataFrame, language_counts: list, sample_size: int, idf: np.ndarray
) -> DataFrame:
    """Return ``(lang, draw, features, weights)`` for the texts with the lowest hashes in each language."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(_deduplicate_samples(batches)):
            offsets, *flat_arrays = _apply_tfidf(_count_ngrams(chunk["text"]), idf)
            columns = [
                chunk["lang"],
                chunk["draw"],
                *(pa.ListArray.from_arrays(offsets, values) for values in flat_arrays),
            ]
            yield pa.record_batch(
                columns, ["lang", "draw", "features", "weights"]
            ).filter(np.diff(offsets) > 0)

    # Pre-filter at twice the required sampling fraction so that only a few texts are vectorised and ranked.
    fractions = [
        (lang, 2.0 * sample_size / n_texts) for lang, n_texts in language_counts
    ]
    thresholds = broadcast(
        create_small_dataframe(
            labelled.sparkSession, fractions, "lang STRING, bar DOUBLE"
        )
    )
    sampled = (
        labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .join(thresholds, "lang")
        .filter("draw <= bar")
    )
    vectors = sampled.mapInArrow(
        vectorise, "lang STRING, draw DOUBLE, features ARRAY<INT>, weights ARRAY<FLOAT>"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        vectors.dropDuplicates(["lang", "draw"])
        .withColumn("place", rank)
        .filter(col("place") <= sample_size)
    )


def _deduplicate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate sampled texts within each task, since a single text may make up much of the corpus."""
    seen: set[tuple[str, float]] = set()
    for batch in batches:
        keys = zip(batch["lang"].to_pylist(), batch["draw"].to_pylist(), strict=True)
        new_rows = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _fit_spherical_kmeans(sample: pa.Table, n_centroids: int) -> pa.Table:
    """Fit spherical k-means for one language from a round-robin initial assignment. Empty clusters are dropped."""
    features = arrays.as_single_array(sample["features"])
    weights = arrays.as_single_array(sample["weights"])
    offsets = arrays.lengths_to_offsets(features.value_lengths().to_numpy())
    vectors = _SparseVectors(
        offsets, features.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    assignments = np.arange(sample.num_rows) % n_centroids
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = (
            np.repeat(assignments * _N_FEATURES, np.diff(offsets)) + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.values, n_centroids * _N_FEATURES
        ).reshape(n_centroids, -1)
        sums = sums[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = vectors.times(centroids.T.copy())
        assignments, previous = cosines.argmax(axis=1), assignments
        if (assignments == previous).all():
            break
    radius = 1 - _REJECTION_FRACTION * float(np.quantile(cosines.max(axis=1), 0.01))
    labels = pa.repeat(sample["lang"][0], len(centroids))
    return pa.table(
        {
            "lang": labels,
            "radius": [radius] * len(centroids),
            "centroid": arrays.to_list_array(centroids),
        }
    )
