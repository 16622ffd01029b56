"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a linear function of its text features, and the probability that one document is
preferred to another is the sigmoid of their difference in strength. Preferences only determine a ranking, so
the rejection threshold is chosen afterwards, as a quantile of the strengths across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, xxhash64

from halfstar.llm import arrays
from halfstar.llm.tables import drop_null_ids, map_texts, select_texts
from halfstar.sources.scratch import stage

_LOWER, _UPPER, _DIGIT, _BLANK, _BREAK, _STOP, _EXCLAMATION, _SYMBOL = range(8)
_N_CHARACTER_CLASSES = 8
_WORD_BUCKETS = 64
_N_WORD_STATISTICS = 4
N_FEATURES = _N_CHARACTER_CLASSES**2 + _WORD_BUCKETS + _N_WORD_STATISTICS

_PAIRS_PER_ROW = 4
_MAX_NEWTON_STEPS = 50
# Strengths are binned in steps of 1/256 between -128 and 128, which bounds the size of the histogram.
_LEVELS_PER_UNIT = 256
_MAX_STRENGTH = 128


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    sample_size: int = 10_000,
) -> DataFrame:
    """Train on binary ``labels`` ``(doc_id, quality)`` and return ``(doc_id, strength, score)`` for every row.

    ``score`` is the probability of being preferred to a document at the threshold, so 0.5 or more means keep.
    The threshold is the ``reject_fraction`` quantile of all strengths and defaults to the quantile that
    misclassifies the fewest labels. The ranker is fitted on at most ``sample_size`` labelled documents.

    Null texts are scored as empty strings, and long texts are not truncated. Identical texts get the same
    score and always fall on the same side of the threshold. Null labels and labels with no matching document
    are ignored. If only one class is labelled, every document gets that class; with no labels, all are kept.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.
    """
    valid_labels = (
        drop_null_ids(labels)
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    valid_labels = stage(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    weights = fit_ranker(
        documents,
        sample_preference_pairs(valid_labels, sample_size),
        max_pairs=_PAIRS_PER_ROW * sample_size,
    )
    strengths = stage(rank(documents, weights))
    histogram = _build_strength_histogram(strengths, valid_labels)
    threshold = _quantile_threshold(
        histogram,
        (
            _find_best_reject_share(histogram)
            if reject_fraction is None
            else reject_fraction
        ),
    )
    return strengths.withColumn(
        "score", 1 / (1 + exp(lit(threshold) - col("strength")))
    )


def sample_preference_pairs(
    labels: DataFrame, sample_size: int, pairs_per_row: int = _PAIRS_PER_ROW
) -> DataFrame:
    """Pair positive with negative documents as ``(winner, loser)``, sampling at most ``sample_size`` rows by hash."""
    shuffled_labels = labels.select(col("doc_id").cast("long"), "quality").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    positive_ids, negative_ids = (
        np.array(
            [
                row.doc_id
                for row in shuffled_labels.filter(col("quality") == label).take(
                    sample_size // 2
                )
            ],
            np.int64,
        )
        for label in (1, 0)
    )
    n_pairs = (
        pairs_per_row * (len(positive_ids) + len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negative_ids, n_pairs))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": np.resize(positive_ids, n_pairs), "loser": losers})
    )


def fit_ranker(
    documents: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 40_000,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Fit the feature weights that minimise the logistic loss on the ``(winner, loser)`` preference pairs.

    At most ``max_pairs`` pairs are sampled by hash, and those that reference a missing document are ignored.
    Only the sampled documents' features are collected to the driver. With no pairs, all weights are 0.
    """
    valid_pairs = pairs.selectExpr(
        "CAST(winner AS BIGINT)", "CAST(loser AS BIGINT)"
    ).dropna()
    sampled_pairs = (
        valid_pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.stack([column.to_numpy() for column in sampled_pairs.columns])
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "features": arrays.to_list_array(features(chunk["text"])),
                }
            )

    texts = select_texts(documents).join(broadcast(sampled_ids), "doc_id", "left_semi")
    doc_features = texts.mapInArrow(
        extract_features, "doc_id BIGINT, features ARRAY<DOUBLE>"
    ).dropDuplicates(["doc_id"])
    feature_table = doc_features.toArrow().sort_by("doc_id")
    doc_ids = feature_table["doc_id"].to_numpy()
    feature_matrix = (
        arrays.as_single_array(feature_table["features"])
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    winner_indices, loser_indices = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    differences = feature_matrix[winner_indices]
    differences -= feature_matrix[loser_indices]
    return _minimise_logistic_loss(differences, l2_penalty)


def rank(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``(doc_id, strength)`` for every row."""

    def compute_strengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            strengths = (
                (features(chunk["text"]) * weights)
                .sum(axis=1)
                .clip(-_MAX_STRENGTH, _MAX_STRENGTH)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "strength": strengths})

    return map_texts(
        select_texts(documents), compute_strengths, "doc_id BIGINT, strength DOUBLE"
    )


def features(texts: pa.Array) -> np.ndarray:
    """Compute ``N_FEATURES`` features per text, each the square root of a ratio.

    The ratios are the relative frequencies of each character-class bigram, each word hash bucket, consecutive
    duplicate words and repeated word trigrams, plus words per character and the inverse word count. The square
    root keeps a short stretch of junk detectable in a long text.
    """
    code_points, offsets = arrays.to_code_points(texts)
    n_characters = np.maximum(np.diff(offsets), 1)
    classes = arrays.map_characters(code_points, _character_class, np.uint8)
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1][np.diff(offsets) > 0]] = _BREAK
    bigram_counts = _count_values_per_text(
        arrays.offsets_to_row_indices(offsets),
        prev_classes * _N_CHARACTER_CLASSES + classes,
        len(texts),
        _N_CHARACTER_CLASSES**2,
    )

    word_hashes, word_offsets = arrays.hash_words(code_points, offsets)
    row_indices = arrays.offsets_to_row_indices(word_offsets)
    n_words = np.maximum(np.diff(word_offsets), 1)
    bucket_counts = _count_values_per_text(
        row_indices,
        (word_hashes % np.uint64(_WORD_BUCKETS)).view(np.int64),
        len(texts),
        _WORD_BUCKETS,
    )
    n_repeated_words = np.bincount(
        row_indices[1:][
            (word_hashes[1:] == word_hashes[:-1])
            & (row_indices[1:] == row_indices[:-1])
        ],
        minlength=len(texts),
    )
    trigram_hashes = arrays.mix64(
        (word_hashes[:-2] * arrays.GOLDEN_GAMMA + word_hashes[1:-1])
        * arrays.GOLDEN_GAMMA
        + word_hashes[2:]
    ) >> np.uint64(24)
    keys, counts = arrays.unique_counts(
        (row_indices[2:] << 40 | trigram_hashes.view(np.int64))[
            row_indices[2:] == row_indices[:-2]
        ]
    )
    n_repeated_trigrams = np.bincount(keys >> 40, counts - 1, len(texts))
    word_stats = [
        n_repeated_words / n_words,
        n_repeated_trigrams / n_words,
        np.diff(word_offsets) / n_characters,
        1 / n_words,
    ]
    return np.sqrt(
        np.column_stack(
            [
                bigram_counts / n_characters[:, None],
                bucket_counts / n_words[:, None],
                *word_stats,
            ]
        )
    )


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _BREAK if character in "\r\n" else _BLANK
    if character in ".,;:":
        return _STOP
    return _EXCLAMATION if character in "!?" else _SYMBOL


def _count_values_per_text(
    row_indices: np.ndarray, values: np.ndarray, n_texts: int, n_values: int
) -> np.ndarray:
    return np.bincount(
        row_indices * n_values + values, minlength=n_texts * n_values
    ).reshape(n_texts, n_values)


def _minimise_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the L2-regularised logistic loss with Newton's method, halving any step that would increase it."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ candidate)).mean()
            + l2_penalty / 2 * candidate @ candidate
        )

    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _build_strength_histogram(
    strengths: DataFrame, labels: DataFrame
) -> dict[str, np.ndarray]:
    """Count documents (``n``) and labels (``good``, ``bad``) per non-empty strength bin, sorted by ``level``."""
    by_level = strengths.join(labels, "doc_id", "left").groupBy(
        expr(f"floor(strength * {_LEVELS_PER_UNIT}) AS level")
    )
    count_exprs = [
        "count(*) AS n",
        "count_if(quality = 1) AS good",
        "count_if(quality = 0) AS bad",
    ]
    table = by_level.agg(*map(expr, count_exprs)).toArrow().sort_by("level")
    return {name: table[name].to_numpy() for name in table.column_names}


def _find_best_reject_share(histogram: dict[str, np.ndarray]) -> float:
    """Return the reject fraction that misclassifies the fewest labels, breaking ties by the widest gap between bins."""
    if not histogram["bad"].any() or not histogram["good"].any():
        return float(histogram["bad"].any())
    n_rejected, cum_positives, cum_negatives = (
        arrays.lengths_to_offsets(histogram[name]) for name in ("n", "good", "bad")
    )
    n_errors = cum_positives + cum_negatives[-1] - cum_negatives
    gaps = np.concatenate([[0], np.diff(histogram["level"]), [0]])
    return n_rejected[np.lexsort((-gaps, n_errors))[0]] / n_rejected[-1]


def _quantile_threshold(histogram: dict[str, np.ndarray], quantile: float) -> float:
    """Return the strength threshold, midway between two non-empty bins, that best approximates ``quantile``."""
    levels = histogram["level"]
    if not len(levels):
        return 0.0
    n_rejected = arrays.lengths_to_offsets(histogram["n"])
    thresholds = np.concatenate(
        [[levels[0]], (levels[:-1] + 1 + levels[1:]) / 2, [levels[-1] + 1]]
    )
    return (
        float(thresholds[np.abs(n_rejected - quantile * n_rejected[-1]).argmin()])
        / _LEVELS_PER_UNIT
    )
