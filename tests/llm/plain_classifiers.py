"""Unbatched Python reference implementations of the quality ranker and the language classifier."""

import math
from collections import Counter
from itertools import groupby, pairwise

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST = 0xBF58476D1CE4E5B9
SECOND = 0x94D049BB133111EB


def mix_hash(value):
    value = (value ^ value >> 30) * FIRST % 2**64
    value = (value ^ value >> 27) * SECOND % 2**64
    return value ^ value >> 31


def word_hash(word):
    return mix_hash(
        sum(mix_hash(n << 32 | ord(letter)) for n, letter in enumerate(word)) % 2**64
    )


def character_class(character):
    groups = [" \t", "\r\n", ".,;:", "!?"]
    predicates = [
        str.islower,
        str.isupper,
        str.isdigit,
        *(chars.__contains__ for chars in groups),
    ]
    return next(
        (
            class_id
            for class_id, predicate in enumerate(predicates)
            if predicate(character)
        ),
        7,
    )


def quality_features(text):
    words = [
        "".join(chars).lower()
        for is_word, chars in groupby(text, str.isalnum)
        if is_word
    ]
    n_characters = max(len(text), 1)
    n_words = max(len(words), 1)
    bigrams = Counter(pairwise(map(character_class, "\n" + text)))
    buckets = Counter(word_hash(word) % 64 for word in words)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    ratios = [bigrams[divmod(n, 8)] / n_characters for n in range(64)] + [
        buckets[n] / n_words for n in range(64)
    ]
    ratios += [
        sum(a == b for a, b in pairwise(words)) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
    ]
    return np.sqrt([*ratios, len(words) / n_characters, 1 / n_words])


def loss_gradient(texts, pairs, weights, l2_penalty):
    """Return the gradient of the L2-regularised mean logistic loss, which is zero at the unique optimum."""
    features = {doc_id: quality_features(text or "") for doc_id, text in texts.items()}
    feature_diffs = [features[winner] - features[loser] for winner, loser in pairs]
    return l2_penalty * weights - sum(
        diff / (1 + math.exp(diff @ weights)) for diff in feature_diffs
    ) / len(feature_diffs)


def count_ngrams(text):
    words = [
        "".join(chars).lower()
        for is_word, chars in groupby(text or "", str.isalpha)
        if is_word
    ]
    padded = f" {' '.join(words)} " if words else ""
    counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 1
        for character in padded[start : start + 3]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(character.strip() or "\0"))
                * (GOLDEN >> 32)
                % 2**32
            )
            counts[ngram_hash >> 17] += 1
    return counts


def unit_vector(text, doc_frequencies, n_texts):
    vector = np.zeros(1 << 15)
    for ngram, count in count_ngrams(text).items():
        vector[ngram] = (1 + math.log(count)) * (
            1 + math.log((1 + n_texts) / (1 + doc_frequencies[ngram]))
        )
    return vector / np.linalg.norm(vector)


def predict_languages(training_rows, texts):
    """Yield ``(language, cosine similarity)`` for each text's nearest centroid, using one centroid per language."""
    doc_frequencies = Counter(
        ngram for text, _ in training_rows for ngram in count_ngrams(text)
    )
    vector_sums = {}
    for text, language in sorted(training_rows, key=lambda row: row[1]):
        vector_sums[language] = vector_sums.get(language, 0) + unit_vector(
            text, doc_frequencies, len(training_rows)
        )
    for text in texts:
        vector = unit_vector(text, doc_frequencies, len(training_rows))
        similarities = {
            language: vector @ total / np.linalg.norm(total)
            for language, total in vector_sums.items()
        }
        yield max(similarities.items(), key=lambda entry: entry[1])
