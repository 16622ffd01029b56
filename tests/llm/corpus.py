"""Builders for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

from halfstar.session import create_small_dataframe

# Column names the operators use internally. Every test table includes them to catch name collisions.
CONFLICTING_COLUMNS = "bytes digest edits ids key kind rank row score size spans start verdict words".split()

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs or an id-to-text mapping, and add the conflicting columns."""
    pairs = list(rows.items()) if isinstance(rows, dict) else rows
    return with_conflicting_columns(
        create_small_dataframe(spark, pairs, "doc_id BIGINT, text STRING")
    ).repartition(n_partitions)


def words(n_words, seed, syllables=_SYLLABLES):
    """Generate random words, varied enough that two texts do not share a 5-gram by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def prose(n_words, seed, syllables=_SYLLABLES):
    """Generate random text made of nine-word sentences."""
    tokens = words(n_words, seed, syllables)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_words(text, positions):
    """Replace the words of ``text`` at the given positions with placeholders."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def junk(n_words, seed):
    """Generate low-quality text: all caps, repeated words, symbol noise or a navigation menu, depending on the seed."""
    tokens = words(n_words, seed)
    return [
        "!! ".join(tokens).upper(),
        " ".join(word for word in tokens[: n_words // 8 + 1] for _ in range(8)),
        "### ".join(tokens),
        " | ".join(tokens),
    ][seed % 4]
