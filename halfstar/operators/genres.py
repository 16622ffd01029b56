"""Join films to their genres. Ratings are aggregated per film first, so only film-level rows are exploded."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from halfstar.functions.catalogue import distinct_genres
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import stage

MatchMode = Literal["token", "search"]

# Matches a quoted literal, an escape sequence, a character class or the end anchor in a Java regex.
_END_ANCHOR_OR_LITERAL_PATTERN = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL
)


def explode_by_genre(
    item_df: DataFrame, catalogue_df: DataFrame, match: MatchMode = "token"
) -> DataFrame:
    """Join the catalogue columns and explode each row into one row per ``genre`` of its film.

    ``item_df`` should have at most a few rows per film. ``token`` matches the genres listed in a film's
    ``genres`` string. ``search`` matches any genre of the input films that is a substring of it,
    so "Space Opera" also matches "Opera".
    """
    joined_df = item_df.join(catalogue_df, "item_id")
    if match == "token":
        return joined_df.withColumn("genre", explode(distinct_genres()))
    if match == "search":
        joined_df = stage(joined_df)
        return join_lookups(
            joined_df, build_genre_substring_lookup(joined_df), how="inner"
        )
    raise ValueError(f"match must be 'token' or 'search', not {match!r}")


def aggregate_by_genre(
    item_totals_df: DataFrame, catalogue_df: DataFrame, match: MatchMode = "token"
) -> DataFrame:
    """Return ``genre, n, mean_rating``. Each rating counts in full toward every genre of its film."""
    return (
        explode_by_genre(
            item_totals_df.select("item_id", "n", "total"),
            catalogue_df.select("item_id", "genres"),
            match,
        )
        .groupBy("genre")
        .agg(expr("sum(n) AS n"), expr("sum(total) / sum(n) AS mean_rating"))
    )


def match_genre_patterns(catalogue_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return ``item_id, genres, pattern_no`` for each regex that matches a film's genres. ``pattern_no`` is 1-based.

    A dot also matches line breaks, and ``^`` and ``$`` match only at the very start and end of the string.
    """
    match_cols = [
        when(col("genres").rlike(_make_end_anchors_strict(pattern)), i)
        for i, pattern in enumerate(patterns, 1)
    ]
    matched_pattern_nos = array_compact(array(*match_cols).cast("array<int>"))
    return catalogue_df.select(
        "item_id", "genres", explode(matched_pattern_nos).alias("pattern_no")
    )


def build_genre_substring_lookup(films_df: DataFrame) -> Lookup:
    """Map each distinct ``genres`` string to every ``genre`` in ``films_df`` that is a substring of it.

    Genre names contain no separator, so a match always falls within a single token. Exploding each token
    into all substrings with the same length as some genre name turns the search into an equi-join.
    """
    tokens_df = (
        films_df.select("genres")
        .distinct()
        .select("genres", explode(distinct_genres()).alias("piece"))
    )
    genre_names_df = tokens_df.select("piece").distinct()
    name_lengths = genre_names_df.selectExpr("collect_set(length(piece))").scalar()
    substring_matches_df = (
        genre_names_df.withColumn("lengths", name_lengths)
        .selectExpr("piece", "explode(lengths) AS length")
        .filter("length <= length(piece)")
        .selectExpr("*", "explode(sequence(1, length(piece) - length + 1)) AS start")
        .selectExpr("piece", "substring(piece, start, length) AS genre")
        .join(genre_names_df.toDF("genre"), "genre", "left_semi")
        .distinct()
    )
    matched_df = join_lookups(
        tokens_df, Lookup.staged(substring_matches_df, "piece"), how="inner"
    )
    return Lookup.staged(matched_df.select("genres", "genre").distinct(), "genres")


def _make_end_anchors_strict(pattern: str) -> str:
    """Enable DOTALL and make ``$`` match only at the end of input. In Java it also matches before a trailing newline."""
    return "(?s)" + _END_ANCHOR_OR_LITERAL_PATTERN.sub(
        lambda match: r"\z" if match[0] == "$" else match[0], pattern
    )
