"""Jobs that analyse ratings by genre. A film can have several genres, and its ratings count fully in each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from halfstar.functions.catalogue import split_genres
from halfstar.operators.activity import sum_by_key
from halfstar.operators.genres import explode_by_genre, match_genre_patterns
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.plans.inputs import build_explorer, films, read_history
from halfstar.session import create_small_dataframe
from halfstar.sources.store import Store

# Default patterns for ``genre_regex_filter``.
GENRE_PATTERNS = (
    "Opera|Noir",
    "(^|[|])Opera([|]|$)",
    "[Ff]arce.*Quest",
    "^[^|]*$",
    "(no genres listed)",
)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres of rated films, with film counts. Misspellings appear as rare genres."""
    return build_explorer(spark, data_dir).genre_vocabulary()


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per genre."""
    return build_explorer(spark, data_dir).genre_stats()


def genre_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per genre using substring matching, so 'Noir' also matches 'Neo-Noir'."""
    return build_explorer(spark, data_dir).genre_stats(match="search")


def genre_popularity_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth mean rating against genre popularity, to show whether niche or mainstream genres score higher."""
    return build_explorer(spark, data_dir).genre_popularity_smooth()


def genre_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and mean per genre, ranked by mean, to compare the spread of ratings."""
    return build_explorer(spark, data_dir).genre_box_stats()


def genre_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers: each rating value outside a genre's whiskers, with its count."""
    return build_explorer(spark, data_dir).genre_box_outliers()


def genre_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films per genre among those with at least 20 ratings."""
    return build_explorer(spark, data_dir).genre_leaderboards()


def genre_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count and mean per full year, with a linear trend of the counts."""
    return build_explorer(spark, data_dir).genre_volume_trends()


def ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per raw genre entry of its film. The genre is null if there are none."""
    return join_lookups(
        read_history(spark, data_dir),
        films(spark, data_dir, explode(split_genres()).alias("genre")),
    )


def ratings_by_genre_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rating and genre whose name is a substring of the film's ``genres``."""
    explorer = build_explorer(spark, data_dir)
    matches = explode_by_genre(
        explorer.per_item.select("item_id"),
        explorer.catalogue.drop("title"),
        match="search",
    )
    return join_lookups(
        explorer.ratings,
        Lookup.staged(matches.select("item_id", "genre"), "item_id"),
        how="inner",
    )


def genre_regex_filter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patterns: Sequence[str] = GENRE_PATTERNS,
) -> DataFrame:
    """Return one row per rating and regular expression that matches anywhere in the film's ``genres``.

    Also writes ``genre_patterns``, with the rating count and mean rating for each pattern.
    """
    explorer = build_explorer(spark, data_dir)
    matches = Lookup.staged(
        match_genre_patterns(explorer.catalogue, patterns), "item_id"
    )
    totals = sum_by_key(
        ["pattern_no"],
        explorer.per_item.join(matches.table, "item_id").select(
            "pattern_no", "n", "total"
        ),
    )
    patterns_with_totals = create_small_dataframe(
        spark, list(enumerate(patterns, 1)), "pattern_no INT, pattern STRING"
    ).join(totals, "pattern_no", "left")
    pattern_stats = patterns_with_totals.selectExpr(
        "pattern_no", "pattern", "coalesce(n, 0) AS n", "total / n AS mean_rating"
    )
    Store.at(spark, output).write("genre_patterns", pattern_stats)
    return join_lookups(explorer.ratings, matches, how="inner").select(
        "pattern_no", *explorer.ratings.columns, "genres"
    )
