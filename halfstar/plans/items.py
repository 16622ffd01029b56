"""Item-level jobs: film popularity, leaderboards and the relationship between popularity and rating."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.exploration import MIN_SUPPORT
from halfstar.operators.sketches import find_heavy_hitters
from halfstar.plans.inputs import build_explorer, read_history

BLOCKBUSTER_SHARE = Fraction(1, 200)


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rated films with their titles."""
    explorer = build_explorer(spark, data_dir)
    return explorer.with_titles(explorer.per_item.select("item_id"))


def item_rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, mode and higher moments of each film's ratings to find polarizing films."""
    return build_explorer(spark, data_dir).item_rating_moments()


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of rating counts per film."""
    return build_explorer(spark, data_dir).item_popularity_histogram()


def item_popularity_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-bin log-scale histogram of rating counts per film to show the long tail."""
    return build_explorer(spark, data_dir).item_popularity_log_histogram()


def item_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of films at each rating count, ranked both by rating count and by frequency."""
    return build_explorer(spark, data_dir).item_activity_distribution()


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by rating count."""
    return build_explorer(spark, data_dir).most_rated_items()


def approx_blockbusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films with at least 0.5% of all ratings, using a heavy-hitters sketch instead of exact counts."""
    return find_heavy_hitters(
        read_history(spark, data_dir), "item_id", BLOCKBUSTER_SHARE
    ).withColumnRenamed("n", "approx_n")


def best_and_worst_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten films by raw mean rating. Films with one or two ratings dominate."""
    return build_explorer(spark, data_dir).best_and_worst_items()


def best_and_worst_items_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten films by mean rating among those with at least 20 ratings."""
    return build_explorer(spark, data_dir).best_and_worst_items(min_count=MIN_SUPPORT)


def rating_by_popularity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average and spread of film mean ratings, bucketed by order of magnitude of rating count."""
    return build_explorer(spark, data_dir).popularity_bands()
