"""Per-user rating statistics: activity, mean rating and rating drift over tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from halfstar.functions.times import epoch_to_utc_year
from halfstar.operators.activity import with_tenure
from halfstar.operators.distributions import value_counts
from halfstar.operators.ranking import rank_rows
from halfstar.plans.inputs import build_explorer, read_history
from halfstar.sources.tables import RATING_COLUMNS


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user ids in the ratings, scanning only that column."""
    return read_history(spark, data_dir).select("user_id").distinct()


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, distinct item count, mean rating and first rating timestamp."""
    return (
        read_history(spark, data_dir)
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n"),
            expr("count(DISTINCT item_id) AS n_items"),
            expr("avg(rating) AS mean_rating"),
            expr("timestamp_seconds(min(rated_epoch)) AS first_rated_at"),
        )
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by descending rating count, breaking ties by lowest user id."""
    return rank_rows(
        value_counts(read_history(spark, data_dir), "user_id"), [desc("n"), "user_id"]
    )


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users per rating count, ranked by frequency."""
    return build_explorer(spark, data_dir).user_activity_distribution()


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of per-user mean ratings, with counts and densities."""
    return build_explorer(spark, data_dir).user_mean_histogram()


def user_mean_normal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal density to per-user mean ratings and evaluate it at 101 points for a histogram overlay."""
    return build_explorer(spark, data_dir).user_mean_normal_curve()


def user_mean_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread, skewness and kurtosis of per-user mean ratings, weighting users equally."""
    return build_explorer(spark, data_dir).user_mean_moments()


def user_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the user's first rating timestamp and the square root of their tenure in days."""
    ratings = with_tenure(read_history(spark, data_dir))
    return ratings.selectExpr(
        *RATING_COLUMNS, "timestamp_seconds(first_epoch) AS first_rated_at", "sqrt_days"
    )


def cohort_tenure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings by cohort (year of first rating) and tenure bucket (``floor(sqrt_days)``)."""
    return (
        with_tenure(
            read_history(spark, data_dir)
            .filter("rated_epoch IS NOT NULL")
            .drop("item_id")
        )
        .groupBy(
            epoch_to_utc_year("first_epoch").alias("cohort_year"),
            expr("int(floor(sqrt_days)) AS tenure_step"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("avg(rating) AS mean_rating"),
        )
    )


def top_user_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the two most active users' ratings over tenure using linear LOESS with a span of 0.5."""
    return build_explorer(spark, data_dir).top_user_rating_drift()


def all_user_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each user's ratings over tenure using linear LOESS with a span of 0.5."""
    return build_explorer(spark, data_dir).rating_drift()
