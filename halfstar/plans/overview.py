"""Profiling jobs for the rating history: dataset size, column statistics and rating distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, expr, lit

from halfstar.functions.times import epoch_to_utc_year
from halfstar.operators.profile import profile_columns, summarize_approx
from halfstar.operators.ranking import top
from halfstar.operators.sketches import estimate_distinct_counts
from halfstar.plans.inputs import build_explorer, read_history
from halfstar.sources.tables import RATING_COLUMNS

PREVIEW_ROWS = 6


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, distinct users and distinct rated films."""
    return build_explorer(spark, data_dir).counts()


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production year range of rated films and the earliest and latest rating timestamps."""
    return build_explorer(spark, data_dir).date_ranges()


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the ratings joined to the catalogue: data type, null count and distinct count.

    Title and genres are profiled from one row per film, weighted by rating count, to avoid joining every rating.
    """
    explorer = build_explorer(spark, data_dir)
    item_metadata = explorer.per_item.join(
        explorer.catalogue, "item_id", "left"
    ).select("title", "genres", "n")
    metadata_profile = profile_columns(item_metadata, weight="n").withColumn(
        "column_no", expr(f"column_no + {len(RATING_COLUMNS)}")
    )
    return profile_columns(explorer.ratings).unionByName(metadata_profile)


def title_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first six ratings with their titles, ordered by user, film and timestamp."""
    explorer = build_explorer(spark, data_dir)
    preview = top(
        explorer.ratings,
        ["user_id", "item_id", asc_nulls_last("rated_epoch"), "rating"],
        PREVIEW_ROWS,
    )
    return explorer.with_titles(preview, at_most=PREVIEW_ROWS).select(
        "place", "user_id", "item_id", "rating", "title"
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles, mean, maximum and null count of each ratings column."""
    return build_explorer(spark, data_dir).column_summary()


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column summary in a single scan, using approximate quartiles with at most 0.1% rank error."""
    return summarize_approx(read_history(spark, data_dir), RATING_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and films per rating year ('unknown' if null) and overall ('all')."""
    year = coalesce(epoch_to_utc_year("rated_epoch").cast("string"), lit("unknown"))
    columns = {"approx_users": "user_id", "approx_items": "item_id"}
    estimates = estimate_distinct_counts(
        read_history(spark, data_dir), year, columns, overall="all"
    )
    return estimates.withColumnsRenamed({"label": "year_label", "n_rows": "n_ratings"})


def rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rating values with their counts, ranked in ascending order of rating."""
    return build_explorer(spark, data_dir).rating_levels()


def rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratings' mean, median, mode, standard deviation, skewness and kurtosis to assess normality."""
    return build_explorer(spark, data_dir).rating_moments()


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of ratings, which shows the lower frequency of half-star ratings."""
    return build_explorer(spark, data_dir).rating_histogram()


def rounded_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 5-bin histogram of ratings rounded to whole stars, which smooths out the dips at half stars."""
    return build_explorer(spark, data_dir).rounded_rating_histogram()
