"""Rating counts by film production year and by rating year (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.inputs import build_explorer


def ratings_by_production_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by the production year parsed from the film title, excluding films without one."""
    return build_explorer(spark, data_dir).by_production_year()


def top_production_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten production years by rating count, breaking ties by earliest year."""
    return build_explorer(spark, data_dir).top_production_years()


def production_year_zoom(
    spark: SparkSession, data_dir: str, first: int = 1990, last: int = 2000
) -> DataFrame:
    """Count ratings by production year from ``first`` to ``last``, inclusive."""
    return (
        build_explorer(spark, data_dir)
        .by_production_year()
        .filter(f"prod_year BETWEEN {first:d} AND {last:d}")
    )


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by rating year, ranked by descending count. Ratings without a timestamp have a null year."""
    return build_explorer(spark, data_dir).by_rating_year()


def rating_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of rating years."""
    return build_explorer(spark, data_dir).rating_year_histogram()


def yearly_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the highest to the lowest yearly rating count, excluding the partial first and last years.

    ``ratio_pct`` is the ratio rounded to an integer, then expressed as a percentage.
    """
    return build_explorer(spark, data_dir).yearly_volume_ratio()


def yearly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to yearly rating counts, excluding the partial first and last years."""
    return build_explorer(spark, data_dir).yearly_volume_trend()
