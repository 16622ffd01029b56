"""Job that publishes all exploratory analysis tables as a single report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.exploration import MIN_SUPPORT, RatingsExplorer
from halfstar.plans.inputs import build_explorer
from halfstar.sources.store import Store

# Tables that rescan the ratings are scheduled first so the cheaper ones can fill idle capacity.
TABLES = {
    "column_summary": RatingsExplorer.column_summary,
    "top_user_rating_drift": RatingsExplorer.top_user_rating_drift,
    "genre_popularity_smooth": RatingsExplorer.genre_popularity_smooth,
    "genre_box_stats": RatingsExplorer.genre_box_stats,
    "genre_box_outliers": RatingsExplorer.genre_box_outliers,
    "genre_stats": RatingsExplorer.genre_stats,
    "headline": RatingsExplorer.headline,
    "ratings_by_production_year": RatingsExplorer.by_production_year,
    "top_production_years": RatingsExplorer.top_production_years,
    "ratings_by_year": RatingsExplorer.by_rating_year,
    "rating_year_histogram": RatingsExplorer.rating_year_histogram,
    "yearly_volume_ratio": RatingsExplorer.yearly_volume_ratio,
    "yearly_volume_trend": RatingsExplorer.yearly_volume_trend,
    "rating_moments": RatingsExplorer.rating_moments,
    "rating_histogram": RatingsExplorer.rating_histogram,
    "rounded_rating_histogram": RatingsExplorer.rounded_rating_histogram,
    "item_popularity_histogram": RatingsExplorer.item_popularity_histogram,
    "item_popularity_log_histogram": RatingsExplorer.item_popularity_log_histogram,
    "item_activity_distribution": RatingsExplorer.item_activity_distribution,
    "most_rated_items": RatingsExplorer.most_rated_items,
    "best_and_worst_items": RatingsExplorer.best_and_worst_items,
    "best_and_worst_items_supported": partial(
        RatingsExplorer.best_and_worst_items, min_count=MIN_SUPPORT
    ),
    "top_users": RatingsExplorer.top_users,
    "user_activity_distribution": RatingsExplorer.user_activity_distribution,
    "user_mean_histogram": RatingsExplorer.user_mean_histogram,
    "user_mean_normal_curve": RatingsExplorer.user_mean_normal_curve,
    "user_mean_moments": RatingsExplorer.user_mean_moments,
}


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the source table for every exploratory chart and ranking, and return the headline metrics.

    The tables are written as a single ``report`` bundle, so a rerun replaces them atomically.
    """
    explorer = build_explorer(spark, data_dir)
    explorer.share_scans()
    table_builders = {name: partial(build, explorer) for name, build in TABLES.items()}
    return Store.at(spark, output).write_bundle("report", table_builders)["headline"]
