"""Exploratory analysis of ratings, with one method per chart or report table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, expr

from halfstar.functions.catalogue import NO_GENRES, extract_release_year
from halfstar.functions.numbers import digit_count, double
from halfstar.functions.times import sqrt_days, epoch_to_utc_year
from halfstar.operators import distributions
from halfstar.operators.activity import (
    activity_distribution,
    rank_by_metric,
    aggregate_ratings,
    with_tenure,
)
from halfstar.operators.distributions import histogram, value_counts
from halfstar.operators.genres import MatchMode, explode_by_genre, aggregate_by_genre
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.profile import summarize
from halfstar.operators.ranking import global_row_number, top_k_per_group
from halfstar.operators.smoothing import loess
from halfstar.operators.trends import fit_linear_trend, drop_boundary_periods
from halfstar.session import create_small_dataframe, run_concurrently
from halfstar.sources.scratch import stage, stage_with_metrics
from halfstar.sources.tables import RATING_COLUMNS

# Minimum number of ratings for a film's mean to be considered reliable.
MIN_SUPPORT = 20
# LOESS spans (fraction of points in each local fit) for per-user drift and for smoothing across genres.
DRIFT_SPAN = 0.5
GENRE_SPAN = 0.8


@dataclass
class RatingsExplorer:
    """Summary tables over ratings and their catalogue, including duplicate rows and films missing from the catalogue.

    Almost every table is derived from one of three aggregates: by film and rating value, by user and by
    year. The catalogue is joined only to aggregates, never to individual ratings.
    """

    ratings: DataFrame
    catalogue: DataFrame

    def share_scans(self) -> None:
        """Materialise the three aggregates so that all tables derived from them share three scans of the ratings."""
        aggregates = (self.per_item_level, self.per_user, self.per_year)
        staged = run_concurrently(
            self.ratings.sparkSession, [partial(stage, df) for df in aggregates]
        )
        self.per_item_level, self.per_user, self.per_year = staged
        self.per_level = value_counts(self.per_item_level, "rating", weight="n")
        self.per_item = stage(
            aggregate_ratings(self.per_item_level, "item_id", weight="n")
        )

    @cached_property
    def per_item_level(self) -> DataFrame:
        """Counts by film and rating value: ``item_id, rating, n``."""
        return value_counts(self.ratings, "item_id", "rating")

    @cached_property
    def per_level(self) -> DataFrame:
        """Counts by rating value: ``rating, n``."""
        return value_counts(self.ratings, "rating")

    @cached_property
    def per_item(self) -> DataFrame:
        """Aggregates by film: ``item_id, n, total, mean_rating``."""
        return aggregate_ratings(self.ratings, "item_id")

    @cached_property
    def per_user(self) -> DataFrame:
        """Aggregates by user: ``user_id, n, total, first_epoch, mean_rating``."""
        return aggregate_ratings(
            self.ratings, "user_id", first_epoch="min(rated_epoch)"
        )

    @cached_property
    def per_year(self) -> DataFrame:
        """Aggregates by rating year: ``rate_year, n, first_epoch, last_epoch``."""
        return self.ratings.groupBy(
            epoch_to_utc_year("rated_epoch").alias("rate_year")
        ).agg(
            expr("count(*) AS n"),
            expr("min(rated_epoch) AS first_epoch"),
            expr("max(rated_epoch) AS last_epoch"),
        )

    def counts(self) -> DataFrame:
        """Return one row with ``n_ratings, n_users, n_items``."""
        totals = self.per_user.selectExpr(
            "coalesce(sum(n), 0) AS n_ratings", "count(*) AS n_users"
        )
        return totals.withColumn(
            "n_items", self.per_item.selectExpr("count(*)").scalar()
        )

    def date_ranges(self) -> DataFrame:
        """Return one row with the production year range of rated films and the first and last rating timestamps."""
        year_range = self.by_production_year().selectExpr(
            "min(prod_year) AS from_year", "max(prod_year) AS to_year"
        )
        time_range = self.per_year.selectExpr(
            "timestamp_seconds(min(first_epoch)) AS first_rated_at",
            "timestamp_seconds(max(last_epoch)) AS last_rated_at",
        )
        return _cross_join_all(year_range, time_range)

    def headline(self) -> DataFrame:
        """Return one row with the counts, date ranges, and mean and median rating."""
        rating_stats = self.rating_moments().select("mean_rating", "median_rating")
        return _cross_join_all(self.counts(), self.date_ranges(), rating_stats)

    def column_summary(self) -> DataFrame:
        """Return the exact minimum, quartiles, mean, maximum and null count of each ratings column."""
        return summarize({"ratings": self.ratings}, RATING_COLUMNS).drop("part")

    def rating_levels(self) -> DataFrame:
        """Return ``place, rating, n`` for each distinct rating value."""
        return self.per_level.select(
            global_row_number(["rating"]).alias("place"), "rating", "n"
        )

    def rating_moments(self) -> DataFrame:
        """Return one row of descriptive statistics over all ratings."""
        return _rename_rating_stats(
            distributions.compute_discrete_moments(self.per_level, "rating", weight="n")
        )

    def rating_histogram(self, bins: int = 10) -> DataFrame:
        """Return a ``bin, lo, hi, n`` histogram of ratings."""
        return histogram(self.per_level, "rating", bins, weight="n").drop("density")

    def rounded_rating_histogram(self, bins: int = 5) -> DataFrame:
        """Return ``rating_histogram`` for whole stars, rounding half to even to avoid upward bias."""
        return histogram(self.per_level, "bround(rating)", bins, weight="n").drop(
            "density"
        )

    def by_production_year(self) -> DataFrame:
        """Count ratings by production year as ``prod_year, n``, for films whose title includes a year."""
        years = self.catalogue.select(
            "item_id", extract_release_year().alias("prod_year")
        ).filter("prod_year IS NOT NULL")
        return value_counts(
            self.per_item.join(years, "item_id"), "prod_year", weight="n"
        )

    def top_production_years(self, k: int = 10) -> DataFrame:
        """Return the ``k`` production years with the most ratings."""
        return rank_by_metric(self.by_production_year(), "prod_year", "n", k)

    def by_rating_year(self) -> DataFrame:
        """Return ``place, rate_year, n``, ranked by descending count. Ratings without a timestamp have a null year."""
        rank = global_row_number([desc("n"), asc_nulls_last("rate_year")])
        return self.per_year.select(rank.alias("place"), "rate_year", "n")

    def rating_year_histogram(self, bins: int = 30) -> DataFrame:
        """Return a ``bin, lo, hi, n`` histogram of the years in which ratings were given."""
        return histogram(self.per_year, "rate_year", bins, weight="n").drop("density")

    def yearly_volume_ratio(self) -> DataFrame:
        """Return one row with the ratio of the highest to the lowest rating count among full years."""
        extremes = self._full_years().selectExpr(
            "count(*) AS n_years", "max(n) AS max_n", "min(n) AS min_n"
        )
        return extremes.selectExpr(
            "*",
            "max_n / min_n AS ratio",
            "100 * bigint(bround(max_n / min_n)) AS ratio_pct",
        )

    def yearly_volume_trend(self) -> DataFrame:
        """Return the rating count per full year with a least-squares trend line."""
        return fit_linear_trend(self._full_years(), "rate_year", "n")

    def item_rating_moments(self) -> DataFrame:
        """Return the ``rating_moments`` statistics per film."""
        return _rename_rating_stats(
            distributions.compute_discrete_moments(
                self.ratings, "rating", by=["item_id"]
            )
        )

    def item_popularity_histogram(self, bins: int = 50) -> DataFrame:
        """Return a ``bin, lo, hi, n`` histogram of rating counts per film."""
        return histogram(self.per_item, "n", bins).drop("density")

    def item_popularity_log_histogram(self, bins: int = 200) -> DataFrame:
        """Return ``item_popularity_histogram`` with equal-width bins on a log scale."""
        return histogram(self.per_item, "n", bins, log10=True).drop("density")

    def item_activity_distribution(self) -> DataFrame:
        """Count films by their number of ratings."""
        return activity_distribution(self.per_item, "n_items")

    def most_rated_items(self, k: int = 10) -> DataFrame:
        """Return the ``k`` films with the most ratings."""
        top_items = rank_by_metric(self.per_item, "item_id", "n", k)
        return self.with_titles(top_items, at_most=k).select(
            "place", "item_id", "title", "n"
        )

    def best_and_worst_items(self, k: int = 10, min_count: int = 1) -> DataFrame:
        """Return the top and bottom ``k`` films by mean rating, among those with at least ``min_count`` ratings."""
        best, worst = (
            rank_by_metric(
                self.per_item, "item_id", "mean_rating", k, min_count, ascending
            ).selectExpr("*", label_sql)
            for label_sql, ascending in (
                ("'best' AS board", False),
                ("'worst' AS board", True),
            )
        )
        leaderboards = self.with_titles(best.union(worst), at_most=2 * k)
        return leaderboards.select(
            "board", "place", "item_id", "title", "mean_rating", "n"
        )

    def popularity_bands(self) -> DataFrame:
        """Return the mean and standard deviation of film means, bucketed by the digit count of each film's ``n``."""
        per_item, metrics = stage_with_metrics(self.per_item, mu="sum(total) / sum(n)")
        bucketed = per_item.select(
            "*", digit_count("n").alias("band"), expr(double(metrics["mu"])).alias("mu")
        )
        return bucketed.groupBy("band").agg(
            expr("count(*) AS n_items"),
            expr("sum(n) AS n_ratings"),
            expr("avg(mean_rating) AS mean_of_means"),
            expr("stddev_samp(mean_rating) AS sd_of_means"),
            expr("count_if(mean_rating < mu) AS n_below"),
        )

    def top_users(self, k: int = 10) -> DataFrame:
        """Return the ``k`` users with the most ratings."""
        return rank_by_metric(self.per_user, "user_id", "n", k).select(
            "place", "user_id", "n"
        )

    def user_activity_distribution(self) -> DataFrame:
        """Count users by their number of ratings."""
        return activity_distribution(self.per_user, "n_users").drop("lowest_place")

    def user_mean_histogram(self, bins: int = 30) -> DataFrame:
        """Return a ``bin, lo, hi, n, density`` histogram of per-user mean ratings."""
        return histogram(self.per_user, "mean_rating", bins)

    def user_mean_normal_curve(self, n_points: int = 101) -> DataFrame:
        """Return the normal density fitted to per-user mean ratings."""
        return distributions.fit_normal_curve(self.per_user, "mean_rating", n_points)

    def user_mean_moments(self) -> DataFrame:
        """Return one row of descriptive statistics over per-user mean ratings."""
        return distributions.compute_moments(
            self.per_user, "mean_rating"
        ).withColumnRenamed("mean", "mean_of_means")

    def rating_drift(self, span: float = DRIFT_SPAN) -> DataFrame:
        """Smooth each user's ratings with LOESS over the square root of days since their first rating."""
        timestamped = self.ratings.filter("rated_epoch IS NOT NULL").drop("item_id")
        return _smooth_over_tenure(
            stage(with_tenure(timestamped).drop("first_epoch")), span
        )

    def top_user_rating_drift(self, k: int = 2, span: float = DRIFT_SPAN) -> DataFrame:
        """Return ``rating_drift`` for the ``k`` most active users. The user ID filter is pushed down to the scan."""
        users = (
            rank_by_metric(self.per_user, "user_id", "n", k)
            .select("user_id", "first_epoch")
            .collect()
        )
        first_epochs = create_small_dataframe(
            self.ratings.sparkSession, users, "user_id BIGINT, first_epoch BIGINT"
        )
        user_ratings = self.ratings.filter(
            col("user_id").isin([user.user_id for user in users])
        )
        user_ratings = join_lookups(
            user_ratings, Lookup(first_epochs, ("user_id",), len(users))
        )
        return _smooth_over_tenure(
            user_ratings.withColumn(
                "sqrt_days", sqrt_days("rated_epoch", "first_epoch")
            ),
            span,
        )

    def genre_vocabulary(self) -> DataFrame:
        """Count rated films per genre as ``genre, n_items``."""
        item_genres = explode_by_genre(self.per_item.select("item_id"), self.catalogue)
        return value_counts(item_genres, "genre").withColumnRenamed("n", "n_items")

    def genre_stats(self, match: MatchMode = "token") -> DataFrame:
        """Return ``genre, n, mean_rating``. See ``explode_by_genre`` for the two ``match`` modes."""
        return aggregate_by_genre(self.per_item, self.catalogue, match)

    def genre_popularity_smooth(self, span: float = GENRE_SPAN) -> DataFrame:
        """Return ``genre_stats``, excluding ``NO_GENRES``, with a LOESS fit of mean rating against rating count."""
        genres = stage(
            self.genre_stats()
            .filter(col("genre") != NO_GENRES)
            .selectExpr("*", "double(n) AS volume")
        )
        curve = loess(genres, "volume", "mean_rating", span).drop("n")
        return genres.join(curve, "volume").drop("volume")

    def genre_box_stats(self, match: MatchMode = "token") -> DataFrame:
        """Return box plot statistics per genre, ranked by ascending mean, along with the global mean rating."""
        per_item_level, metrics = stage_with_metrics(
            self.per_item_level, mu="sum(rating * n) / sum(n)"
        )
        return _rename_rating_stats(self._genre_boxes(per_item_level, match)).select(
            "genre",
            global_row_number(["mean_rating", "genre"]).alias("place"),
            *(
                "n",
                "whisker_lo",
                "q1",
                "median_rating",
                "q3",
                "whisker_hi",
                "n_outliers",
                "mean_rating",
            ),
            expr(double(metrics["mu"])).alias("global_mean"),
        )

    def genre_box_outliers(self, match: MatchMode = "token") -> DataFrame:
        """Return ``genre, rating, n`` for rating values outside the box plot whiskers."""
        return self._genre_boxes(self.per_item_level, match).selectExpr(
            "genre", "inline(outliers) AS (rating, n)"
        )

    def genre_leaderboards(
        self, k: int = 10, min_count: int = MIN_SUPPORT
    ) -> DataFrame:
        """Return the top ``k`` films per genre by mean rating, among those with at least ``min_count`` ratings."""
        item_genres = explode_by_genre(
            self.per_item.filter(f"n >= {min_count:d}"), self.catalogue
        )
        leaderboards = top_k_per_group(
            item_genres, "genre", [desc("mean_rating"), "item_id"], k
        )
        return leaderboards.select(
            "genre", "place", "item_id", "title", "mean_rating", "n"
        )

    def genre_volume_trends(self) -> DataFrame:
        """Return the rating count and mean per genre and full year, with a least-squares count trend per genre."""
        ratings_with_year = self.ratings.withColumn(
            "rate_year", epoch_to_utc_year("rated_epoch")
        )
        per_item_year, year_range = stage_with_metrics(
            aggregate_ratings(ratings_with_year, "item_id", "rate_year"),
            first="min(rate_year)",
            last="max(rate_year)",
        )
        volumes = (
            explode_by_genre(per_item_year, self.catalogue)
            .groupBy("genre", "rate_year")
            .agg(expr("sum(n) AS n"), expr("sum(total) / sum(n) AS mean_rating"))
            .filter(
                (col("rate_year") > year_range["first"])
                & (col("rate_year") < year_range["last"])
            )
        )
        return fit_linear_trend(volumes, "rate_year", "n", by=["genre"]).select(
            *volumes.columns, "slope", "fitted"
        )

    def with_titles(self, per_item: DataFrame, at_most: int | None = None) -> DataFrame:
        """Left join ``title`` onto a DataFrame with at most a few rows per film. Uncatalogued films get null.

        ``at_most`` is an upper bound on the row count. If that many rows fit in memory, the catalogue is
        filtered with a semi join during the scan and the matching titles are broadcast.
        """
        titles = self.catalogue.select("item_id", "title")
        if (
            at_most is not None
            and (
                item_lookup := Lookup(per_item.select("item_id"), ("item_id",), at_most)
            ).fits_in_memory
        ):
            titles = broadcast(join_lookups(titles, item_lookup, how="left_semi"))
        return per_item.join(titles, "item_id", "left")

    def _full_years(self) -> DataFrame:
        return drop_boundary_periods(
            self.per_year.select("rate_year", "n"), "rate_year"
        )

    def _genre_boxes(self, per_item_level: DataFrame, match: MatchMode) -> DataFrame:
        exploded = explode_by_genre(
            per_item_level, self.catalogue.select("item_id", "genres"), match
        )
        return distributions.compute_box_stats(
            value_counts(exploded, "genre", expr("rating AS value"), weight="n"),
            "genre",
        )


def _smooth_over_tenure(ratings: DataFrame, span: float) -> DataFrame:
    curve = loess(
        ratings, "sqrt_days", "rating", span, by="user_id", keep=["rated_epoch"]
    )
    return curve.select("user_id", "rated_epoch", "n", "sqrt_days", "smooth")


def _rename_rating_stats(stats: DataFrame) -> DataFrame:
    return stats.withColumnsRenamed(
        {name: f"{name}_rating" for name in ("mean", "median", "mode")}
    )


def _cross_join_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    for other in others:
        df = df.withColumn("_other", other.selectExpr("struct(*)").scalar()).select(
            *df.columns, "_other.*"
        )
    return df
