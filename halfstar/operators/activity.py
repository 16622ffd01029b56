"""User and item rating activity: aggregates by key, leaderboards and user tenure."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from halfstar.functions.times import sqrt_days
from halfstar.operators.distributions import value_counts
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.ranking import global_row_number, top


def aggregate_ratings(
    ratings: DataFrame, *keys: str, weight: str = "1L", **extra_aggs: str
) -> DataFrame:
    """Aggregate ratings by key into count ``n``, sum ``total``, ``mean_rating`` and any SQL ``extra_aggs``."""
    agg_exprs = {
        "n": f"sum({weight})",
        "total": f"sum(rating * {weight})",
        **extra_aggs,
    }
    totals = ratings.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return totals.selectExpr("*", "total / n AS mean_rating")


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by name, allowing missing columns, and sum every non-key column by key."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.groupBy(*keys).agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in union_df.columns
            if name not in keys
        )
    )


def rank_by_metric(
    totals: DataFrame,
    key: str,
    metric: str,
    k: int = 10,
    min_count: int = 1,
    ascending: bool = False,
) -> DataFrame:
    """Return the top or bottom ``k`` rows by ``metric`` with ``n >= min_count``, breaking ties by smallest key."""
    return top(
        totals.filter(f"n >= {min_count:d}"),
        [asc(metric) if ascending else desc(metric), key],
        k,
    )


def activity_distribution(totals: DataFrame, count_col: str) -> DataFrame:
    """Count the rows of ``totals`` for each ``n`` as ``count_col``, ranked by ``n`` and by frequency.

    The distinct values of ``n`` sum to at most N ratings, so the global ranking covers fewer than sqrt(2N) rows.
    """
    frequencies = value_counts(totals, col("n").alias("n_ratings"))
    return frequencies.select(
        "n_ratings",
        col("n").alias(count_col),
        global_row_number(["n_ratings"]).alias("lowest_place"),
        global_row_number([desc("n"), "n_ratings"]).alias("commonest_place"),
    )


def get_first_rating_times(ratings: DataFrame) -> Lookup:
    """Return a lookup of each user's earliest rating time, ``first_epoch``, or null if they have no timestamps."""
    per_user = ratings.groupBy("user_id").agg(
        expr("count(*) AS n"), expr("min(rated_epoch) AS first_epoch")
    )
    return Lookup.staged(per_user, "user_id").with_head("n", "first_epoch")


def with_tenure(ratings: DataFrame, *extra_lookups: Lookup) -> DataFrame:
    """Add the user's ``first_epoch`` and ``sqrt_days`` since then to each rating, and join any ``extra_lookups``.

    Uses an aggregate and a join because a window would put all rows of a heavy user in one task, causing skew.
    """
    joined = join_lookups(ratings, *extra_lookups, get_first_rating_times(ratings))
    return joined.withColumn("sqrt_days", sqrt_days("rated_epoch", "first_epoch"))
