"""Ranking metrics for top-k recommendations, evaluated against the items that users later liked."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from halfstar.functions.numbers import double
from halfstar.models.recommend import top_k_unrated, unrated
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import run_concurrently
from halfstar.sources.scratch import stage


def evaluate_rankings(
    train: DataFrame, likes: DataFrame, rankings: Mapping[str, Lookup], k: int = 10
) -> DataFrame:
    """Return one row of metrics per named ranking ``item_id, merit``, using each user's top ``k`` unrated items.

    ``likes`` has ``user_id, item_id`` for items in ``train``. A user in ``train`` is evaluated if they like
    at least one item that they have not rated there. ``n_hits`` counts the recommendations that were liked and
    ``n_items`` the distinct items recommended. Hit rate, precision, recall and NDCG are averaged over the
    evaluated users.
    """
    users_with_likes = Lookup.staged(likes.select("user_id").distinct(), "user_id")
    rated = stage(
        join_lookups(
            train.select("user_id", "item_id"), users_with_likes, how="left_semi"
        ).distinct()
    )
    liked = stage(unrated(likes.select("user_id", "item_id").distinct(), rated))
    like_counts = liked.groupBy("user_id").agg(expr("count(*) AS n_liked"))
    eval_users = Lookup.staged(
        like_counts.join(rated.select("user_id").distinct(), "user_id"), "user_id"
    )
    ideal_dcg = ", ".join(
        map(double, accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )

    def evaluate(name: str, ranking: Lookup) -> DataFrame:
        recommendations = join_lookups(
            top_k_unrated(rated, ranking, k), eval_users, how="inner"
        )
        labelled = recommendations.join(
            liked.selectExpr("*", "true AS is_hit"), ["user_id", "item_id"], "left"
        )
        hit_aggs = {
            "hit_rate": "count(DISTINCT user_id)",
            "mean_precision": f"sum(1D / {k:d})",
            "mean_recall": "sum(1D / n_liked)",
            "mean_ndcg": f"sum(1 / log2(place + 1) / array({ideal_dcg})[least(n_liked, {k:d}) - 1])",
        }
        return labelled.selectExpr(
            f"{eval_users.n_rows}L AS n_users",
            "count(is_hit) AS n_hits",
            "count(DISTINCT item_id) AS n_items",
            *(
                f"try_divide(coalesce({agg_expr} FILTER (WHERE is_hit), 0), {eval_users.n_rows}) AS {metric}"
                for metric, agg_expr in hit_aggs.items()
            ),
        ).select(lit(name).alias("ranking"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            train.sparkSession, [partial(evaluate, *args) for args in rankings.items()]
        ),
    )
