"""Recommend each user's top unrated items from a global ranking, without cross joining users and items.

A short list of top items covers almost all users; only those who have rated most of it need candidates
from further down the ranking. Ties are broken by ascending item id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from halfstar.functions.numbers import double
from halfstar.functions.ratings import regularised_mean
from halfstar.models.bias import ItemModel
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.ranking import rank_rows, top_k_per_group
from halfstar.session import create_small_dataframe, get_shuffle_partitions
from halfstar.sources.scratch import stage_with_metrics

# The top items that a user has rated are tracked as a bitmask in a single BIGINT.
_N_TOP_ITEMS = 63
_RANKS_PER_CHUNK = 4096


def recommend_by_bias(train: DataFrame, model: ItemModel, k: int = 10) -> DataFrame:
    """Return ``user_id, place, item_id, pred`` for each user's top ``k`` unrated items under the bias model."""
    rated = join_lookups(
        train.select("user_id", "item_id", "rating"),
        model.items.select("b_i"),
        how="inner",
    )
    b_u = regularised_mean(model.item_residual, model.lam)
    recommendations = top_k_unrated(
        train, model.items.select("b_i AS merit"), k, described=rated, b_u=b_u
    )
    return recommendations.selectExpr(
        "user_id", "place", "item_id", f"{double(model.mu)} + merit + b_u AS pred"
    )


def top_k_unrated(
    train: DataFrame,
    ranking: Lookup,
    k: int,
    described: DataFrame | None = None,
    **user_aggs: Column,
) -> DataFrame:
    """Return ``user_id, item_id, merit, place`` for each user's top ``k`` unrated items in ``ranking``.

    ``ranking`` has ``item_id, merit``. The per-user aggregates ``user_aggs`` are added as extra columns. They are
    computed over ``described`` if given, which must hold the rows of ``train`` with any extra columns they need.
    """
    order_by = [desc("merit"), "item_id"]
    user_columns = ["user_id", *user_aggs]
    top_items = ranking.table.orderBy(*order_by).take(_N_TOP_ITEMS)
    item_slots = [
        (item.item_id, slot, item.merit) for slot, item in enumerate(top_items)
    ]
    item_slots = broadcast(
        create_small_dataframe(
            train.sparkSession, item_slots, "item_id BIGINT, slot INT, merit DOUBLE"
        )
    )

    user_stats = (
        (train if described is None else described)
        .join(item_slots.drop("merit"), "item_id", "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n"),
            expr("coalesce(bit_or(shiftleft(1L, slot)), 0L) AS taken"),
            *(agg.alias(name) for name, agg in user_aggs.items()),
        )
    )
    is_covered = f"{len(top_items)} - bit_count(taken) >= {k:d} OR {len(top_items) == ranking.n_rows}"
    users, metrics = stage_with_metrics(
        user_stats, n_unserved=f"count_if(NOT ({is_covered}))"
    )

    candidate_slots = f"sequence(0, least({k - 1} + bit_count(taken), {_N_TOP_ITEMS}))"
    unrated_slots = (
        f"slice(filter({candidate_slots}, slot -> bit_get(taken, slot) = 0), 1, {k})"
    )
    recommendations = (
        users.filter(is_covered)
        .selectExpr(*user_columns, f"posexplode({unrated_slots}) AS (position, slot)")
        .join(item_slots, "slot")
        .selectExpr(*user_columns, "item_id", "merit", "position + 1 AS place")
    )
    if not metrics["n_unserved"]:
        return recommendations
    ranked = Lookup.staged(rank_rows(ranking.table, order_by, ranking.n_rows), "place")
    uncovered = Lookup(
        users.filter(f"NOT ({is_covered})").drop("taken"),
        ("user_id",),
        metrics["n_unserved"],
    )
    candidates = join_lookups(
        _generate_candidate_ranks(uncovered.table, k, ranked.n_rows),
        ranked,
        how="inner",
    ).drop("place")
    candidates = unrated(
        candidates,
        join_lookups(train.select("user_id", "item_id"), uncovered, how="left_semi"),
    )
    return recommendations.unionByName(
        top_k_per_group(candidates, "user_id", order_by, k)
    )


def _generate_candidate_ranks(users: DataFrame, k: int, n_items: int) -> DataFrame:
    """Generate ranks 1 to ``n + k`` for a user with ``n`` ratings, enough to include their top ``k`` unrated items."""
    return (
        users.selectExpr("*", f"least(n + {k}, {n_items}L) AS last_place")
        .selectExpr(
            "*", f"explode(sequence(1L, last_place, {_RANKS_PER_CHUNK})) AS run"
        )
        .repartition(get_shuffle_partitions(users.sparkSession), "user_id", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_RANKS_PER_CHUNK - 1}, last_place))) AS place",
        )
        .drop("n", "run", "last_place")
    )


def unrated(candidates: DataFrame, train: DataFrame) -> DataFrame:
    """Return the candidate user-item pairs that have no rating in ``train``."""
    join_keys = ["user_id", "item_id"]
    return candidates.join(train.select(*join_keys).distinct(), join_keys, "left_anti")
