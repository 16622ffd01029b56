"""Extensions to the bias model: per-user temporal drift and per-genre effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from halfstar.functions.catalogue import distinct_genres
from halfstar.functions.numbers import double
from halfstar.functions.ratings import regularised_mean
from halfstar.functions.times import sqrt_days
from halfstar.models.bias import BiasModel, ItemModel
from halfstar.operators.activity import with_tenure
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import stage

SLOPE_PENALTY = 10_000.0


def fit_user_drift(
    train: DataFrame, model: ItemModel, penalty: float = SLOPE_PENALTY
) -> DataFrame:
    """Fit user effects that vary with tenure, returning ``user_id, b_u, n_timed, mean_x, slope, first_epoch``.

    The effect is ``b_u + slope * (x - mean_x)``, where ``x`` is the square root of the days since ``first_epoch``.
    The slope comes from a ridge regression of the user's timestamped residuals on ``x``. Subtracting ``b_u``
    from the residuals would not change the slope, so both are computed in a single aggregation.
    """
    residual = model.item_residual
    denominator = f"count(sqrt_days) * var_pop(sqrt_days) + {double(penalty)}"
    return (
        with_tenure(train, model.items.with_head("n", "b_i"))
        .groupBy("user_id")
        .agg(
            regularised_mean(residual, model.lam).alias("b_u"),
            expr("count(sqrt_days) AS n_timed"),
            expr("avg(sqrt_days) AS mean_x"),
            expr(
                f"coalesce(try_divide(count(sqrt_days) * covar_pop(sqrt_days, {residual}), {denominator}), 0D) AS slope"
            ),
            expr("min(first_epoch) AS first_epoch"),
        )
    )


def genre_effects(
    train: DataFrame, catalogue: DataFrame, model: BiasModel
) -> tuple[DataFrame, DataFrame]:
    """Return the genre effects ``genre, n, effect`` and the per-item genre terms ``item_id, n_genres, b_g``.

    A genre's effect is the regularised mean residual over all ratings of its items. An item's term is the
    mean effect of its genres, or 0 if it has none.
    """
    # The item effect is constant per item, so subtract it after aggregating instead of joining it to every rating.
    ratings = join_lookups(
        train.select("user_id", "item_id", "rating"),
        model.users.with_head("n", "b_u"),
        how="inner",
    )
    residual = f"rating - {double(model.mu)} - b_u"
    per_item = (
        ratings.groupBy("item_id")
        .agg(
            expr("count(*) AS n"),
            expr(f"count({residual}) AS n_summed"),
            expr(f"sum({residual}) AS total"),
        )
        .join(model.items.select("b_i").table.hint("merge"), "item_id")
        .selectExpr("item_id", "n", "total - n_summed * b_i AS total")
    )
    item_genres = stage(
        per_item.join(catalogue, "item_id", "left")
        .withColumn("genre", explode_outer(distinct_genres()))
        .select(*per_item.columns, "genre")
    )
    per_genre = (
        item_genres.filter("genre IS NOT NULL")
        .groupBy("genre")
        .agg(
            expr("sum(n) AS n"),
            expr(f"sum(total) / (sum(n) + {double(model.lam)}) AS effect"),
        )
    )
    genres = Lookup.staged(per_genre, "genre")
    genre_terms = (
        join_lookups(item_genres, genres.select("effect"))
        .groupBy("item_id")
        .agg(
            expr("int(count(genre)) AS n_genres"),
            expr("coalesce(avg(effect), 0D) AS b_g"),
        )
    )
    return genres.table, genre_terms


def with_extra_terms(
    pairs: DataFrame, model: BiasModel, drift: DataFrame, genre_terms: DataFrame
) -> DataFrame:
    """Return the pairs that ``model`` can predict, with its ``pred`` and the additive terms ``b_t`` and ``b_g``.

    ``b_t`` is the user's drift at the pair's ``rated_epoch``, or 0 if the timestamp is null. Earlier
    timestamps are clamped to the time of the user's first rating.
    """
    lookups = (
        Lookup.staged(effect.table.join(terms, list(effect.keys)), *effect.keys)
        for effect, terms in zip(
            model.effects, (genre_terms, drift.drop("b_u", "n_timed")), strict=True
        )
    )
    tenure = sqrt_days(
        "IF(rated_epoch < first_epoch, first_epoch, rated_epoch)", "first_epoch"
    )
    return (
        join_lookups(pairs, *lookups, how="inner")
        .withColumn("x", tenure)
        .selectExpr(
            *pairs.columns,
            f"{model.prediction} AS pred",
            "coalesce(slope * (x - mean_x), 0D) AS b_t",
            "b_g",
        )
    )
