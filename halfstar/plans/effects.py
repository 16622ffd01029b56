"""Jobs that fit the bias model and its extensions on the full rating history, with the default lambda."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from halfstar.functions.numbers import double
from halfstar.functions.times import timestamp_to_utc_date
from halfstar.models import bias, content, extensions
from halfstar.models.joint import fit_jointly
from halfstar.models.refresh import RefreshableModel
from halfstar.plans.inputs import read_history, read_new_ratings
from halfstar.sources.scratch import stage_with_metrics
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's deviation from the global mean, shrunk towards zero for films with few ratings."""
    model = bias.fit_items(read_history(spark, data_dir))
    return model.items.table.selectExpr(
        "item_id", "n", f"{double(model.mu)} AS mu", "b_i"
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after subtracting the global mean and the item effects."""
    ratings = read_history(spark, data_dir)
    return bias.fit_items(ratings).user_effects(ratings)


def time_dependent_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effect with a regularized slope on the square root of their tenure in days."""
    ratings = read_history(spark, data_dir)
    return extensions.fit_user_drift(ratings, bias.fit_items(ratings)).drop(
        "first_epoch"
    )


def genre_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each genre's effect on the model's residuals, and return each film's mean genre effect."""
    ratings = read_history(spark, data_dir)
    effects_by_genre, effects_by_item = extensions.genre_effects(
        ratings, read_table(spark, data_dir, "catalogue"), bias.fit(ratings)
    )
    Store.at(spark, output).write("genre_effects", effects_by_genre)
    return effects_by_item


def catalogue_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each film's rating from its genres, its decade and its own ratings, if any.

    Writes the bundle ``catalogue_model`` with the ``predictions`` and the model's ``parameters`` and ``weights``.
    """
    features = content.build_item_features(
        read_history(spark, data_dir), read_table(spark, data_dir, "catalogue")
    )
    model = content.fit(features)
    tables = {**model.tables(), "predictions": model.predict(features)}
    return Store.at(spark, output).write_bundle("catalogue_model", tables)[
        "predictions"
    ]


def joint_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and user effects alternately until they converge to a tolerance of 0.001."""
    model = fit_jointly(read_history(spark, data_dir))
    items = model.items.table.selectExpr(
        "'item' AS kind", "item_id AS entity_id", "n", "b_i AS effect"
    )
    return items.union(model.users.table.selectExpr("'user'", "user_id", "n", "b_u"))


def refresh_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new rating events into the stored model, batched by arrival month, and return the current effects.

    The first run fits the model on the history. Later runs on the same ``output`` merge only unprocessed
    events, so the job resumes after an interruption and is idempotent for replayed batches. The effects are
    computed once, after all pending months are merged.
    """
    model = RefreshableModel(Store.at(spark, output))
    if not model.exists():
        model.merge(
            read_history(spark, data_dir).selectExpr("*", "bigint(NULL) AS event_id")
        )
        model.settle()

    events = read_new_ratings(spark, data_dir).withColumn(
        "month", trunc(timestamp_to_utc_date("received_at"), "month")
    )
    events, metrics = stage_with_metrics(
        model.unmerged(events), months="collect_set(month)"
    )
    for month in sorted(metrics["months"]):
        model.merge(events.filter(f"month = DATE '{month}'"))
    return model.effects()
