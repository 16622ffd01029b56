"""Prediction, recommendation and evaluation jobs for the bias model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from halfstar.functions.numbers import digit_count, double
from halfstar.functions.ratings import rmse
from halfstar.functions.times import epoch_to_utc_year
from halfstar.models import bias, extensions
from halfstar.models.bias import DEFAULT_LAMBDA
from halfstar.models.ranking_quality import evaluate_rankings
from halfstar.models.recommend import recommend_by_bias
from halfstar.models.sweep import Folds, lambda_sweep
from halfstar.models.uncertainty import bootstrap_rmse_intervals
from halfstar.operators.activity import aggregate_ratings
from halfstar.operators.exploration import MIN_SUPPORT
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.ranking import running_totals
from halfstar.plans.inputs import read_history, read_new_ratings, load_standard_split
from halfstar.sources.feed import is_valid_event
from halfstar.sources.scratch import stage
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table

# Minimum rating that counts as a like (the relevance threshold for ranking metrics).
LIKED_FROM = 4


def validation_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on the training set, score the validation set, and write the model, predictions and error metrics."""
    store = Store.at(spark, output)
    split = load_standard_split(spark, data_dir)
    model = bias.fit(split["train"])
    model.save(store)
    predictions = store.write(
        "validation_predictions", model.predict(split["validation"])
    )
    store.write("validation_errors", model.errors(predictions))
    return predictions


def validation_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-level bootstrap 95% confidence intervals for validation RMSE, baseline RMSE and the model's gain."""
    split = load_standard_split(spark, data_dir)
    model = bias.fit(split["train"])
    return bootstrap_rmse_intervals(model.predict(split["validation"]), model.mu)


def score_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the model, then score each requested pair. Unknown users or films get a null prediction."""
    store = Store.at(spark, output)
    bias.fit(read_history(spark, data_dir)).save(store)
    requests = read_table(spark, data_dir, "score_requests").drop("requested_at")
    return store.write("scores", bias.BiasModel.load(store).predict(requests))


def recommend_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's top ten unrated films, ranked by the bias model's predicted rating."""
    ratings = read_history(spark, data_dir)
    return Store.at(spark, output).write(
        "recommendations", recommend_by_bias(ratings, bias.fit_items(ratings))
    )


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-ten rankings by popularity, mean rating (with minimum support) and item bias against later likes."""
    ratings = read_history(spark, data_dir)
    has_min_support = f"n >= {MIN_SUPPORT}"
    agg_exprs = {
        "mu": "sum(total) / sum(n)",
        "n_supported": f"count_if({has_min_support})",
    }
    item_stats = Lookup.staged(
        aggregate_ratings(ratings, "item_id"), "item_id", **agg_exprs
    )
    supported_items = Lookup(
        item_stats.table.filter(has_min_support),
        item_stats.keys,
        item_stats.totals["n_supported"],
    )
    rankings = {
        "most_rated": item_stats.select("double(n) AS merit"),
        "best_supported": supported_items.select("mean_rating AS merit"),
        "bias": bias.fit_items_from_totals(item_stats).items.select("b_i AS merit"),
    }
    likes = read_table(spark, data_dir, "rating_feed").filter(
        is_valid_event() & (col("rating") >= LIKED_FROM)
    )
    relevant_pairs = stage(
        join_lookups(
            likes.select("user_id", "item_id").distinct(),
            item_stats.select(),
            how="left_semi",
        )
    )
    return evaluate_rankings(ratings, relevant_pairs, rankings)


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request using the history and the user's events received before the request time.

    The global mean and item biases are fitted on the history and stay fixed. New users are scored after their first event.
    """
    model = bias.fit(read_history(spark, data_dir))
    item_biases = model.items.select("b_i")
    lam = double(model.lam)
    events = join_lookups(
        read_new_ratings(spark, data_dir), item_biases, how="inner"
    ).selectExpr(
        *(
            "user_id",
            "received_at AS time",
            "true AS is_event",
            "event_id AS id",
            "item_id",
        ),
        *("1L AS n_new", f"{model.item_residual} AS residuals"),
    )
    requests = read_table(spark, data_dir, "score_requests").selectExpr(
        "user_id", "requested_at", "false", "request_id", "item_id", "0L", "0D"
    )
    # Requests sort first on timestamp ties, so their running totals exclude simultaneous events.
    order_by = ["time", "is_event", "id"]
    timeline = running_totals(
        stage(events.union(requests)), "user_id", order_by, ["n_new", "residuals"]
    )
    history_totals = model.users.select(
        "n AS n_old", f"b_u * (n + {lam}) AS old_residuals"
    )
    enriched_requests = join_lookups(
        stage(timeline.filter("NOT is_event")), item_biases, history_totals
    )
    b_u = f"IF(n > 0, (residuals + coalesce(old_residuals, 0)) / (n + {lam}), NULL) AS b_u"
    scored = enriched_requests.selectExpr(
        "*", "n_new + coalesce(n_old, 0) AS n"
    ).selectExpr("*", b_u)
    return scored.selectExpr(
        "id AS request_id",
        "user_id",
        "item_id",
        "n_new",
        "n",
        f"{model.prediction} AS pred",
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE on new ratings as item biases, user biases and regularization are added to the mean baseline."""
    errors = lambda_sweep(
        Folds.single(read_history(spark, data_dir), read_new_ratings(spark, data_dir)),
        [0, DEFAULT_LAMBDA],
    )
    rmse_map_expr = "IF(lam = 0, map('naive', naive_rmse, 'item', item_rmse, 'item_user', rmse), map('shrunk', rmse))"
    model_errors = errors.selectExpr(
        "n_scored AS n_test", f"explode({rmse_map_expr}) AS (model_name, rmse)"
    )
    return model_errors.select("model_name", "n_test", "rmse")


def extension_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE on new ratings for the bias model alone and with genre effects, user drift or both."""
    ratings = read_history(spark, data_dir)
    model = bias.fit(ratings)
    _, genre_terms = extensions.genre_effects(
        ratings, read_table(spark, data_dir, "catalogue"), model
    )
    events = stage(read_new_ratings(spark, data_dir).select(*RATING_COLUMNS))
    scored = extensions.with_extra_terms(
        events, model, extensions.fit_user_drift(ratings, model), genre_terms
    )
    prediction_exprs = {
        "shrunk": "pred",
        "genre": "pred + b_g",
        "drift": "pred + b_t",
        "genre_drift": "pred + b_g + b_t",
    }
    rmse_columns = (
        rmse("rating", prediction).alias(name)
        for name, prediction in prediction_exprs.items()
    )
    errors = scored.agg(expr("count(*) AS n_test"), *rmse_columns)
    return errors.unpivot("n_test", None, "model_name", "rmse").select(
        "model_name", "n_test", "rmse"
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics on new ratings, bucketed by order of magnitude of the item and user training counts."""
    model = bias.fit(read_history(spark, data_dir))
    events = read_new_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    return (
        join_lookups(
            events,
            model.items.select("n AS n_item", "b_i"),
            model.users.select("n AS n_user", "b_u"),
            how="inner",
        )
        .groupBy(
            digit_count("n_item").alias("item_band"),
            digit_count("n_user").alias("user_band"),
        )
        .agg(
            expr("count(*) AS n_test"),
            expr(f"avg(rating - {model.prediction}) AS mean_error"),
            rmse("rating", model.prediction).alias("rmse"),
            rmse("rating", double(model.mu)).alias("naive_rmse"),
        )
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year with a model fitted on all earlier years."""
    timestamped = read_history(spark, data_dir).filter("rated_epoch IS NOT NULL")
    ratings = timestamped.select(
        "user_id",
        "item_id",
        "rating",
        epoch_to_utc_year("rated_epoch").alias("rate_year"),
    )
    years = sorted(ratings.selectExpr("collect_set(rate_year)").first()[0]) or [0]
    errors = lambda_sweep(
        Folds(ratings, years, "rate_year < {fold}", "rate_year = {fold}"),
        [DEFAULT_LAMBDA],
    )
    return errors.filter("n_train > 0").selectExpr(
        "fold AS rate_year", "n_train", "n_scored", "n_unscored", "rmse", "naive_rmse"
    )
