"""Jobs that tune the bias model's regularisation parameter, lambda."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from halfstar.models import sweep
from halfstar.models.sweep import Folds
from halfstar.operators import splits
from halfstar.operators.ranking import global_row_number
from halfstar.plans.inputs import read_history, read_new_ratings, load_standard_split
from halfstar.session import small_input_partitions
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS

N_FOLDS = 10


def tune_lambda(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the best of 41 lambdas on each of ten holdouts of the training set and write the tuning table."""
    return tune(_load_train_set(spark, data_dir), Store.at(spark, output))


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE per lambda and tuning holdout, showing how flat the curve is near the optimum."""
    return _evaluate_on_holdouts(_load_train_set(spark, data_dir))


def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean RMSE per lambda over ten disjoint folds. Each rating is held out exactly once."""
    errors = sweep.materialise_errors(
        sweep.lambda_sweep(Folds.disjoint(read_history(spark, data_dir), N_FOLDS))
    )
    return errors.groupBy("lam").agg(
        expr("sum(n_scored) AS n_scored"), expr("avg(rmse) AS mean_rmse")
    )


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE per lambda for a model trained on historical ratings and evaluated on new ratings."""
    errors = sweep.materialise_errors(
        sweep.lambda_sweep(
            Folds.single(
                read_history(spark, data_dir), read_new_ratings(spark, data_dir)
            )
        )
    )
    is_best = (global_row_number(["rmse", "lam"]) == 1) & col("rmse").isNotNull()
    return errors.select(
        "lam",
        "rmse",
        expr("n_scored AS n_test"),
        "n_unscored",
        is_best.alias("is_best"),
    )


def separate_lambda_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search separate item and user lambdas on new ratings and write the best pair."""
    errors = sweep.separate_lambda_sweep(
        read_history(spark, data_dir), read_new_ratings(spark, data_dir)
    )
    return _publish_search_results(errors, Store.at(spark, output), "separate_lambdas")


def signed_lambda_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search separate lambdas for items above and below the mean on new ratings and write the best pair."""
    errors = sweep.signed_lambda_sweep(
        read_history(spark, data_dir), read_new_ratings(spark, data_dir)
    )
    return _publish_search_results(errors, Store.at(spark, output), "signed_lambdas")


def tune(train: DataFrame, store: Store) -> DataFrame:
    """Write the ``tuning`` bundle with all ``errors`` and the ``best`` lambda per repeat, and return ``best``."""
    with scratch_scope(store.spark):
        errors = _evaluate_on_holdouts(train)
        tables = {
            "errors": errors,
            "best": sweep.select_best_lambdas(errors, "repeat_no"),
        }
        return store.write_bundle("tuning", tables)["best"]


def _load_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    with small_input_partitions(spark):
        return load_standard_split(spark, data_dir)["train"]


def _evaluate_on_holdouts(train: DataFrame) -> DataFrame:
    with small_input_partitions(train.sparkSession):
        holdouts = splits.repeated_holdouts(train.select(*RATING_COLUMNS))
        errors = sweep.lambda_sweep(Folds.repeats(holdouts, splits.N_REPEATS))
    return sweep.materialise_errors(
        errors.selectExpr("fold AS repeat_no", "lam", "rmse")
    )


def _publish_search_results(errors: DataFrame, store: Store, name: str) -> DataFrame:
    errors = sweep.materialise_errors(errors)
    best = errors.filter("rmse IS NOT NULL").orderBy("rmse", *errors.columns).limit(1)
    return store.write_bundle(name, {"errors": errors, "best": best})["errors"]
