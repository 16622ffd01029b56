"""End-to-end study pipeline: split, tune, refit and evaluate."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double
from halfstar.functions.ratings import rmse
from halfstar.models import bias
from halfstar.operators import splits
from halfstar.plans.ingest import LANDINGS, land_archives
from halfstar.plans.inputs import read_history
from halfstar.plans.tuning import tune
from halfstar.sources.releases import ReleaseStore
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.store import Store
from halfstar.sources.tables import SCHEMAS, read_table


def tune_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune lambda, refit on the full training set, and compare validation RMSE with tuning and baseline RMSE.

    A validation RMSE close to the tuning RMSE indicates that tuning did not overfit. Each run writes its
    step outputs to a unique directory.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    steps_store = Store.at(spark, output).within(f"history_study/{run_id}")
    return run_study(read_history(spark, data_dir), steps_store).drop(
        "n_ratings", "n_users", "n_items"
    )


def archives_to_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the ZIP releases: ingest, split, tune, refit and evaluate.

    A rerun with the same input and ``output`` resumes at the first incomplete step. If new archives have
    arrived, it ingests them and reruns the downstream steps. It does not depend on any other job's output.
    """
    store = get_study_store(Store.at(spark, output), data_dir)
    with scratch_scope(spark):
        ratings = land_archives(read_table(spark, data_dir, "release_archives"), store)
    return run_study(ratings.drop("archive_id"), get_steps_store(store, LANDINGS))


def study_folder(archives: DataFrame, store: Store) -> DataFrame:
    """Run the same pipeline as ``archives_to_evaluation`` on the current files found by ``read_archives``."""
    release_store = ReleaseStore(store.within("folder_study"), follows_folder=True)
    with scratch_scope(store.spark):
        ratings = release_store.land(archives).drop("file_name", "archive_id")
    return run_study(ratings, get_steps_store(release_store.store, release_store.name))


def get_study_store(store: Store, data_dir: str) -> Store:
    """Return the store for a study's ingested batches and step outputs, keyed by a hash of ``data_dir``."""
    return store.within(
        f"archive_study/{hashlib.sha256(str(data_dir).rstrip('/').encode()).hexdigest()[:12]}"
    )


def get_steps_store(store: Store, bundle_name: str) -> Store:
    """Return the store for step outputs, scoped to the latest version of the input bundle ``bundle_name``."""
    return store.within(f"steps/{store.stamp(bundle_name)}")


def run_study(ratings: DataFrame, store: Store) -> DataFrame:
    """Write the ``split``, ``tuning``, ``model`` and ``evaluation`` outputs, skipping any that already exist.

    ``store`` must be dedicated to these ratings. Each step reads only the persisted outputs of earlier steps
    and cleans up its scratch copies of the ratings on exit. Lambda is the mean of each tuning repeat's best value.
    """
    if not store.has("split"):
        with scratch_scope(store.spark):
            store.write_bundle(
                "split",
                splits.separate_train_validation(
                    splits.assign_holdout(ratings), ratings.columns
                ),
            )
    train, validation = store.read_bundle(
        "split", dict.fromkeys(("train", "validation"), SCHEMAS["ratings"])
    ).values()

    if not store.has("tuning"):
        tune(train, store)
    best_lambdas = store.read_bundle("tuning", {"best": "lam DOUBLE, rmse DOUBLE"})[
        "best"
    ]
    lam, tuning_rmse = best_lambdas.selectExpr("avg(lam)", "avg(rmse)").first()

    if not store.has("model"):
        with scratch_scope(store.spark):
            bias.fit(train, lam).save(store)

    if store.has("evaluation"):
        return store.read("evaluation")
    model = bias.BiasModel.load(store)
    errors = model.predict(validation).agg(
        expr("count(*) AS n_validation"),
        expr(f"{double(lam)} AS lam"),
        expr(f"{double(tuning_rmse)} AS tuning_rmse"),
        rmse("rating", "pred").alias("validation_rmse"),
        rmse("rating", double(model.mu)).alias("naive_rmse"),
    )
    evaluation = errors.withColumn(
        "n_train", train.selectExpr("count(*)").scalar()
    ).selectExpr(
        "n_train + n_validation AS n_ratings",
        f"{model.users.n_rows}L AS n_users",
        f"{model.items.n_rows}L AS n_items",
        "n_train",
        *errors.columns,
    )
    return store.write("evaluation", evaluation)
