"""Content-based model that uses genres and release decade as a prior to score items with few or no ratings.

    prior = sum of the weights of the item's features
    pred  = mu + (s + lambda * prior) / (n + lambda)     where s = sum(rating - mu) over the item's n ratings

The weights are fitted by ridge regression on ``s / n`` with sample weight ``n / (n + lambda)``. Items with identical
features are grouped into one *profile*. The regression is solved by conjugate gradients over DataFrames, so it scales
to any number of genres. The most common features are preconditioned with their exact block of the normal equations.
If all features fit in that block, the solver converges in one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    transform,
)

from halfstar.functions.catalogue import distinct_genres, extract_release_year
from halfstar.functions.numbers import double
from halfstar.models.bias import DEFAULT_LAMBDA
from halfstar.operators.activity import aggregate_ratings
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.ranking import top
from halfstar.session import create_small_dataframe, register_pickle_by_value
from halfstar.sources.scratch import release, scratch_scope, stage, stage_with_metrics

register_pickle_by_value(__name__)

INTERCEPT_FEATURE = "constant"

_PRECONDITIONER_BLOCK_SIZE = 256
# Maximum L2 error of the weights, which is bounded by the residual norm divided by lambda.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ContentModel:
    """A fitted model. ``weights`` has ``feature, weight``, with features such as ``genre:Noir`` and ``decade:1990``."""

    mu: float | None
    lam: float
    weights: Lookup

    def predict(self, items: DataFrame) -> DataFrame:
        """Return ``item_id, n, prior, pred`` for ``item_id, n, total, features`` rows, ignoring unknown features."""
        item_features = items.select(
            "item_id", "n", "total", explode("features").alias("feature")
        )
        weighted = join_lookups(item_features, self.weights, how="inner")
        priors = weighted.groupBy("item_id", "n", "total").agg(
            expr("sum(weight) AS prior")
        )
        mu, lam = double(self.mu), double(self.lam)
        pred_expr = f"{mu} + (total - n * {mu} + {lam} * prior) / (n + {lam}) AS pred"
        return priors.selectExpr("item_id", "n", "prior", pred_expr)

    def tables(self) -> dict[str, DataFrame]:
        """Export the model as the tables ``parameters`` and ``weights``."""
        parameters = create_small_dataframe(
            self.weights.table.sparkSession,
            [(self.mu, self.lam)],
            "mu DOUBLE, lam DOUBLE",
        )
        return {"parameters": parameters, "weights": self.weights.table}


def build_item_features(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build and stage ``item_id, n, total, features`` for every item in the ratings or the catalogue."""
    genres = transform(
        coalesce(distinct_genres(), array()), lambda genre: concat(lit("genre:"), genre)
    )
    decade = concat(
        lit("decade:"), (floor(extract_release_year() / 10) * 10).cast("string")
    )
    features = array_compact(
        concat(array(lit(INTERCEPT_FEATURE), decade), sort_array(genres))
    )
    items = (
        aggregate_ratings(ratings, "item_id")
        .join(catalogue, "item_id", "full")
        .fillna(0, ["n", "total"])
    )
    return stage(items.select("item_id", "n", "total", features.alias("features")))


def fit(items: DataFrame, lam: float = DEFAULT_LAMBDA) -> ContentModel:
    """Fit on the output of ``build_item_features``. With no ratings, the model has no weights and predicts no rows."""
    if not lam > 0:
        raise ValueError("lam must be positive")
    with scratch_scope(items.sparkSession) as keep:
        rated_items = items.filter("n > 0")
        mu = rated_items.selectExpr("sum(total) / sum(n)").first()[0]
        profiles = rated_items.groupBy("features").agg(
            expr("min(item_id) AS profile"),
            expr(f"sum(n / (n + {double(lam)})) AS trust"),
            expr(f"sum((total - n * {double(mu)}) / (n + {double(lam)})) AS pull"),
        )
        design_matrix = stage(
            profiles.select(
                "profile", "trust", "pull", explode("features").alias("feature")
            )
        )
        weights = Lookup.staged(_solve_weights(design_matrix, lam), "feature")
        keep(weights.table)
    return ContentModel(mu, lam, weights)


def _solve_weights(design_matrix: DataFrame, lam: float) -> DataFrame:
    """Solve the normal equations by preconditioned conjugate gradients and return ``feature, weight``."""
    feature_sums = design_matrix.groupBy("feature").agg(
        expr(f"sum(trust) + {double(lam)} AS diagonal"), F.sum("pull").alias("r")
    )
    top_features = stage(
        top(
            feature_sums, [desc("diagonal"), "feature"], _PRECONDITIONER_BLOCK_SIZE
        ).select("feature", "place")
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_gram_block(design_matrix.join(broadcast(top_features), "feature"))
    )
    block_inverse = eigenvectors / (eigenvalues.clip(0) + lam) @ eigenvectors.T
    metric_exprs = {
        "squares": "coalesce(sum(r * r), 0)",
        "outside": "coalesce(sum(if(place IS NULL, r * r / diagonal, 0)), 0)",
        "inside": "collect_set(if(place IS NULL, NULL, struct(place, r)))",
    }
    initial_state = feature_sums.join(
        broadcast(top_features), "feature", "left"
    ).selectExpr("*", "0D AS weight", "0D AS direction")
    (state, metrics), prev_rho = (
        stage_with_metrics(initial_state, **metric_exprs),
        np.inf,
    )
    while metrics["squares"] > (lam * _TOLERANCE) ** 2:
        block_residual = np.zeros(_PRECONDITIONER_BLOCK_SIZE)
        for rank, residual in metrics["inside"]:
            block_residual[rank - 1] = residual
        block_solution = block_inverse @ block_residual
        rho = block_residual @ block_solution + metrics["outside"]
        preconditioned_residual = f"coalesce(get(array({', '.join(map(double, block_solution))}), place - 1), r / diagonal)"
        with_direction = state.withColumn(
            "direction",
            expr(f"{preconditioned_residual} + {double(rho / prev_rho)} * direction"),
        )
        with_matvec, matvec_metrics = stage_with_metrics(
            _with_matvec_product(with_direction, design_matrix, lam),
            curvature="sum(direction * response)",
        )
        step_size = double(rho / matvec_metrics["curvature"])
        updates = {
            "weight": expr(f"weight + {step_size} * direction"),
            "r": expr(f"r - {step_size} * response"),
        }
        release(state)
        (state, metrics), prev_rho = (
            stage_with_metrics(
                with_matvec.withColumns(updates).drop("response"), **metric_exprs
            ),
            rho,
        )
        release(with_matvec)
    return state.select("feature", "weight")


def _with_matvec_product(
    state: DataFrame, design_matrix: DataFrame, lam: float
) -> DataFrame:
    """Add ``response``, the normal-equations matrix times ``direction``, without materialising that matrix."""
    directions = Lookup.measured(state.select("feature", "direction"), "feature")
    profile_sums = (
        join_lookups(design_matrix, directions, how="inner")
        .groupBy("profile")
        .agg(expr("sum(direction) AS change"))
    )
    products = (
        design_matrix.join(profile_sums, "profile")
        .groupBy("feature")
        .agg(expr("sum(trust * change) AS response"))
    )
    return state.join(products, "feature").withColumn(
        "response", expr(f"response + {double(lam)} * direction")
    )


def _compute_gram_block(design_matrix: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the features indexed by ``place``, using ``trust`` as the sample weight."""
    size = _PRECONDITIONER_BLOCK_SIZE

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros(size * size)
        for batch in batches:
            multi_hot = np.zeros((batch.num_rows, size))
            multi_hot[
                batch["places"].value_parent_indices().to_numpy(),
                batch["places"].flatten().to_numpy() - 1,
            ] = 1
            gram += (multi_hot.T * batch["trust"].to_numpy() @ multi_hot).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(gram), "trust": gram[gram != 0]})

    profiles = design_matrix.groupBy("profile", "trust").agg(
        collect_list("place").alias("places")
    )
    cells = (
        profiles.mapInArrow(compute_partial_gram, "cell BIGINT, trust DOUBLE")
        .groupBy("cell")
        .sum("trust")
        .toArrow()
    )
    return np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), size * size).reshape(
        size, size
    )
