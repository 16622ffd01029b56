"""Jointly fitted item and user effects: the ridge solution that the one-pass model approximates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double
from halfstar.functions.ratings import regularised_mean
from halfstar.models.bias import DEFAULT_LAMBDA, BiasModel, fit_items
from halfstar.models.vectors import dot, gram_sums, symmetric
from halfstar.operators.blocks import BlockedRatings
from halfstar.operators.joins import Lookup
from halfstar.sources.scratch import release

# Number of sweeps that Anderson acceleration uses to extrapolate the next iterate.
_HISTORY_SIZE = 4


def fit_jointly(
    train: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 1e-3,
    max_sweeps: int = 200,
) -> BiasModel:
    """Minimise the squared error plus ``lam`` times the squared effects, with the mean held fixed.

    Uses alternating least squares: each sweep solves for the users given the items, then for the items
    given the users, until every item update is below ``tolerance``. Plain sweeps converge slowly when the
    effects of an active user and a popular item can offset each other, so Anderson acceleration (Anderson,
    1965) combines the last few sweeps, converging in a handful of sweeps instead of hundreds.

    Most users have a single rating and so do not couple any items. Their effect is determined by their
    item's, so it is substituted into the item's equation and computed only after the items have converged.
    """
    initial_model = fit_items(train, lam)
    state = initial_model.items
    staged_tables = []
    n_previous = 0
    # The history only affects the extrapolation, so a large one can be stored in single precision.
    precision = "double" if state.fits_in_memory else "float"
    deviation = f"(rating - {double(initial_model.mu)})"
    weight = double(1 / (1 + lam))
    user_aggs = expr("count(*) AS n"), regularised_mean(
        f"{deviation} - b_i", lam
    ).alias("b_u")
    # Substituting b_u = weight * (deviation - b_i) for single-rating users gives the item update ``base + echo * b_i``.
    item_aggs = (
        regularised_mean(
            f"{deviation} - coalesce(b_u, {weight} * {deviation})", lam
        ).alias("base"),
        regularised_mean(
            f"IF(rating IS NULL, NULL, IF(b_u IS NULL, {weight}, 0D))", lam
        ).alias("echo"),
    )

    with BlockedRatings(train.select("user_id", "item_id", "rating")) as blocked:
        for _ in range(max_sweeps):
            items = state.select("n", "b_i")
            users = blocked.summed_with(items.select("b_i"), *user_aggs)
            repeat_users = Lookup.staged(users.filter("n > 1").drop("n"), "user_id")
            state = _update_history(
                state,
                blocked.summed_with(repeat_users, *item_aggs, how="left"),
                n_previous,
                lam,
                precision,
            )
            release(repeat_users.table)
            if (state.totals["largest_step"] or 0) < tolerance:
                release(state.table)
                return BiasModel(
                    initial_model.mu, lam, items, Lookup.staged(users, "user_id")
                )

            release(*staged_tables)
            staged_tables = [state.table]
            weights = _compute_anderson_weights(
                symmetric(np.array(state.totals["products"]), n_previous + 1)
            )
            state = _compute_next_iterate(state, weights, precision)
            n_previous = min(n_previous + 1, _HISTORY_SIZE - 1)

    raise RuntimeError(f"the effects did not settle within {max_sweeps} sweeps")


def _update_history(
    state: Lookup, item_updates: DataFrame, n_previous: int, lam: float, precision: str
) -> Lookup:
    """Stage each item's new ``result``, its ``step`` in each recent sweep, and each previous result's ``offset``.

    Sweeps are numbered from newest to oldest, and offsets are relative to the new result. Steps and offsets
    have the SQL type ``precision``.
    """
    history = (
        state.table.join(item_updates, "item_id")
        .selectExpr("*", "base + echo * b_i AS result")
        .selectExpr(
            "item_id",
            "n",
            "result",
            f"{precision}(result - b_i) AS step0",
            *(f"past[{2 * k}] AS step{k + 1}" for k in range(n_previous)),
            *(
                f"{precision}(b_i + past[{2 * k + 1}] - result) AS offset{k + 1}"
                for k in range(n_previous)
            ),
        )
    )
    inner_products = gram_sums(
        [f"sqrt(n + {double(lam)}) * step{k}" for k in range(n_previous + 1)]
    )
    return Lookup.staged(
        history, "item_id", largest_step="max(abs(step0))", products=inner_products
    )


def _compute_next_iterate(
    history: Lookup, weights: np.ndarray, precision: str
) -> Lookup:
    """Compute ``b_i`` as the weighted sum of the results, and pack the steps and offsets from it into ``past``."""
    offsets = ["0D", *(f"offset{k}" for k in range(1, len(weights)))]
    shift = dot(offsets, map(double, weights))
    past = ", ".join(
        f"step{k}, {precision}({offset} - {shift})"
        for k, offset in enumerate(offsets[: _HISTORY_SIZE - 1])
    )
    return history.select("n", f"result + {shift} AS b_i", f"array({past}) AS past")


def _compute_anderson_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the norm of the combined steps, given their Gram matrix."""
    weights = np.linalg.solve(gram + 1e-10 * np.diag(np.diag(gram)), np.ones(len(gram)))
    return weights / weights.sum()
