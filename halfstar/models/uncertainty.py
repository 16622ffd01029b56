"""Bootstrap confidence intervals for holdout error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double
from halfstar.operators.bootstrap import compute_bootstrap_sums
from halfstar.operators.joins import Lookup

_SUM_COLUMNS = ["n", "squares", "naive_squares"]


def bootstrap_rmse_intervals(
    predictions: DataFrame,
    mu: float | None,
    level: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute ``measure, n_validation, n_users, estimate, lo, hi`` from scored ``user_id, rating, pred`` rows.

    The measures are the ``model`` RMSE, the ``naive`` RMSE of predicting ``mu``, and their difference, ``gain``.
    Errors are correlated within a user, so this is a cluster bootstrap by user. All measures use the same resamples.
    If there are no scored rows, the counts are 0 and the other statistics are null.
    """
    if not 0 < level < 1 or n_resamples < 1:
        raise ValueError(
            "level must lie between 0 and 1, and n_resamples must be at least 1"
        )
    per_user = (
        predictions.filter("pred IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n"),
            expr("sum(pow(rating - pred, 2)) AS squares"),
            expr(f"sum(pow(rating - {double(mu)}, 2)) AS naive_squares"),
        )
    )
    user_lookup = Lookup.staged(per_user, "user_id")
    totals = user_lookup.table.selectExpr(
        "count(*) AS n_users", *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
    )
    quantiles = {"lo": (1 - level) / 2, "hi": (1 + level) / 2}
    bound_exprs = [
        f"percentile_disc({double(p)}) WITHIN GROUP (ORDER BY value) AS {name}"
        for name, p in quantiles.items()
    ]
    intervals = (
        _compute_rmse_metrics(
            compute_bootstrap_sums(user_lookup, _SUM_COLUMNS, n_resamples, seed)
        )
        .groupBy("measure")
        .agg(*map(expr, bound_exprs))
    )
    joined = _compute_rmse_metrics(totals).join(intervals, "measure", "left")
    return joined.selectExpr(
        "measure",
        "coalesce(n, 0) AS n_validation",
        "n_users",
        "value AS estimate",
        "lo",
        "hi",
    )


def _compute_rmse_metrics(sums: DataFrame) -> DataFrame:
    rmse_df = sums.selectExpr(
        "*", "sqrt(squares / n) AS model", "sqrt(naive_squares / n) AS naive"
    )
    return rmse_df.selectExpr(
        "*",
        "stack(3, 'model', model, 'naive', naive, 'gain', naive - model) AS (measure, value)",
    )
