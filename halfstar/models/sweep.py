"""Compute the bias model's test error across lambdas and train/test splits without refitting.

Let the residual be ``e = rating - mu - b_i``, which depends on lambda only through the item's ``n + lambda``.
For a user with ``n`` training rows whose residuals sum to ``T`` and ``t`` test rows whose residuals sum to ``E``,
the user bias is ``b_u = T / (n + lambda)``, and their sum of squared test errors is

    sum((e - b_u)^2) = sum(e^2) + b_u * (t * b_u - 2 * E)

The first term is the ``squares`` column and the second is ``change``. One aggregation by item and one by
user therefore cover all splits and lambdas, and user biases are never stored or joined back. Splits and
lambdas are exploded only after the last shuffle of ratings, so neither multiplies the shuffled ratings.
Until the final projection, each lambda is identified by its grid index ``i`` or ``j``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from halfstar.functions.numbers import double
from halfstar.models.bias import DEFAULT_LAMBDA
from halfstar.operators.activity import sum_by_key
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import (
    create_small_dataframe,
    estimate_partitions,
    run_concurrently,
    small_input_partitions,
)
from halfstar.sources.scratch import stage

# Default search grid for lambda: 0 to 10 in steps of 0.25.
LAMBDA_GRID = tuple(step / 4 for step in range(41))

_RATING_COLUMNS = ("user_id", "item_id", "rating")
_BITS_PER_MASK = 63
# The aggregation state for one user in one fold uses about as much memory as this many rating rows.
_ROWS_PER_SUMS = 20
_SPLIT_CONDITIONS = {"train": "NOT is_test", "test": "is_test"}
_RMSE_SQL = "sqrt(greatest(squares + change, 0D) / n_scored) AS rmse"


@dataclass(frozen=True)
class Folds:
    """Multiple train/test splits of the same ``rows``.

    ``is_train`` and ``is_test`` are SQL predicates in which ``{fold}`` is a placeholder for one of ``ids``.
    They are mutually exclusive, and a row may match neither.
    """

    rows: DataFrame
    ids: Sequence[int]
    is_train: str
    is_test: str

    @classmethod
    def single(cls, train: DataFrame, test: DataFrame) -> Folds:
        """Create a single split from separate train and test DataFrames."""
        holdout_df = stage(test.select(*_RATING_COLUMNS)).selectExpr(
            "*", "true AS held"
        )
        return cls(
            train.selectExpr(*_RATING_COLUMNS, "false AS held").union(holdout_df),
            [0],
            "NOT held",
            "held",
        )

    @classmethod
    def repeats(cls, holdouts: DataFrame, n_repeats: int) -> Folds:
        """Create one fold per repeat of ``splits.repeated_holdouts``, numbered from 1."""
        holdout_bit = "bit_get(held, {fold} - 1)"
        return cls(
            holdouts.select(*_RATING_COLUMNS, "held"),
            range(1, n_repeats + 1),
            f"{holdout_bit} = 0",
            f"{holdout_bit} = 1",
        )

    @classmethod
    def disjoint(cls, ratings: DataFrame, k: int) -> Folds:
        """Create ``k`` folds that hold out each rating once and keep duplicate user-item pairs in the same fold."""
        fold_sql = f"pmod(pmod(user_id, {k:d}) + pmod(item_id, {k:d}), {k:d}) AS part"
        return cls(
            ratings.selectExpr(*_RATING_COLUMNS, fold_sql),
            range(k),
            "part != {fold}",
            "part = {fold}",
        )


def lambda_sweep(folds: Folds, lambdas: Sequence[float] = LAMBDA_GRID) -> DataFrame:
    """Return test metrics per ``fold`` and ``lam``, equivalent to fitting each combination separately.

    ``n_scored`` counts test rows whose user and item both appear in training; ``n_unscored`` counts the rest.
    Over the scored rows, ``rmse`` evaluates the full model, ``item_rmse`` the model without user biases
    and ``naive_rmse`` the global mean baseline. All three are null if no rows are scored.
    """
    fold_rows, fold_sizes = _expand_rows_by_fold(folds)
    delta_sql = _squared_error_delta_sql(
        "train", "test", f"{_double_array_sql(lambdas)}[i]"
    )
    # Unsharded users are fully aggregated within their partition. Per-user sums are shuffled only for sharded users.
    per_shard = (
        _compute_user_sums(fold_rows, lambdas, _SPLIT_CONDITIONS, by=["shard"])
        .selectExpr(
            "*",
            "shard > 0 AS divided",
            "IF(shard > 0, user_id, 0) AS whose",
            _explode_indices_sql(lambdas, "i"),
        )
        .selectExpr(
            "fold",
            "i",
            "divided",
            "whose",
            "n",
            "t",
            "train[i] AS train",
            "test[i] AS test",
        )
        .selectExpr("*", f"IF(divided, 0D, {delta_sql}) AS change")
    )
    deltas = sum_by_key(["fold", "i", "divided", "whose"], per_shard)
    deltas = deltas.selectExpr(
        "fold", "i", f"IF(divided, {delta_sql}, change) AS change"
    )
    terms = (
        fold_sizes.selectExpr("*", _explode_indices_sql(lambdas, "i")),
        deltas,
        _sum_test_squares(fold_rows, lambdas, "fold"),
    )
    return sum_by_key(["fold", "i"], *terms).selectExpr(
        "fold",
        f"{_double_array_sql(lambdas)}[i] AS lam",
        "n_train",
        "coalesce(n_scored, 0) AS n_scored",
        "n_test - coalesce(n_scored, 0) AS n_unscored",
        _RMSE_SQL,
        "sqrt(squares / n_scored) AS item_rmse",
        "sqrt(naive_squares / n_scored) AS naive_rmse",
    )


def materialise_errors(errors: DataFrame) -> DataFrame:
    """Compute and stage the results of any sweep using small input partitions.

    A task that shuffles ratings into many partitions buffers all of its input, so that input must stay small.
    """
    with small_input_partitions(errors.sparkSession):
        return stage(errors)


def select_best_lambdas(sweep: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Return the ``lam`` with the lowest ``rmse`` per fold, breaking ties by smallest ``lam``.

    Both columns are null if the fold has no non-null ``rmse``.
    """
    best_lambda = expr("min_by(lam, IF(rmse IS NULL, NULL, struct(rmse, lam))) AS lam")
    return sweep.groupBy(fold_col).agg(best_lambda, expr("min(rmse) AS rmse"))


def separate_lambda_sweep(
    train: DataFrame, test: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return ``lam_item, lam_user, rmse`` for every pair of lambdas.

    The user lambda appears only in ``n + lambda``, so users with the same training row count are aggregated
    before the user lambda grid is exploded.
    """
    fold_rows, fold_sizes = _expand_rows_by_fold(Folds.single(train, test))
    products = (
        _merge_user_sums(fold_rows, lambdas, _SPLIT_CONDITIONS)
        .selectExpr("*", _explode_indices_sql(lambdas, "i"))
        .selectExpr(
            "n",
            "i",
            "t * train[i] * train[i] AS squared",
            "train[i] * test[i] AS crossed",
        )
    )
    deltas = (
        sum_by_key(["n", "i"], products)
        .selectExpr("*", f"posexplode({_double_array_sql(lambdas)}) AS (j, lam)")
        .selectExpr(
            "i", "j", "(squared / (n + lam) - 2 * crossed) / (n + lam) AS change"
        )
    )
    squared_errors = _sum_test_squares(fold_rows, lambdas).selectExpr(
        "*", _explode_indices_sql(lambdas, "j")
    )
    return _compute_lambda_pair_errors(
        lambdas, fold_sizes, deltas, squared_errors
    ).toDF("lam_item", "lam_user", "rmse")


def signed_lambda_sweep(
    train: DataFrame,
    test: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    lam_user: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Return ``lam_above, lam_below, rmse``, using one lambda for items with mean >= mu and another for the rest.

    Each sum decomposes into one term per item group, and each term depends on only one lambda.
    """
    fold_rows, fold_sizes = _expand_rows_by_fold(Folds.single(train, test))
    fold_rows = fold_rows.selectExpr("*", "gap >= 0 AS above")
    conditions = {
        "train_above": "NOT is_test AND above",
        "train_below": "NOT is_test AND NOT above",
        "test_above": "is_test AND above",
        "test_below": "is_test AND NOT above",
    }
    # Evaluate the second lambda across columns, so each user explodes to 41 rows (default grid) instead of 41^2.
    delta_exprs = (
        _squared_error_delta_sql(
            f"train + train_below[{j}]", f"test + test_below[{j}]", double(lam_user)
        )
        for j in range(len(lambdas))
    )
    deltas = (
        _merge_user_sums(fold_rows, lambdas, conditions, flags=["above"])
        .selectExpr("*", _explode_indices_sql(lambdas, "i"))
        .selectExpr("*", "train_above[i] AS train", "test_above[i] AS test")
        .groupBy("i")
        .agg(
            _array_column((f"sum({delta_sql})" for delta_sql in delta_exprs), "changes")
        )
        .selectExpr("i", "posexplode(changes) AS (j, change)")
    )
    squared_errors = (
        _sum_test_squares(fold_rows, lambdas, "above")
        .selectExpr("*", _explode_indices_sql(lambdas, "other"))
        .selectExpr(
            "IF(above, i, other) AS i",
            "IF(above, other, i) AS j",
            "n_scored",
            "squares",
        )
    )
    return _compute_lambda_pair_errors(
        lambdas, fold_sizes, deltas, squared_errors
    ).toDF("lam_above", "lam_below", "rmse")


def _expand_rows_by_fold(folds: Folds) -> tuple[DataFrame, DataFrame]:
    """Return the rows that contribute to each fold's error, and each fold's ``n_train`` and ``n_test``.

    Rows contain ``fold, user_id, shard, is_test``, the rating's ``deviation`` from the fold's training mean,
    the item's training count ``n_item`` and the sum of its training deviations ``gap``. Test rows that
    cannot be scored are dropped, as are the training rows of users with no test rows.
    """
    ratings, fold_ids = folds.rows, list(folds.ids)
    predicates = [
        (folds.is_train.format(fold=fold), folds.is_test.format(fold=fold))
        for fold in fold_ids
    ]
    per_item = ratings.groupBy("item_id").agg(
        _array_column((f"count_if({train})" for train, _ in predicates), "counts"),
        _array_column(
            (f"sum(IF({train}, rating, 0D))" for train, _ in predicates), "sums"
        ),
        _array_column((f"count_if({test})" for _, test in predicates), "tests"),
    )
    # A user is needed only in folds where they have both train and test rows. Track this with one mask bit per fold.
    mask_chunks = [
        zip(*predicates[start : start + _BITS_PER_MASK], strict=True)
        for start in range(0, len(predicates), _BITS_PER_MASK)
    ]
    fold_masks = _array_column(
        (
            f"bit_or({_bitmask_sql(trains)}) & bit_or({_bitmask_sql(tests)})"
            for trains, tests in mask_chunks
        ),
        "needed",
    )
    per_user = ratings.groupBy("user_id").agg(fold_masks, expr("count(*) AS n"))
    skew_observation = Observation()
    per_user = per_user.observe(
        skew_observation, expr("coalesce(max(n) / sum(n), 0) AS share")
    ).drop("n")
    total_exprs = {
        name: f"array({', '.join(f'coalesce(sum({name}[{i}]), 0)' for i in range(len(fold_ids)))})"
        for name in ("counts", "sums", "tests")
    }
    n_user_folds_sql = " + ".join(
        f"coalesce(sum(bit_count(needed[{mask_index}])), 0)"
        for mask_index in range(len(mask_chunks))
    )
    with small_input_partitions(ratings.sparkSession):
        item_lookup, user_lookup = run_concurrently(
            ratings.sparkSession,
            [
                partial(Lookup.staged, per_item, "item_id", **total_exprs),
                partial(
                    Lookup.staged,
                    per_user.filter("array_max(needed) > 0"),
                    "user_id",
                    n_sums=n_user_folds_sql,
                ),
            ],
        )
    n_train, train_sums, n_test = item_lookup.totals.values()
    train_means = [
        total / n if n else 0 for total, n in zip(train_sums, n_train, strict=True)
    ]

    is_train, is_test = (
        condition.format(fold="fold") for condition in (folds.is_train, folds.is_test)
    )
    item_lookup = item_lookup.with_head("element_at(counts, -1)", "counts", "sums")
    estimated_rows = (
        max(n_train) + max(n_test) + _ROWS_PER_SUMS * user_lookup.totals["n_sums"]
    )
    partition_options = {
        "largest_share": skew_observation.get["share"],
        "n_partitions": estimate_partitions(ratings.sparkSession, estimated_rows),
    }
    fold_rows = (
        join_lookups(
            ratings,
            item_lookup,
            user_lookup,
            how="inner",
            cluster_by=["user_id"],
            **partition_options,
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, fold_ids))})) AS (i, fold)"
        )
        .filter(
            f"bit_get(needed[int(i DIV {_BITS_PER_MASK})], i % {_BITS_PER_MASK}) = 1"
        )
        .filter(f"counts[i] > 0 AND (({is_train}) OR ({is_test}))")
        .selectExpr("*", f"{_double_array_sql(train_means)}[i] AS mu")
        .selectExpr(
            "fold",
            "user_id",
            "shard",
            # Making these columns non-nullable avoids a null check per lambda in the generated code.
            f"coalesce({is_test}, false) AS is_test",
            "coalesce(rating - mu, 0D) AS deviation",
            "coalesce(double(counts[i]), 1D) AS n_item",
            "coalesce(sums[i] - counts[i] * mu, 0D) AS gap",
        )
    )
    fold_sizes = list(zip(fold_ids, n_train, n_test, strict=True))
    return fold_rows, create_small_dataframe(
        ratings.sparkSession, fold_sizes, "fold INT, n_train BIGINT, n_test BIGINT"
    )


def _compute_user_sums(
    fold_rows: DataFrame,
    lambdas: Sequence[float],
    conditions: dict[str, str],
    flags: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by fold, user and ``by`` into counts ``n`` and ``t`` and per-lambda residual sums for each condition.

    ``conditions`` maps output columns to SQL predicates, one for every combination of ``is_test`` and ``flags``.
    """
    residual_sums = _array_column(
        (f"sum(deviation) - sum(gap / (n_item + {double(lam)}))" for lam in lambdas),
        "sums",
    )
    zeros = _double_array_sql([0] * len(lambdas))
    pivot_exprs = (
        f"coalesce(first(sums) FILTER (WHERE {condition}), {zeros}) AS {name}"
        for name, condition in conditions.items()
    )
    return (
        fold_rows.groupBy("user_id", "fold", *by, "is_test", *flags)
        .agg(expr("count(*) AS n_rows"), residual_sums)
        .groupBy("user_id", "fold", *by)
        .agg(
            expr("sum(IF(is_test, 0L, n_rows)) AS n"),
            expr("sum(IF(is_test, n_rows, 0L)) AS t"),
            *map(expr, pivot_exprs),
        )
    )


def _merge_user_sums(
    fold_rows: DataFrame,
    lambdas: Sequence[float],
    conditions: dict[str, str],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Apply ``_compute_user_sums`` across all shards, shuffling the wide sums only for sharded users."""
    unsharded_sums = _compute_user_sums(
        fold_rows.filter("shard < 1"), lambdas, conditions, flags, by=["shard"]
    ).drop("shard")
    return unsharded_sums.union(
        _compute_user_sums(fold_rows.filter("shard > 0"), lambdas, conditions, flags)
    )


def _sum_test_squares(
    fold_rows: DataFrame, lambdas: Sequence[float], *by: str
) -> DataFrame:
    """Count the scored test rows and sum their squared errors per lambda, excluding user biases."""
    residual_exprs = (
        f"(deviation - gap / (n_item + {double(lam)}))" for lam in lambdas
    )
    return (
        fold_rows.filter("is_test")
        .groupBy(*by)
        .agg(
            expr("sum(1L) AS n_scored"),
            expr("sum(deviation * deviation) AS naive_squares"),
            _array_column((f"sum({e} * {e})" for e in residual_exprs), "squares"),
        )
        .selectExpr(
            *by, "n_scored", "naive_squares", "posexplode(squares) AS (i, squares)"
        )
    )


def _compute_lambda_pair_errors(
    lambdas: Sequence[float], single_fold_df: DataFrame, *terms: DataFrame
) -> DataFrame:
    """Return every pair of lambdas with its RMSE, even if no rows are scored."""
    index_pairs = single_fold_df.selectExpr(
        _explode_indices_sql(lambdas, "i")
    ).selectExpr("i", _explode_indices_sql(lambdas, "j"))
    return sum_by_key(["i", "j"], index_pairs, *terms).selectExpr(
        f"{_double_array_sql(lambdas)}[i]",
        f"{_double_array_sql(lambdas)}[j]",
        _RMSE_SQL,
    )


def _squared_error_delta_sql(train_sum: str, test_sum: str, lam: str) -> str:
    b_u = f"(({train_sum}) / (n + {lam}))"
    return f"{b_u} * (t * {b_u} - 2 * ({test_sum}))"


def _bitmask_sql(conditions: Iterable[str]) -> str:
    return " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )


def _explode_indices_sql(lambdas: Sequence[float], index_col: str) -> str:
    return f"explode(sequence(0, {len(lambdas) - 1})) AS {index_col}"


def _double_array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def _array_column(expressions: Iterable[str], name: str) -> Column:
    return expr(f"array({', '.join(expressions)}) AS {name}")
