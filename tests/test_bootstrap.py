"""Tests for blockwise bootstrap resampling and RMSE confidence intervals."""

from itertools import product

import numpy as np
import pytest

from halfstar.models.uncertainty import bootstrap_rmse_intervals
from halfstar.operators import bootstrap
from halfstar.operators.joins import Lookup
from halfstar.plans import holdouts_sql, predictions, predictions_sql
from halfstar.session import create_small_dataframe
from tests import datasets
from tests.support import collect_sorted_rows, run_sql


def compute_metrics(sums):
    """Compute the gain, model RMSE and naive RMSE from rows of (count, model SSE, naive SSE)."""
    model_rmse = np.sqrt(sums[..., 1] / sums[..., 0])
    naive_rmse = np.sqrt(sums[..., 2] / sums[..., 0])
    return [naive_rmse - model_rmse, model_rmse, naive_rmse]


def assert_intervals_match(actual, rows, mu, get_resample_indices):
    _, user_idx = np.unique([row[0] for row in rows], return_inverse=True)
    ratings, pred = np.array([row[1:] for row in rows]).T
    sums = np.column_stack(
        [
            np.bincount(user_idx, x)
            for x in (
                np.ones(len(user_idx)),
                (ratings - pred) ** 2,
                (ratings - mu) ** 2,
            )
        ]
    )
    resampled = compute_metrics(sums[get_resample_indices(len(sums))].sum(axis=1))
    assert [row[0] for row in actual] == ["gain", "model", "naive"]
    for row, estimate, values in zip(
        actual, compute_metrics(sums.sum(axis=0)), resampled, strict=True
    ):
        assert row[1:4] == (len(rows), len(sums), pytest.approx(estimate, abs=1e-9))
        bounds = (
            np.quantile(values, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
            + [-1e-9, 1e-9] * 2
        )
        assert bounds[0] <= row[4] <= bounds[1] and bounds[2] <= row[5] <= bounds[3]


def test_block_sample_counts_are_multinomial():
    counts = np.array(
        [
            bootstrap.sample_block_counts(block, 45, 10, 40_000, seed=0)
            for block in range(5)
        ]
    )
    probs = np.array([10, 10, 10, 10, 5]) / 45
    assert set(counts.sum(axis=0)) == {45}
    np.testing.assert_allclose(counts.mean(axis=1), 45 * probs, atol=0.05)
    np.testing.assert_allclose(
        np.cov(counts), 45 * (np.diag(probs) - np.outer(probs, probs)), atol=0.2
    )


def test_resamples_match_standard_bootstrap_size_and_variance_regardless_of_row_order(
    spark,
):
    units_df = spark.range(1500).selectExpr("id", "1 AS one", "id AS value")
    sums, reordered_sums = (
        np.array(
            collect_sorted_rows(
                bootstrap.compute_bootstrap_sums(
                    Lookup(df, ("id",), 1500), ["one", "value"], block_size=200
                )
            )
        )
        for df in (units_df, units_df.orderBy(-units_df.id).repartition(3))
    )
    assert sums.tolist() == reordered_sums.tolist() and set(sums[:, 1]) == {1500}
    assert sums[:, 2].mean() == pytest.approx(1500 * 749.5, rel=0.002)
    assert sums[:, 2].std() == pytest.approx(
        np.arange(1500).std() * np.sqrt(1500), rel=0.06
    )


@pytest.mark.parametrize("n_users", [1, 2, 6])
def test_intervals_match_exhaustive_bootstrap_for_few_users(spark, n_users):
    rows = [
        (user, 1.0 + (user + n) % 5, 2.0 + n / 2)
        for user in range(n_users)
        for n in range(user + 1)
    ]
    predictions_df = create_small_dataframe(
        spark, [*rows, (9, 1.0, None)], "user_id BIGINT, rating DOUBLE, pred DOUBLE"
    )
    actual = collect_sorted_rows(bootstrap_rmse_intervals(predictions_df, 3.0))
    assert_intervals_match(
        actual, rows, 3.0, lambda n: np.array(list(product(range(n), repeat=n)))
    )


def test_job_matches_reference_bootstrap_on_validation_set(spark, sample_dir):
    scored = run_sql(predictions_sql.VALIDATION_PREDICTIONS, sample_dir).select(
        ["user_id", "rating", "pred"]
    )
    mu = run_sql(
        f"WITH {holdouts_sql.SPLIT_CTES} SELECT avg(rating) FROM train", sample_dir
    )[0][0].as_py()
    rows = [tuple(row.values()) for row in scored.to_pylist()]
    actual = collect_sorted_rows(
        predictions.validation_error_intervals(spark, sample_dir)
    )
    assert_intervals_match(
        actual,
        rows,
        mu,
        lambda n: np.random.default_rng(1).integers(n, size=(20_000, n)),
    )


def test_metrics_are_null_for_empty_validation_set(spark, tmp_path):
    actual = collect_sorted_rows(
        predictions.validation_error_intervals(
            spark, datasets.write_single_rating_inputs(tmp_path)
        )
    )
    assert actual == [
        (metric, 0, 0, None, None, None) for metric in ("gain", "model", "naive")
    ]
