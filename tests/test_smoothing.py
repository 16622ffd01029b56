"""Tests for LOESS (local linear) smoothing against a pointwise reference implementation."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators.local_lines import fit_local_regressions, find_nearest_windows
from halfstar.operators.smoothing import loess
from tests.support import session_settings

RNG = np.random.default_rng(0)

# Seconds since the first rating. Bursts far from the origin expose precision loss in cumulative sums.
X_DISTRIBUTIONS = {
    "single": np.array([0]),
    "pair": np.array([0, 9]),
    "even": RNG.integers(0, 4e8, 900),
    "two_bursts": np.r_[
        0, 3e8 + RNG.integers(0, 600, 500), 4e8 + RNG.integers(0, 600, 350)
    ],
    "mostly_one_second": np.r_[np.full(700, 2e8), RNG.integers(0, 4e8, 500)],
    "growing_gaps": np.floor(1.03 ** np.arange(660)),
    "few_times": RNG.integers(0, 30, 800) * 86400,
    "all_at_once": np.zeros(300),
}


def reference_smooth(x, y, span, x0):
    distance = np.abs(x - x0)
    radius = np.sort(distance)[max(1, int(Fraction(str(span)) * len(x))) - 1]
    in_window = distance < radius
    if not distance[in_window].any():
        return y[distance == 0].mean()
    weight = (1 - (distance[in_window] / radius) ** 3) ** 3
    u, y = x[in_window] - x0, y[in_window]
    u_mean = np.average(u, weights=weight)
    y_mean = np.average(y, weights=weight)
    return y_mean - u_mean * np.sum(weight * (u - u_mean) * (y - y_mean)) / np.sum(
        weight * (u - u_mean) ** 2
    )


def test_loess_matches_known_values(spark):
    df = spark.createDataFrame(
        pa.table({"x": range(10), "y": [3, 3.5, 4, 3, 2.5, 4.5, 5, 4, 3.5, 2]})
    )
    expected = [
        3.136846,
        3.401538,
        3.570534,
        3.143155,
        3.215776,
        4.070534,
        4.570534,
        4.143155,
        3.167694,
        2.173290,
    ]
    assert [
        row.smooth for row in sorted(loess(df, "x", "y", 0.5).collect())
    ] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("span", "max_group_rows"), [(0.5, 10_000), (0.5, 60), (0.05, 60), (1, 60)]
)
def test_loess_matches_reference_for_whole_and_chunked_groups(
    spark, span, max_group_rows
):
    x = {name: np.sqrt(seconds / 86400) for name, seconds in X_DISTRIBUTIONS.items()}
    y = {name: RNG.integers(1, 11, len(values)) / 2 for name, values in x.items()}
    table = pa.concat_tables(
        pa.table({"shape": [name] * len(x[name]), "x": x[name], "y": y[name]})
        for name in x
    )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        curve = loess(
            spark.createDataFrame(table),
            "x",
            "y",
            span,
            by="shape",
            max_group_rows=max_group_rows,
        ).collect()

    expected_points = [
        (name, *point)
        for name in x
        for point in zip(*np.unique(x[name], return_counts=True), strict=True)
    ]
    assert sorted(row[:3] for row in curve) == sorted(expected_points)
    expected = [
        reference_smooth(x[row.shape], y[row.shape], span, row.x) for row in curve
    ]
    assert [row.smooth for row in curve] == pytest.approx(expected, abs=1e-6)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 1, 1, 60, 86400, 10**8]), st.integers(1, 10)),
        min_size=1,
        max_size=120,
    ),
    st.sampled_from([0.1, 0.5, 0.8, 1]),
)
def test_local_regressions_match_reference_for_arbitrary_gaps(observations, span):
    gaps, half_stars = np.array(observations).T
    x = np.sqrt(np.cumsum(gaps) / 86400)
    y = half_stars / 2
    unique_x, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
    eval_indices = np.arange(len(unique_x))

    starts, ends = find_nearest_windows(
        unique_x, counts, np.array([0]), eval_indices, Fraction(str(span))
    )
    smoothed = fit_local_regressions(
        unique_x,
        counts.astype(float),
        np.bincount(inverse, y),
        eval_indices,
        starts,
        ends,
    )
    assert smoothed == pytest.approx(
        [reference_smooth(x, y, span, value) for value in unique_x], abs=1e-6
    )


def test_small_span_is_not_rounded(spark):
    # A five-point window gives weight to only the two adjacent neighbours. A span of 1/10,000 would cover seven points.
    spike_df = spark.range(75_000).selectExpr("id AS x", "IF(id = 500, 1D, 0D) AS y")
    nonzero_df = loess(spike_df, "x", "y", span=1 / 15_000).filter("abs(smooth) > 1e-6")
    assert sorted(row.x for row in nonzero_df.collect()) == [499, 500, 501]
