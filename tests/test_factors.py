"""Tests for decompositions, latent factors and recommendations against dense reference implementations."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models import bias
from halfstar.models.decomposition import compute_pca_scores, truncated_svd
from halfstar.models.eigen import top_eigenvectors
from halfstar.models.recommend import recommend_by_bias
from halfstar.plans import effects
from halfstar.session import create_small_dataframe
from tests.datasets import random_ratings
from tests.support import fit_reference_bias_model, make_ratings_df, collect_sorted_rows

# User 1000 has rated every item and user 1001 all but three. Items 500 to 514 have identical ratings.
RATINGS = [
    *random_ratings(900, range(50), range(100)),
    *[(1000, item, 3.0, None) for item in range(100)],
    *[(1000, item, 5.0, None) for item in range(500, 515)],
    *[(1001, item, 4.0, None) for item in (*range(3, 100), *range(500, 515))],
]


@pytest.fixture(scope="module")
def residuals(sample_dir):
    pdf = pd.read_parquet(f"{sample_dir}/ratings.parquet")
    mu, b_i, b_u = fit_reference_bias_model(
        list(pdf.itertuples(index=False)), bias.DEFAULT_LAMBDA
    )
    return pdf.assign(
        residual=pdf.rating - mu - pdf.item_id.map(b_i) - pdf.user_id.map(b_u)
    )


def test_truncated_svd_drops_zero_singular_values(spark):
    entries = [(user, item, float(user * item)) for user in (3, 4) for item in (5, 12)]
    svd = truncated_svd(
        create_small_dataframe(
            spark, entries, "user_id BIGINT, item_id BIGINT, value DOUBLE"
        )
    )

    assert svd.values == pytest.approx([65])
    assert [
        abs(row[-1]) for row in collect_sorted_rows(svd.loadings())
    ] == pytest.approx([5 / 13, 12 / 13, 3 / 5, 4 / 5])


def compute_dense_scores(matrix):
    centred = matrix - matrix.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:3]
    components *= np.sign(components[range(3), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    return centred @ components.T


def test_pca_scores_stay_within_tolerance_with_many_genres_and_close_eigenvalues(spark):
    # Each of the 1,200 genres has two users with opposite values, and the top five eigenvalues are nearly equal.
    rng = np.random.default_rng(0)
    top_half = np.diag(np.append(2 + 1e-4 * np.arange(5), rng.uniform(0, 1.2, 1195)))
    top_half[np.arange(1200), rng.permutation(1200)] += rng.normal(0, 0.01, 1200)
    matrix = np.vstack([top_half, -top_half])
    entries = [
        (int(user), f"genre {genre}", matrix[user, genre])
        for user, genre in np.argwhere(matrix)
    ]
    scores_df = compute_pca_scores(
        create_small_dataframe(
            spark, entries, "user_id BIGINT, genre STRING, value DOUBLE"
        )
    )

    np.testing.assert_allclose(
        np.array(collect_sorted_rows(scores_df))[:, 1:],
        compute_dense_scores(matrix),
        rtol=0,
        atol=1e-7,
    )


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 0, 700),
        [5, 5, 5, 5, *np.linspace(4, 0, 96)],
        [3, 1, *[0] * 98],
        np.linspace(2, 1, 33),
        [0, 0],
    ],
    ids=["crowded", "tied", "rank_two", "just_over_a_block", "zero"],
)
def test_top_eigenvectors_are_orthonormal_and_match_largest_eigenvalues(values):
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(values), len(values)))
    ).Q
    matrix = rotation * values @ rotation.T
    eigenvectors = top_eigenvectors(lambda block: matrix @ block, len(values), 3, 1e-9)

    top_eigenvalues = [value for value in values[:3] if value]
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * top_eigenvalues, atol=1e-10
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(top_eigenvalues)), atol=1e-12
    )


def collect_factor_vectors(factors):
    return {row[0]: np.array(row[1:]) for row in factors.table.collect()}


def reference_recommend(interaction_fn):
    mu, b_i, b_u = fit_reference_bias_model(RATINGS, bias.DEFAULT_LAMBDA)
    rated_pairs = {row[:2] for row in RATINGS}
    for user in sorted(b_u):
        scores = {
            item: b_i[item] + interaction_fn(user, item)
            for item in b_i
            if (user, item) not in rated_pairs
        }
        for rank, item in enumerate(
            sorted(scores, key=lambda item: (-round(scores[item], 12), item))[:10],
            start=1,
        ):
            yield user, rank, item, mu + b_u[user] + scores[item]


def test_bias_recommendations_fall_back_when_top_items_are_already_rated(spark):
    train_df = make_ratings_df(spark, RATINGS)
    actual = collect_sorted_rows(recommend_by_bias(train_df, bias.fit_items(train_df)))
    np.testing.assert_allclose(
        actual, list(reference_recommend(lambda user, item: 0)), rtol=1e-12
    )
