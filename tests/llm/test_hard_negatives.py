"""Test the cover tree and hard negative mining against brute-force results."""

import math
from itertools import combinations

import numpy as np
import pytest

from halfstar.llm import hard_negatives
from halfstar.llm.cover_tree import CoverTree
from halfstar.llm.hard_negatives import mine_negatives
from halfstar.llm.matches import SENTINEL_ID, TopKMatches, quantise
from halfstar.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def run_negative_mining(spark, rows, **options):
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
        )
    )
    vectors_df = quantise(df, 256, keep=["label", "score"])
    return collect_sorted_rows(
        mine_negatives(vectors_df.filter("vec_id % 10 = 0"), vectors_df, **options)
    )


def make_clustered_vectors(seed, n_clusters=24, cluster_size=60, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (n_clusters, width)) * rng.uniform(
        0.3, 1, (n_clusters, 1)
    )
    return np.floor(
        np.repeat(centres, cluster_size, axis=0)
        + rng.normal(0, 2, (n_clusters * cluster_size, width))
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    vectors = make_clustered_vectors(1)
    tree = CoverTree(
        np.arange(len(vectors)), vectors, np.zeros(len(vectors), int), leaf_size=8
    )
    assert np.linalg.norm(tree.points, axis=1) == pytest.approx(tree.longest)
    for node, children in enumerate(tree.children):
        if children:
            assert sorted(
                np.concatenate([tree.members[child] for child in children])
            ) == sorted(tree.members[node])
            cover_radius = 1.3 ** (math.ceil(math.log(tree.radii[node], 1.3)) - 1)
            # Only the last child can be the leaf that holds the outliers.
            assert all(tree.radii[child] <= cover_radius for child in children[:-1])
            centres = tree.points[
                list({tree.centres[child] for child in children} | {tree.centres[node]})
            ]
            assert all(
                np.linalg.norm(left - right) > cover_radius
                for left, right in combinations(centres, 2)
            )


@pytest.mark.parametrize("width", [1, 2, 12])
def test_covering_radii_give_valid_lower_and_upper_score_bounds(width):
    vectors = make_clustered_vectors(2, width=width)
    queries = np.vstack([vectors[::7], -vectors[::50], np.zeros(width)])
    tree = CoverTree(
        np.arange(len(vectors)), vectors, np.zeros(len(vectors), int), leaf_size=4
    )
    (lower, upper), scores = (
        tree.bounds(queries, list(range(len(tree.members)))),
        queries @ vectors.T,
    )
    for node, members in enumerate(tree.members):
        assert (lower[:, node, None] <= scores[:, members]).all() and (
            scores[:, members] <= upper[:, node, None]
        ).all()


def test_search_prunes_nodes_outside_score_window():
    vectors = make_clustered_vectors(3)
    ids = np.arange(len(vectors))
    queries = np.arange(0, len(vectors), 20)
    scores = (vectors[queries] @ vectors.T).astype(int)
    min_scores, max_scores = (
        np.quantile(scores, quantile, axis=1).astype(int) for quantile in (0.4, 0.5)
    )
    top_k = TopKMatches(
        queries,
        vectors[queries],
        3,
        min_scores,
        np.full(len(queries), SENTINEL_ID),
        max_scores,
    )
    CoverTree(ids, vectors, ids % 3, leaf_size=16).search(
        top_k, queries % 3, same_label=False
    )

    is_eligible = (scores <= max_scores[:, None]) & (ids % 3 != queries[:, None] % 3)
    assert (
        top_k.ids.tolist()
        == np.argsort(np.where(is_eligible, -scores, np.inf), kind="stable")[
            :, :3
        ].tolist()
    )
    assert top_k.n_scored < 0.2 * scores.size


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_size": 30, "block_size": 25, "leaf_size": 4, "fan_out": 4}]
)
def test_triplets_match_brute_force_with_ties_and_edge_cases(spark, sizes):
    rng = np.random.default_rng(1)
    vectors = {
        n: [0.05, -0.02, 0.01] if n % 3 == 0 else rng.normal(0, 0.03, 3).tolist()
        for n in range(-50, 350)
    }
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [],
        [0.0] * 3,
        [0.04] * 5,
        [0.05] * 3,
        [0.05] * 3,
    ]
    vectors |= dict(zip(range(400, 490, 10), edge_cases, strict=True))
    labels = {key: int(rng.integers(3)) for key in vectors} | {470: None, 480: 77}
    rows = [(key, vectors[key], labels[key]) for key in [*vectors, 10, 11]]
    expected = brute_force.mine_hard_negatives(vectors, labels, range(-50, 500, 10))
    assert {row[0] for row in expected} >= {440, 450, 460}
    assert run_negative_mining(spark, [*rows, (None, [1.0], 1)], **sizes) == [
        (*row, False) for row in expected
    ]


def test_positive_search_scales_linearly_with_number_of_small_classes(
    spark, monkeypatch
):
    original_search = hard_negatives._search
    pair_counts = []

    def search_spy(top_k, vectors, *args, **kwargs):
        pair_accumulator.add(kwargs["same_label"] * len(top_k.queries) * len(vectors))
        original_search(top_k, vectors, *args, **kwargs)

    monkeypatch.setattr(hard_negatives, "_search", search_spy)
    for n_vectors in (300, 1200):
        pair_accumulator = spark.sparkContext.accumulator(0)
        # No anchor has five positives, so none gets a score threshold that could prune a shard.
        vectors = dict(
            enumerate(np.random.default_rng(5).normal(0, 1, (n_vectors, 6)).tolist())
        )
        labels = {key: key // 3 for key in vectors}
        expected = brute_force.mine_hard_negatives(
            vectors, labels, range(0, n_vectors, 10)
        )
        actual = run_negative_mining(
            spark, [(key, vectors[key], labels[key]) for key in vectors], shard_size=60
        )
        assert actual == [(*row, False) for row in expected]
        pair_counts.append(pair_accumulator.value)
    assert 0 < pair_counts[1] <= 5 * pair_counts[0]


def test_triplets_match_brute_force_with_skewed_class_sizes(spark, no_broadcasts):
    vectors = dict(enumerate(np.random.default_rng(6).normal(0, 1, (450, 4)).tolist()))
    labels = {key: -1 if key % 3 == 0 else key // 8 for key in vectors}
    expected = brute_force.mine_hard_negatives(vectors, labels, range(0, 450, 10))
    actual = run_negative_mining(
        spark, [(key, vectors[key], labels[key]) for key in vectors], shard_size=40
    )
    assert actual == [(*row, False) for row in expected]


def test_score_window_is_inclusive_and_empty_for_scores_below_zero(spark):
    scores = {
        0: (1, 0),
        1: (100, 0),
        2: (-100, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 1),
        6: (49, 1),
        7: (-70, 1),
    }
    rows = [(key, [score / 256], label) for key, (score, label) in scores.items()]
    assert run_negative_mining(spark, rows) == [
        (0, 1, 1, 4, 100, 95, False),
        (0, 1, 2, 5, 100, 50, False),
    ]
    assert run_negative_mining(spark, rows, n_negatives=1, window=(0, 0.495)) == [
        (0, 1, 1, 6, 100, 49, False)
    ]


def test_scores_near_int64_limit_are_exact_and_overflow_is_flagged(spark):
    vectors = {
        0: [2.0**23, 1 / 256],
        1: [2.0**23, 2 / 256],
        2: [2.0**22, 1 / 256],
        3: [2.0**22, 0.0],
    }
    rows = [(key, vector, key // 2) for key, vector in vectors.items()]
    assert run_negative_mining(spark, rows, leaf_size=1) == [
        (0, 1, 1, 2, 2**62 + 2, 2**61 + 1, False)
    ]
    overflow_rows = [rows[0], (1, [1e30], 0), (2, [2.0**23], 1)]
    assert run_negative_mining(spark, overflow_rows) == [
        (0, 1, 1, 2, 2**63 - 1, 2**62, True)
    ]


def test_empty_or_single_label_input_returns_no_triplets(spark):
    assert (
        run_negative_mining(spark, [])
        == run_negative_mining(spark, [(0, [1.0], 1), (1, [1.0], 1)])
        == []
    )
