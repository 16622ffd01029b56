"""Test exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from halfstar.llm import search, shards
from halfstar.llm.ball_tree import BallNode
from halfstar.llm.matches import SENTINEL_ID, SENTINEL_SCORE, TopKMatches, quantise
from halfstar.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def search_with_flags(spark, rows, k, **search_options):
    vectors_df = quantise(
        with_conflicting_columns(
            create_small_dataframe(
                spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
            )
        ),
        64,
    )
    return collect_sorted_rows(
        search.find_top_k_matches(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **search_options
        )
    )


def search_top_matches(spark, rows, k, **search_options):
    matches = search_with_flags(spark, rows, k, **search_options)
    assert not any(is_clipped for *_, is_clipped in matches)
    return [row[:-1] for row in matches]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_size": 40, "block_size": 25, "leaf_size": 4},
        {"shard_size": 6, "fan_out": 8},
    ],
)
def test_top_k_matches_brute_force_with_ties_and_edge_case_vectors(spark, sizes):
    rng = np.random.default_rng(1)
    vectors = {
        n: [0.5, -0.25, 0.1] if n % 3 == 0 else rng.normal(0, 0.2, 3).tolist()
        for n in range(-50, 250)
    }
    vectors |= {
        300: None,
        305: [1.0, None],
        310: [math.nan],
        315: [-math.inf],
        320: [],
        325: [0.0] * 3,
        330: [9.0] * 5,
    }
    actual = search_top_matches(
        spark, [*vectors.items(), (10, vectors[10]), (None, [1.0])], 7, **sizes
    )
    assert actual == brute_force.top_matches(vectors, range(-50, 400, 5), 7)


def test_large_scores_are_exact_and_all_matches_are_returned_when_fewer_than_k(spark):
    vectors = {
        0: [2.0**24, 1 / 64],
        1: [2.0**24, 1 / 64],
        2: [2.0**24, 2 / 64],
        3: [-(2.0**24), 0.0],
    }
    assert search_top_matches(
        spark, list(vectors.items()), 20
    ) == brute_force.top_matches(vectors, [0], 20)


def test_large_magnitude_vectors_are_included_and_only_overflowing_scores_are_clipped(
    spark,
):
    vectors = {
        0: [1 / 64, 1 / 64],
        1: [2.0**50, 3 / 64],
        2: [2.0**56, -(2.0**56)],
        3: [-1e10, 0.5],
        4: [1.0, 1.0],
    }
    assert search_top_matches(
        spark, list(vectors.items()), 3, leaf_size=1
    ) == brute_force.top_matches(vectors, [0], 3)

    max_score = 2**63 - 1
    rows = [
        (0, [1.0]),
        (1, [-1e308]),
        (2, [-1e30]),
        (3, [1e30]),
        (4, [1e308]),
        (6, [2.0]),
    ]
    expected = [
        (0, 1, 3, max_score),
        (0, 2, 4, max_score),
        (0, 3, 6, 8192),
        (0, 4, 1, -max_score),
        (0, 5, 2, -max_score),
    ]
    assert search_with_flags(spark, rows, 20, leaf_size=1, shard_size=2) == [
        (*row, row[2] != 6) for row in expected
    ]
    # The clipped components cancel out, so the score alone would not reveal the clipping.
    assert search_with_flags(spark, [(0, [1.0, 1.0]), (1, [1e30, -1e29])], 1) == [
        (0, 1, 1, 0, True)
    ]


def test_shuffle_size_scales_linearly_for_clustered_vectors(spark, monkeypatch):
    original_meet = shards._meet
    shuffled_row_counts = []

    def spy_meet(queries_df, sizes, id_columns, shards_df, apply_fn, *args):
        def count_and_apply(left_batch, right_batch):
            row_counter.add(left_batch.num_rows + right_batch.num_rows)
            return apply_fn(left_batch, right_batch)

        return original_meet(
            queries_df, sizes, id_columns, shards_df, count_and_apply, *args
        )

    monkeypatch.setattr(shards, "_meet", spy_meet)
    for n_clusters in (8, 32):
        rng, row_counter = np.random.default_rng(
            n_clusters
        ), spark.sparkContext.accumulator(0)
        points = np.repeat(rng.normal(0, 1, (n_clusters, 24)), 50, axis=0)
        points += rng.normal(0, 0.05, (50 * n_clusters, 24))
        vectors = dict(
            zip(rng.permutation(len(points)).tolist(), points.tolist(), strict=True)
        )
        actual = search_top_matches(
            spark, list(vectors.items()), 5, shard_size=40, block_size=20
        )
        assert actual == brute_force.top_matches(vectors, range(0, len(vectors), 5), 5)
        shuffled_row_counts.append(row_counter.value)
    assert shuffled_row_counts[1] <= 6 * shuffled_row_counts[0]


def test_duplicate_vectors_are_split_across_shards_of_bounded_size(
    spark, no_broadcasts
):
    vectors_df = spark.range(900).selectExpr(
        "id AS vec_id", "if(id % 3 = 0, array(7L, 7L), array(id, -id)) AS vector"
    )
    shard_sizes = dict(
        shards.ShardIndex.cut(vectors_df, shard_size=30)
        .vectors.groupBy("cell")
        .count()
        .collect()
    )
    assert sum(shard_sizes.values()) == 900 and max(shard_sizes.values()) <= 60


def test_ball_tree_bounds_and_shared_threshold_prune_most_vectors():
    rng = np.random.default_rng(2)
    vectors = np.floor(
        np.repeat(rng.normal(0, 100, (32, 16)), 64, axis=0)
        + rng.normal(0, 2, (2048, 16))
    )
    tree = BallNode(np.arange(2048), vectors, 16)
    query_ids = np.arange(0, 2048, 20)

    def count_scored_pairs(threshold):
        top_k = TopKMatches(
            query_ids,
            vectors[query_ids],
            5,
            np.full(len(query_ids), threshold),
            np.full(len(query_ids), SENTINEL_ID),
        )
        tree.search(top_k)
        return top_k.n_scored

    assert (
        count_scored_pairs(400_000)
        < count_scored_pairs(SENTINEL_SCORE)
        < 0.3 * len(query_ids) * 2048
    )


def test_empty_tables(spark):
    assert (
        search_top_matches(spark, [], 3)
        == search_top_matches(spark, [(0, [1.0])], 3)
        == search_top_matches(spark, [(1, [1.0])], 3)
        == []
    )
