"""Tests for holdout splits: exact sizes, independence from partitioning and row order, and cold-start repair."""

import hashlib
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from halfstar.operators import splits
from halfstar.plans import holdouts
from tests.datasets import FEED_START, random_ratings
from tests.support import make_ratings_df, collect_sorted_rows, write_inputs

RATINGS = random_ratings(500, range(150), range(40))


def reference_sample(ratings, draw_no, fraction, seed):
    bin_edges = set(np.quantile([row[2] for row in ratings], [0, 0.25, 0.5, 0.75, 1]))
    strata = defaultdict(list)
    for row in ratings:
        user, item, rating, epoch = row
        hash_input = "|".join(
            str(part)
            for part in (seed, draw_no, user, item, epoch, int(2 * rating))
            if part is not None
        )
        stratum = max(1, sum(edge < rating for edge in bin_edges))
        strata[stratum].append(
            (hashlib.md5(hash_input.encode()).hexdigest(), rating, row)
        )
    sorted_strata = (
        sorted(rows, key=lambda entry: entry[:2]) for rows in strata.values()
    )
    return Counter(
        row
        for rows in sorted_strata
        for *_, row in rows[: math.ceil(fraction * len(rows))]
    )


@pytest.mark.parametrize(
    "ratings",
    [RATINGS, RATINGS[:6] * 700, [(1, 1, 3 + k / 1000, None) for k in range(400)]],
    ids=[
        "distinct",
        "every_quota_ends_among_copies",
        "equal_hashes_with_different_ratings",
    ],
)
def test_draw_samples_lowest_hash_rows_per_stratum(spark, ratings):
    flagged_rows = splits.draw(
        make_ratings_df(spark, ratings).repartition(5), [3, 8], share=0.07, seed=42
    ).collect()

    assert Counter(row[:4] for row in flagged_rows) == Counter(ratings)
    for bit, draw_no in enumerate([3, 8]):
        sample = Counter(row[:4] for row in flagged_rows if row.drawn >> bit & 1)
        assert sample == reference_sample(ratings, draw_no, Fraction(7, 100), 42)


@pytest.mark.parametrize(
    ("share", "per_stratum"),
    [
        (1 / 15_000, 3),
        (Fraction(1, 15_000), 3),
        (1e-5, 1),
        (math.pi / 10, 14_138),
        (1e-12, 1),
    ],
)
def test_small_or_irrational_sample_fraction_is_not_rounded(spark, share, per_stratum):
    columns = (
        "id AS user_id",
        "id % 50 AS item_id",
        "1D + id % 2 AS rating",
        "id AS rated_epoch",
    )
    sample_df = splits.draw(
        spark.range(90_000).selectExpr(*columns), [0], share
    ).filter("drawn = 1")
    assert collect_sorted_rows(sample_df.groupBy("stratum").count()) == [
        (1, per_stratum),
        (2, per_stratum),
    ]


def test_split_ignores_row_order_and_train_covers_all_users_and_items(
    spark, store, tmp_path
):
    outputs = []
    for run_index, ratings in enumerate([RATINGS * 2, RATINGS[::-1] * 2]):
        holdouts.holdout_split(
            spark, write_inputs(tmp_path / str(run_index), ratings=ratings), store.root
        )
        outputs.append(
            [
                collect_sorted_rows(store.read("split", split_name))
                for split_name in ("train", "validation")
            ]
        )

    assert outputs[0] == outputs[1]
    train, validation = outputs[0]
    assert validation
    assert Counter(row[:4] for row in train + validation) == Counter(RATINGS * 2)
    for key_index in (0, 1):
        assert {row[key_index] for row in train} == {row[key_index] for row in RATINGS}


def test_repeated_holdouts_are_distinct_splits_with_full_coverage(spark):
    holdouts_df = splits.repeated_holdouts(make_ratings_df(spark, RATINGS), repeats=2)
    (train_df, test_df), (_, other_test_df) = (
        splits.get_repeat_split(holdouts_df, repeat_no) for repeat_no in (1, 2)
    )

    splits.check_coverage(train_df, test_df)
    assert Counter(
        collect_sorted_rows(train_df) + collect_sorted_rows(test_df)
    ) == Counter(RATINGS)
    assert Counter(collect_sorted_rows(test_df)) < reference_sample(
        RATINGS, 1, Fraction(1, 10), 1
    )
    assert collect_sorted_rows(test_df) != collect_sorted_rows(other_test_df)


def test_check_coverage_rejects_unseen_user(spark):
    with pytest.raises(ValueError, match="1 users and 0 items"):
        splits.check_coverage(
            make_ratings_df(spark, [(1, 1, 3.0)]), make_ratings_df(spark, [(2, 1, 3.0)])
        )


def test_cold_start_repair_moves_rows_to_train_in_single_pass(spark, store, tmp_path):
    history = [(1, 10, 5.0, None), (2, 30, 2.0, None)]
    candidates = [
        (1, 30, 2.5, None),
        (4, 10, 4.0, None),
        (4, 30, 3.0, None),
        (1, 40, 1.0, None),
    ]
    feed = [(event_id, *row, FEED_START) for event_id, row in enumerate(candidates)]
    holdouts.cold_start_repair(
        spark, write_inputs(tmp_path, ratings=history, rating_feed=feed * 2), store.root
    )

    assert (
        collect_sorted_rows(store.read("repaired_split", "validation"))
        == candidates[:1]
    )
    assert collect_sorted_rows(store.read("repaired_split", "train")) == sorted(
        history + candidates[1:]
    )


@pytest.mark.parametrize(
    ("draws", "share"), [([0], 0), ([0], 1), ([], 0.1), (range(63), 0.1)]
)
def test_draw_rejects_invalid_arguments(spark, draws, share):
    with pytest.raises(ValueError):
        splits.draw(make_ratings_df(spark, RATINGS), draws, share)
