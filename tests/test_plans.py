"""Physical plan tests: scans are pruned, and top-N limits are applied before the shuffle."""

import re

import pytest

from halfstar.sources.scratch import stage
from tests.support import (
    JOBS,
    get_physical_plan,
    session_settings,
    get_shuffled_columns,
    watching_actions,
)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("distinct_users", {"user_id"}),
        ("rating_moments", {"rating"}),
        ("ratings_by_year", {"rated_epoch"}),
        ("most_rated_items", {"item_id", "title"}),
        ("user_mean_moments", {"user_id", "rating"}),
        ("genre_stats", {"item_id", "rating", "genres"}),
    ],
)
def test_jobs_prune_columns_and_avoid_python_udfs(spark, sample_dir, name, columns):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))

    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))
        == columns
    )
    assert "Arrow" not in plan and "Python" not in plan


def test_leaderboards_apply_limit_per_partition(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        JOBS["best_and_worst_items"](spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        JOBS["title_preview"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["genre_leaderboards"](spark, sample_dir)
    )


def test_top_user_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*In\(user_id",
        get_physical_plan(JOBS["top_user_rating_drift"](spark, sample_dir)),
    )


def test_cross_join_is_detected_in_intermediate_actions(spark, store):
    pairs_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    for action in (
        stage,
        lambda df: store.write_bundle("result", {"part": df}),
        lambda df: df.first(),
    ):
        with pytest.raises(AssertionError, match="does not scale"):
            action(pairs_df)


def test_top_n_title_lookup_does_not_shuffle_large_catalogue(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert not any(
            "title" in columns
            for columns in get_shuffled_columns(
                JOBS["most_rated_items"](spark, sample_dir)
            )
        )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("genre_box_stats", 1),
        ("rating_by_popularity_band", 1),
        ("genre_volume_trends", 1),
        ("holdout_split", 2),
    ],
)
def test_scalar_aggregates_do_not_rescan_ratings(spark, sample_dir, name, n_scans):
    plans = []
    with watching_actions(lambda df: plans.append(get_physical_plan(df))):
        JOBS[name](spark, sample_dir).collect()
    assert "".join(plans).count("/ratings.parquet]") == n_scans
