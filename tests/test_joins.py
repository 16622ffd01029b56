"""Tests for lookup joins: the broadcast size check and the salted join fallback."""

from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from halfstar.operators.joins import (
    BROADCAST_CONFIG_KEY,
    Lookup,
    join_lookups,
    find_hot_keys,
)
from halfstar.operators.ranking import running_totals
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

N_ROWS = 48_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7L WHEN id % 6 != 1 THEN id % 500 END AS key"
    return spark.range(0, N_ROWS, 1, 16).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS other"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    """Return a lookup with some keys missing and others, including the hot key, duplicated."""
    return Lookup.staged(
        spark.range(410).selectExpr("id % 400 AS key", "repeat('x', int(id)) AS label"),
        "key",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, how, no_broadcasts):
    joined_df = join_lookups(rows, lookup, how=how)

    assert "_salt" in get_physical_plan(joined_df)
    assert_same_table(joined_df, rows.join(lookup.table, "key", how))


def test_hot_keys_are_detected_and_spread_across_partitions(
    spark, rows, lookup, no_broadcasts
):
    assert find_hot_keys(rows, ["key"]).count() == 2
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            join_lookups(rows, lookup, how="left_semi")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < N_ROWS / 5


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(N_ROWS), ["id"]) is None
    assert find_hot_keys(spark.range(0), ["id"]) is None


def test_broadcast_size_check_includes_string_bytes(spark, rows, lookup):
    measured_lookup = Lookup.measured(lookup.table, "key")
    assert measured_lookup.n_rows == lookup.n_rows == 410
    assert measured_lookup.variable_bytes == lookup.variable_bytes == sum(range(410))

    assert "SortMergeJoin" not in get_physical_plan(join_lookups(rows, lookup))
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "50000"}):
        assert "SortMergeJoin" in get_physical_plan(join_lookups(rows, lookup))


def test_large_lookup_is_prefiltered_for_small_input_to_avoid_shuffle(spark, rows):
    large_lookup = Lookup.staged(
        spark.range(5000).selectExpr("id AS key", "-id AS value"), "key"
    )
    small_df = rows.filter("other BETWEEN 1 AND 20")
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "50000"}):
        assert large_lookup.narrowed_to(rows) is large_lookup
        joined_df = join_lookups(small_df, large_lookup.narrowed_to(small_df))

    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert_same_table(joined_df, small_df.join(large_lookup.table, "key", "left"))


def test_mismatched_join_key_types_are_rejected(rows, lookup):
    with pytest.raises(TypeError):
        join_lookups(rows.selectExpr("int(key) AS key"), lookup)


def test_running_totals_accumulate_hot_key_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "array(id % 7, 4, NULL)[int(id % 3)] AS user_id", "id", "id AS total"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(running_totals(df, "user_id", ["id"], ["total"]))

    by_user = groupby(collect_sorted_rows(df), lambda row: row[0])
    assert [row[2] for row in actual] == [
        total for _, group in by_user for total in accumulate(row[2] for row in group)
    ]
