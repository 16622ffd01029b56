"""Tests for the joins used by neighbour recommendations, which explode neighbour lists in each user's partition."""

from halfstar.operators.joins import BROADCAST_CONFIG_KEY, Lookup, join_lookups
from tests.support import assert_same_table, session_settings


def make_neighbours_df(spark, n_items):
    columns = (
        "id DIV 3 AS item_id",
        f"pmod(xxhash64(id), {n_items + 50}) AS neighbour_id",
        "sin(id) AS similarity",
    )
    return spark.range(3 * n_items).selectExpr(*columns)


def test_lookup_head_holds_highest_weight_keys_within_broadcast_limit(spark):
    lookup_df = spark.range(200).selectExpr(
        "id % 190 AS key", "id % 190 AS n", "nullif(repeat('x', int(id)), '') AS label"
    )
    input_df = spark.range(600).selectExpr("nullif(id % 250, 7) AS key", "id")
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "12000"}):
        lookup = Lookup.staged(lookup_df, "key").with_head("n", "label")
        head = Lookup.measured(lookup.head, "key")
        assert (
            head.fits_in_memory
            and head.table.filter("key < 140").isEmpty()
            and head.n_rows > 30
        )
        assert_same_table(
            join_lookups(input_df, lookup),
            input_df.join(lookup_df.drop("n"), "key", "left"),
        )
