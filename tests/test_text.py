"""Tests for parsing and ingesting raw text lines. The malformed lines are synthetic."""

from collections import Counter

from halfstar.plans import ingest
from halfstar.session import create_small_dataframe
from halfstar.sources import text
from tests.datasets import CATALOGUE_LINES, RATING_LINES
from tests.support import collect_sorted_rows


def make_lines_df(spark, lines):
    return create_small_dataframe(spark, [(line,) for line in lines], "raw_line STRING")


def test_rating_line_is_classified_by_first_failed_validation(spark):
    expected = {
        " 007 :: 10 :: 04.00 :: ": "ok",
        "  ": "blank",
        "\t": "field_count",
        "x::y::z": "field_count",
        "x::1::9::y": "bad_id",
        "1:::2::3::4": "bad_id",
        "1::2::9::y": "bad_rating",
        "1::2::4.000000000000000000001::4": "bad_rating",
        "1::2::3::1234567890123456789": "bad_time",
    }
    assert (
        dict(
            make_lines_df(spark, expected)
            .select("raw_line", text.classify_rating_line())
            .collect()
        )
        == expected
    )


def test_rating_ingestion_loads_or_quarantines_every_line_and_is_idempotent(
    spark, store
):
    for _ in range(2):
        loaded_df = ingest.land_rating_lines(make_lines_df(spark, RATING_LINES), store)

    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        store.read("loaded_ratings", "ratings")
    )
    assert collect_sorted_rows(loaded_df) == [
        (1, 10, 4.5, 946684800),
        (1, 10, 4.5, 946684800),
        (2, 20, 0.5, None),
        (2, 20, 5.0, None),
        (7, 10, 4.0, 12),
        (10**18 - 1, 20, 1.0, 10**18 - 1),
    ]
    quarantined_lines = [
        row.raw_line for row in store.read("loaded_ratings", "quarantine").collect()
    ]
    assert Counter(quarantined_lines) == Counter(RATING_LINES[6:])


def test_catalogue_lines_split_on_first_two_delimiters(spark, store):
    loaded_df = ingest.land_catalogue_lines(
        make_lines_df(spark, CATALOGUE_LINES), store
    )

    assert collect_sorted_rows(loaded_df) == [
        (3, "X", "Y (1999)::D", None),
        (4, "Short", "", None),
        (5, "", "", None),
        (6, ":Colon (1980)", "", 1980),
        (10, "Alpha (1995)", "A|B", 1995),
        (10, "Alpha (1995)", "A|B", 1995),
        (20, '"Q" Road: II (2001)', "C", 2001),
    ]
    assert collect_sorted_rows(store.read("loaded_catalogue", "quarantine")) == [
        ("", "blank"),
        ("::No Id (1990)::A", "bad_id"),
        ("id::title::genres", "bad_id"),
    ]


def test_read_lines_includes_file_name_and_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.dat").write_bytes(b"1::2::3::4\r\n\n5::6::1::")
    lines = collect_sorted_rows(text.read_lines(spark, str(tmp_path)))
    assert lines == [("a.dat", ""), ("a.dat", "1::2::3::4"), ("a.dat", "5::6::1::")]
