"""Test histograms, moments, box plot statistics and date functions against hand-computed values."""

import pytest

from halfstar.functions.catalogue import distinct_genres, extract_release_year
from halfstar.functions.times import epoch_to_utc_year
from halfstar.operators import distributions
from halfstar.operators.activity import with_tenure
from halfstar.operators.exploration import RatingsExplorer
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import SCHEMAS
from tests.datasets import SECONDS_PER_DAY, RATING_SCALE
from tests.support import make_ratings_df, collect_sorted_rows


def make_values_df(spark, values):
    return create_small_dataframe(
        spark, list(enumerate(values)), "position INT, value DOUBLE"
    )


def test_ratings_round_half_to_even_and_two_and_three_share_a_bin(spark):
    bins = collect_sorted_rows(
        distributions.histogram(make_values_df(spark, RATING_SCALE), "bround(value)", 5)
    )

    assert [(lo + hi) / 2 for _, lo, hi, _, _ in bins] == [0, 1.25, 2.5, 3.75, 5]
    assert [n for *_, n, _ in bins] == [1, 1, 4, 3, 1]
    assert sum((hi - lo) * density for _, lo, hi, _, density in bins) == pytest.approx(
        1
    )


def test_histogram_assigns_minimum_on_edge_to_upper_bin_and_keeps_empty_bins(spark):
    bins_df = distributions.histogram(
        make_values_df(spark, [0.5, 1.5, 4.5, None]), "value", 5
    )
    assert collect_sorted_rows(bins_df.drop("density")) == [
        (1, 0.5, 1.5, 2),
        (2, 1.5, 2.5, 0),
        (3, 2.5, 3.5, 0),
        (4, 3.5, 4.5, 1),
    ]


def test_moments_from_rows_match_moments_from_value_counts(spark):
    df = make_values_df(spark, [1, 2, 2, 4, 4, 5, 0.5, 3.5, None])
    expected = {
        "n": 8,
        "mean": 2.75,
        "sd": 1.603567,
        "skewness": -0.069444,
        "kurtosis": 1.641204,
    }

    assert distributions.compute_moments(df, "value").first().asDict() == pytest.approx(
        expected, abs=1e-6
    )
    discrete_moments = (
        distributions.compute_discrete_moments(df, "value").first().asDict()
    )
    assert discrete_moments == pytest.approx(
        {**expected, "median": 2.75, "mode": 2}, abs=1e-6
    )


def test_mode_ties_can_be_broken_by_first_occurrence(spark):
    df = make_values_df(spark, [4, 2, 2, 4])
    assert (
        distributions.compute_discrete_moments(df, "value", first_seen="position")
        .first()
        .mode
        == 4
    )


def test_constant_values_have_null_skewness_and_kurtosis_despite_float_rounding(spark):
    moments = distributions.compute_moments(
        make_values_df(spark, [10 / 3] * 77), "value"
    ).first()
    assert (moments.sd, moments.skewness, moments.kurtosis) == (0, None, None)


def test_whiskers_end_at_most_extreme_non_outliers(spark):
    df = make_values_df(spark, [0.5, 3, 3, 3.5, 4, 4, 4, 5]).selectExpr(
        "'a' AS box", "value"
    )
    box_stats_df = distributions.compute_box_stats(
        distributions.value_counts(df, "box", "value"), "box"
    )
    assert collect_sorted_rows(box_stats_df) == [
        ("a", 8, 3, 3, 3.75, 4, 5, 1, [(0.5, 1)], 3.375)
    ]


def test_year_boundary_is_utc_midnight(spark):
    epochs_df = create_small_dataframe(
        spark, [(946684799,), (946684800,), (-1,), (None,)], "epoch BIGINT"
    )
    assert [
        row[0] for row in epochs_df.select(epoch_to_utc_year("epoch")).collect()
    ] == [1999, 2000, 1969, None]


def test_tenure_counts_fractional_days(spark):
    ratings_df = make_ratings_df(
        spark,
        [
            (1, 1, 3.0, 50 + offset)
            for offset in (0, SECONDS_PER_DAY // 4, 4 * SECONDS_PER_DAY)
        ]
        + [(1, 1, 3.0)],
    )
    assert collect_sorted_rows(
        with_tenure(ratings_df).select("first_epoch", "sqrt_days")
    ) == [(50, None), (50, 0), (50, 0.5), (50, 2)]


def test_titles_and_genres_are_parsed_without_normalization(spark):
    rows = [
        (1, "Kiln (1997)", "B|A|B|"),
        (2, "Kiln (1997) ", " A|a"),
        (3, "1997", ""),
        (4, "Kiln (+997)", None),
    ]
    parsed_df = create_small_dataframe(spark, rows, SCHEMAS["catalogue"]).select(
        extract_release_year(), distinct_genres()
    )
    assert list(map(tuple, parsed_df.collect())) == [
        (1997, ["B", "A"]),
        (None, [" A", "a"]),
        (None, []),
        (None, None),
    ]


def test_genre_search_matches_substrings(spark):
    catalogue_df = create_small_dataframe(
        spark,
        [(1, None, "old"), (2, None, "cold|golden"), (3, None, "o")],
        SCHEMAS["catalogue"],
    )
    explorer = RatingsExplorer(
        make_ratings_df(spark, [(1, 1, 1.0), (1, 2, 4.0)]), catalogue_df
    )

    assert collect_sorted_rows(explorer.genre_stats()) == [
        ("cold", 1, 4),
        ("golden", 1, 4),
        ("old", 1, 1),
    ]
    assert collect_sorted_rows(explorer.genre_stats("search")) == [
        ("cold", 1, 4),
        ("golden", 1, 4),
        ("old", 2, 2.5),
    ]
