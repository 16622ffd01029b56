"""Tests that compare job output on small inputs with hand-calculated results."""

from datetime import date, datetime, timedelta, timezone
from math import log2, sqrt

import pytest

from tests.datasets import SECONDS_PER_DAY, YEAR_2000_EPOCH
from tests.support import JOBS, collect_sorted_rows, write_inputs

# The global mean is 3. Deviations from it sum to +2 each for item 1 and user 1, and -2 each for item 2 and user 2.
RATINGS = [
    (1, 1, 5.0, YEAR_2000_EPOCH),
    (1, 2, 3.0, YEAR_2000_EPOCH + 4 * SECONDS_PER_DAY),
    (2, 1, 3.0, None),
    (2, 2, 1.0, None),
]
CATALOGUE = [(1, "Kiln (1997)", "Farce|Noir"), (2, "Attic (1990)", "Noir|Noir")]
USER_EFFECT = 2 / (2 + 4.775)
# Residual of the first rating. The last rating's residual is its negative, and the middle two are zero.
RESIDUAL = 2 - 2 * USER_EFFECT
# Farce covers item 1's two ratings. Noir covers all four, whose residuals sum to zero.
GENRE_TERM = RESIDUAL / (2 + 4.775) / 2
# User 1's ratings have tenure values 0 and 2.
SLOPE = -RESIDUAL / (2 + 10_000)

MARCH = {day: date(2009, 3, day) for day in range(1, 32)}


def arrival_timestamp(day):
    return datetime(2009, 3, day, 23, 59, tzinfo=timezone.utc)


FEED_ROWS = [
    *[(1, 1, 1, 4.0, YEAR_2000_EPOCH + 9 * SECONDS_PER_DAY, arrival_timestamp(10))] * 2,
    (2, 2, 1, 2.0, None, arrival_timestamp(12)),
    (3, 9, 2, 5.0, None, arrival_timestamp(12)),
    (4, 1, 7, 3.0, None, arrival_timestamp(19)),
    (5, 1, 1, 3.7, None, arrival_timestamp(20)),
]
# Only events 1 and 2 can be scored. Their predictions are 3 + 2 * USER_EFFECT and 3, respectively.
PREDICTION_ERRORS = (1 - 2 * USER_EFFECT, -1)
HIGH_RATINGS = [
    (3, 2, 4.0),
    (3, 2, 5.0),
    (3, 1, 4.2),
    (3, 8, 5.0),
    (1, 7, 4.5),
    (2, 1, 5.0),
    (9, 1, 5.0),
]


def rms(*errors):
    return sqrt(sum(error**2 for error in errors) / len(errors))


def epoch_in_year(year, days=0):
    return int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp()) + round(
        days * SECONDS_PER_DAY
    )


def make_yearly_ratings(item_id, rating, counts_by_year):
    return [
        (1, item_id, rating, epoch_in_year(year))
        for year, count in counts_by_year.items()
        for _ in range(count)
    ]


EXAMPLES = {
    "time_dependent_user_effects": (
        {},
        [(1, USER_EFFECT, 2, 1, SLOPE), (2, -USER_EFFECT, 0, None, 0)],
    ),
    "genre_effects": ({}, [(1, 2, GENRE_TERM), (2, 1, 0)]),
    "extension_comparison": (
        {},
        [
            ("drift", 2, rms(PREDICTION_ERRORS[0] - 2 * SLOPE, -1)),
            ("genre", 2, rms(PREDICTION_ERRORS[0] - GENRE_TERM, -1 - GENRE_TERM)),
            (
                "genre_drift",
                2,
                rms(PREDICTION_ERRORS[0] - GENRE_TERM - 2 * SLOPE, -1 - GENRE_TERM),
            ),
            ("shrunk", 2, rms(*PREDICTION_ERRORS)),
        ],
    ),
    "error_by_support": (
        # Ten ratings at the global mean leave all effects unchanged and put user 3 and item 7 in support band 2.
        {"ratings": RATINGS + [(3, 7, 3.0, None)] * 10},
        [
            (1, 1, 2, -USER_EFFECT, rms(*PREDICTION_ERRORS), 1),
            (2, 1, 1, -USER_EFFECT, USER_EFFECT, 0),
        ],
    ),
    "yearly_backtest": (
        {
            "ratings": [
                *((*row[:3], epoch_in_year(2001) - 1) for row in RATINGS),
                *((*event[1:4], epoch_in_year(2001)) for event in FEED_ROWS[1:4]),
                (8, 1, 1.0, epoch_in_year(2005)),
                (1, 1, 0.5, None),
            ]
        },
        [(2001, 4, 2, 1, rms(*PREDICTION_ERRORS), 1), (2005, 7, 0, 1, None, None)],
    ),
    "cohort_tenure_profile": (
        {
            "ratings": [
                *RATINGS,
                (1, 3, 4.0, epoch_in_year(2000, 0.5)),
                (1, 4, 1.0, epoch_in_year(2000, 4) - 1),
                (3, 1, 3.0, epoch_in_year(2000, 365)),
                (3, 2, 2.0, epoch_in_year(2001, 7)),
                (4, 1, 0.5, epoch_in_year(2001)),
            ]
        },
        [
            (2000, 0, 3, 2, 4),
            (2000, 1, 1, 1, 1),
            (2000, 2, 2, 2, 2.5),
            (2001, 0, 1, 1, 0.5),
        ],
    ),
    "rating_by_popularity_band": (
        {"ratings": RATINGS + [(3, 7, 3.0, None)] * 10},
        [(1, 2, 4, 3, sqrt(2), 1), (2, 1, 10, 3, None, 0)],
    ),
    "genre_volume_trends": (
        # The first year comes from an item missing from the catalogue. Noir's yearly counts are 1, 5 and 3,
        # so the fitted trend has slope 1 and passes through their mean.
        {
            "ratings": [
                *make_yearly_ratings(9, 1.0, {2000: 1}),
                *make_yearly_ratings(1, 5.0, {2002: 1}),
                *make_yearly_ratings(2, 2.5, {2001: 1, 2002: 4, 2003: 3, 2004: 9}),
            ]
        },
        [
            ("Farce", 2002, 1, 5, None, None),
            ("Noir", 2001, 1, 2.5, 1, 2),
            ("Noir", 2002, 5, 3, 1, 3),
            ("Noir", 2003, 3, 2.5, 1, 4),
        ],
    ),
    "yearly_volume_ratio": (
        {
            "ratings": RATINGS
            + make_yearly_ratings(1, 3.0, {2001: 5, 2003: 2, 2004: 3, 2005: 40})
        },
        [(3, 5, 2, 2.5, 200)],
    ),
    "ratings_integrity_audit": (
        {
            "ratings": [
                *RATINGS,
                RATINGS[3],
                (2, 2, 4.0, 5),
                (1, 3, 3.0, 5),
                (1, 9, 3.0, None),
            ],
            "catalogue": [
                CATALOGUE[0],
                (2, "Attic (1990) ", "Noir"),
                (3, None, "(no genres listed)"),
                (4, "", ""),
            ],
        },
        [
            ("missing_genres", 1),
            ("missing_time", 4),
            ("missing_year", 5),
            ("repeated_pair", 2),
            ("repeated_row", 1),
            ("unlisted_item", 1),
            ("unrated_item", 1),
        ],
    ),
    "evaluate_recommendations": (
        # Item 2 is relevant to user 3 and ranks below item 1 in both full rankings. Item 7 is a hit for user 1 in
        # all three rankings. User 2 has already rated their only relevant item, and user 9 has no rating history.
        {
            "ratings": RATINGS + [(3, 7, 3.0, None)] * 20,
            "rating_feed": [
                (event_id, *row, None, arrival_timestamp(1))
                for event_id, row in enumerate(HIGH_RATINGS)
            ],
        },
        [
            ("best_supported", 2, 1, 1, 0.5, 0.05, 0.5, 0.5),
            *(
                (name, 2, 2, 3, 1, 0.1, 1, (1 + 1 / log2(3)) / 2)
                for name in ("bias", "most_rated")
            ),
        ],
    ),
    "point_in_time_scores": (
        {
            "score_requests": [
                (1, 9, 1, arrival_timestamp(12)),
                (2, 9, 1, arrival_timestamp(12) + timedelta(microseconds=1)),
                (3, 1, 2, arrival_timestamp(9)),
                (4, 1, 2, arrival_timestamp(30)),
                (5, 1, 7, arrival_timestamp(30)),
                (6, None, 1, arrival_timestamp(30)),
            ]
        },
        [
            (1, 9, 1, 0, 0, None),
            (2, 9, 1, 1, 1, 3 + USER_EFFECT + (2 + USER_EFFECT) / 5.775),
            (3, 1, 2, 0, 2, 3),
            (4, 1, 2, 1, 3, 3 - USER_EFFECT + (3 - USER_EFFECT) / 7.775),
            (5, 1, 7, 1, 3, None),
            (6, None, 1, 0, 0, None),
        ],
    ),
    "stream_item_stats": (
        {},
        [
            (1, "Kiln (1997)", 2, 3, False),
            (2, "Attic (1990)", 1, 5, False),
            (7, None, 1, 3, False),
        ],
    ),
    "stream_genre_windows": (
        {},
        [
            (MARCH[day], *stats)
            for days, genre_stats in [
                (range(4, 6), [("Farce", 1, 4), ("Noir", 1, 4)]),
                (range(6, 11), [("Farce", 2, 3), ("Noir", 3, 11 / 3)]),
                (range(11, 13), [("Farce", 1, 2), ("Noir", 2, 3.5)]),
            ]
            for day in days
            for stats in genre_stats
        ],
    ),
    "stream_user_effects": (
        {},
        [
            (1, 1, 3, (3 - USER_EFFECT) / 7.775),
            (2, 1, 3, (-3 - USER_EFFECT) / 7.775),
            (9, 1, 1, (2 + USER_EFFECT) / 5.775),
        ],
    ),
    "stream_daily_rmse": (
        {},
        [
            (MARCH[10], 1, 0, PREDICTION_ERRORS[0], 1),
            (MARCH[12], 1, 1, 1, 1),
            (MARCH[19], 0, 1, None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(spark, tmp_path, name):
    table_overrides, expected = EXAMPLES[name]
    input_dir = write_inputs(
        tmp_path,
        **{
            "ratings": RATINGS,
            "catalogue": CATALOGUE,
            "rating_feed": FEED_ROWS,
            **table_overrides,
        },
    )
    assert collect_sorted_rows(JOBS[name](spark, input_dir)) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]


def test_custom_patterns_search_full_genre_string_and_are_all_reported(
    spark, store, tmp_path
):
    catalogue = [(1, None, "Opera\n"), (2, None, "Farce\nQuest|$")]
    patterns = ["Opera$", "Farce.Quest", "^Quest", r"[|$]\$$", r"\Q|$\E", ""]
    input_dir = write_inputs(tmp_path, ratings=RATINGS, catalogue=catalogue)
    matches_df = JOBS["genre_regex_filter"](spark, input_dir, store.root, patterns)

    assert collect_sorted_rows(
        matches_df.select("pattern_no", "item_id").distinct()
    ) == [(2, 2), (4, 2), (5, 2), (6, 1), (6, 2)]
    pattern_stats = [
        row[2:] for row in collect_sorted_rows(store.read("genre_patterns"))
    ]
    assert pattern_stats == [
        (0, None),
        (2, 2.0),
        (0, None),
        (2, 2.0),
        (2, 2.0),
        (4, 3.0),
    ]
    assert JOBS["genre_regex_filter"](spark, input_dir, store.root, []).count() == 0
