"""Edge-case tests for the exploration jobs, with hand-computed expected values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import exp, pi, sqrt

import pytest

from tests.datasets import SECONDS_PER_DAY, YEAR_2000_EPOCH
from tests.support import JOBS, collect_sorted_rows, write_inputs

EPOCH_BY_YEAR = {
    year: YEAR_2000_EPOCH
    + (year - 2000) * 366 * SECONDS_PER_DAY
    + 100 * SECONDS_PER_DAY
    for year in range(1999, 2005)
}


def film(item_id, *ratings):
    return [(1, item_id, rating, None) for rating in ratings]


def user(user_id, *ratings):
    return [(user_id, 1, rating, None) for rating in ratings]


def make_yearly_ratings(counts_by_year):
    return [
        (1, 1, 3.0, EPOCH_BY_YEAR.get(year))
        for year, n in counts_by_year.items()
        for _ in range(n)
    ]


def to_local_datetime(epoch):
    """Convert epoch seconds to a datetime in the process time zone, as Spark does on collect."""
    return datetime.fromtimestamp(epoch)


def board(name, item_ids):
    return [
        (name, rank, item, TITLES.get(item), *ITEM_STATS[item])
        for rank, item in enumerate(item_ids, 1)
    ]


# Mean rating and rating count per item. Item 1 is one rating below the minimum support,
# items 10 to 12 tie, and item 13 is missing from the catalogue.
ITEM_STATS = {
    1: (5.0, 19),
    2: (4.75, 20),
    **dict.fromkeys(range(3, 10), (4.0, 20)),
    10: (3.0, 20),
    11: (3.0, 40),
    12: (3.0, 22),
    13: (0.5, 20),
    14: (0.5, 1),
}
TITLES = {item: f"Film {item}" for item in [*range(1, 13), 14, 99]}
LEADERBOARD_INPUTS = {
    "ratings": [
        *film(2, *[4.5, 5.0] * 10),
        *(
            row
            for item, (mean, n) in ITEM_STATS.items()
            if item != 2
            for row in film(item, *[mean] * n)
        ),
    ],
    "catalogue": [(item, title, None) for item, title in TITLES.items()],
}

# The first row is duplicated, item 5 is missing from the catalogue, and items 6 and 7 have no ratings.
DIRTY_INPUTS = {
    "ratings": [
        *[(1, 1, 4.0, YEAR_2000_EPOCH - 1)] * 2,
        (1, 1, 0.5, None),
        (1, 2, 3.0, YEAR_2000_EPOCH),
        (-2, 3, 2.0, None),
        (2**40, 4, 2.0, 0),
        (2**40, 5, 5.0, YEAR_2000_EPOCH),
    ],
    "catalogue": [
        (1, "Kiln (1997)", "Noir|Noir|"),
        (2, "Kiln (2003) ", "noir| Noir|Noir"),
        (3, "", ""),
        (4, "Attic (1990)", None),
        (6, "Unrated (1890)", "Farce"),
        (7, "Kiln (1997)", "(no genres listed)"),
    ],
}

# Rating count per id: two ids have one rating, one has two, and two have three.
LEVELS = {1: 1, 2: 3, 3: 2, 4: 3, 5: 1}

# Five genres with 1 to 5 ratings. The fourth-nearest point is at distance 3 for the endpoints and 2 for the rest.
RATINGS_BY_GENRE = {
    "A": [1.0],
    "B": [2.0] * 2,
    "C": [3.0] * 3,
    "D": [4.0] * 4,
    "E": [2.0] * 5,
}
MIDPOINT_WEIGHT = (7 / 8) ** 3
# The local fit at E uses the points at distances 0, 1 and 2. It would predict 5 if E were not 3 stars below the trend.
THIRD, TWO_THIRDS = (26 / 27) ** 3, (19 / 27) ** 3
SELF_WEIGHT_SHARE = (THIRD + 4 * TWO_THIRDS) / (
    THIRD + 4 * TWO_THIRDS + THIRD * TWO_THIRDS
)

# Maps each case to (job name, input tables, expected rows).
EXAMPLES = {
    "a tie at tenth place goes to the smaller id, whatever the counts": (
        "best_and_worst_items",
        LEADERBOARD_INPUTS,
        [
            *board("best", range(1, 11)),
            *board("worst", [13, 14, 10, 11, 12, 3, 4, 5, 6, 7]),
        ],
    ),
    "twenty ratings are support and nineteen are not": (
        "best_and_worst_items_supported",
        LEADERBOARD_INPUTS,
        [
            *board("best", range(2, 12)),
            *board("worst", [13, 10, 11, 12, 3, 4, 5, 6, 7, 8]),
        ],
    ),
    "equal counts go by id and the eleventh is out": (
        "most_rated_items",
        LEADERBOARD_INPUTS,
        [
            (1, 11, "Film 11", 40),
            (2, 12, "Film 12", 22),
            *((n + 1, n, f"Film {n}", 20) for n in range(2, 10)),
        ],
    ),
    "places run on past a tie at ten": (
        "most_active_users",
        {
            "ratings": [
                *user(50, 1.0, 1.0, 1.0),
                *user(-1, 2.0),
                *(row for n in range(11) for row in user(n, 3.0, 3.0)),
            ]
        },
        [(1, 50, 3), *((n + 2, n, 2) for n in range(11)), (13, -1, 1)],
    ),
    "a trailing space hides the year and a null time stays null": (
        "ratings_enriched",
        DIRTY_INPUTS,
        [
            (-2, 3, 2.0, "", "", None, None, None),
            (1, 1, 0.5, "Kiln (1997)", "Noir|Noir|", 1997, None, None),
            *[
                (
                    1,
                    1,
                    4.0,
                    "Kiln (1997)",
                    "Noir|Noir|",
                    1997,
                    to_local_datetime(YEAR_2000_EPOCH - 1),
                    1999,
                )
            ]
            * 2,
            (
                1,
                2,
                3.0,
                "Kiln (2003) ",
                "noir| Noir|Noir",
                None,
                to_local_datetime(YEAR_2000_EPOCH),
                2000,
            ),
            (2**40, 4, 2.0, "Attic (1990)", None, 1990, to_local_datetime(0), 1970),
            (2**40, 5, 5.0, None, None, None, to_local_datetime(YEAR_2000_EPOCH), 2000),
        ],
    ),
    "repeated and empty genres stay, and a rating without any is kept": (
        "ratings_by_genre",
        DIRTY_INPUTS,
        [
            (-2, 3, 2.0, None, ""),
            *((1, 1, 0.5, None, genre) for genre in ("", "Noir", "Noir")),
            *(
                (1, 1, 4.0, YEAR_2000_EPOCH - 1, genre)
                for genre in ["", "", *["Noir"] * 4]
            ),
            *(
                (1, 2, 3.0, YEAR_2000_EPOCH, genre)
                for genre in (" Noir", "Noir", "noir")
            ),
            (2**40, 4, 2.0, 0, None),
            (2**40, 5, 5.0, YEAR_2000_EPOCH, None),
        ],
    ),
    "a film counts once for a genre, and only if it is rated": (
        "genre_vocabulary",
        DIRTY_INPUTS,
        [(" Noir", 1), ("Noir", 2), ("noir", 1)],
    ),
    "an empty text is a value and a null is not": (
        "table_structure",
        DIRTY_INPUTS,
        [
            (1, "user_id", "bigint", 7, 0, 3),
            (2, "item_id", "bigint", 7, 0, 5),
            (3, "rating", "double", 7, 0, 5),
            (4, "rated_epoch", "bigint", 7, 2, 3),
            (5, "title", "string", 7, 1, 4),
            (6, "genres", "string", 7, 2, 3),
        ],
    ),
    "validation is empty if every user has one rating": (
        "split_profile",
        {
            "ratings": [
                (1, 7, 1.0, None),
                (2, 7, 2.0, 10),
                (3, 7, 2.0, None),
                (6, 7, 5.0, 30),
            ]
        },
        [
            ("train", "item_id", 4, 0, 1, 7, 7, 7, 7, 7, 7),
            ("train", "rated_epoch", 4, 2, 2, 10, 15, 20, 20, 25, 30),
            ("train", "rating", 4, 0, 3, 1, 1.75, 2, 2.5, 2.75, 5),
            ("train", "user_id", 4, 0, 4, 1, 1.75, 2.5, 3, 3.75, 6),
        ],
    ),
    "eleven equal rows give validation two": (
        "split_profile",
        {"ratings": [(1, 7, 4.0, None)] * 11},
        [
            (split, column, n, *((0, 1) if value else (n, 0)), *[value] * 6)
            for split, n in (("train", 9), ("validation", 2))
            for column, value in (
                ("item_id", 7),
                ("rated_epoch", None),
                ("rating", 4),
                ("user_id", 1),
            )
        ],
    ),
    "the lower of two equally common film levels comes first": (
        "item_activity_distribution",
        {
            "ratings": [
                row for item, n in LEVELS.items() for row in film(item, *[3.0] * n)
            ]
        },
        [(1, 2, 1, 1), (2, 1, 2, 3), (3, 2, 3, 2)],
    ),
    "the lower of two equally common user levels comes first": (
        "user_activity_distribution",
        {
            "ratings": [
                row
                for user_id, n in LEVELS.items()
                for row in user(user_id, *[3.0] * n)
            ]
        },
        [(1, 2, 1), (2, 1, 3), (3, 2, 2)],
    ),
    "0.5, 2.5 and 3.5 round to 0, 2 and 4": (
        "rounded_rating_histogram",
        {"ratings": film(1, 0.5, 1.5, 2.5, 2.5, 3.5, 4.5)},
        [
            (0, -0.5, 0.5, 1),
            (1, 0.5, 1.5, 0),
            (2, 1.5, 2.5, 3),
            (3, 2.5, 3.5, 0),
            (4, 3.5, 4.5, 2),
        ],
    ),
    "over the whole scale two and three stars share a bin": (
        "rounded_rating_histogram",
        {"ratings": film(1, 0.5, 2.0, 3.0, 5.0)},
        [
            (n, 1.25 * n - 0.625, 1.25 * n + 0.625, count)
            for n, count in enumerate([1, 0, 2, 0, 1])
        ],
    ),
    "user means of 2, 3 and 4 give the standard normal curve around 3": (
        "user_mean_normal_curve",
        {"ratings": [*user(1, 1.0, 2.0, 3.0, 2.0), *user(2, 3.0), *user(3, 3.5, 4.5)]},
        [
            (n, 2 + n / 50, exp(-((n / 50 - 1) ** 2) / 2) / sqrt(2 * pi))
            for n in range(101)
        ],
    ),
    "equal user means give no curve": (
        "user_mean_normal_curve",
        {"ratings": [*user(1, 1.0, 5.0), *user(2, 3.0)]},
        [],
    ),
    "the null year is last among its equals": (
        "ratings_by_year",
        {"ratings": make_yearly_ratings({None: 2, 2003: 2, 2001: 2, 2002: 3, 1999: 1})},
        [(1, 2002, 3), (2, 2001, 2), (3, 2003, 2), (4, None, 2), (5, 1999, 1)],
    ),
    "the trend skips both end years and the null year": (
        "yearly_volume_trend",
        {
            "ratings": make_yearly_ratings(
                {None: 9, 1999: 9, 2000: 1, 2001: 5, 2002: 3, 2004: 9}
            )
        },
        [(2000, 1, 2, 1, -1998), (2001, 5, 3, 1, -1998), (2002, 3, 4, 1, -1998)],
    ),
    "a single full year has no trend": (
        "yearly_volume_trend",
        {"ratings": make_yearly_ratings({None: 1, 1999: 1, 2001: 4, 2004: 1})},
        [(2001, 4, None, None, None)],
    ),
    "films without genres do not pull the curve": (
        "genre_popularity_smooth",
        {
            "ratings": [
                *film(9, 0.5, 0.5, 0.5),
                *(row for s in RATINGS_BY_GENRE.values() for row in film(len(s), *s)),
            ],
            "catalogue": [
                (9, None, "(no genres listed)"),
                *((len(s), None, genre) for genre, s in RATINGS_BY_GENRE.items()),
            ],
        },
        [
            ("A", 1, 1, 1),
            ("B", 2, 2, 2),
            ("C", 3, 3, 3),
            ("D", 4, 4, (4 + MIDPOINT_WEIGHT * (3 + 2)) / (1 + 2 * MIDPOINT_WEIGHT)),
            ("E", 5, 2, 5 - 3 * SELF_WEIGHT_SHARE),
        ],
    ),
    "each rated film has one title row and an unrated one has none": (
        "rated_titles",
        DIRTY_INPUTS,
        [
            (1, "Kiln (1997)"),
            (2, "Kiln (2003) "),
            (3, ""),
            (4, "Attic (1990)"),
            (5, None),
        ],
    ),
    "each user is listed once": (
        "distinct_users",
        DIRTY_INPUTS,
        [(-2,), (1,), (2**40,)],
    ),
    "a repeated row is a rating but no new user or film": (
        "dataset_counts",
        DIRTY_INPUTS,
        [(7, 3, 5)],
    ),
    "copies take successive places, before a null time": (
        "title_preview",
        DIRTY_INPUTS,
        [
            (1, -2, 3, 2.0, ""),
            *(
                (rank, 1, 1, rating, "Kiln (1997)")
                for rank, rating in ((2, 4.0), (3, 4.0), (4, 0.5))
            ),
            (5, 1, 2, 3.0, "Kiln (2003) "),
            (6, 2**40, 4, 2.0, "Attic (1990)"),
        ],
    ),
    "unrated films and null times widen no range": (
        "date_ranges",
        DIRTY_INPUTS,
        [(1990, 1997, to_local_datetime(0), to_local_datetime(YEAR_2000_EPOCH))],
    ),
    "without any year or time the ranges are null": (
        "date_ranges",
        {"ratings": film(1, 3.0)},
        [(None,) * 4],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Return a future for each selected case. The inputs are tiny, so the jobs run concurrently."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        case: write_inputs(tmp_path_factory.mktemp("example"), **EXAMPLES[case][1])
        for case in cases
    }

    def run_case(case):
        return collect_sorted_rows(JOBS[EXAMPLES[case][0]](spark, input_dirs[case]))

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


@pytest.mark.parametrize("case", EXAMPLES)
def test_job_returns_expected_rows(outcomes, case):
    actual = outcomes[case].result()
    approx_rows = [
        tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row)
        for row in actual
    ]
    assert approx_rows == EXAMPLES[case][2]
