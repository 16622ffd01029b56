"""Small test datasets that cover edge cases. All names, titles and malformed lines are synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta, timezone

from tests.support import write_inputs

RATING_SCALE = [step / 2 for step in range(1, 11)]
SECONDS_PER_DAY = 86400
YEAR_2000_EPOCH = 946684800
FEED_START = datetime(2009, 1, 30, 23, 0, tzinfo=timezone.utc)

HOT_USER_ID = 2**40 + 7
HOT_ITEM_ID = 2**35 + 1

_TITLES = [
    "Kiln (1997)",
    "Kiln (1997)",
    "Kiln (1997) ",
    "Attic (1990)",
    "Ferry (2000)",
    "Ferry (2001)",
    "Quarry (199?)",
    "Quarry (１９９５)",
    "1999",
    "1999)",
    "🎬 1984🎬",
    "Line\nBreak (1993)",
    "",
    None,
]
_GENRES = [
    "Opera",
    "Space Opera|Noir",
    "Neo-Noir|Farce|Farce",
    "Farce|",
    "farce| Quest",
    "Quest|C++ (Docs)",
    "Féerie|Féerie",
    "(no genres listed)",
    "It's|a\\b|.",
    "",
    None,
]

RATING_LINES = [
    "1::10::4.5::946684800",
    "1::10::4.5::946684800",
    " 007 :: 10 :: 04.00 :: 12 ",
    "2::20::0.50::",
    "2::20::5::  ",
    "999999999999999999::20::1::999999999999999999",
    "",
    "   ",
    "user::film::stars::time",
    "1::10::4",
    "1::10::4::5::web",
    "1,10,4,5",
    "1:::10::4::5",
    "-1::10::4::5",
    "::10::4::5",
    '"1"::10::4::5',
    "1000000000000000000::10::4::5",
    "\t1::10::4::5",
    "1::10::0::5",
    "1::10::5.5::5",
    "1::10::3.7::5",
    "1::10::10::5",
    "1::10::.5::5",
    "1::10::4.::5",
    "1::10::4e0::5",
    "1::10::NaN::5",
    "1::10::４::5",
    "1::10::4::-5",
    "1::10::4::5 ",
    "1::10::4::2004-02-11",
]

CATALOGUE_LINES = [
    "10::Alpha (1995)::A|B",
    "10::Alpha (1995)::A|B",
    ' 20 ::"Q" Road: II (2001)::C',
    "3::X::Y (1999)::D",
    "4::Short",
    "5",
    "6:::Colon (1980)::",
    "",
    "id::title::genres",
    "::No Id (1990)::A",
]


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build an in-memory ZIP archive from ``(name, content)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def release(ratings):
    """Build a valid release archive containing ``ratings`` and a catalogue line for each rated film."""
    rating_lines = [
        f"{user}::{item}::{rating}::{'' if epoch is None else epoch}"
        for user, item, rating, epoch in ratings
    ]
    catalogue_lines = [
        f"{item}::Film {item} (1999)::Farce"
        for item in sorted({row[1] for row in ratings})
    ]
    return make_zip(
        [
            ("data/ratings.dat", "\n".join(rating_lines)),
            ("data/movies.dat", "\n".join(catalogue_lines)),
        ]
    )


def random_ratings(n, users, items, seed=0):
    """Generate ratings with user bias, item bias and noise, spanning eight years, with a few null timestamps."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        user, item = (ids[int(len(ids) * rng.random() ** 2)] for ids in (users, items))
        rating = RATING_SCALE[
            min(9, max(0, round(4 + user % 3 + item % 4 + rng.gauss(0, 1.7))))
        ]
        epoch = (
            None
            if rng.random() < 0.03
            else YEAR_2000_EPOCH
            + rng.randint(-900 * SECONDS_PER_DAY, 2000 * SECONDS_PER_DAY)
        )
        rows.append((user, item, rating, epoch))
    return rows


def random_events(n, users, items, seed=0):
    """Generate shuffled feed events with nulls, invalid ratings, late and future event times, and duplicates."""
    rng = random.Random(seed)
    rows = []
    for event_id in range(2**33, 2**33 + n):
        received_at = FEED_START + timedelta(
            hours=rng.randint(0, 24 * 12), microseconds=rng.choice([0, 0, 1])
        )
        delay = rng.choice(
            [
                0,
                60,
                -3600,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 1,
                45 * SECONDS_PER_DAY,
                4000 * SECONDS_PER_DAY,
                None,
            ]
        )
        epoch = None if delay is None else int(received_at.timestamp()) - delay
        rating = rng.choice(
            [*RATING_SCALE, *RATING_SCALE, None, 0.0, 3.7, 10.0, float("nan")]
        )
        rows.append(
            (
                event_id,
                rng.choice([*users, None]),
                rng.choice([*items, None]),
                rating,
                epoch,
                received_at,
            )
        )
    rows += rng.sample(rows, n // 5)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables():
    """Build input tables with edge-case values and skewed ratings.

    About a third of the ratings come from one user, a third are for one film, and a third duplicate one row.
    """
    users = [-3, 0, *range(1, 120)]
    items = [-5, *range(1, 90)]
    ratings = [
        *random_ratings(700, users, items),
        *random_ratings(1000, [HOT_USER_ID], items, seed=1),
        *random_ratings(300, users, [HOT_ITEM_ID], seed=2),
        *[(4, HOT_ITEM_ID, 4.0, YEAR_2000_EPOCH)] * 1000,
        *[
            (500, 1, 3.0, None),
            (500, 2, 3.5, None),
            (501, 700, 5.0, YEAR_2000_EPOCH - 1),
            (502, 1, 0.5, -SECONDS_PER_DAY),
        ],
    ]
    random.Random(3).shuffle(ratings)
    catalogue_ids = [HOT_ITEM_ID, *items[:80], 900, 901]
    catalogue = [
        (item, _TITLES[i % len(_TITLES)], _GENRES[i % len(_GENRES)])
        for i, item in enumerate(catalogue_ids)
    ]
    valid_ratings = [row for row in ratings if min(row[0], row[1], row[3] or 0) >= 0]
    return {
        "ratings": ratings,
        "catalogue": [*catalogue, (902, "Unrated (1890)", "Unrated Only|Op")],
        "rating_lines": [
            (i, f"part-{i % 2}.dat", line) for i, line in enumerate(RATING_LINES)
        ],
        "catalogue_lines": [
            (i, "films.dat", line) for i, line in enumerate(CATALOGUE_LINES)
        ],
        "release_archives": [
            (1, "a.zip", release(valid_ratings[:900])),
            (2, "b.zip", b"<html>"),
            (3, "c.zip", None),
        ],
        "rating_feed": random_events(
            400,
            [*users[:30], *[HOT_USER_ID] * 15, 800, 801],
            [*items[:40], HOT_ITEM_ID, 900, 999],
        ),
        "score_requests": [
            (i, user, item, FEED_START)
            for i, (user, item) in enumerate(
                [
                    (1, 1),
                    (1, 1),
                    (HOT_USER_ID, HOT_ITEM_ID),
                    (None, 1),
                    (1, None),
                    (800, 1),
                    (1, 900),
                ]
            )
        ],
    }


def write_edge_case_inputs(folder):
    return write_inputs(folder, **make_edge_case_tables())


def write_empty_inputs(folder):
    return write_inputs(folder)


def write_single_rating_inputs(folder):
    """Write inputs with one rating and one event that the model cannot score."""
    return write_inputs(
        folder,
        ratings=[(1, 1, 3.5, YEAR_2000_EPOCH)],
        catalogue=[(1, "Kiln (1997)", "Farce")],
        rating_feed=[(1, 2, 1, 4.0, None, FEED_START)],
    )


def write_constant_rating_inputs(folder):
    """Write inputs where every user rates every film 4.0, so all variances are zero and all rankings are tied."""
    return write_inputs(
        folder,
        ratings=[
            (user, item, 4.0, YEAR_2000_EPOCH + 400 * SECONDS_PER_DAY * (item % 3))
            for user in range(6)
            for item in range(12)
        ],
        catalogue=[(item, "Kiln (1997)", "Farce|Noir") for item in range(12)],
        rating_feed=[(i, i, i, 3.0, YEAR_2000_EPOCH, FEED_START) for i in range(4)],
    )
