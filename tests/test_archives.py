"""Tests for extracting and ingesting ZIP releases. The corrupt archives are synthetic."""

import io
import re
import zipfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from halfstar.plans import ingest
from halfstar.session import create_small_dataframe
from halfstar.sources import archives
from halfstar.sources.archives import extract_archives
from halfstar.sources.tables import SCHEMAS
from tests.datasets import release, make_zip
from tests.support import collect_sorted_rows, stop_before_commit


def make_archives_df(spark, contents):
    rows = [
        (archive_id, "release.zip", content)
        for archive_id, content in enumerate(contents, start=1)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["release_archives"])


def test_members_are_extracted_decoded_and_joined_per_archive(spark):
    first_zip = make_zip(
        [
            (
                "x/y/movies.dat",
                b"1::Caf\xff (1990)::A\r2::Twice::B\r\n2::Again::C\nnot a film\n",
            ),
            ("x/old_ratings.dat", "9::9::5::9"),
            ("ratings.dat", "7::1::4::5\r\n7::2::3::\r\r7::3::2::6"),
        ]
    )
    tables = extract_archives(
        make_archives_df(spark, [first_zip, release([(8, 3, 1.0, 2)])])
    )

    assert collect_sorted_rows(tables["ratings"]) == [
        (1, 7, 1, 4.0, 5, "Caf� (1990)", "A"),
        (1, 7, 2, 3.0, None, "Again", "C"),
        (1, 7, 2, 3.0, None, "Twice", "B"),
        (1, 7, 3, 2.0, 6, None, None),
        (2, 8, 3, 1.0, 2, "Film 3 (1999)", "Farce"),
    ]
    assert collect_sorted_rows(tables["quarantined_lines"]) == [
        (1, "movies.dat", "not a film", "bad_id"),
        (1, "ratings.dat", "", "blank"),
    ]


def test_invalid_archives_yield_no_rows_and_are_quarantined_with_reason(spark):
    members = [("ratings.dat", "1::2::3::4"), ("movies.dat", "2::Kiln::A")]
    valid_zip = make_zip(members, zipfile.ZIP_STORED)
    cases = [
        (None, "not_downloaded"),
        (b"<html>Not found</html>", "not_a_zip"),
        (valid_zip[:-30], "not_a_zip"),
        (make_zip([("notes.txt", "hello"), *members])[10:], "not_a_zip"),
        (make_zip(members[:1]), "missing_member"),
        (make_zip([*members, ("copy/ratings.dat", "")]), "repeated_member"),
        (valid_zip.replace(b"Kiln", b"Kilt"), "damaged_member"),
    ]
    tables = extract_archives(
        make_archives_df(spark, [content for content, _ in cases])
    )

    assert tables["ratings"].isEmpty()
    assert [
        reason for *_, reason in collect_sorted_rows(tables["quarantined_archives"])
    ] == [reason for _, reason in cases]


def test_chunked_read_of_large_member_preserves_all_rows(spark):
    ratings = [(user, user % 7, 3.5, 10**9 + user) for user in range(30_000)]
    tables = extract_archives(make_archives_df(spark, [release(ratings)]))

    assert (
        collect_sorted_rows(
            tables["ratings"].select("user_id", "item_id", "rating", "rated_epoch")
        )
        == ratings
    )
    assert tables["quarantined_lines"].isEmpty()


def test_lines_emitted_before_checksum_failure_are_discarded(spark, monkeypatch):
    monkeypatch.setattr(archives, "_CHUNKS_PER_BATCH", 1)
    members = [
        ("ratings.dat", "1::2::3::4\nbad line\n" * 20_000),
        ("movies.dat", "2::Kiln::A"),
    ]
    corrupt_zip = make_zip(members, zipfile.ZIP_STORED).replace(b"Kiln", b"Kilt")
    tables = extract_archives(
        make_archives_df(spark, [corrupt_zip, release([(8, 3, 1.0, 2)])])
    )

    assert [row[:2] for row in collect_sorted_rows(tables["ratings"])] == [(2, 8)]
    assert tables["quarantined_lines"].isEmpty()
    assert collect_sorted_rows(tables["quarantined_archives"]) == [
        (1, "release.zip", "damaged_member")
    ]


def test_ingestion_is_idempotent_after_interrupted_run(spark, store, monkeypatch):
    contents = [release([(1, 1, 4.0, 1)]), None, release([(1, 1, 4.0, 1)])]
    ingest.land_archives(make_archives_df(spark, contents[:2]), store)
    with stop_before_commit(monkeypatch, "landed/000002"):
        ingest.land_archives(make_archives_df(spark, contents), store)

    for _ in range(2):
        landed_df = ingest.land_archives(make_archives_df(spark, contents), store)
    assert collect_sorted_rows(landed_df.select("archive_id")) == [(1,), (3,)]
    assert collect_sorted_rows(store.read_all("landed", "quarantined_archives")) == [
        (2, "release.zip", "not_downloaded")
    ]
    assert list(store.versions("landed")) == [1, 2]


def test_loaded_sample_archives_match_reference_parser(spark, sample_dir):
    expected = Counter()
    for archive in pq.read_table(f"{sample_dir}/release_archives.parquet").to_pylist():
        expected.update(
            (archive["archive_id"], *row)
            for row in reference_parse_archive(archive["zip_bytes"])
        )

    assert expected
    assert (
        Counter(collect_sorted_rows(ingest.load_archives(spark, sample_dir)))
        == expected
    )


def reference_parse_archive(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name.split("/")[-1]: name for name in archive.namelist()}
        rating_lines, movie_lines = (
            archive.read(members[name]).splitlines()
            for name in ("ratings.dat", "movies.dat")
        )
    except (zipfile.BadZipFile, KeyError):
        return
    is_valid_id = re.compile("[0-9]{1,18}").fullmatch
    catalogue = defaultdict(list)
    for line in movie_lines:
        item, title, genres = [*line.decode(errors="replace").split("::", 2), "", ""][
            :3
        ]
        if is_valid_id(item.strip(" ")):
            catalogue[int(item)].append((title, genres))
    for line in rating_lines:
        fields = [
            field.strip(" ") for field in line.decode(errors="replace").split("::")
        ]
        if len(fields) != 4:
            continue
        user, item, rating, epoch = fields
        is_valid_rating = re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating) and 2 * float(
            rating
        ) in range(1, 11)
        if (
            is_valid_id(user)
            and is_valid_id(item)
            and is_valid_rating
            and (not epoch or is_valid_id(epoch))
        ):
            for movie in catalogue[int(item)] or [(None, None)]:
                yield int(user), int(item), float(rating), (
                    int(epoch) if epoch else None
                ), *movie
