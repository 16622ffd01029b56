"""Tests for ingesting re-downloaded releases from a table and from a directory. The corrupt archives are synthetic."""

import pytest

from halfstar.plans import ingest
from halfstar.session import create_small_dataframe
from halfstar.sources.archives import read_archives
from halfstar.sources.releases import ReleaseStore
from halfstar.sources.tables import SCHEMAS
from tests.datasets import random_ratings, release
from tests.support import (
    collect_sorted_rows,
    session_settings,
    stop_before_commit,
    write_inputs,
)


def make_release_for_users(*user_ids):
    return release([(user_id, 1, 4.0, 1) for user_id in user_ids])


DOWNLOADS = [
    (1, "a.zip", make_release_for_users(10, 11)),
    (2, "b.zip", None),
    (3, "A.ZIP", make_release_for_users(10, 11)),
    (4, "a.zip", make_release_for_users(12, 12)),
    (5, "a.zip", make_release_for_users(13)[:-30]),
    (6, "b.zip", make_release_for_users(14)),
    (7, "c", make_release_for_users(15)),
    (8, "c", make_release_for_users()),
    (9, "d.zip", b"<html>Gone</html>"),
]
EXPECTED_CURRENT_ROWS = [
    ("A.ZIP", 3, 10),
    ("A.ZIP", 3, 11),
    ("a.zip", 4, 12),
    ("a.zip", 4, 12),
    ("b.zip", 6, 14),
]
EXPECTED_STATUSES = "superseded unusable current current unusable current superseded current unusable".split()


@pytest.mark.parametrize(
    "runs",
    [[range(9)], [[7, 4, 3], [], [0, 3, 6], [1, 2, 5, 8]]],
    ids=["at_once", "backwards"],
)
def test_latest_valid_download_is_current_regardless_of_ingest_order(
    spark, store, no_broadcasts, runs
):
    release_store = ReleaseStore(store)
    for run in runs:
        ratings_df = release_store.land(
            create_small_dataframe(
                spark, [DOWNLOADS[i] for i in run], SCHEMAS["release_archives"]
            )
        )

    assert [row[:3] for row in collect_sorted_rows(ratings_df)] == EXPECTED_CURRENT_ROWS
    assert [
        status for *_, status in collect_sorted_rows(release_store.downloads())
    ] == EXPECTED_STATUSES


def test_interrupted_reload_resumes_and_is_idempotent(
    spark, store, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path, release_archives=DOWNLOADS)
    with stop_before_commit(monkeypatch, "releases/000002"):
        ingest.reload_releases(spark, input_dir, store.root)
    assert {row.archive_id for row in ReleaseStore(store).ratings().collect()} == {
        1,
        3,
        7,
    }

    for _ in range(2):
        ratings_df = ingest.reload_releases(spark, input_dir, store.root)
        assert collect_sorted_rows(ratings_df) == [
            (*row, 1, 4.0, 1, "Film 1 (1999)", "Farce") for row in EXPECTED_CURRENT_ROWS
        ]
    assert list(store.versions("releases")) == [1, 2]
    assert [
        row[0]
        for row in collect_sorted_rows(
            store.read_all("releases", "quarantined_archives")
        )
    ] == [2, 5, 9]


def test_overwritten_file_resolves_to_its_latest_valid_content(spark, store, tmp_path):
    (download_dir := tmp_path / "downloads").mkdir()
    (download_dir / "B.ZIP").write_bytes(make_release_for_users(9))
    first_archive = make_release_for_users(1, 2)
    second_archive = make_release_for_users(3)
    steps = [
        (first_archive[:-30], [9]),
        (first_archive, [1, 2, 9]),
        (first_archive, [1, 2, 9]),
    ]
    steps += [(second_archive, [3, 9]), (b"?", [3, 9]), (first_archive, [1, 2, 9])]
    for content, expected_users in steps:
        (download_dir / "a.zip").write_bytes(content)
        ratings_df = ingest.land_folder(read_archives(spark, str(download_dir)), store)
        assert sorted(row.user_id for row in ratings_df.collect()) == expected_users
    assert len(store.versions("releases")) == len(steps) - 1


def test_skipped_files_are_quarantined_without_failing_ingest(spark, store, tmp_path):
    (download_dir := tmp_path / "downloads").mkdir()
    oversized_archive = release(random_ratings(3000, range(1000), range(50)))
    for name, content in {
        "a.zip": make_release_for_users(1),
        "huge.zip": oversized_archive,
        "notes.txt": b"hello",
    }.items():
        (download_dir / name).write_bytes(content)

    # With this setting, reading the oversized archive would fail in Spark just as reading a 2 GB file does.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        assert (
            ingest.land_folder(
                read_archives(spark, str(download_dir), max_bytes=5000), store
            ).count()
            == 1
        )
    quarantined_rows = store.read_all("releases", "quarantined_archives").collect()
    reasons_by_file = {
        row.file_name.rpartition("/")[2]: row.fault for row in quarantined_rows
    }
    assert reasons_by_file == {"huge.zip": "too_large", "notes.txt": "not_named_zip"}
