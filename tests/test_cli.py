"""Tests for the command-line interface."""

import csv

from halfstar.cli import main
from tests.datasets import release
from tests.support import JOBS, collect_sorted_rows


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_raw_files_can_be_loaded_explored_and_exported(spark, store, tmp_path):
    raw_files = {
        "ratings": "1::10::4::5\n2::10::3::6\nheader\n",
        "catalogue": '10:: "Q", II (1995)::A\n',
    }
    for table_name, content in raw_files.items():
        (tmp_path / table_name).write_text(content)
        export_path = str(tmp_path / "tables" / f"{table_name}.parquet")
        main(
            [
                "files",
                table_name,
                str(tmp_path / table_name),
                "--output",
                store.root,
                "--export",
                export_path,
            ],
            spark,
        )

    options = [
        "--input",
        str(tmp_path / "tables"),
        "--export",
        str(tmp_path / "top"),
        "--format",
        "csv",
    ]
    main(["run", "most_rated_items", *options], spark)

    (csv_path,) = (tmp_path / "top").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["place", "item_id", "title", "n"],
        ["1", "10", ' "Q", II (1995)', "2"],
    ]


def test_archive_directory_ingestion_is_idempotent(spark, store, tmp_path, capsys):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "first.zip").write_bytes(release([(1, 2, 3.0, 4)]))
    for _ in range(2):
        main(["files", "archives", str(download_dir), "--output", store.root], spark)

    assert "Film 2 (1999)" in capsys.readouterr().out
    assert [
        row[1:5] for row in collect_sorted_rows(store.read_all("releases", "ratings"))
    ] == [(1, 2, 3.0, 4)]
