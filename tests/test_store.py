"""Tests for publishing results and staging intermediate DataFrames."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from halfstar.session import run_concurrently
from halfstar.sources import filesystem
from halfstar.sources.scratch import (
    release,
    scratch_scope,
    get_shared_folder,
    stage,
    stage_with_metrics,
)
from halfstar.sources.store import Store
from tests.support import Stopped, collect_sorted_rows, stop_before_commit


def test_new_version_supersedes_previous_without_modifying_it(spark, store):
    first_version_df = store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(5, 6))

    assert collect_sorted_rows(store.read("numbers")) == [(5,)]
    assert collect_sorted_rows(first_version_df) == [(0,), (1,)]
    assert collect_sorted_rows(store.read_all("numbers")) == [(0,), (1,), (5,)]


def test_uncommitted_or_rejected_bundle_is_never_read(spark, store, monkeypatch):
    def reject(part):
        raise ValueError(f"{part.count()} rows are too many")

    store.write_bundle("result", {"part": spark.range(1)})
    with stop_before_commit(monkeypatch, "result/000002"):
        store.write_bundle("result", {"part": spark.range(2)})
    with pytest.raises(ValueError, match="3 rows"):
        store.write_bundle("result", {"part": lambda: spark.range(3)}, check=reject)

    assert collect_sorted_rows(store.read("result", "part")) == [(0,)]


def test_versions_are_ordered_numerically_under_path_with_special_characters(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "films, series"))
    for version in (0, 7, 7, 1_000_000):
        store.write("numbers", spark.range(version, version + 1), version)

    assert store.latest("numbers") == 1_000_000
    assert list(store.versions("numbers", since=1)) == [7, 1_000_000]
    assert collect_sorted_rows(store.read_all("numbers")) == [(0,), (7,), (1_000_000,)]


def test_reading_missing_result_raises_unless_schema_is_given(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
    assert store.read_all("nothing", schema="id BIGINT").isEmpty()


def test_staged_data_and_default_store_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    staged_df, metrics = stage_with_metrics(spark.range(4), total="sum(id)")

    assert metrics == {"total": 6}
    assert all(shared_dir in path for path in staged_df.inputFiles())
    assert Path(Store.at(spark, None).root).parent == Path(shared_dir)


def test_release_deletes_only_tables_staged_in_current_run(spark, store):
    staged_df = stage(spark.range(4))
    published_df = store.write("kept", spark.range(4))
    staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    release(staged_df.select("id"), published_df)
    assert staging_dir.exists() and published_df.count() == 4

    release(staged_df, staged_df)
    assert not staging_dir.exists()
    with pytest.raises(ValueError, match="temporary folder"):
        filesystem.remove_temporary(spark, f"{store.root}/kept")


def test_scratch_scope_deletes_its_staged_tables_unless_kept(spark):
    def stage_table():
        df = stage(spark.range(2))
        return df, Path(urlparse(df.inputFiles()[0]).path)

    unscoped_df, unscoped_file = stage_table()
    with pytest.raises(Stopped), scratch_scope(spark):
        with scratch_scope(spark) as keep:
            (_, intermediate_file), (result_df, result_file) = (
                stage_table(),
                stage_table(),
            )
            assert keep(result_df) is result_df and keep(unscoped_df) is unscoped_df
        assert result_df.count() == 2 and not intermediate_file.exists()
        raise Stopped
    assert unscoped_file.exists() and not result_file.exists()


def test_scratch_scope_applies_to_concurrent_actions(spark):
    with scratch_scope(spark) as keep:
        intermediate_df, result_df = run_concurrently(
            spark, [lambda: stage(spark.range(2))] * 2
        )
        intermediate_file = Path(urlparse(intermediate_df.inputFiles()[0]).path)
        keep(result_df)
    assert result_df.count() == 2 and not intermediate_file.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
