"""Tests for the end-to-end jobs: the resumable study and the exploration report."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from halfstar.plans import report, study
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.store import Store
from tests.datasets import random_ratings, release, write_edge_case_inputs
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_same_table,
    run_sql,
    stop_before_commit,
    write_inputs,
)

STEPS = ("split", "tuning", "model", "evaluation")


def test_interrupted_study_resumes_and_matches_reference_sql(
    spark, store, tmp_path, monkeypatch
):
    ratings = random_ratings(600, range(40), range(20))
    ratings += ratings[:200]
    archives = [
        (1, "a.zip", release(ratings[:200])),
        (2, "b.zip", release(ratings[200:600])),
        (4, "c.zip", None),
    ]
    input_dir = write_inputs(
        tmp_path, ratings=ratings, release_archives=[*archives, (3, *archives[0][1:])]
    )

    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    scratch_paths_before = set(scratch_dir.iterdir())

    with stop_before_commit(monkeypatch, "model/000001"):
        study.archives_to_evaluation(spark, input_dir, store.root)
    study_store = study.get_study_store(store, input_dir)
    steps_store = study.get_steps_store(study_store, "landed")
    committed_versions = [
        study_store.versions("landed"),
        steps_store.versions("split"),
        steps_store.versions("tuning"),
    ]
    resumed_df = study.archives_to_evaluation(spark, input_dir, store.root)
    rerun_df = study.archives_to_evaluation(spark, input_dir, store.root)

    assert [
        study_store.versions("landed"),
        steps_store.versions("split"),
        steps_store.versions("tuning"),
    ] == committed_versions
    assert [list(steps_store.versions(step)) for step in STEPS] == [[1]] * len(STEPS)
    assert resumed_df.collect() == rerun_df.collect()
    assert set(scratch_dir.iterdir()) == scratch_paths_before
    count_columns = ["n_ratings", "n_users", "n_items"]
    assert_same_table(
        resumed_df.select(*count_columns),
        run_sql(SQL_STATEMENTS["dataset_counts"], input_dir),
    )
    assert_same_table(
        resumed_df.drop(*count_columns),
        run_sql(SQL_STATEMENTS["tune_and_evaluate"], input_dir),
    )
    assert_same_table(
        steps_store.read("tuning", "best"),
        run_sql(SQL_STATEMENTS["tune_lambda"], input_dir),
    )


def test_study_is_isolated_from_other_jobs_and_inputs_sharing_its_output_dir(
    spark, store, tmp_path
):
    ratings = random_ratings(900, range(30), range(15))
    input_dir, other_input_dir = (
        write_inputs(
            tmp_path / name,
            ratings=ratings,
            release_archives=[(1, "a.zip", release(archive_ratings))],
        )
        for name, archive_ratings in (("own", ratings[:300]), ("other", ratings[300:]))
    )
    baseline = study.archives_to_evaluation(
        spark, input_dir, str(tmp_path / "fresh")
    ).first()
    assert baseline.n_ratings == 300

    for name in (
        "tune_and_evaluate",
        "holdout_split",
        "score_pairs",
        "load_archives",
        "archives_to_evaluation",
    ):
        JOBS[name](spark, other_input_dir, store.root)
        assert tuple(
            study.archives_to_evaluation(spark, input_dir, store.root).first()
        ) == pytest.approx(tuple(baseline))


@pytest.fixture(scope="module")
def published_report(spark, tmp_path_factory):
    input_dir = write_edge_case_inputs(tmp_path_factory.mktemp("input"))
    store = Store(spark, str(tmp_path_factory.mktemp("output")))
    store.write_bundle("report", {"genre_stats": spark.range(1)})
    report.exploration_report(spark, input_dir, store.root)
    return input_dir, store


@pytest.mark.parametrize(
    "name", [name for name in report.TABLES if name in SQL_STATEMENTS]
)
def test_report_replaces_previous_version_and_matches_reference_sql(
    published_report, name
):
    input_dir, store = published_report
    assert_same_table(
        store.read("report", name), run_sql(SQL_STATEMENTS[name], input_dir)
    )
