"""Streams end in the same tables whatever the batches, the order and the crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.session import create_small_dataframe
from halfstar.sources.store import Store
from halfstar.streaming import jobs
from halfstar.streaming.runner import Pace
from halfstar.streaming.upserts import UpsertTable
from tests.datasets import FEED_START, make_edge_case_tables
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    Stopped,
    add_input_file,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    session_settings,
    get_shuffled_columns,
    stop_before_commit,
    write_inputs,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]
)
def test_a_crash_between_writing_and_checkpointing_loses_and_doubles_nothing(
    spark, store, tmp_path, monkeypatch, name
):
    source = "rating_lines" if name == "stream_load_ratings" else "rating_feed"
    tables = make_edge_case_tables()
    folder = write_inputs(tmp_path, **{**tables, source: tables[source][::2]})
    run_stream = jobs.run_stream

    def crashing(stream, into, result, publish, *arguments, **options):
        def publish_and_stop(batch, number):
            publish(batch, number)
            raise Stopped

        run_stream(stream, into, result, publish_and_stop, *arguments, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(jobs, "run_stream", crashing)
        JOBS[name](spark, folder, store.root)

    add_input_file(folder, source, tables[source][1::2])
    assert_same_table(
        JOBS[name](spark, folder, store.root, ONE_FILE_PER_BATCH),
        run_sql(SQL_STATEMENTS[name], folder),
    )


def test_a_late_event_corrects_its_stored_day_and_a_copy_does_not(
    spark, store, tmp_path
):
    given = int(FEED_START.timestamp())
    on_time = (1, 1, 1, 4.0, given, FEED_START)
    late = (2, 1, 1, 2.0, given, FEED_START.replace(year=2011))
    folder = write_inputs(tmp_path, rating_feed=[on_time])
    assert collect_sorted_rows(jobs.stream_daily_volume(spark, folder, store.root)) == [
        (FEED_START.date(), 1, 4.0, 0)
    ]

    add_input_file(folder, "rating_feed", [late, on_time])
    assert collect_sorted_rows(jobs.stream_daily_volume(spark, folder, store.root)) == [
        (FEED_START.date(), 2, 3.0, 1)
    ]


def test_a_crash_between_quarantine_and_upsert_quarantines_once(
    spark, store, tmp_path, monkeypatch
):
    feed = [
        (1, 1, 1, 1.0, 5, FEED_START),
        (2, 1, 2, 3.7, 5, FEED_START),
        (3, None, 2, 3.0, 5, FEED_START),
    ]
    folder = write_inputs(tmp_path, ratings=[(1, 1, 4.0, 9)], rating_feed=feed)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(UpsertTable, "upsert", stop)
        jobs.stream_upsert_ratings(spark, folder, store.root)

    assert collect_sorted_rows(
        jobs.stream_upsert_ratings(spark, folder, store.root)
    ) == [(1, 1, 4.0, 9, None)]
    quarantined = store.read_all("quarantined_events").select("event_id", "fault")
    assert collect_sorted_rows(quarantined) == [(2, "bad_rating"), (3, "missing_id")]


def test_a_stream_with_an_interval_keeps_taking_new_files(spark, store, tmp_path):
    folder = write_inputs(tmp_path, rating_lines=[(1, "a.dat", "1::2::3::4")])

    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while number not in store.versions("streamed_ratings"):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            jobs.stream_load_ratings,
            spark,
            folder,
            store.root,
            Pace(interval="1 second"),
        )
        try:
            wait_for_batch(0)
            add_input_file(folder, "rating_lines", [(2, "b.dat", "5::6::1::")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(running.result()) == [
        (1, 1, 2, 3.0, 4),
        (2, 5, 6, 1.0, None),
    ]


def test_compacting_batches_changes_no_read(spark, tmp_path):
    table = UpsertTable(
        Store(spark, str(tmp_path)),
        "table",
        "key INT, value INT",
        ["key"],
        compact_after=2,
    )
    expected = {}
    for number, changes in enumerate([{1: 9, 2: 9}, {1: 8}, {3: 7}, {2: 6}, {3: 5}]):
        table.upsert(
            create_small_dataframe(spark, list(changes.items()), table.schema), number
        )
        expected |= changes
        assert dict(table.read().collect()) == expected

    table.upsert(create_small_dataframe(spark, [(1, 0)], table.schema), 4)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert list(table.store.versions(table.compacted)) == [2, 4]


def get_input_files(frame):
    return {
        name for (name,) in frame.selectExpr("input_file_name()").distinct().collect()
    }


def test_compaction_rewrites_only_touched_buckets_and_reads_need_no_shuffle(
    spark, store, monkeypatch, no_broadcasts
):
    table = UpsertTable(store, "table", "key BIGINT, value BIGINT", ["key"])
    table.start_with(spark.range(1000).selectExpr("id AS key", "0L AS value"))
    files = get_input_files(table.read())
    change = create_small_dataframe(spark, [(7, 1)], table.schema)
    table.upsert(change, 0)
    with stop_before_commit(monkeypatch, "compacted/000001"):
        table.compact()

    current = table.read()
    assert collect_sorted_rows(current) == [(key, int(key == 7)) for key in range(1000)]
    assert get_shuffled_columns(current) == []
    live = get_input_files(current)
    assert (len(files), len(files - live)) == (table.n_buckets, 1)
    assert len(get_input_files(table.read(near=change))) == 1
    assert collect_sorted_rows(table.add_to(change)) == [(7, 2)]

    # The superseded file and that of the stopped attempt are spoiled on purpose: a read must not even open them.
    stale = [
        file
        for file in Path(table.path).rglob("*.parquet")
        if not any(str(file) in name for name in live)
    ]
    for file in stale:
        file.write_bytes(b"not Parquet")
    assert len(stale) == 2 and len(table.read().collect()) == 1000


def test_a_table_keeps_its_buckets_when_a_later_session_has_other_partitions(
    spark, store
):
    for number, (n_rows, n_partitions) in enumerate([(50, "3"), (95, "5")]):
        table = UpsertTable(
            store, "table", "key BIGINT, value BIGINT", ["key"], compact_after=1
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            table.upsert(
                spark.range(n_rows).selectExpr("id AS key", f"{number}L AS value"),
                999_998 + number,
            )
    assert collect_sorted_rows(table.read()) == [(key, 1) for key in range(95)]
    assert len(get_input_files(table.read())) == 3


def test_a_table_may_start_empty(spark, store):
    table = UpsertTable(
        store, "table", "key BIGINT, value BIGINT", ["key"], compact_after=1
    )
    table.start_with(create_small_dataframe(spark, [], table.schema))
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_small_dataframe(spark, [(1, 2)], table.schema), 0)
    assert collect_sorted_rows(table.read()) == [(1, 2)]
