"""Write a stream to a store with exactly-once semantics.

Spark's checkpoint records the input of every batch ID, and each micro-batch is published with its ID
as the version number. If a committed batch is replayed after a crash, the write is skipped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.session import defaults, get_shuffle_partitions
from halfstar.sources.store import Store

BatchWriter = Callable[[DataFrame, int], None]

# Event IDs are never evicted from state, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONFIG_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default it processes all available data and stops.

    With an ``interval`` such as ``"1 minute"``, it keeps running until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    publish: BatchWriter,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``publish(batch_df, batch_id)`` for each micro-batch that is not already committed.

    The last write in ``publish`` must be version ``batch_id`` of ``name``.
    """

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in store.versions(name, since=batch_id):
            _drain_batch(batch_df)
        else:
            publish(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(publish_once)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    settings = {
        **_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(store.spark)),
    }
    # Apply these defaults to the session only until the query has started and copied the config.
    with _CONFIG_LOCK, defaults(store.spark, settings):
        query = writer.option(
            "checkpointLocation", f"{store.root}/_checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def on_cached_batch(publish: BatchWriter) -> BatchWriter:
    """Wrap ``publish`` to cache and materialize each micro-batch first.

    This updates streaming state exactly once, even if a join reads the batch twice or not at all.
    """

    def cache_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        try:
            _drain_batch(batch_df.persist())
            publish(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return cache_and_publish


def _drain_batch(batch_df: DataFrame) -> None:
    """Force evaluation of the batch, since stateful operators commit their state only once it is fully read."""
    batch_df.write.format("noop").mode("append").save()
