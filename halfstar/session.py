"""SparkSession creation and utilities for working with a caller-owned session."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Sorting or grouping this many narrow rows takes about 100 MB of memory per task.
ROWS_PER_TASK = 1_000_000

# These settings only affect performance and output readability, not results.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # 1 MB of Parquet holds over 100,000 ratings, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _DEFAULT_CONFIG)
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset in local mode."""
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(config_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))


def estimate_partitions(
    spark: SparkSession, n_rows: float, at_least: int | None = None
) -> int:
    """Estimate the partition count for ``n_rows`` narrow rows so that each partition fits in memory.

    ``at_least`` is the lower bound and defaults to the shuffle partition count.
    """
    return max(
        at_least or get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK)
    )


def small_input_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to 8 MB partitions. Spark's 128 MB default holds too many ratings to sort or group."""
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return defaults(spark, dict.fromkeys(config_keys, "8m"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Submit independent Spark actions concurrently, in the caller's context, and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
