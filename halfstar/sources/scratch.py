"""Staging of intermediate tables on the cluster's shared storage.

Staging writes a DataFrame as Parquet under ``spark.checkpoint.dir`` and reads it back. This truncates
its lineage and lets multiple consumers reuse the result, which also survives executor loss.
Upstream shuffle files are cleaned up as soon as the staged table is written.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.session import defaults, is_local
from halfstar.sources import filesystem

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_paths: ContextVar[set[str]] = ContextVar("scope_paths")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _create_scratch_folder(spark, Path(tempfile.gettempdir()).as_uri())


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this session's scratch folder on shared storage."""
    return (
        f"{_create_scratch_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    )


def stage(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    _scope_paths.get(set()).add(path)
    with defaults(spark, _SHUFFLE_CLEANUP_CONFIG):
        frame.write.parquet(path)
    staged = spark.read.schema(frame.schema).parquet(path)
    _staged_paths[staged] = path
    return staged


def release(*frames: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``stage``, which must not be read again. Others are ignored."""
    for frame in frames:
        if path := _staged_paths.pop(frame, None):
            filesystem.remove_temporary(frame.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables this thread staged within the block, including via ``run_concurrently``.

    Yields a ``keep`` function that transfers a staged table to the parent scope and returns it.
    """
    parent_paths = _scope_paths.get(set())
    owned_paths = set()

    def keep(frame: DataFrame) -> DataFrame:
        if (path := _staged_paths.get(frame)) in owned_paths:
            owned_paths.remove(path)
            parent_paths.add(path)
        return frame

    token = _scope_paths.set(owned_paths)
    try:
        yield keep
    finally:
        _scope_paths.reset(token)
        for path in owned_paths:
            filesystem.remove_temporary(spark, path)


def stage_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``frame`` and evaluate the named SQL aggregates over it in the same pass."""
    observation = Observation()
    fields = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
    staged = stage(frame.observe(observation, F.expr(f"struct({fields}) AS totals")))
    return staged, observation.get["totals"].asDict()


@cache
def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder for this session's intermediate tables. It is deleted on application exit."""
    folder = f"{parent}/halfstar-scratch-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder
