"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"

_temporary_folders: set[str] = set()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch the listing as a single "{path,path}" string to avoid one JVM call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    return re.findall(
        r"/([^/,]+)(?:,|}$)",
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths),
    )


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    fs, marker = _resolve_hadoop_path(spark, f"{folder}/{MARKER}")
    return fs.exists(marker)


def mark_completed(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to ``folder``."""
    fs, marker = _resolve_hadoop_path(spark, f"{folder}/{MARKER}")
    fs.create(marker).close()


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, which must not already exist, and register it for deletion on application exit."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _temporary_folders.add(folder)


def remove_temporary(spark: SparkSession, location: str) -> None:
    """Recursively delete a direct child of a folder that ``make_temporary_folder`` created in this process."""
    if location.rpartition("/")[0] not in _temporary_folders:
        raise ValueError(f"{location} is not in a temporary folder of this run")
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
