"""Versioned Parquet storage for job outputs.

Every write goes to a new version folder, ``<root>/<name>/<version>-<attempt>/``, and is committed only
once its success marker exists. Readers therefore never see partial output, a rerun supersedes
the earlier run without modifying it, and an interrupted job can tell which of its steps completed.
Nothing is ever overwritten or deleted; expiring superseded versions is left to the folder's owner.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import create_small_dataframe, run_concurrently
from halfstar.sources import filesystem
from halfstar.sources.scratch import get_shared_folder

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")

Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


@dataclass(frozen=True)
class Store:
    """A folder of named datasets. Each is a single Parquet table or a bundle of tables committed atomically."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output: str | None) -> Store:
        """Return the store at ``output``, or a new one in the shared folder if no location is given."""
        return cls(
            spark,
            str(
                output
                or f"{get_shared_folder(spark)}/halfstar-output-{uuid.uuid4().hex}"
            ),
        )

    def within(self, subfolder: str) -> Store:
        """Return a store rooted at ``subfolder``, to avoid name collisions with other jobs."""
        return Store(self.spark, f"{self.root}/{subfolder}")

    def versions(self, name: str, since: int = 0) -> dict[int, str]:
        """Map each committed version of ``name`` from ``since`` onward to its folder, oldest first."""
        return dict(sorted(self._finished(name, since)))

    def latest(self, name: str) -> int | None:
        """Return the latest committed version number of ``name``, or None if there is none."""
        return next((version for version, _ in self._finished(name)), None)

    def stamp(self, name: str) -> str:
        """Return the ID of the latest committed version of ``name``. Unlike its number, it is unique per write."""
        return self._latest_folder(name).rpartition("/")[2]

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return self.latest(name) is not None

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given ``version`` of ``name`` (the next one by default) and read it back."""
        return self._write(df, self._new_folder(name, version))

    def write_bundle(
        self,
        name: str,
        tables: Tables,
        version: int | None = None,
        check: Callable[..., None] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently as one version, and read them back.

        A table may be passed as a callable so that it is also built concurrently.
        ``check`` receives the written tables as keyword arguments; if it raises, the version is not committed.
        """
        with self.new_version(name, version) as folder:
            write_tasks = (
                partial(self._write, table, f"{folder}/{part}")
                for part, table in tables.items()
            )
            written_tables = dict(
                zip(tables, run_concurrently(self.spark, write_tasks), strict=True)
            )
            if check:
                check(**written_tables)
        return written_tables

    @contextmanager
    def new_version(self, name: str, version: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        folder = self._new_folder(name, version)
        yield folder
        filesystem.mark_completed(self.spark, folder)

    def read(self, name: str, part: str = "") -> DataFrame:
        """Read the latest version of a table, or of one ``part`` of a bundle."""
        return self.spark.read.parquet(f"{self._latest_folder(name)}/{part}")

    def read_bundle(
        self, name: str, schemas: Mapping[str, str]
    ) -> dict[str, DataFrame]:
        """Read several parts of the latest version of a bundle, each with its declared schema."""
        folder = self._latest_folder(name)
        return {
            part: self.spark.read.schema(schema).parquet(f"{folder}/{part}")
            for part, schema in schemas.items()
        }

    def read_all(
        self, name: str, part: str = "", schema: str | None = None, since: int = 0
    ) -> DataFrame:
        """Read all versions from ``since`` onward, for datasets where each version appends a batch.

        If there are none, return an empty DataFrame when ``schema`` is given, and raise otherwise.
        """
        paths = [f"{folder}/{part}" for folder in self.versions(name, since).values()]
        if paths:
            return self.spark.read.load(paths, "parquet", schema)
        if schema is None:
            raise self._missing(name)
        return create_small_dataframe(self.spark, [], schema)

    def _finished(self, name: str, since: int = 0) -> Iterator[tuple[int, str]]:
        """Yield committed versions and their folders, newest first.

        Success markers are checked lazily because a stream can have many versions.
        """
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, f"{self.root}/{name}"),
        )
        attempts = [
            (int(match[1]), f"{self.root}/{name}/{match[0]}")
            for match in matches
            if match
        ]
        for version, folder in sorted(attempts, reverse=True):
            if version >= since and filesystem.has_success_marker(self.spark, folder):
                yield version, folder

    def _latest_folder(self, name: str) -> str:
        for _, folder in self._finished(name):
            return folder
        raise self._missing(name)

    def _missing(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(f"{self.root} holds no finished version of {name}")

    def _new_folder(self, name: str, version: int | None) -> str:
        if version is None:
            version = (self.latest(name) or 0) + 1
        return f"{self.root}/{name}/{version:06d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, table: DataFrame | Callable[[], DataFrame], path: str
    ) -> DataFrame:
        df = table if isinstance(table, DataFrame) else table()
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
