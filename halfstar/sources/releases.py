"""Incremental ingestion of releases, where a newer valid download supersedes the previous one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.archives import LANDED_SCHEMA, extract_archives
from halfstar.sources.scratch import stage_with_metrics
from halfstar.sources.store import Store

_DOWNLOADS_SCHEMA = "archive_id BIGINT, file_name STRING, status STRING"


@dataclass(frozen=True)
class ReleaseStore:
    """Stores the ratings from the latest valid download of each release, keyed by ``file_name``.

    Each run commits the ratings and quarantined records of its new downloads together with ``downloads``, which
    tracks the ``status`` of every download so far: current, superseded or unusable. A release is therefore
    replaced atomically, even if a run is interrupted, and the rows of other releases are never rewritten.

    A higher ``archive_id`` means a more recent download. With ``follows_folder``, ids are unordered; each run's
    input is a snapshot of the current files and takes precedence over earlier downloads.
    """

    store: Store
    follows_folder: bool = False
    name: str = "releases"

    def land(self, archives: DataFrame) -> DataFrame:
        """Ingest the downloads that no committed run has processed, and return ``ratings``."""
        existing = self.downloads()
        tables = extract_archives(
            join_lookups(
                archives,
                Lookup.measured(existing.select("archive_id"), "archive_id"),
                how="left_anti",
            )
        )
        faults = tables["quarantined_archives"].select("archive_id", "fault")
        incoming = tables.pop("archives").join(faults, "archive_id", "left")
        combined = existing.union(
            incoming.selectExpr(
                "archive_id", "file_name", "IF(fault IS NULL, 'sound', 'broken')"
            )
        )
        downloads, metrics = stage_with_metrics(
            self._judge(combined, archives), n_changed="count_if(status != previous)"
        )
        if metrics["n_changed"] or not self.store.has(self.name):
            self.store.write_bundle(
                self.name, {**tables, "downloads": downloads.drop("previous")}
            )
        return self.ratings()

    def downloads(self) -> DataFrame:
        """Return ``archive_id, file_name, status`` for each download as of the latest committed run."""
        return self.store.read_all(
            self.name,
            "downloads",
            _DOWNLOADS_SCHEMA,
            since=self.store.latest(self.name) or 0,
        )

    def ratings(self) -> DataFrame:
        """Return the ratings from the current downloads, with their ``file_name``."""
        all_ratings = self.store.read_all(self.name, "ratings", LANDED_SCHEMA)
        current = Lookup.measured(
            self.downloads().filter("status = 'current'").drop("status"), "archive_id"
        )
        return join_lookups(all_ratings, current, how="inner").select(
            "file_name", *all_ratings.columns
        )

    def _judge(self, downloads: DataFrame, archives: DataFrame) -> DataFrame:
        """Recompute each download's ``status``, keeping the old value in ``previous``."""
        downloads = downloads.withColumnRenamed("status", "previous")
        recency_key = "struct(archive_id)"
        if self.follows_folder:
            downloads = downloads.join(
                archives.selectExpr("archive_id", "true AS is_there"),
                "archive_id",
                "left",
            )
            recency_key = "struct(is_there, previous = 'current', archive_id)"
        is_usable = "previous NOT IN ('broken', 'unusable')"
        latest = (
            downloads.filter(is_usable)
            .groupBy("file_name")
            .agg(expr(f"max({recency_key}).archive_id AS latest"))
        )
        status_expr = f"CASE WHEN archive_id = latest THEN 'current' WHEN {is_usable} THEN 'superseded' ELSE 'unusable' END"
        return downloads.join(latest, "file_name", "left").selectExpr(
            "archive_id", "file_name", f"{status_expr} AS status", "previous"
        )
