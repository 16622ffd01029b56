"""A keyed Parquet table for streaming upserts, whose write cost scales with batch size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from halfstar.operators.joins import Lookup, join_lookups, find_hot_keys
from halfstar.session import (
    create_small_dataframe,
    estimate_partitions,
    get_shuffle_partitions,
)
from halfstar.sources.store import Store

BATCH_NUMBER_COLUMN = "_batch"

_PARTITION_SCHEMA = "version STRING, key_bucket BIGINT"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: a Parquet base table partitioned by version and key hash, plus one delta per batch.

    For each key, the row with the highest ``precedence`` values is kept (nulls sort lowest); by default, the
    one from the latest batch. Compaction runs when ``compact_after`` batches are pending or their keys are too
    many to broadcast, and appends a new version of only the affected buckets. Reads filter on the partition
    columns and never shuffle the base table.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = (BATCH_NUMBER_COLUMN,)
    compact_after: int = 16

    @property
    def batches(self) -> str:
        """The name of the store dataset that holds one version per upserted batch."""
        return f"{self.name}/batches"

    @property
    def compacted(self) -> str:
        """The name of the compaction log in the store. Version ``n`` marks all batches before ``n`` as compacted."""
        return f"{self.name}/compacted"

    @property
    def path(self) -> str:
        """The path of the partitioned base table."""
        return f"{self.store.root}/{self.name}/rows"

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count. As with streaming state, it is fixed at the first run's number of shuffle partitions."""
        settings_name = f"{self.name}/settings"
        spark = self.store.spark
        if self.store.has(settings_name):
            return self.store.read(settings_name).first().n_buckets
        self.store.write(
            settings_name,
            create_small_dataframe(
                spark, [(get_shuffle_partitions(spark),)], "n_buckets BIGINT"
            ),
        )
        return get_shuffle_partitions(spark)

    def start_with(self, df: DataFrame) -> None:
        """Initialize the base table from ``df``, deduplicated by key, unless it already exists."""
        if not self.store.has(self.compacted):
            self._append(
                df.selectExpr("*", f"bigint(NULL) AS {BATCH_NUMBER_COLUMN}"),
                next_batch=0,
            )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have one row per key. Idempotent for a given ``batch_id``."""
        if batch_id not in self.store.versions(self.batches, since=batch_id):
            self.store.write(
                self.batches,
                df.selectExpr("*", f"{batch_id:d}L AS {BATCH_NUMBER_COLUMN}"),
                batch_id,
            )
        if (
            batch_id + 1 - (self.store.latest(self.compacted) or 0)
            >= self.compact_after
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the pending batches into the affected buckets. Other buckets are not rewritten."""
        pending_ids, changes = self._recent_batches()
        if pending_ids:
            self._append(
                self._buckets(near=changes).union(changes), max(pending_ids) + 1
            )

    def add_to(self, increments: DataFrame) -> DataFrame:
        """Return ``increments`` (one row per key) with the stored values added to its non-key columns."""
        if not self.store.has(self.batches):
            return increments
        value_cols = increments.drop(*self.keys).columns
        changed_keys = Lookup.measured(increments.select(*self.keys), *self.keys)
        stored_df = self.read(near=changed_keys.table)
        stored_df = (
            join_lookups(stored_df, changed_keys, how="left_semi")
            if changed_keys.fits_in_memory
            else stored_df
        )
        stored_df = stored_df.selectExpr(
            *self.keys, *(f"{name} AS _stored_{name}" for name in value_cols)
        )
        return increments.join(stored_df, list(self.keys), "left").selectExpr(
            *self.keys,
            *(f"{name} + coalesce(_stored_{name}, 0) AS {name}" for name in value_cols),
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If ``near`` is given, prune buckets that cannot contain its keys."""
        pending_ids, changes = self._recent_batches()
        if not pending_ids:
            return self._buckets(near).drop(BATCH_NUMBER_COLUMN)
        if not self.store.has(self.compacted):
            return (changes if len(pending_ids) == 1 else self.winners(changes)).drop(
                BATCH_NUMBER_COLUMN
            )

        changed_keys = Lookup.measured(changes.select(*self.keys), *self.keys)
        if not changed_keys.fits_in_memory:
            self.compact()
            return self.read(near)
        base_df = self._buckets(near)
        candidates = join_lookups(base_df, changed_keys, how="left_semi").union(changes)
        return (
            join_lookups(base_df, changed_keys, how="left_anti")
            .union(self.winners(candidates))
            .drop(BATCH_NUMBER_COLUMN)
        )

    def winners(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence.

        If ``df`` is already partitioned by key-derived columns, pass them as ``partition_cols`` to avoid a shuffle.
        """
        group_cols = [*partition_cols, *self.keys]
        value_cols = df.drop(*group_cols, *self.precedence).columns
        top_row = F.max(struct(*self.precedence, *value_cols)).alias("winner")
        return (
            df.groupBy(*group_cols)
            .agg(top_row)
            .select(*group_cols, "winner.*")
            .select(*df.columns)
        )

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {BATCH_NUMBER_COLUMN} BIGINT"

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.n_buckets)).alias("key_bucket")

    def _recent_batches(self) -> tuple[list[int], DataFrame]:
        """Return the IDs and rows of the batches pending compaction."""
        since = self.store.latest(self.compacted) or 0
        batch_ids = list(self.store.versions(self.batches, since))
        return batch_ids, self.store.read_all(
            self.batches, schema=self._stored_schema, since=since
        )

    def _append(self, df: DataFrame, next_batch: int) -> None:
        """Append a new version of the buckets that ``df`` hashes to. Readers ignore an interrupted write."""
        tasks_per_bucket = estimate_partitions(
            self.store.spark, df.count() / self.n_buckets, at_least=1
        )
        # Deduplication reuses the bucketing shuffle. Only a hot key justifies an extra shuffle to deduplicate first.
        df = df if find_hot_keys(df, self.keys) is None else self.winners(df)
        task_id = (
            col("key_bucket") * tasks_per_bucket
            + pmod(F.hash(*self.keys), lit(tasks_per_bucket))
        ).cast("int")
        bucketed_df = df.select("*", self._bucket()).withColumn("_task", task_id)
        deduped_df = self.winners(
            bucketed_df.repartitionById(self.n_buckets * tasks_per_bucket, "_task"),
            ["key_bucket", "_task"],
        )
        with self.store.new_version(self.compacted, next_batch) as folder:
            versioned_df = deduped_df.drop("_task").withColumn(
                "version", lit(_get_version_name(folder))
            )
            versioned_df.write.parquet(self.path, "append", ["version", "key_bucket"])

    def _buckets(self, near: DataFrame | None) -> DataFrame:
        """Read the latest committed version of each bucket.

        The partition filter has one value per bucket, regardless of bucket size.
        """
        spark = self.store.spark
        committed_versions = [
            _get_version_name(folder)
            for folder in self.store.versions(self.compacted).values()
        ]
        # The binaryFile source exposes partition values with one row per file instead of one per record.
        files = spark.read.load(self.path, "binaryFile") if committed_versions else None
        if files is None or "key_bucket" not in files.columns:
            return create_small_dataframe(spark, [], self._stored_schema)
        base_df = spark.read.schema(
            f"{self._stored_schema}, {_PARTITION_SCHEMA}"
        ).parquet(self.path)
        if near is not None:
            files = files.join(
                near.select(self._bucket()).distinct(), "key_bucket", "left_semi"
            )
        partition = concat_ws("/", "version", "key_bucket")
        version_number = expr("bigint(split_part(version, '-', 1))")
        latest = (
            files.filter(col("version").isin(committed_versions))
            .groupBy("key_bucket")
            .agg(max_by(partition, version_number))
        )
        return base_df.filter(
            partition.isin([name for _, name in latest.collect()])
        ).drop("version", "key_bucket")


def _get_version_name(folder: str) -> str:
    return folder.rpartition("/")[2]
