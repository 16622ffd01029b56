"""Skew-aware joins of rating-level rows to per-user and per-item tables, where one key may hold a third of the rows.

A table is broadcast only after its size has been measured. Larger tables use a shuffle join in which
each hot key is salted across a number of partitions proportional to its share of the rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from halfstar.session import create_small_dataframe, get_shuffle_partitions
from halfstar.sources.scratch import stage_with_metrics

BROADCAST_CONFIG_KEY = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Hot keys are detected by sampling. The sample affects only partitioning, never results.
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 20
_SLICES_PER_PARTITION = 4
# Salt buckets hash to arbitrary partitions, so each must be small enough that collisions do not cause skew.
_SALTS_PER_SLICE = 8

_ROW_OVERHEAD_BYTES = 24
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size, with ``keys`` as its join keys.

    ``head`` is an optional subset of the table that is small enough to broadcast; see ``with_head``.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    variable_bytes: int = 0
    totals: Mapping[str, Any] = field(default_factory=dict)
    head: DataFrame | None = None

    @classmethod
    def measured(cls, table: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from an already materialized table, measuring its size."""
        n_rows, variable_bytes = table.selectExpr(
            "count(*)", _variable_bytes_sql(table)
        ).first()
        return cls(table, keys, n_rows, variable_bytes)

    @classmethod
    def staged(cls, table: DataFrame, *keys: str, **totals: str) -> Lookup:
        """Stage a table as a lookup, computing its size and the SQL aggregates in ``totals`` in the same pass."""
        table, metrics = stage_with_metrics(
            table, _n_rows="count(*)", _bytes=_variable_bytes_sql(table), **totals
        )
        return cls(
            table,
            keys,
            metrics["_n_rows"],
            metrics["_bytes"],
            {name: metrics[name] for name in totals},
        )

    def select(self, *expressions: str) -> Lookup:
        """Project the join keys and ``expressions``, which must not create new strings or arrays."""
        head_df = (
            None
            if self.head is None
            else self.head.selectExpr(*self.keys, *expressions)
        )
        return replace(
            self, table=self.table.selectExpr(*self.keys, *expressions), head=head_df
        )

    def with_head(self, weight_sql: str, *expressions: str) -> Lookup:
        """Like ``select``, but for a large table also set ``head`` to the most frequent keys that fit in a broadcast.

        ``weight_sql`` gives each key's row count. Rows with a head key skip the shuffle on this key and are
        broadcast-joined after all other shuffles. This scans the rows twice, so they should be materialized.
        """
        projected = self.select(*expressions)
        max_bytes = get_broadcast_threshold(self.table.sparkSession)
        if projected.fits_in_memory or not max_bytes:
            return projected
        level_sql = f"floor({_LEVELS_PER_DOUBLING} * log2(1 + coalesce({weight_sql}, 0))) AS _level"
        bucketed_df = self.table.selectExpr(*self.keys, *expressions, level_sql)
        # The keys are broadcast a second time to split the rows into head and tail.
        row_bytes = 2 * _ROW_OVERHEAD_BYTES + 8 * (
            len(projected.table.columns) + len(self.keys)
        )
        sizes_df = bucketed_df.groupBy("_level").agg(
            expr(f"count(*) * {row_bytes} + {_variable_bytes_sql(bucketed_df)}")
        )
        min_level = find_lowest_fitting_level(dict(sizes_df.collect()), max_bytes)
        if min_level is None:
            return projected
        return replace(
            projected, head=bucketed_df.filter(f"_level >= {min_level}").drop("_level")
        )

    def with_head_by_share(self, weight_sql: str, total_weight: int) -> Lookup:
        """Choose a smaller ``head`` without a scan. Requires one fixed-width row per key and no nulls.

        The head fits in a broadcast because at most ``n`` keys can each hold ``1 / n`` of the total weight.
        """
        max_head_rows = (
            get_broadcast_threshold(self.table.sparkSession)
            * self.n_rows
            // max(self.n_bytes, 1)
        )
        if self.fits_in_memory or not max_head_rows:
            return self
        return replace(
            self,
            head=self.table.filter(f"{weight_sql} > {total_weight // max_head_rows}"),
        )

    def narrowed_to(self, rows: DataFrame) -> Lookup:
        """Filter a large table to the keys in ``rows`` if the result can be broadcast. Requires one row per key.

        Joining a small batch then scans the table instead of shuffling it.
        """
        if self.fits_in_memory:
            return self
        filtered_df = self.table.join(
            broadcast(rows.select(*self.keys)), list(self.keys), "left_semi"
        )
        filtered_lookup = replace(self, table=filtered_df, n_rows=rows.count())
        return filtered_lookup if filtered_lookup.fits_in_memory else self

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the table in bytes."""
        return (
            self.n_rows * (_ROW_OVERHEAD_BYTES + 8 * len(self.table.columns))
            + self.variable_bytes
        )

    @property
    def fits_in_memory(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes < get_broadcast_threshold(self.table.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the size in bytes below which a table is broadcast, or zero if the session disables broadcast joins."""
    if re.match(r"\s*-", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")):
        return 0
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def find_lowest_fitting_level(
    bytes_by_level: Mapping[int, float], max_bytes: float
) -> int | None:
    """Return the lowest level that fits in ``max_bytes`` together with all higher levels, or None if none does."""
    levels = sorted(bytes_by_level, reverse=True)
    cumulative_bytes = accumulate(bytes_by_level[level] for level in levels)
    return min(
        (
            level
            for level, total in zip(levels, cumulative_bytes, strict=True)
            if total <= max_bytes
        ),
        default=None,
    )


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    cluster_by: Sequence[str] = (),
    largest_share: float = 1,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join each lookup to ``rows``; ``how`` is left, inner, left_semi or left_anti.

    ``cluster_by`` also partitions the result by those columns, which helps before an aggregation with a
    wide buffer. It adds a ``shard`` column, which is 0 for regular keys and a 1-based salt for hot keys.
    Grouping by the cluster key and ``shard`` needs no further shuffle. If known, pass ``largest_share``,
    the largest fraction of rows held by any cluster key, so that hot key detection can be skipped when
    it is small. If the aggregate is much larger than the input, set ``n_partitions`` above the session
    default; it applies to every shuffle in the join.
    """
    n_cluster_partitions = n_partitions or get_shuffle_partitions(rows.sparkSession)

    def detect_skew(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        if tuple(keys) != tuple(cluster_by):
            return find_hot_keys(df, keys)
        return (
            None
            if largest_share * _SLICES_PER_PARTITION * n_cluster_partitions <= 1
            else find_hot_keys(df, keys, n_cluster_partitions)
        )

    output_columns = rows.columns
    broadcast_lookups, shuffle_lookups = [], []
    for lookup in lookups:
        # Equal values of different types hash differently, so their salts would not match.
        if any(
            rows.schema[key].dataType != lookup.table.schema[key].dataType
            for key in lookup.keys
        ):
            raise TypeError(
                f"{lookup.keys} must have the same types in the rows and in the lookup"
            )
        if how in ("left", "inner"):
            output_columns = [
                *output_columns,
                *(name for name in lookup.table.columns if name not in lookup.keys),
            ]
        (broadcast_lookups if lookup.fits_in_memory else shuffle_lookups).append(lookup)

    # Shuffle before the broadcast joins, while the rows are still narrow.
    joined_df, partition_keys = rows, ()
    for lookup in shuffle_lookups:
        if lookup.head is None:
            joined_df = _shuffle_join(
                joined_df, lookup, detect_skew(rows, lookup.keys), how, n_partitions
            )
            partition_keys = lookup.keys
        else:
            tail_hot_keys_df = detect_skew(_filter_tail_rows(rows, lookup), lookup.keys)
            joined_df = _join_tail(
                joined_df, lookup, tail_hot_keys_df, how, n_partitions
            )
            partition_keys = ()
    if cluster_by and tuple(cluster_by) != partition_keys:
        joined_df = _repartition_with_salt(
            joined_df, cluster_by, detect_skew(rows, cluster_by), n_cluster_partitions
        )
    for lookup in shuffle_lookups:
        if lookup.head is not None:
            joined_df = fill_from_head(joined_df, lookup)
    for lookup in broadcast_lookups:
        joined_df = joined_df.join(broadcast(lookup.table), list(lookup.keys), how)
    return joined_df.select(
        *output_columns, *([expr("_salt AS shard")] if cluster_by else [])
    )


def repartition_evenly(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition evenly by row hash. Unlike round-robin repartitioning, this needs no sort to be safe to retry."""
    return rows.repartition(n_partitions, expr(_row_hash_sql(rows)))


def salt_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_salt`` column, which is 0 for regular keys and a 1-based salt for hot keys."""
    hot_keys_df = find_hot_keys(rows, keys)
    return (
        rows.withColumn("_salt", lit(0))
        if hot_keys_df is None
        else _salt_by_row_hash(rows, keys, hot_keys_df)
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame | None:
    """Return the keys that would skew a shuffle partition as ``(_hot_key, _n_salts)``, or None if there are none.

    There are at most four hot keys per partition, regardless of input size. They are collected once,
    because both sides of a salted join must use the same set.
    """
    spark = rows.sparkSession
    n_slices = _SLICES_PER_PARTITION * (n_partitions or get_shuffle_partitions(spark))
    sample_counts = (
        rows.select(xxhash64(*keys).alias("fingerprint"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .rollup("fingerprint")
        .agg(expr("count(*) AS n"))
        .orderBy(desc("n"), asc_nulls_first("fingerprint"))
        .take(n_slices + 1)
    )
    if not sample_counts:
        return None
    rows_per_slice = sample_counts[0].n / n_slices
    threshold = max(rows_per_slice, _MIN_SAMPLE_HITS)
    hot_keys = [
        (key, math.ceil(_SALTS_PER_SLICE * n / rows_per_slice))
        for key, n in sample_counts[1:]
        if n > threshold
    ]
    return (
        create_small_dataframe(spark, hot_keys, "_hot_key BIGINT, _n_salts INT")
        if hot_keys
        else None
    )


def _shuffle_join(
    rows: DataFrame,
    lookup: Lookup,
    hot_keys_df: DataFrame | None,
    how: str,
    n_partitions: int | None = None,
) -> DataFrame:
    join_keys, lookup_df = list(lookup.keys), lookup.table
    if hot_keys_df is not None:
        lookup_df = _with_salt(
            lookup_df,
            join_keys,
            hot_keys_df,
            "explode(coalesce(sequence(1, _n_salts), array(0)))",
        )
        rows, join_keys = _salt_by_row_hash(rows, join_keys, hot_keys_df), [
            *join_keys,
            "_salt",
        ]
    if n_partitions:
        rows, lookup_df = (
            df.repartition(n_partitions, *join_keys) for df in (rows, lookup_df)
        )
    # Force a sort-merge join. Otherwise Spark uses the compressed file size and might still broadcast.
    joined_df = rows.join(lookup_df.hint("merge"), join_keys, how)
    return joined_df.withColumn("_salt", lit(0)) if hot_keys_df is None else joined_df


def _filter_tail_rows(rows: DataFrame, lookup: Lookup) -> DataFrame:
    return rows.join(
        broadcast(lookup.head.select(*lookup.keys)), list(lookup.keys), "left_anti"
    )


def _join_tail(
    rows: DataFrame,
    lookup: Lookup,
    hot_keys_df: DataFrame | None,
    how: str,
    n_partitions: int | None,
) -> DataFrame:
    """Shuffle-join rows whose key is not in the lookup's head. Head rows pass through with null lookup columns."""
    if how not in ("left", "inner"):
        raise ValueError("a lookup with a head can only add its columns")
    head_rows_df = rows.join(
        broadcast(lookup.head.select(*lookup.keys)), list(lookup.keys), "left_semi"
    )
    tail_lookup = replace(lookup, table=_filter_tail_rows(lookup.table, lookup))
    joined_df = _shuffle_join(
        _filter_tail_rows(rows, lookup), tail_lookup, hot_keys_df, how, n_partitions
    )
    return joined_df.unionByName(head_rows_df, allowMissingColumns=True)


def fill_from_head(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Broadcast-join the lookup's head and use its values to fill null lookup columns in matching rows."""
    value_columns = lookup.head.drop(*lookup.keys).columns
    head_df = lookup.head.withColumnsRenamed(
        {name: f"_head_{name}" for name in value_columns}
    )
    fill_exprs = {name: coalesce(name, f"_head_{name}") for name in value_columns}
    return (
        rows.join(broadcast(head_df), list(lookup.keys), "left")
        .withColumns(fill_exprs)
        .select(*rows.columns)
    )


def _repartition_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    n_partitions: int,
) -> DataFrame:
    if hot_keys_df is None:
        return rows.repartition(n_partitions, *keys).withColumn("_salt", lit(0))
    return _salt_by_row_hash(rows, keys, hot_keys_df).repartition(
        n_partitions, *keys, "_salt"
    )


def _salt_by_row_hash(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return _with_salt(
        rows,
        keys,
        hot_keys_df,
        f"coalesce(1 + pmod({_row_hash_sql(rows)}, _n_salts), 0)",
    )


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, salt_sql: str
) -> DataFrame:
    joined_df = df.withColumn("_hot_key", xxhash64(*keys)).join(
        broadcast(hot_keys_df), "_hot_key", "left"
    )
    return joined_df.withColumn("_salt", expr(salt_sql)).drop("_hot_key", "_n_salts")


def _row_hash_sql(rows: DataFrame) -> str:
    """Return SQL for a row hash that is stable across task retries, so executor loss cannot drop or duplicate rows.

    Integral columns distinguish different rows, and the source partition ID distinguishes duplicates.
    """
    integral_columns = [
        f"`{column.name}`"
        for column in rows.schema
        if isinstance(column.dataType, IntegralType)
    ]
    return f"hash({', '.join(['spark_partition_id()', *integral_columns])})"


def _variable_bytes_sql(table: DataFrame) -> str:
    """Return SQL for the total size in bytes of the table's strings and its numeric or string arrays."""
    size_exprs = ["0L"]
    for column in table.schema:
        if isinstance(column.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType):
            size_exprs.append(f"16 + 8L * coalesce(array_size(`{column.name}`), 0)")
            if isinstance(column.dataType.elementType, StringType):
                size_exprs.append(
                    f"coalesce(octet_length(array_join(`{column.name}`, space(8))), 0)"
                )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"
