"""Row numbering, top-k selection and running totals. ``order_by`` should end with a unique key to break ties."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from halfstar.session import create_small_dataframe
from halfstar.sources.scratch import stage

SortOrder = Sequence[Column | str]

_MAX_SINGLE_RANGE_ROWS = 1000


def global_row_number(order_by: SortOrder) -> Column:
    """Return a 1-based row number for a small table, such as one row per year or level. See ``rank_rows``."""
    return F.row_number().over(Window.orderBy(*order_by))


def top(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank as ``place``. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(global_row_number(order_by).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their rank as ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")


def rank_rows(
    df: DataFrame, order_by: SortOrder, n_rows: int | None = None
) -> DataFrame:
    """Add a 1-based global row number as ``place`` to a table of any size.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it.
    Pass ``n_rows``, if known, to skip this work when a single partition is enough.
    """
    if n_rows is not None and n_rows <= _MAX_SINGLE_RANGE_ROWS:
        return df.select(global_row_number(order_by).cast("bigint").alias("place"), "*")
    partitioned_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(expr("count(*) AS n"), expr("min(_serial) AS first"))
        .collect()
    )
    start_ranks = accumulate((stats.n for stats in partition_stats), initial=1)
    offsets = [
        (stats["_range"], start - stats.first)
        for stats, start in zip(partition_stats, start_ranks, strict=False)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range INT, _shift BIGINT"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        expr("_serial + _shift AS place"), *df.columns
    )


def running_totals(
    df: DataFrame, group_col: str, order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their inclusive cumulative sums within each group, for groups of any size.

    Range partitioning splits a large group across evenly sized partitions. Only the first group in a
    partition can have started in an earlier one, so there is at most one carry-over row per partition.
    """
    partitioned_df = stage(
        df.repartitionByRange(group_col, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = partitioned_df.groupBy(group_col, "_range").agg(
        count("*").over(preceding_window).alias("_n_earlier"),
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"_carried_{name}")
            for name in columns
        ),
    )
    local_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(name).over(local_window) for name in columns}
    )
    total_exprs = {
        name: expr(f"{name} + coalesce(_carried_{name}, 0)") for name in columns
    }
    carryover_df = preceding_totals_df.filter("_n_earlier > 0").withColumnsRenamed(
        {group_col: "_group", "_range": "_into"}
    )
    joined_df = local_totals_df.join(
        broadcast(carryover_df),
        expr(f"{group_col} <=> _group AND _range = _into"),
        "left",
    )
    return joined_df.withColumns(total_exprs).select(*df.columns)
