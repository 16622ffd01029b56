"""Aggregations that use one small sketch per task instead of shuffling all distinct keys."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors away.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_counts(
    df: DataFrame, label_col: Column, columns_by_alias: Mapping[str, str], overall: str
) -> DataFrame:
    """Return the exact ``n_rows`` and HyperLogLog distinct count estimates for each value of ``label_col``.

    ``columns_by_alias`` maps each output name to the column to count. An extra row, labelled ``overall``,
    covers the whole table by merging the per-label sketches.
    """
    sketches_df = df.groupBy(label_col.alias("label")).agg(
        expr("count(*) AS n_rows"),
        *(
            hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )
    overall_df = sketches_df.agg(
        lit(overall).alias("label"),
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(hll_union_agg(name).alias(name) for name in columns_by_alias),
    )
    estimate_exprs = (
        hll_sketch_estimate(name).alias(name) for name in columns_by_alias
    )
    return sketches_df.unionByName(overall_df).select(
        "label", "n_rows", *estimate_exprs
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: Fraction) -> DataFrame:
    """Return ``key, n, n_total`` for the non-null keys that account for at least ``min_share`` of the rows.

    A Misra-Gries sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    A second scan computes exact counts for those candidates only.
    """
    candidates = df.stat.freqItems([key], float(min_share / 2)).first()[0]
    counts_df = df.groupBy(when(col(key).isin(candidates), col(key)).alias(key)).agg(
        expr("count(*) AS n")
    )
    return counts_df.selectExpr("*", "sum(n) OVER () AS n_total").filter(
        f"{key} IS NOT NULL AND n * {min_share.denominator} >= n_total * {min_share.numerator}"
    )
