"""Distribution statistics: histograms, density curves, box plots and moments.

Most operators here start from value counts, ``(value, n)``. Partial aggregation collapses hot keys before
the first shuffle, and on a rating scale it leaves ten rows per group. For pre-aggregated input,
``weight`` names the column holding the number of original rows that each row represents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from halfstar.functions.numbers import double, normal_density, quantile_weight_sql
from halfstar.sources.scratch import stage_with_metrics

# Values within this distance of a bin edge, measured in bin widths, are treated as on the edge.
_EDGE_TOLERANCE = 1e-8


def value_counts(df: DataFrame, *cols: Column | str, weight: str = "1L") -> DataFrame:
    """Return the row count ``n`` for each distinct combination of ``cols``."""
    return df.groupBy(*cols).agg(expr(f"sum({weight}) AS n"))


def histogram(
    df: DataFrame,
    value_expr: str,
    bins: int = 30,
    log10: bool = False,
    weight: str = "1L",
) -> DataFrame:
    """Return ``bin, lo, hi, n, density`` for equal-width bins over the non-null values, including empty bins.

    The value range spans ``bins - 1`` bin widths. Bins are centred on multiples of the width and are
    right-closed, except that a minimum on an edge goes into the bin above. With ``log10``, bins have equal
    width on a log scale, only positive values are counted, and edges are returned on the original scale.
    A constant column produces a single zero-width bin with null density.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    counts = value_counts(df, expr(f"{value_expr} AS value"), weight=weight)
    scaled = counts.selectExpr(
        "value", f"{'log10' if log10 else 'double'}(value) AS x", "n"
    ).filter("x IS NOT NULL")
    scaled, metrics = stage_with_metrics(
        scaled, least="min(x)", greatest="max(x)", n_values="sum(n)"
    )
    if metrics["least"] == metrics["greatest"]:
        edges = ("double(value) AS lo", "double(value) AS hi")
        return scaled.selectExpr("0L AS bin", *edges, "n", f"{double(None)} AS density")

    width = (metrics["greatest"] - metrics["least"]) / (bins - 1)
    first_bin = math.floor(metrics["least"] / width + 0.5 + _EDGE_TOLERANCE)
    last_bin = math.ceil(metrics["greatest"] / width - 0.5 - _EDGE_TOLERANCE)
    bin_sql = f"greatest(ceil(x / {double(width)} - 0.5D - {double(_EDGE_TOLERANCE)}), {first_bin})"
    empty_bins = df.sparkSession.range(first_bin, last_bin + 1, 1, 1).selectExpr(
        "id AS bin", "0L AS n"
    )
    unscale_template = "pow(10, {})" if log10 else "{}"
    return (
        scaled.selectExpr(f"{bin_sql} AS bin", "n")
        .unionByName(empty_bins)
        .groupBy("bin")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "bin",
            unscale_template.format(f"(bin - 0.5D) * {double(width)}") + " AS lo",
            unscale_template.format(f"(bin + 0.5D) * {double(width)}") + " AS hi",
            "n",
            f"n / {double(metrics['n_values'] * width)} AS density",
        )
    )


def fit_normal_curve(df: DataFrame, value_col: str, n_points: int = 101) -> DataFrame:
    """Evaluate a fitted normal density at evenly spaced points over the value range.

    Returns no rows if the column has fewer than two distinct values.
    """
    stats = df.selectExpr(
        f"avg({value_col}) AS mean",
        f"stddev_samp({value_col}) AS sd",
        f"min({value_col}) AS lo",
        f"max({value_col}) AS hi",
    )
    return (
        stats.filter("lo < hi")
        .selectExpr("*", f"explode(sequence(0, {n_points - 1:d})) AS point_no")
        .selectExpr("*", f"lo + point_no * (hi - lo) / {n_points - 1:d} AS x")
        .select("point_no", "x", normal_density("x", "mean", "sd").alias("density"))
    )


def compute_moments(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n, mean, sd, skewness, kurtosis`` for a continuous column.

    ``sd`` is the sample standard deviation (n - 1). Skewness and kurtosis use population central moments (n),
    and a normal distribution has kurtosis 3. Both are null if all values are equal.
    """
    has_variance = f"min({value_col}) < max({value_col})"
    return df.groupBy(*by).agg(
        expr(f"count({value_col}) AS n"),
        expr(f"avg({value_col}) AS mean"),
        expr(f"stddev_samp({value_col}) * int({has_variance}) AS sd"),
        expr(f"IF({has_variance}, skewness({value_col}), NULL) AS skewness"),
        expr(f"IF({has_variance}, kurtosis({value_col}) + 3, NULL) AS kurtosis"),
    )


def compute_discrete_moments(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    first_seen: str | None = None,
    weight: str = "1L",
) -> DataFrame:
    """Return the ``compute_moments`` statistics plus the exact ``median`` and ``mode`` of a low-cardinality column.

    Ties for the mode are broken by the smallest ``first_seen`` if given, otherwise by the lowest value.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, col(value_col).alias("value"))
        .agg(
            expr(f"sum({weight}) AS n"), expr(f"min({first_seen or value_col}) AS seen")
        )
    )
    mode = expr("min_by(value, struct(-n, seen IS NULL, seen, value)) AS mode")
    central_moments = [
        f"aggregate(levels, 0D, (s, l) -> s + l.n / n * pow(l.value - mean, {k})) AS m{k}"
        for k in (2, 3, 4)
    ]
    return (
        _collect_levels(counts, by, mode)
        .selectExpr("*", *central_moments)
        .selectExpr(
            *by,
            "n",
            "mean",
            f"{_level_quantile_sql(0.5)} AS median",
            "mode",
            "IF(n > 1, sqrt(m2 * n / (n - 1)), NULL) AS sd",
            "IF(size(levels) > 1, m3 / pow(m2, 1.5D), NULL) AS skewness",
            "IF(size(levels) > 1, m4 / (m2 * m2), NULL) AS kurtosis",
        )
    )


def compute_box_stats(counts: DataFrame, by: str, iqr_factor: float = 1.5) -> DataFrame:
    """Compute box plot statistics per group from the ``(by, value, n)`` counts of a low-cardinality column.

    Whiskers extend to the furthest values within ``iqr_factor`` interquartile ranges of the box. Values
    beyond them are listed in ``outliers`` as ``(value, n)`` and counted in ``n_outliers``.
    """
    is_inlier = f"l.value BETWEEN q1 - {double(iqr_factor)} * (q3 - q1) AND q3 + {double(iqr_factor)} * (q3 - q1)"
    quartiles = [
        f"{_level_quantile_sql(p)} AS {name}"
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    ]
    return (
        _collect_levels(counts, [by])
        .selectExpr("*", *quartiles)
        .selectExpr("*", f"filter(levels, l -> {is_inlier}).value AS kept")
        .selectExpr("*", f"filter(levels, l -> NOT {is_inlier}) AS outliers")
        .selectExpr(
            by,
            "n",
            "array_min(kept) AS whisker_lo",
            "q1",
            "median",
            "q3",
            "array_max(kept) AS whisker_hi",
            "aggregate(outliers, 0L, (s, l) -> s + l.n) AS n_outliers",
            "outliers",
            "mean",
        )
    )


def _collect_levels(
    counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group into ``n``, ``mean`` and ``levels``, a small sorted array of ``(value, n)``."""
    return counts.groupBy(*by).agg(
        expr("sort_array(collect_list(struct(double(value) AS value, n))) AS levels"),
        expr("sum(value * n) / sum(n) AS mean"),
        expr("coalesce(sum(n), 0) AS n"),
        *extra_aggs,
    )


def _level_quantile_sql(p: float) -> str:
    """Build the SQL expression for an exact quantile of ``levels``."""
    weight_sql = quantile_weight_sql(p, "l.n", "s.before", "n")
    return f"""IF(n > 0, aggregate(
        levels,
        named_struct('before', 0L, 'value', 0D),
        (s, l) -> named_struct('before', s.before + l.n, 'value', s.value + l.value * {weight_sql}),
        s -> s.value), NULL)"""
