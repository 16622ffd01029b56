"""Column profiling and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from halfstar.functions.numbers import quantile_weight_sql
from halfstar.operators.quantiles import coarsen_value, locate_quantiles

QUARTILES = (0.25, 0.5, 0.75)
_QUARTILE_NAMES = ("q1", "median_value", "q3")
SUMMARY_STATS = ("min_value", "q1", "median_value", "mean_value", "q3", "max_value")

# Maximum number of rows around each quartile that the final, exact step has to sort.
_MAX_BRACKET_ROWS = 50_000


def profile_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column: ``column_no, column_name, data_type, n_rows, n_null, n_distinct``.

    ``weight`` names an optional column holding the number of rows that each input row represents.
    """
    fields = [field for field in df.schema if field.name != weight]
    weight_sql = weight or "1L"
    profiles_sql = ", ".join(
        f"""named_struct(
            'column_no', {column_no}, 'column_name', '{field.name}', 'data_type', '{field.dataType.simpleString()}',
            'n_rows', coalesce(sum({weight_sql}), 0),
            'n_null', coalesce(sum(IF(`{field.name}` IS NULL, {weight_sql}, 0)), 0),
            'n_distinct', count(DISTINCT `{field.name}`))"""
        for column_no, field in enumerate(fields, start=1)
    )
    return df.selectExpr(f"array({profiles_sql}) AS described").selectExpr(
        "inline(described)"
    )


def summarize(
    dfs_by_part: Mapping[str, DataFrame],
    columns: Sequence[str],
    max_bracket_rows: int = _MAX_BRACKET_ROWS,
) -> DataFrame:
    """Compute the exact minimum, quartiles, mean, maximum and null count of numeric columns.

    ``dfs_by_part`` maps part names to DataFrames, which are all processed in the same scans. The result has
    one row per ``part`` and ``column_name``.
    """
    series_keys = [(part, column) for part in dfs_by_part for column in columns]
    values_df = reduce(
        DataFrame.unionByName,
        (
            _unpivot_columns(df, columns, first=index * len(columns))
            for index, df in enumerate(dfs_by_part.values())
        ),
    )
    counts_df = values_df.groupBy(
        "series",
        coarsen_value(locate_quantiles(values_df, QUARTILES, max_bracket_rows)).alias(
            "coarse"
        ),
    ).agg(
        *map(
            expr,
            (
                "count(*) AS n",
                "min(value) AS lo",
                "max(value) AS hi",
                "sum(value) AS total",
            ),
        )
    )
    all_series_df = values_df.sparkSession.range(0, len(series_keys), 1, 1).selectExpr(
        "CAST(id AS INT) AS series", "0L AS n"
    )
    quartile_exprs = (
        expr(
            f"sum(coarse * {quantile_weight_sql(p, 'n', 'n_before', 'n_values')}) AS {name}"
        )
        for p, name in zip(QUARTILES, _QUARTILE_NAMES, strict=True)
    )
    stats_df = (
        counts_df.unionByName(all_series_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY series ORDER BY coarse NULLS LAST) - n AS n_before",
            "sum(IF(coarse IS NULL, NULL, n)) OVER (PARTITION BY series) AS n_values",
        )
        .groupBy("series")
        .agg(
            *quartile_exprs,
            expr("min(lo) AS min_value"),
            expr("max(hi) AS max_value"),
            expr("sum(total) / max(n_values) AS mean_value"),
            expr("sum(IF(coarse IS NULL, n, 0)) AS n_null"),
        )
    )
    part_names, column_names = zip(*series_keys, strict=True)
    return stats_df.select(
        get(lit(list(part_names)), "series").alias("part"),
        get(lit(list(column_names)), "series").alias("column_name"),
        *SUMMARY_STATS,
        "n_null",
    )


def summarize_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``summarize`` in a single scan. Quartiles have a relative rank error of at most ``rank_error``.

    ``n`` is the non-null count. It is exact, as are the minimum, mean and maximum.
    """
    accuracy = round(2 / rank_error)
    stats_sql = ", ".join(
        f"""named_struct(
            'column_name', '{name}', 'n', count(`{name}`), 'mean_value', avg(`{name}`),
            'min_value', double(min(`{name}`)), 'max_value', double(max(`{name}`)),
            'quartiles', percentile_approx(double(`{name}`), array{QUARTILES}, {accuracy}))"""
        for name in columns
    )
    stats_df = df.selectExpr(f"array({stats_sql}) AS figures").selectExpr(
        "inline(figures)"
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(_QUARTILE_NAMES)
    )
    return stats_df.selectExpr("*", *quartile_exprs).select(
        "column_name", "n", *SUMMARY_STATS
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str], first: int) -> DataFrame:
    """Unpivot ``columns`` into ``(series, value)`` rows, numbering the series from ``first``."""
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({values_sql})) AS (position, value)"
    )
    return unpivoted_df.selectExpr(f"position + {first} AS series", "value")
