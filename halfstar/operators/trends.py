"""Linear trends for short time series, such as counts per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, regr_slope


def fit_linear_trend(
    df: DataFrame, x_col: str, y_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's least-squares ``slope`` and ``intercept`` and each row's ``fitted`` value.

    All three are null for a group with only one distinct ``x_col`` value.
    """
    window = Window.partitionBy(*by)
    regression_cols = {
        "slope": regr_slope(y_col, x_col).over(window),
        "_x": avg(x_col).over(window),
        "_y": avg(y_col).over(window),
    }
    return df.withColumns(regression_cols).selectExpr(
        *df.columns,
        f"_y + slope * ({x_col} - _x) AS fitted",
        "slope",
        "_y - slope * _x AS intercept",
    )


def drop_boundary_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Drop the first and last periods, which are incomplete, and any rows with a null period."""
    global_window = Window.partitionBy()
    is_interior = (col(period_col) > F.min(period_col).over(global_window)) & (
        col(period_col) < F.max(period_col).over(global_window)
    )
    return df.withColumn("_inner", is_interior).filter("_inner").drop("_inner")
