"""Numeric helpers."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double(value: float | None) -> str:
    """Format a Python number as an exact SQL DOUBLE literal; a bare ``4.775`` would be parsed as DECIMAL."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)"
        if math.isfinite(value)
        else f"CAST('{float(value)}' AS DOUBLE)"
    )


def exact_fraction(value: Fraction | float) -> Fraction:
    """Convert a float to a simple fraction that round-trips to the same float, such as 7/100 for 0.07."""
    if isinstance(value, Fraction):
        return value
    candidates = (Fraction(value).limit_denominator(10**digits) for digits in count())
    return next(candidate for candidate in candidates if float(candidate) == value)


def digit_count(n: str) -> Column:
    """Return the number of decimal digits in a positive count: 1 for 1 to 9, 2 for 10 to 99, and so on."""
    return expr(f"length(CAST({n} AS STRING))")


def quantile_weight_sql(p: float, n: str, n_before: str, n_values: str) -> str:
    """Build SQL for the interpolation weight, in the exact quantile ``p``, of a value that occurs ``n`` times.

    Treat each sorted row as a unit interval. Linear interpolation at position ``p * (n_values - 1)`` equals the
    average over the unit interval starting there, so the weight is the overlap of the value's rows with it.
    """
    start = f"({n_before} - {double(p)} * ({n_values} - 1))"
    return f"greatest(0D, least({start} + {n}, 1D) - greatest({start}, 0D))"


def normal_density(x: str, mean: str, sd: str) -> Column:
    """Return the probability density of the normal distribution at ``x``."""
    return expr(f"exp(-pow(({x} - {mean}) / {sd}, 2) / 2) / ({sd} * sqrt(2 * pi()))")
