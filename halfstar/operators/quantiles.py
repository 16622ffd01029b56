"""Exact quantiles without sorting the data or holding its distinct values in one task.

Quantile ``p`` of ``n`` values lies at the 0-based sorted position ``p * (n - 1)`` and is linearly
interpolated between the two adjacent values. Each scan builds a histogram and narrows every target
position down to one bucket; two or three scans are enough at any data size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from halfstar.functions.numbers import double

_BUCKETS_PER_DOUBLING = 32
_BUCKETS_PER_BRACKET = 4096


@dataclass(frozen=True)
class Bracket:
    """A closed range ``[lo, hi]`` containing ``n`` values. ``below`` is the number of values less than ``lo``."""

    lo: float
    hi: float
    below: int
    n: int

    def holds(self, position: int) -> bool:
        return self.below <= position < self.below + self.n


@dataclass(frozen=True)
class SeriesBrackets:
    """The value count of one series and the brackets containing its target positions, in ascending order."""

    n: int
    brackets: tuple[Bracket, ...]


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Return the quantiles of a column's non-null values, or an empty list if there are none."""
    values_df = df.select(
        lit(0).alias("series"), col(column).cast("double").alias("value")
    )
    series_brackets = locate_quantiles(values_df, probabilities, precision=1).get(0)
    return _interpolate(series_brackets, probabilities) if series_brackets else []


def quantiles_from_counts(
    value_counts: Mapping[float, int], probabilities: Sequence[float]
) -> list[float]:
    """Return the quantiles of a small frequency table, or an empty list if it is empty."""
    sorted_counts = sorted(value_counts.items())
    offsets = list(accumulate((n for _, n in sorted_counts), initial=0))
    brackets = tuple(
        Bracket(value, value, offset, n)
        for (value, n), offset in zip(sorted_counts, offsets, strict=False)
    )
    return (
        _interpolate(SeriesBrackets(offsets[-1], brackets), probabilities)
        if value_counts
        else []
    )


def _interpolate(
    series_brackets: SeriesBrackets, probabilities: Sequence[float]
) -> list[float]:
    def value_at(position: int) -> float:
        return next(
            bracket.lo
            for bracket in series_brackets.brackets
            if bracket.holds(position)
        )

    positions = [p * (series_brackets.n - 1) for p in probabilities]
    neighbours = [
        (value_at(math.floor(pos)), value_at(math.ceil(pos)), pos % 1)
        for pos in positions
    ]
    return [lower + (upper - lower) * fraction for lower, upper, fraction in neighbours]


def locate_quantiles(
    values_df: DataFrame, probabilities: Sequence[float], precision: int
) -> dict[int, SeriesBrackets]:
    """Bracket the quantiles of a few series, given as ``(series INT, value DOUBLE)`` rows of finite values.

    Each bracket is refined until it contains one distinct value or at most ``precision`` rows.
    """
    values_df = values_df.filter("value IS NOT NULL")
    # Logarithmic buckets avoid an extra scan to find the value range.
    log_bucket_sql = (
        f"signum(value) * floor(log2(1 + abs(value)) * {_BUCKETS_PER_DOUBLING})"
    )
    initial_histograms = _count_buckets(
        values_df.selectExpr("series AS part", f"{log_bucket_sql} AS bucket", "value")
    )
    series_sizes = {
        series: sum(n for _, _, n in buckets)
        for series, buckets in initial_histograms.items()
    }
    target_positions = {
        series: {
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
        for series, n in series_sizes.items()
    }
    brackets = [
        (series, b)
        for series, buckets in initial_histograms.items()
        for b in _select_brackets(buckets, 0, target_positions[series])
    ]

    while unresolved := [
        (series, b) for series, b in brackets if b.lo < b.hi and b.n > precision
    ]:
        histograms = _count_buckets(_subdivide(values_df, unresolved))
        brackets = [entry for entry in brackets if entry not in unresolved]
        for part, (series, parent) in enumerate(unresolved):
            brackets += [
                (series, b)
                for b in _select_brackets(
                    histograms[part], parent.below, target_positions[series]
                )
            ]

    brackets.sort(key=lambda entry: entry[1].below)
    return {
        series: SeriesBrackets(n, tuple(b for s, b in brackets if s == series))
        for series, n in series_sizes.items()
    }


def coarsen_value(brackets_by_series: dict[int, SeriesBrackets]) -> Column:
    """Keep ``value`` if it lies in a bracket; otherwise clamp it to the next bracket, or to the last if none follows.

    This reduces cardinality while preserving sort order, and therefore the located quantiles.
    """
    cases = []
    for series, series_brackets in brackets_by_series.items():
        clamp_sql = " ".join(
            f"WHEN value <= {double(b.hi)} THEN greatest(value, {double(b.lo)})"
            for b in series_brackets.brackets
        )
        cases.append(
            f"WHEN series = {series} THEN CASE {clamp_sql} ELSE {double(series_brackets.brackets[-1].hi)} END"
        )
    return expr(f"CASE WHEN value IS NULL THEN value {' '.join(cases)} END")


def _subdivide(values_df: DataFrame, brackets: list[tuple[int, Bracket]]) -> DataFrame:
    """Return the values within ``brackets``, each with its bracket index (``part``) and a finer-grained ``bucket``."""
    part_sql = " ".join(
        f"WHEN series = {series} AND value BETWEEN {double(b.lo)} AND {double(b.hi)} THEN {index}"
        for index, (series, b) in enumerate(brackets)
    )
    normalized_sql = " ".join(
        f"WHEN {index} THEN (value - {double(b.lo)}) / {double(b.hi - b.lo)}"
        for index, (_, b) in enumerate(brackets)
    )
    return (
        values_df.selectExpr(f"CASE {part_sql} END AS part", "value")
        .filter("part IS NOT NULL")
        .selectExpr(
            "part",
            f"floor(CASE part {normalized_sql} END * {_BUCKETS_PER_BRACKET}) AS bucket",
            "value",
        )
    )


def _count_buckets(bucketed_df: DataFrame) -> dict[int, list[tuple[float, float, int]]]:
    """Return a histogram per ``part``: the ``(min, max, count)`` of each bucket, in ascending order."""
    counts_df = bucketed_df.groupBy("part", "bucket").agg(
        F.min("value"), F.max("value"), count("*")
    )
    histograms = defaultdict(list)
    for part, _, lo, hi, n in sorted(counts_df.collect()):
        histograms[part].append((lo, hi, n))
    return histograms


def _select_brackets(
    buckets: list[tuple[float, float, int]], offset: int, positions: set[int]
) -> list[Bracket]:
    selected = []
    for lo, hi, n in buckets:
        bracket = Bracket(lo, hi, offset, n)
        if any(map(bracket.holds, positions)):
            selected.append(bracket)
        offset += n
    return selected
