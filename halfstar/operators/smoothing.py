"""Exact local linear smoothing (LOESS, Cleveland 1979) for any number of groups of any size.

At each x, take the nearest ``floor(span * m)`` of the group's ``m`` rows, weight them by the tricube
of their distance relative to the furthest, and evaluate the weighted least-squares fit.

Small groups are shuffled whole and smoothed in batches. A group too large for one task is range
partitioned into slabs (contiguous ranges of points). A window needs individual points from at most
three slabs: those containing its centre and its two endpoints. Every other slab is replaced by a few
quadrature nodes that give the same sums, which splits the group into many small, independent units
of work (pieces).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from halfstar.functions.numbers import exact_fraction
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.local_lines import (
    N_QUADRATURE_NODES,
    fit_local_regressions,
    find_nearest_windows,
    compute_quadrature_nodes,
    window_size,
)
from halfstar.session import register_pickle_by_value, get_shuffle_partitions
from halfstar.sources.scratch import stage

register_pickle_by_value(__name__)

MAX_GROUP_ROWS = 50_000

# Bit flags for a slab's role in a piece: it contains the windows' centres, first points or last points.
_CENTRE, _FIRST, _LAST = 1, 2, 4


def loess(
    df: DataFrame,
    x_col: str,
    y_col: str,
    span: float,
    by: str | None = None,
    keep: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the LOESS fit with one row per group and distinct x: ``by, *keep, x_col, n, smooth``.

    ``keep`` lists pass-through columns, which must be functionally dependent on the group and x. If no
    other point has nonzero weight, ``smooth`` is the mean of the rows at that x. Rows with a null
    group, x or y are dropped.
    """
    if not 0 < span <= 1:
        raise ValueError("span must be above 0 and at most 1")
    exact_span = exact_fraction(span)
    input_df = df.selectExpr(
        f"{by or 0} AS _group",
        f"double({x_col}) AS _x",
        f"double({y_col}) AS _y",
        *keep,
    )
    input_df = input_df.dropna(subset=["_group", "_x", "_y"])

    group_sizes = input_df.groupBy("_group").agg(expr("count(*) AS n"))
    large_groups = Lookup.staged(
        group_sizes.filter(f"n > {max_group_rows:d}"), "_group", largest="max(n)"
    )
    if large_groups.n_rows == 0:
        smoothed = _smooth_small_groups(input_df, exact_span)
    else:
        # At this slab size, the quadrature nodes of all slabs combined are no larger than one slab.
        slab_size = max(
            max_group_rows // 3,
            math.isqrt(N_QUADRATURE_NODES * large_groups.totals["largest"]),
        )
        smoothed = _smooth_large_groups(
            join_lookups(input_df, large_groups, how="left_semi") if by else input_df,
            exact_span,
            slab_size,
        )
        if by:
            smoothed = _smooth_small_groups(
                join_lookups(input_df, large_groups, how="left_anti"), exact_span
            ).unionByName(smoothed)
    group_exprs = [f"_group AS {by}"] if by else []
    return smoothed.selectExpr(
        *group_exprs, *keep, f"_x AS {x_col}", "_n AS n", "smooth"
    )


def _smooth_small_groups(df: DataFrame, span: Fraction) -> DataFrame:
    def smooth_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_group(batches):
            yield from _smooth_points(
                table, offsets, np.full(len(table), _CENTRE | _FIRST | _LAST), span
            ).to_batches()

    points = _aggregate_points(
        df.repartition(get_shuffle_partitions(df.sparkSession), "_group")
    )
    return points.sortWithinPartitions("_group", "_x").mapInArrow(
        smooth_groups, _smoothed_schema(points)
    )


def _smooth_large_groups(df: DataFrame, span: Fraction, slab_size: int) -> DataFrame:
    def split_into_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_group(batches, slab_size):
            yield from (
                _build_slab_row(table[start:end])
                for start, end in pairwise([*offsets, len(table)])
            )

    def smooth_piece(slabs: pa.Table) -> pa.Table:
        slabs = slabs.sort_by("slab")
        tables = [
            pa.ipc.open_stream(serialized.as_buffer()).read_all()
            for serialized in slabs["points"]
        ]
        roles = np.repeat(slabs["role"].to_numpy(), [len(table) for table in tables])
        return _smooth_points(pa.concat_tables(tables), np.array([0]), roles, span)

    n_partitions = get_shuffle_partitions(df.sparkSession)
    group_ddl = f"_group {df.schema['_group'].dataType.simpleString()}"
    points = _aggregate_points(df)
    slabs = stage(
        points.repartitionByRange("_group", "_x")
        .sortWithinPartitions("_group", "_x")
        .mapInArrow(
            split_into_slabs,
            f"{group_ddl}, lo DOUBLE, hi DOUBLE, n BIGINT, in_full BINARY, in_brief BINARY",
        )
    )
    slab_index = slabs.selectExpr(
        "_group",
        "lo",
        "hi",
        "n",
        "rank() OVER (PARTITION BY _group ORDER BY lo) - 1L AS slab",
    )
    pieces = slab_index.groupBy("_group").applyInArrow(
        lambda table: _plan_pieces(table, span),
        f"{group_ddl}, piece BIGINT, first BIGINT, centre BIGINT, last BIGINT, n_slabs BIGINT",
    )
    role_sql = f"int(slab = centre) * {_CENTRE} + int(slab = first) * {_FIRST} + int(slab = last) * {_LAST}"
    return (
        pieces.repartition(n_partitions, "_group", "piece")
        .selectExpr("*", "explode(sequence(0L, n_slabs - 1)) AS slab")
        .selectExpr("_group", "slab", "piece", f"{role_sql} AS role")
        .join(
            slab_index.join(slabs.hint("merge"), ["_group", "lo"]).hint("merge"),
            ["_group", "slab"],
        )
        .selectExpr(
            "_group",
            "piece",
            "slab",
            "role",
            "IF(role > 0, in_full, in_brief) AS points",
        )
        .repartition(n_partitions, "_group", "piece")
        .groupBy("_group", "piece")
        .applyInArrow(smooth_piece, _smoothed_schema(points))
    )


def _aggregate_points(df: DataFrame) -> DataFrame:
    key_cols = df.drop("_y").columns
    points = df.groupBy(*key_cols).agg(
        expr("count(*) AS _n"), expr("sum(_y) AS _total")
    )
    return points.selectExpr("*", "double(_n) AS _weight")


def _smoothed_schema(points: DataFrame) -> StructType:
    return (
        points.drop("_weight", "_total")
        .selectExpr("*", "double(NULL) AS smooth")
        .schema
    )


def _smooth_points(
    points: pa.Table, offsets: np.ndarray, roles: np.ndarray, span: Fraction
) -> pa.Table:
    """Smooth the points flagged ``_CENTRE`` in the groups that start at ``offsets``."""
    x, n, weight, total = (
        points[name].to_numpy() for name in ("_x", "_n", "_weight", "_total")
    )
    centres = np.flatnonzero(roles & _CENTRE)
    first, last = find_nearest_windows(x, n, offsets, centres, span)
    # Several pieces can share a centre slab. Fit each point only in the piece with its window's endpoints.
    in_piece = (roles[first] & _FIRST > 0) & (roles[last] & _LAST > 0)
    fitted = fit_local_regressions(
        x, weight, total, centres[in_piece], first[in_piece], last[in_piece]
    )
    return (
        points.drop_columns(["_weight", "_total"])
        .take(centres[in_piece])
        .append_column("smooth", pa.array(fitted))
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], max_rows: int | None = None
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input into tables of complete segments, yielding each with its segments' start offsets.

    A segment is a whole group or, if ``max_rows`` is set, up to that many consecutive rows of a group.
    """
    remainder = None
    for batch in filter(len, batches):
        table = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)])
        )
        offsets = np.r_[
            0,
            1
            + np.flatnonzero(
                pc.not_equal(table["_group"][1:], table["_group"][:-1]).to_numpy()
            ),
        ]
        if max_rows:
            offsets = np.concatenate(
                [
                    np.arange(start, end, max_rows)
                    for start, end in pairwise([*offsets, len(table)])
                ]
            )
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets[:-1]
        remainder = table[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0])


def _build_slab_row(points: pa.Table) -> pa.RecordBatch:
    """Build one row with a slab's x range, row count, serialized points and serialized quadrature nodes."""
    x, weight, total = (points[name].to_numpy() for name in ("_x", "_weight", "_total"))
    n_rows = pc.sum(points["_n"]).as_py()
    summary = points[:N_QUADRATURE_NODES]
    if len(points) > N_QUADRATURE_NODES:
        (nodes,), (weights,), (totals,) = compute_quadrature_nodes(
            x[None], weight[None], total[None]
        )
        # Only the slab's endpoints matter for row counts: assign one row to the first node and the rest to the last.
        counts = np.r_[1, np.zeros(N_QUADRATURE_NODES - 2, np.int64), n_rows - 1]
        columns = {"_x": nodes, "_n": counts, "_weight": weights, "_total": totals}
        summary = pa.table(
            [columns.get(name, summary[name]) for name in summary.column_names],
            schema=summary.schema,
        )
    row = [
        points["_group"][:1].combine_chunks(),
        x[:1],
        x[-1:],
        [n_rows],
        [_serialize_table(points)],
        [_serialize_table(summary)],
    ]
    return pa.record_batch(row, ["_group", "lo", "hi", "n", "in_full", "in_brief"])


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _plan_pieces(slabs: pa.Table, span: Fraction) -> pa.Table:
    """Enumerate the possible (first, centre, last) slab combinations for one group's windows.

    The window starting at row ``j`` is used for x up to the midpoint of rows ``j`` and ``j + window_rows``.
    As it slides, its endpoints change slab only twice per slab, so there are few combinations.
    """
    slabs = slabs.sort_by("slab")
    lo, hi, n = (slabs[name].to_numpy() for name in ("lo", "hi", "n"))
    slab_ends = np.cumsum(n)
    window_rows = window_size(slab_ends[-1], span)

    def find_slab(row):
        return np.searchsorted(slab_ends, row, side="right").clip(max=len(n) - 1)

    def x_lower_bound(row):
        return np.where(
            row == slab_ends[find_slab(row)] - 1, hi[find_slab(row)], lo[find_slab(row)]
        )

    def x_upper_bound(row):
        return np.where(
            row == (slab_ends - n)[find_slab(row)],
            lo[find_slab(row)],
            hi[find_slab(row)],
        )

    breakpoints = np.unique(
        np.r_[0, slab_ends, slab_ends - window_rows + 1].clip(
            0, slab_ends[-1] - window_rows + 1
        )
    )
    min_start = breakpoints[:-1]
    max_start = breakpoints[1:] - 1
    lower = np.r_[
        -np.inf,
        (x_lower_bound(min_start - 1) + x_lower_bound(min_start - 1 + window_rows))[1:]
        / 2,
    ]
    upper = np.r_[
        (x_upper_bound(max_start) + x_upper_bound(max_start + window_rows))[:-1] / 2,
        np.inf,
    ]
    centres = list(
        map(
            np.arange,
            np.searchsorted(hi, lower),
            np.searchsorted(lo, upper, side="right"),
        )
    )
    min_start = np.repeat(min_start, [len(slab_ids) for slab_ids in centres])
    return pa.table(
        {
            "_group": pa.repeat(slabs["_group"][0], len(min_start)),
            "piece": np.arange(len(min_start)),
            "first": find_slab(min_start),
            "centre": np.concatenate(centres),
            "last": find_slab(min_start + window_rows - 1),
            "n_slabs": np.full(len(min_start), len(n)),
        }
    )
