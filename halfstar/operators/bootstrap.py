"""Distributed bootstrap of column sums, with exactly one draw per sampling unit in each resample, at any scale.

Units are numbered and partitioned into blocks. A resample's draws are allocated to blocks by recursively bisecting
the block range, with one seeded binomial draw per split. Each task deterministically recomputes the splits leading
to its own block, so tasks need no coordination and no resample is ever materialised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.operators.activity import sum_by_key
from halfstar.operators.joins import Lookup
from halfstar.operators.ranking import rank_rows
from halfstar.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)


def compute_bootstrap_sums(
    units: Lookup,
    columns: Sequence[str],
    n_resamples: int = 2000,
    seed: int = 0,
    block_size: int = 4096,
) -> DataFrame:
    """Sample ``units`` with replacement and return the sums of ``columns`` per zero-based ``resample``.

    The keys of ``units`` must be unique. They determine the draws, so row order and partitioning do not matter.
    ``columns`` must not contain nulls. Empty input returns no rows.
    """
    n_units, columns = units.n_rows, list(columns)

    def resample_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        sorted_block = block.sort_by("place")
        values = np.column_stack(
            [sorted_block[name].to_numpy() for name in columns]
        ).astype(np.float64)
        rng = np.random.default_rng([seed, block_id, block_id + 1])
        size = len(values)
        counts = sample_block_counts(block_id, n_units, block_size, n_resamples, seed)
        sums = np.array(
            [
                np.bincount(rng.integers(size, size=n), minlength=size) @ values
                for n in counts
            ]
        )
        return pa.table([np.arange(n_resamples), *sums.T], ["resample", *columns])

    ranked = rank_rows(units.table.select(*units.keys, *columns), units.keys, n_units)
    blocks = ranked.withColumn("block", expr(f"(place - 1) div {block_size:d}"))
    # Blocks are compute-heavy for their size, so set the partition count explicitly rather than let Spark coalesce.
    grouped = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    ).groupBy("block")
    schema = ", ".join(["resample BIGINT", *(f"{name} DOUBLE" for name in columns)])
    return sum_by_key(["resample"], grouped.applyInArrow(resample_block, schema))


def sample_block_counts(
    block_id: int, n_units: int, block_size: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Sample how many of each resample's ``n_units`` draws fall in one block. Counts are multinomial across blocks."""
    start = 0
    end = math.ceil(n_units / block_size)
    counts = np.full(n_resamples, n_units)
    while end - start > 1:
        middle = (start + end) // 2
        left_prob = (
            (middle - start)
            * block_size
            / (min(end * block_size, n_units) - start * block_size)
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            counts, left_prob
        )
        start, end, counts = (
            (start, middle, left_counts)
            if block_id < middle
            else (middle, end, counts - left_counts)
        )
    return counts
