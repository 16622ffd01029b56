"""Reproducible holdout splits, stratified by rating, with no cold-start users or items.

Ratings are binned into strata at their distinct quartiles. In each stratum the rows are ordered by a
seeded MD5 hash of their content, and exactly the first ``ceil(share * n)`` are sampled. The result
depends on neither row order nor partitioning.

No stratum needs a full sort. One scan of the input computes the strata, and a second stages the rows
with their hash prefixes. Counting rows per prefix locates each stratum's sampling cutoff. All draws
share this work; sample membership is stored as a bitmask in which bit ``k`` represents the ``k``-th
draw. Reading a holdout several times repeats neither the hashing nor a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from halfstar.functions.numbers import double, exact_fraction
from halfstar.operators.joins import Lookup, join_lookups, repartition_evenly
from halfstar.operators.quantiles import exact_quantiles, quantiles_from_counts
from halfstar.operators.ranking import rank_rows
from halfstar.session import create_small_dataframe, run_concurrently
from halfstar.sources.scratch import scratch_scope, stage

# Default evaluation setup: a 10% holdout with seed 1, repeated ten times for tuning.
HOLDOUT_FRACTION = Fraction(1, 10)
SEED = 1
N_REPEATS = 10

KEY_COLUMNS = ("user_id", "item_id")

_MAX_DRAWS = 62
_STRATA_QUANTILES = (0, 0.25, 0.5, 0.75, 1)
# With at most this many distinct ratings, quantiles are computed from value counts without another scan.
_MAX_LEVELS = 1000
_HASH_INPUT_SQL = "concat_ws('|', user_id, item_id, rated_epoch, bigint(2 * rating))"

# Hashes are bucketed by their first two hex digits, or by the first seven near the expected cutoff.
_COARSE_DIGITS, _FINE_DIGITS = 2, 7
# Sorts after every hex digit, so ``hash < prefix + _PREFIX_UPPER_BOUND`` includes all hashes with that prefix.
_PREFIX_UPPER_BOUND = "g"
_HASH_ORDER_WINDOW = (
    "PARTITION BY bit, stratum ORDER BY prefix ROWS BETWEEN UNBOUNDED PRECEDING"
)
# Above this many hashes in one task, repartitioning is cheaper than waiting for the straggler.
_MIN_HASHES_TO_REPARTITION = 1_000_000


@dataclass(frozen=True)
class _Cutoff:
    """Sampling cutoff for one draw and stratum: take ``wanted`` of the ``n`` rows whose hash starts with ``prefix``."""

    bit: int
    stratum: int
    prefix: str
    n: int
    wanted: int

    @property
    def is_clean(self) -> bool:
        return self.wanted == self.n


def assign_holdout(
    ratings: DataFrame, share: Fraction | float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``stratum``, ``drawn`` and ``split`` ('train' or 'validation') to every rating.

    A sampled row is reassigned to train if its user or its item has no unsampled rows.
    """
    holdout_df = _add_holdout_mask(draw(ratings, [0], share, seed))
    return holdout_df.selectExpr(
        *ratings.columns,
        "stratum",
        "drawn != 0 AS drawn",
        "IF(held != 0, 'validation', 'train') AS split",
    )


def separate_train_validation(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the train and validation DataFrames, keyed by their value in the ``split`` column."""
    return {
        name: df.filter(f"split = '{name}'").select(*columns)
        for name in ("train", "validation")
    }


def check_coverage(train: DataFrame, validation: DataFrame) -> None:
    """Raise ValueError if ``validation`` contains a user or an item that is missing from ``train``."""

    def count_unseen_keys(key: str) -> int:
        return (
            validation.select(key)
            .distinct()
            .join(train.select(key).distinct(), key, "left_anti")
            .count()
        )

    n_users, n_items = run_concurrently(
        train.sparkSession, [partial(count_unseen_keys, key) for key in KEY_COLUMNS]
    )
    if n_users or n_items:
        raise ValueError(
            f"train lacks {n_users} users and {n_items} items of the validation set"
        )


def repeated_holdouts(
    ratings: DataFrame,
    repeats: int = N_REPEATS,
    share: Fraction | float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add the bitmasks ``drawn`` and ``held`` for independent holdouts; bit 0 is repeat 1.

    ``held`` is ``drawn`` without the cold-start rows. Unlike cross-validation folds, the holdouts may
    overlap. The output has one row per rating regardless of ``repeats``.
    """
    with scratch_scope(ratings.sparkSession) as retain:
        sampled_df = retain(
            stage(draw(ratings, range(1, repeats + 1), share, seed).drop("stratum"))
        )
    return _add_holdout_mask(sampled_df)


def get_repeat_split(
    holdouts: DataFrame, repeat_no: int
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets for one repeat of ``repeated_holdouts``."""
    train, test = (
        holdouts.filter(f"bit_get(held, {repeat_no - 1:d}) = {is_held}")
        for is_held in (0, 1)
    )
    return train.drop("drawn", "held"), test.drop("drawn", "held")


def repair_cold_start(train: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``user_seen``, ``item_seen`` and ``split`` to candidate holdout rows.

    A row stays in 'validation' if ``train`` contains its user and its item. Rows reassigned to 'train'
    do not count towards the seen users and items.
    """

    def build_seen_lookup(key: str, flag_col: str) -> Lookup:
        return Lookup.staged(train.select(key).distinct(), key).select(
            f"true AS {flag_col}"
        )

    flag_cols = {"user_id": "user_seen", "item_id": "item_seen"}
    seen_lookups = run_concurrently(
        train.sparkSession,
        [
            partial(build_seen_lookup, key, flag_col)
            for key, flag_col in flag_cols.items()
        ],
    )
    return join_lookups(candidates, *seen_lookups).selectExpr(
        *candidates.columns,
        "user_seen IS NOT NULL AS user_seen",
        "item_seen IS NOT NULL AS item_seen",
        "IF(user_seen AND item_seen, 'validation', 'train') AS split",
    )


def draw(
    ratings: DataFrame,
    draw_ids: Sequence[int],
    share: Fraction | float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``stratum`` and the bitmask ``drawn``. Each ID in ``draw_ids`` seeds an independent stratified sample."""
    share = exact_fraction(share)
    if not 0 < share < 1:
        raise ValueError("the holdout share must lie strictly between 0 and 1")
    if not 0 < len(draw_ids) <= _MAX_DRAWS:
        raise ValueError(f"between 1 and {_MAX_DRAWS} holdouts can be drawn at once")

    stratified_df, n_rows = _stratify(ratings, len(draw_ids))
    hash_exprs = [
        f"md5(concat('{seed:d}|{draw_id:d}|', _content))" for draw_id in draw_ids
    ]
    prefix_exprs = (
        f"{_prefix(f'_hash{bit}', share, n_rows)} AS _prefix{bit}"
        for bit in range(len(draw_ids))
    )
    hashed_df = stage(
        stratified_df.selectExpr("*", f"{_HASH_INPUT_SQL} AS _content")
        .selectExpr(
            "*", *(f"{sql} AS _hash{bit}" for bit, sql in enumerate(hash_exprs))
        )
        .selectExpr(*stratified_df.columns, *prefix_exprs)
    )
    cutoffs = _find_cutoffs(hashed_df, len(draw_ids), share)

    drawn_sql = _draw_mask_sql(
        "<",
        {
            cutoff: cutoff.prefix + _PREFIX_UPPER_BOUND * cutoff.is_clean
            for cutoff in cutoffs
        },
    )
    tied_cutoffs = [cutoff for cutoff in cutoffs if not cutoff.is_clean]
    if not tied_cutoffs:
        return hashed_df.selectExpr(*stratified_df.columns, f"{drawn_sql} AS drawn")

    tied_sql = _draw_mask_sql("=", {cutoff: cutoff.prefix for cutoff in tied_cutoffs})
    flagged_df = hashed_df.selectExpr(
        *stratified_df.columns, f"{drawn_sql} AS drawn", f"{tied_sql} AS _tied"
    )
    resolved_df = _break_ties(
        flagged_df.filter("_tied != 0"), ratings.columns, hash_exprs, tied_cutoffs
    )
    return (
        flagged_df.filter("_tied = 0")
        .unionByName(resolved_df.drop("_row"))
        .drop("_tied")
    )


def _stratify(ratings: DataFrame, n_draws: int) -> tuple[DataFrame, int]:
    """Return the ratings with a ``stratum`` column, and their row count. Repartition if skew would slow hashing."""
    spark = ratings.sparkSession
    partition_counts = ratings.groupBy(spark_partition_id(), "rating").count()
    rating_counts = (
        partition_counts.groupBy("rating")
        .agg(F.sum("count"), F.max("count"))
        .take(_MAX_LEVELS + 1)
    )
    if len(rating_counts) <= _MAX_LEVELS:
        boundaries = quantiles_from_counts(
            {rating: n for rating, n, _ in rating_counts if rating is not None},
            _STRATA_QUANTILES,
        )
        n_rows = sum(row[1] for row in rating_counts)
        max_partition_rows = sum(row[2] for row in rating_counts)
    else:
        boundaries, n_rows, max_partition_rows = (
            exact_quantiles(ratings, "rating", _STRATA_QUANTILES),
            ratings.count(),
            0,
        )
    n_cores = spark.sparkContext.defaultParallelism
    if (
        max_partition_rows > 2 * n_rows / n_cores
        and max_partition_rows * n_draws > _MIN_HASHES_TO_REPARTITION
    ):
        ratings = repartition_evenly(ratings, n_cores)
    bin_index_sql = " + ".join(
        ["0", *(f"int({double(value)} < rating)" for value in sorted(set(boundaries)))]
    )
    return ratings.selectExpr("*", f"greatest(1, {bin_index_sql}) AS stratum"), n_rows


def _prefix(hash_col: str, share: Fraction, n_rows: int) -> str:
    """Return SQL that truncates a hash to a long prefix near the expected cutoff and a short one elsewhere."""
    # Hashes are uniform, so the cutoff falls near ``share`` of the hash range unless there are many
    # duplicates. If it falls elsewhere, the cutoff is just coarser and leaves more rows for ``_break_ties``.
    margin = 5 * math.sqrt(share * (1 - share) / max(1, n_rows / 8))
    n_buckets = 16**_COARSE_DIGITS
    bounds = [
        min(max(int((share + sign * margin) * n_buckets), 0), n_buckets - 1)
        for sign in (-1, 1)
    ]
    near_cutoff_sql = f"{hash_col} BETWEEN '{bounds[0]:0{_COARSE_DIGITS}x}' AND '{bounds[1]:0{_COARSE_DIGITS}x}{_PREFIX_UPPER_BOUND}'"
    return f"left({hash_col}, IF({near_cutoff_sql}, {_FINE_DIGITS}, {_COARSE_DIGITS}))"


def _find_cutoffs(hashed_df: DataFrame, n_draws: int, share: Fraction) -> list[_Cutoff]:
    """Return one cutoff per draw and stratum."""
    prefixes_sql = ", ".join(f"_prefix{bit}" for bit in range(n_draws))
    candidates = (
        hashed_df.selectExpr(
            "stratum", f"posexplode(array({prefixes_sql})) AS (bit, prefix)"
        )
        .groupBy("bit", "stratum", "prefix")
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({_HASH_ORDER_WINDOW} AND CURRENT ROW) - n AS n_before",
            f"sum(n) OVER ({_HASH_ORDER_WINDOW} AND UNBOUNDED FOLLOWING) AS n_stratum",
        )
        .filter(
            f"n_stratum * {double(float(share))} BETWEEN n_before - 1 AND n_before + n + 1"
        )
    )
    # The floating-point filter leaves at most four prefixes per draw and stratum; exact arithmetic selects one.
    cutoffs = (
        _Cutoff(bit, stratum, prefix, n, math.ceil(share * n_stratum) - n_before)
        for bit, stratum, prefix, n, n_before, n_stratum in sorted(candidates.collect())
    )
    return [cutoff for cutoff in cutoffs if 1 <= cutoff.wanted <= cutoff.n]


def _draw_mask_sql(comparison: str, bounds: Mapping[_Cutoff, str]) -> str:
    """Return SQL for a bitmask of the draws where the row's prefix satisfies ``comparison`` against its stratum's bound."""
    bit_exprs = ["0L"]
    for bit in sorted({cutoff.bit for cutoff in bounds}):
        bound_by_stratum = {
            cutoff.stratum: f"'{bound}'"
            for cutoff, bound in bounds.items()
            if cutoff.bit == bit
        }
        bounds_sql = ", ".join(
            bound_by_stratum.get(stratum, "NULL")
            for stratum in range(len(_STRATA_QUANTILES) + 1)
        )
        bit_exprs.append(
            f"IF(_prefix{bit} {comparison} array({bounds_sql})[stratum], {1 << bit}L, 0L)"
        )
    return " | ".join(bit_exprs)


def _break_ties(
    tied_df: DataFrame,
    columns: list[str],
    hash_exprs: list[str],
    cutoffs: list[_Cutoff],
) -> DataFrame:
    """Rank the rows that share a cutoff's hash prefix, and select enough to reach the target sample size.

    A tie is usually a pair of duplicate ratings, but it can involve any number of rows.
    """
    tied_df = tied_df.withColumn("_row", monotonically_increasing_id())
    offsets = accumulate((cutoff.n for cutoff in cutoffs), initial=0)
    max_ranks = [
        (cutoff.bit, cutoff.stratum, offset + cutoff.wanted)
        for cutoff, offset in zip(cutoffs, offsets, strict=False)
    ]
    max_ranks_df = create_small_dataframe(
        tied_df.sparkSession, max_ranks, "_bit INT, stratum INT, _last_place BIGINT"
    )
    exploded_df = (
        tied_df.selectExpr("*", f"{_HASH_INPUT_SQL} AS _content")
        .selectExpr(
            *tied_df.columns,
            f"posexplode(array({', '.join(hash_exprs)})) AS (_bit, _hash)",
        )
        .filter("bit_get(_tied, _bit) = 1")
    )
    sort_cols = ["_bit", "stratum", "_hash", "rating", *columns, "_row"]
    return stage(
        rank_rows(exploded_df, sort_cols, n_rows=sum(cutoff.n for cutoff in cutoffs))
        .join(broadcast(max_ranks_df), ["_bit", "stratum"])
        .groupBy(*tied_df.drop("drawn").columns)
        .agg(
            expr(
                "bit_or(drawn | IF(place <= _last_place, shiftleft(1L, _bit), 0L)) AS drawn"
            )
        )
    )


def _add_holdout_mask(df: DataFrame) -> DataFrame:
    """Add the bitmask ``held``: the row's draws in which its user and its item each have an unsampled row."""

    def find_cold_start_keys(key: str) -> Lookup:
        key_masks = df.groupBy(key).agg(expr(f"bit_and(drawn) AS _lost_{key}"))
        return Lookup.staged(key_masks.filter(f"_lost_{key} != 0"), key)

    cold_start_lookups = run_concurrently(
        df.sparkSession, [partial(find_cold_start_keys, key) for key in KEY_COLUMNS]
    )
    held_sql = " & ".join(
        ["drawn", *(f"~coalesce(_lost_{key}, 0L)" for key in KEY_COLUMNS)]
    )
    if all(lookup.fits_in_memory for lookup in cold_start_lookups):
        return join_lookups(df, *cold_start_lookups).selectExpr(
            *df.columns, f"{held_sql} AS held"
        )
    # Only sampled rows can be held out, so exclude the rest from the shuffle.
    candidates = join_lookups(df.filter("drawn != 0"), *cold_start_lookups).selectExpr(
        *df.columns, f"{held_sql} AS held"
    )
    return (
        df.filter("drawn = 0")
        .selectExpr("*", "0L AS held")
        .unionByName(stage(candidates))
    )
