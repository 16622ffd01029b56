"""Exact hard negative mining for contrastive training.

An anchor's *positives* are its top matches with the same label. A *hard negative* has a different label and a score
within a window defined as fractions of a positive's score: high enough to be informative, but not so high that it
is likely a mislabelled positive. Both searches traverse a cover tree in each shard whose bounding ball overlaps the
score window. For negatives, candidates are sharded by position in the vector space. For positives, they are first
partitioned by label, so an anchor in a small class searches one shard, and an anchor in a large class searches only
that class's shards.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.numbers import exact_fraction
from halfstar.llm import arrays
from halfstar.llm.cover_tree import CoverTree
from halfstar.llm.matches import TopKMatches
from halfstar.llm.shards import ShardIndex, build_probes
from halfstar.sources.scratch import scratch_scope, stage


def mine_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[Fraction | float, Fraction | float] = (0.5, 0.95),
    shard_size: int = 4096,
    block_size: int = 4096,
    leaf_size: int = 64,
    fan_out: int = 256,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score, is_clipped)`` per triplet.

    Both inputs must be ``quantise`` output with a ``label`` column. Each anchor gets up to ``n_positives`` positives,
    and each positive gets the top ``n_negatives`` negatives within ``window`` (inclusive). A positive with an empty
    window, such as one scoring below zero, produces no rows. Matches are ranked by descending score, with ties
    broken by the smaller id.

    Rows with a null label are skipped, and an anchor never matches the candidate with the same id. Shorter vectors
    are treated as zero-padded, and duplicate rows count as one vector. Scores are exact unless ``is_clipped`` is
    set, which means a component or score overflowed 64 bits and was clamped. Extra columns are ignored, and the
    result is empty if either input is empty. The size parameters and ``fan_out`` do not affect the result.
    """
    min_ratio, max_ratio = map(exact_fraction, window)
    if (
        min(n_positives, n_negatives, leaf_size) < 1
        or not 0 <= min_ratio <= max_ratio <= 1
    ):
        raise ValueError(
            "Counts and sizes must be at least 1, and the window must lie between 0 and 1"
        )

    def find_top_k(
        shards: ShardIndex, probes: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        return shards.best_matches(
            probes,
            k,
            partial(_search, leaf_size=leaf_size, same_label=same_label),
            block_size,
        )

    with scratch_scope(candidates.sparkSession) as keep:
        by_position = by_label = ShardIndex.cut(
            _select_labelled(candidates), shard_size, fan_out
        )
        if by_position.n_shards > 1:
            by_label = ShardIndex.cut(
                by_position.vectors,
                shard_size,
                fan_out,
                by_position.root_of_group("label"),
            )
        probes = stage(build_probes(_select_labelled(anchors)))
        positives = keep(
            find_top_k(by_label, probes, n_positives, same_label=True)
        ).withColumn("slot", col("rank"))
        bounds = (
            f"-{_floor_fraction_sql('-score', min_ratio)} AS low",
            f"{_floor_fraction_sql('score', max_ratio)} AS high",
        )
        score_windows = positives.selectExpr("query_id", "slot", *bounds).filter(
            "low <= high"
        )
        bounded_probes = score_windows.join(
            probes.select("query_id", "query", "label"), "query_id"
        )
        negatives = keep(
            find_top_k(by_position, bounded_probes, n_negatives, same_label=False)
        )

    return (
        positives.alias("positive")
        .join(negatives.alias("negative"), ["query_id", "slot"])
        .selectExpr(
            "query_id AS anchor_id",
            "positive.vec_id AS positive_id",
            "negative.rank",
            "negative.vec_id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
            "positive.is_clipped OR negative.is_clipped AS is_clipped",
        )
    )


def _select_labelled(vectors: DataFrame) -> DataFrame:
    return vectors.filter("label IS NOT NULL").selectExpr(
        "vec_id", "vector", "string(label) AS label"
    )


def _floor_fraction_sql(score: str, share: Fraction) -> str:
    """Build SQL for ``floor(score * share)`` using exact decimal arithmetic."""
    product = f"CAST({score} AS DECIMAL(19)) * {share.numerator}"
    return (
        f"(({product} - pmod({product}, {share.denominator})) div {share.denominator})"
    )


def _search(
    best: TopKMatches,
    vectors: np.ndarray,
    probes: pa.Table,
    shard: pa.Table,
    leaf_size: int,
    same_label: bool,
) -> None:
    all_labels = pa.concat_arrays(
        [arrays.as_single_array(table["label"]) for table in (shard, probes)]
    )
    shard_labels, probe_labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [shard.num_rows]
    )
    CoverTree(shard["vec_id"].to_numpy(), vectors, shard_labels, leaf_size).search(
        best, probe_labels, same_label
    )
