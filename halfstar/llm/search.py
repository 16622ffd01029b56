"""Exact top-k search by integer inner product.

Vectors are spatially partitioned into shards, and each task searches one shard's ball tree for one block of queries.
A query's current k-th best match is the pruning threshold for all later shards: shards whose bounding ball cannot
beat it are skipped, and the rest prune against it and return only better matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.ball_tree import BallNode
from halfstar.llm.matches import TopKMatches
from halfstar.llm.shards import ShardIndex, build_probes
from halfstar.sources.scratch import scratch_scope


def find_top_k_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 4096,
    block_size: int = 4096,
    leaf_size: int = 128,
    fan_out: int = 256,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score, is_clipped)``.

    Both inputs must be in the format returned by ``quantise``. A query never matches the vector with its own id,
    and ties are broken by the smaller id. Shorter vectors are zero-padded, and duplicate rows count as one
    vector. Scores are exact unless ``is_clipped`` is set, meaning that a component or the score overflows 64 bits
    and the match is scored and ranked with the nearest representable value. If either input is empty, no rows
    are returned. The size parameters and ``fan_out`` do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(
        top_k: TopKMatches, matrix: np.ndarray, _: pa.Table, shard: pa.Table
    ) -> None:
        BallNode(shard["vec_id"].to_numpy(), matrix, leaf_size).search(top_k)

    with scratch_scope(vectors.sparkSession) as keep:
        index = ShardIndex.cut(vectors.select("vec_id", "vector"), shard_size, fan_out)
        matches = keep(
            index.best_matches(
                build_probes(queries.select("vec_id", "vector")),
                k,
                search_shard,
                block_size,
            )
        )
    return matches.select("query_id", "rank", "vec_id", "score", "is_clipped")
