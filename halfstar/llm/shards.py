"""Spatial partitioning of vectors into shards, with searches routed only to shards that could improve their results.

All vectors start in one *cell*. Oversized cells are split by hierarchical k-means until every cell is a shard of
bounded size. A skewed cluster, such as a million copies of one vector, is hash-partitioned by id across several
cells. Every cell has a bounding ball. Centroids are fitted on samples, which only affect partitioning: every
vector is indexed and enclosed by its cell's ball. For searches restricted to a group, such as a label, the groups
are spread over multiple root cells, and each search only covers the subtree of its own root.

A *probe* is a single search. It is first routed to its most promising shard, whose k-th match sets its score
threshold (``bar``). It is then routed to every shard whose ball could still beat that threshold. These shards are
searched in rounds of increasing size and the threshold is raised after each, so the number of shuffled matches
is bounded per round rather than per shard. Neither centroids nor balls are collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from halfstar.llm import arrays
from halfstar.llm.matches import (
    MAX_SAFE_MAGNITUDE,
    SENTINEL_ID,
    SENTINEL_SCORE,
    MAX_SCORE,
    TopKMatches,
    to_padded_matrices,
)
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import release, scratch_scope, stage

# Arguments: the top-k matches to update, the shard's vectors as a matrix, the probe rows and the shard rows.
ShardSearch = Callable[[TopKMatches, np.ndarray, pa.Table, pa.Table], None]

_PROBE = ["query_id", "slot"]
_MATCHES = "query_id BIGINT, slot INT, vec_id BIGINT, score BIGINT, is_clipped BOOLEAN"
_CENTRES = "cell BIGINT, centre ARRAY<DOUBLE>, first_child BIGINT, n_children BIGINT"
_BALLS = (
    "child BIGINT, centre ARRAY<DOUBLE>, radius DOUBLE, longest DOUBLE, least_id BIGINT"
)

_SAMPLE_PER_CENTRE = 32
_KMEANS_STEPS = 8
_VECTORS_AT_ONCE = 8192
_WAVE_GROWTH = 16
# A cell id encodes its path from the root. This limit leaves room for five levels at the default fan-out.
_MAX_ROOTS = 1 << 18
# Bounds are computed in floating point, so they are widened by a tolerance far larger than any rounding error.
_SLACK = 1e-9


def build_probes(queries: DataFrame) -> DataFrame:
    """Build one probe per distinct ``vec_id``, with an unrestricted score range. Extra columns are preserved."""
    renamed = queries.dropDuplicates(["vec_id"]).withColumnsRenamed(
        {"vec_id": "query_id", "vector": "query"}
    )
    return renamed.selectExpr(
        "*", "0 AS slot", f"{SENTINEL_SCORE}L AS low", f"{MAX_SCORE}L AS high"
    )


@dataclass(frozen=True)
class ShardIndex:
    """Vectors with their assigned ``cell``, plus the bounding balls of each cell's children, by level from the top.

    ``root`` is the expression for the starting cell of a vector or probe.
    """

    vectors: DataFrame
    levels: list[DataFrame]
    n_shards: int
    root: Column

    @classmethod
    def cut(
        cls,
        vectors: DataFrame,
        shard_size: int,
        fan_out: int = 256,
        root: Column | None = None,
    ) -> ShardIndex:
        """Partition ``(vec_id, vector, ...)`` into shards of about ``shard_size`` distinct ids, at most twice that.

        If ``root`` is given (see ``root_of_group``), a probe only searches the vectors with the same root cell.
        """
        if shard_size < 1 or fan_out < 2:
            raise ValueError("shard_size must be at least 1, and fan_out at least 2")
        root = expr("0L") if root is None else root
        assigned = stage(vectors.dropDuplicates(["vec_id"]).withColumn("cell", root))
        depth = 0
        while (sizes := _compute_cell_sizes(assigned)).totals[
            "largest"
        ] > 2 * shard_size:
            with scratch_scope(vectors.sparkSession) as keep:
                assigned, previous = (
                    keep(
                        stage(_split_cells(assigned, sizes, shard_size, fan_out, depth))
                    ),
                    assigned,
                )
            release(previous)
            depth += 1

        levels = []
        members = assigned.selectExpr(
            "cell",
            "vector AS centre",
            "0D AS radius",
            "double('inf') AS longest",
            "vec_id",
        )
        members = members.withColumnRenamed("vec_id", "least_id")
        for _ in range(depth):
            balls = members.groupBy("cell").applyInArrow(_compute_bounding_ball, _BALLS)
            members = stage(balls.selectExpr("*", f"child div {2 * fan_out} AS cell"))
            levels.insert(0, members)
        return cls(assigned, levels, sizes.n_rows, root)

    def root_of_group(self, column: str) -> Column:
        """Return a ``root`` expression that hash-partitions by ``column``, with about one shard of vectors per cell."""
        return pmod(xxhash64(column), lit(min(max(self.n_shards, 1), _MAX_ROOTS)))

    def best_matches(
        self, probes: DataFrame, k: int, search: ShardSearch, block_size: int
    ) -> DataFrame:
        """Return each probe's top ``k`` matches, staged as ``(query_id, slot, vec_id, score, is_clipped, rank)``.

        A probe is ``(query_id, slot, query, low, high, ...)``. It accepts scores from ``low`` to ``high``, and ``slot``
        distinguishes probes of the same query. Each task searches one shard for about ``block_size`` probes.
        """
        search_tile = partial(_search_tile, k=k, search=search)
        rank = row_number().over(
            Window.partitionBy(*_PROBE).orderBy(desc("score"), "vec_id")
        )

        def search_shards(routed: DataFrame) -> DataFrame:
            return _meet(
                routed,
                _compute_cell_sizes(routed),
                _PROBE,
                self.vectors,
                search_tile,
                _MATCHES,
                block_size,
            )

        def select_top_k(matches: DataFrame) -> DataFrame:
            return stage(matches.withColumn("rank", rank).filter(col("rank") <= k))

        with scratch_scope(probes.sparkSession) as keep:
            initial_probes = stage(
                probes.selectExpr(
                    "*", "low AS bar", f"{SENTINEL_ID}L AS bar_id"
                ).withColumn("cell", self.root)
            )
            seed_probes = self._descend(initial_probes, block_size, only_best=True)
            top_k = select_top_k(search_shards(seed_probes))
            seed_shards = seed_probes.select(*_PROBE, col("cell").alias("home"))
            for shard_filter in self._waves():
                with scratch_scope(probes.sparkSession) as keep_round_result:
                    updated_probes = stage(
                        _with_score_thresholds(
                            initial_probes.join(seed_shards, _PROBE, "left"),
                            top_k.filter(col("rank") == k),
                        )
                    )
                    routed = self._descend(
                        updated_probes, block_size, shards=shard_filter
                    ).filter("NOT cell <=> home")
                    top_k, previous = (
                        keep_round_result(
                            select_top_k(
                                top_k.drop("rank").union(search_shards(routed))
                            )
                        ),
                        top_k,
                    )
                release(previous)
            return keep(top_k)

    def _descend(
        self,
        probes: DataFrame,
        block_size: int,
        only_best: bool = False,
        shards: Column | None = None,
    ) -> DataFrame:
        """Route probes down the tree, staging one row per probe and shard (``cell``) that could improve its matches."""
        route = partial(_route_probes, only_best=only_best)
        for balls in self.levels:
            candidates = (
                balls.filter(shards)
                if shards is not None and balls is self.levels[-1]
                else balls
            )
            probes = stage(
                _meet(
                    probes,
                    _compute_cell_sizes(probes),
                    _PROBE,
                    candidates,
                    route,
                    probes.schema,
                    min(block_size, 256),
                )
            )
        return probes

    def _waves(self) -> Iterator[Column]:
        bucket = pmod(xxhash64("child"), lit(self.n_shards))
        start = 0
        end = 2 * _WAVE_GROWTH
        while self.levels and start < self.n_shards:
            yield bucket.between(start, end - 1)
            start, end = end, end * _WAVE_GROWTH


def _compute_cell_sizes(rows: DataFrame) -> Lookup:
    counts = rows.groupBy("cell").agg(count("*").alias("n_rows"))
    return Lookup.staged(
        counts,
        "cell",
        largest="coalesce(max(n_rows), 0)",
        total="coalesce(sum(n_rows), 0)",
    )


def _meet(
    guests: DataFrame,
    sizes: Lookup,
    id_columns: list[str],
    hosts: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    block_size: int,
) -> DataFrame:
    """Apply ``function`` per cell in a salted cogroup.

    The unbounded side, ``guests``, is split into blocks. The small side, ``hosts``, is replicated to every block.
    """
    block_counts = sizes.select(f"ceil(n_rows / {block_size:d}) AS n_blocks")
    salted = join_lookups(guests, block_counts, how="inner").withColumn(
        "block", pmod(xxhash64(*id_columns), "n_blocks")
    )
    replicated = join_lookups(hosts, block_counts, how="inner").withColumn(
        "block", expr("explode(sequence(0L, n_blocks - 1))")
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly instead of leaving it to Spark.
    n_tiles = sizes.n_rows + sizes.totals["total"] // block_size
    n_tasks = max(1, min(get_shuffle_partitions(guests.sparkSession), 4 * n_tiles))
    left, right = (
        side.drop("n_blocks").repartition(n_tasks, "cell", "block")
        for side in (salted, replicated)
    )
    tiles = left.groupBy("cell", "block").cogroup(right.groupBy("cell", "block"))
    return tiles.applyInArrow(
        lambda block, small_side: function(block.drop_columns("block"), small_side),
        schema,
    )


def _with_score_thresholds(probes: DataFrame, kth_matches: DataFrame) -> DataFrame:
    joined = probes.join(
        kth_matches.select(*_PROBE, struct("score", "vec_id").alias("kth")),
        _PROBE,
        "left",
    )
    thresholds = {
        "bar": coalesce("kth.score", "bar"),
        "bar_id": coalesce("kth.vec_id", "bar_id"),
    }
    return joined.withColumns(thresholds).drop("kth")


def _split_cells(
    vectors: DataFrame, sizes: Lookup, shard_size: int, fan_out: int, depth: int
) -> DataFrame:
    """Assign vectors to the cells of the next level. A cell within the size limit gets a single child."""
    n_parts_expr = f"if(n_rows > {2 * shard_size}, least({fan_out}, ceil(n_rows / {shard_size})), 1) AS n_parts"
    is_sampled = (
        f"pmod(xxhash64(vec_id, {depth}), n_rows) < {_SAMPLE_PER_CENTRE} * n_parts"
    )
    sample = join_lookups(
        vectors, sizes.select("n_rows", n_parts_expr), how="inner"
    ).filter(f"n_parts > 1 AND {is_sampled}")
    centres = stage(sample.groupBy("cell").applyInArrow(_fit_centres, _CENTRES))
    assign = partial(_assign_cells, max_children=2 * fan_out, depth=depth)
    return _meet(
        vectors, sizes, ["vec_id"], centres, assign, vectors.schema, _VECTORS_AT_ONCE
    )


def _fit_centres(sample: pa.Table) -> pa.Table:
    """Run k-means with k-means++ initialisation, allocating child cells in proportion to each cluster's size."""
    (points,) = to_padded_matrices(sample.sort_by("vec_id")["vector"])
    n_parts = sample["n_parts"][0].as_py()
    rng = np.random.default_rng(0)
    seed_indices = [0]
    sq_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(seed_indices) < n_parts and sq_distances.any():
        seed_indices.append(
            rng.choice(len(points), p=sq_distances / sq_distances.sum())
        )
        sq_distances = np.minimum(
            sq_distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    centres = points[seed_indices]
    for _ in range(_KMEANS_STEPS):
        nearest = _find_nearest_centres(points, centres)
        centres = np.stack(
            [points[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    cluster_fractions = np.bincount(
        _find_nearest_centres(points, centres), minlength=len(centres)
    ) / len(points)
    n_children = np.maximum(np.round(cluster_fractions * n_parts), 1).astype(np.int64)
    columns = {
        "cell": pa.repeat(sample["cell"][0], len(centres)),
        "centre": arrays.to_list_array(centres),
    }
    return pa.table(
        {
            **columns,
            "first_child": arrays.lengths_to_offsets(n_children)[:-1],
            "n_children": n_children,
        }
    )


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _assign_cells(
    rows: pa.Table, centres: pa.Table, max_children: int, depth: int
) -> pa.Table:
    cells = rows["cell"].to_numpy() * max_children
    if centres.num_rows:
        centres = centres.sort_by("first_child")
        nearest = _find_nearest_centres(
            *to_padded_matrices(rows["vector"], centres["centre"])
        )
        id_hashes = arrays.mix64(
            arrays.mix64(rows["vec_id"].to_numpy().view(np.uint64)) + np.uint64(depth)
        ).view(np.int64)
        cells = (
            cells
            + centres["first_child"].to_numpy()[nearest]
            + id_hashes % centres["n_children"].to_numpy()[nearest]
        )
    return _set_cell_column(rows, cells)


def _set_cell_column(rows: pa.Table, cells: np.ndarray) -> pa.Table:
    return rows.set_column(rows.column_names.index("cell"), "cell", pa.array(cells))


def _compute_bounding_ball(members: pa.Table) -> pa.Table:
    """Compute a ball enclosing all member balls of one cell, and an upper bound on the norms of their vectors."""
    (centres,), radii = (
        to_padded_matrices(members["centre"]),
        members["radius"].to_numpy(),
    )
    centre = centres.mean(axis=0, keepdims=True)
    return pa.table(
        {
            "child": members["cell"][:1],
            "centre": arrays.to_list_array(centre),
            "radius": [(np.linalg.norm(centres - centre, axis=1) + radii).max()],
            "longest": [
                np.minimum(
                    np.linalg.norm(centres, axis=1) + radii,
                    members["longest"].to_numpy(),
                ).max()
            ],
            "least_id": [members["least_id"].to_numpy().min()],
        }
    )


def _init_top_k(probes: pa.Table, queries: np.ndarray, k: int) -> TopKMatches:
    bounds = (probes[name].to_numpy() for name in ("bar", "bar_id", "high"))
    return TopKMatches(probes["query_id"].to_numpy(), queries, k, *bounds)


def _route_probes(probes: pa.Table, balls: pa.Table, only_best: bool) -> pa.Table:
    """Route each probe to every ball that could improve its matches, or only to the one with the best-fitting centre."""
    if not balls.num_rows:
        return probes.slice(0, 0)
    queries, centres = to_padded_matrices(probes["query"], balls["centre"])
    top_k = _init_top_k(probes, queries, 1)
    query_indices = np.arange(len(queries))[:, None]
    radii, max_norms, min_ids = (
        balls[name].to_numpy() for name in ("radius", "longest", "least_id")
    )
    centre_scores = queries @ centres.T
    norms = top_k.norms[:, None]
    tolerance = _SLACK * norms * (max_norms + radii)
    upper = np.minimum(centre_scores + norms * radii, norms * max_norms) + tolerance
    lower = centre_scores - norms * radii - tolerance
    is_candidate = top_k.could_beat(query_indices, upper, min_ids) & top_k.could_fit(
        query_indices, lower
    )
    if only_best:
        target_scores = np.minimum(top_k.ceilings, centre_scores.max(axis=1))[:, None]
        is_candidate &= np.where(
            is_candidate, np.abs(centre_scores - target_scores), np.inf
        ).argmin(axis=1)[:, None] == np.arange(len(centres))
    probe_indices, ball_indices = np.nonzero(is_candidate)
    return _set_cell_column(
        probes.take(probe_indices), balls["child"].to_numpy()[ball_indices]
    )


def _search_tile(
    probes: pa.Table, shard: pa.Table, k: int, search: ShardSearch
) -> pa.Table:
    queries, vectors = to_padded_matrices(probes["query"], shard["vector"])
    top_k = _init_top_k(probes, queries, k)
    if len(queries) and len(vectors):
        search(top_k, vectors, probes, shard)
    probe_indices = np.nonzero(top_k.is_real)[0]
    ids = top_k.ids[top_k.is_real]
    scores = top_k.scores[top_k.is_real]
    query_clipped, vector_clipped = (
        (np.abs(matrix) >= MAX_SAFE_MAGNITUDE).any(axis=1)
        for matrix in (queries, vectors)
    )
    is_clipped = (
        query_clipped[probe_indices]
        | np.isin(ids, shard["vec_id"].to_numpy()[vector_clipped])
        | (np.abs(scores) == MAX_SCORE)
    )
    probe_keys = {name: probes[name].take(probe_indices) for name in _PROBE}
    return pa.table(
        {**probe_keys, "vec_id": ids, "score": scores, "is_clipped": is_clipped}
    )
