"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from halfstar.llm.tables import compacted, skew_aware_join
from halfstar.sources.scratch import release, scratch_scope, stage, stage_with_metrics


def connected_components(
    edge_list: DataFrame, estimated_edges: int | None = None
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the two-column ``edge_list``.

    The root is the smallest node in its component. The number of iterations is logarithmic in the length of the
    longest path. Each step only aggregates minima and joins them back, so no task holds a node's full adjacency
    list. No step adds edges, so the initial edge count sizes the partitions of every step. ``estimated_edges``
    sizes the partitions for computing that initial count.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges, metrics = stage_with_metrics(
        compacted(oriented.filter("node != root").distinct(), estimated_edges),
        n_edges="count(*)",
    )
    n_edges = metrics["n_edges"]
    while not _is_star_forest(edges, n_edges):
        with scratch_scope(edge_list.sparkSession) as retain:
            edges, previous_edges = (
                retain(stage(_small_star(_large_star(edges, n_edges), n_edges))),
                edges,
            )
        release(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame, join_key: str, n_edges: int) -> DataFrame:
    return compacted(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least"), n_edges
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "root", n_edges), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _min_neighbours(edges, "node", n_edges), "node")
    return compacted(
        joined.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct(),
        n_edges,
    )


def _is_star_forest(edges: DataFrame, n_edges: int) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    unconverged = (
        endpoints.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS loose"))
        .filter("loose")
    )
    return compacted(unconverged, 2 * n_edges).count() == 0
