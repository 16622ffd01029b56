"""Near-duplicate detection with DartMinHash.

Two documents share an edge if the weighted Jaccard similarity of their word shingles is at least the
threshold, and each connected component is a duplicate cluster (``class_id``). Exact duplicates are collapsed
first. The remaining documents are hashed into LSH buckets, one per signature band. Then:

1. Each member is compared with its bucket's *leader*, the document with the smallest id. This clusters a
   group of near-duplicates of any size in linear time.
2. Buckets that are still oversized, such as a million pages with the same template, are pruned with an exact
   filter. Members that share a rare shingle go into a small bucket keyed by that shingle. For all other pairs,
   the rare shingles give an upper bound on similarity. Members that pass the filter are compared with the one
   that has the lowest proportion of rare shingles. This step is also linear.
3. In buckets that still contain several clusters, members outside the largest cluster (the *probes*) are
   compared with all others. Every pair that shares a bucket is thus compared, pruned, or already clustered.

Comparisons are exact and run in tiles of bounded size, each returning a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sha2, struct, unhex

from halfstar.llm import arrays, darts
from halfstar.llm.components import connected_components
from halfstar.llm.tables import (
    compacted,
    drop_null_ids,
    skew_aware_join,
    map_texts,
    only,
    select_texts,
    without,
)
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import release, stage, stage_with_metrics

# Minimum size attributed to a text, so that a tile's byte limit also bounds its row count.
_LEAST_BYTES = 2048
# A shingle is rare if it occurs in at most this many documents of the oversized buckets.
_FEW_HOLDERS = 16


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds near-duplicates for a given similarity threshold and LSH banding configuration.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_size) ** n_bands``, which with
    the defaults is 6e-5 at 0.8 and 3e-11 at 0.9. Use ``at`` or ``for_edits`` to tune the bands for other thresholds.
    ``block_bytes`` limits the tile size and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6
    block_bytes: int = 1 << 20

    @classmethod
    def at(
        cls,
        threshold: float,
        max_miss: float = 1e-4,
        max_coordinates: int = 256,
        **kwargs: int,
    ) -> NearDuplicateDetector:
        """Create a detector whose false negative rate at ``threshold`` is at most ``max_miss``.

        Uses the largest band size whose signature fits in ``max_coordinates``, to minimise false positive candidates.
        """
        if not (0 < threshold < 1 and 0 < max_miss < 1):
            raise ValueError("threshold and max_miss must lie between 0 and 1")

        def compute_n_bands(band_size: int) -> int:
            return math.ceil(math.log(max_miss) / math.log1p(-(threshold**band_size)))

        band_size = 1
        while (band_size + 1) * compute_n_bands(band_size + 1) <= max_coordinates:
            band_size += 1
        return cls(
            threshold, n_bands=compute_n_bands(band_size), band_size=band_size, **kwargs
        )

    @classmethod
    def for_edits(
        cls, edit_fraction: float, shingle_words: int = 5
    ) -> NearDuplicateDetector:
        """Create a detector that matches a long text to any copy with up to ``edit_fraction`` of its words replaced.

        Each replaced word affects at most ``shingle_words`` shingles, so the default threshold allows about 2%.
        """
        affected_fraction = edit_fraction * shingle_words
        return cls.at(
            (1 - affected_fraction) / (1 + affected_fraction),
            shingle_words=shingle_words,
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id)`` for each document, where ``class_id`` is the smallest id in its cluster.

        Words are lower-cased runs of letters and digits, and a text shorter than one shingle is treated as a
        single shingle. Texts without words match only identical texts, with null treated as empty. Long texts
        are not truncated. Rows with a null id are dropped, and duplicate rows count as one document. Other
        columns are ignored, and empty input returns no rows.
        """
        texts = select_texts(drop_null_ids(documents))
        sketches, metrics = stage_with_metrics(
            self._sketches(texts), n_texts="count(*)"
        )
        n_texts = metrics["n_texts"]
        canonical_ids = stage(_map_exact_duplicates(sketches, n_texts))
        unique_sketches = sketches.join(
            canonical_ids.filter("doc_id = original"), "doc_id", "left_semi"
        )
        members, metrics = stage_with_metrics(
            _find_shared_buckets(unique_sketches, n_texts * self.n_bands),
            n_members="count(*)",
        )
        n_members = metrics["n_members"]
        release(sketches)
        candidates = stage(only(texts, members, n_members).dropDuplicates(["doc_id"]))

        edges = self._compare(
            _build_leader_buckets(members, n_members), candidates, n_members
        )
        roots = connected_components(edges, n_members)
        is_oversized = f"probe_bytes > {2 * self.block_bytes}"
        multi_cluster = _find_unresolved_buckets(members, roots, n_members)
        unresolved, metrics = stage_with_metrics(
            multi_cluster, n_crowded=f"count_if({is_oversized})"
        )
        if metrics["n_crowded"]:
            by_leader, by_shingle, n_rare = self._thinned(
                unresolved.filter(is_oversized), candidates, n_members
            )
            edges = self._compare(
                _build_leader_buckets(by_leader, n_members), candidates, n_members
            )
            roots = connected_components(roots.union(edges), n_members)
            n_members += n_rare
            remaining = _find_unresolved_buckets(
                by_leader.union(by_shingle), roots, n_members
            )
            unresolved = stage(
                unresolved.filter(f"NOT {is_oversized}").union(remaining)
            )
        roots = connected_components(
            roots.union(self._compare(unresolved, candidates, n_members)), n_members
        )
        release(members, candidates, unresolved)
        with_roots = canonical_ids.join(
            roots.toDF("original", "root"), "original", "left"
        )
        return with_roots.selectExpr("doc_id", "coalesce(root, original) AS class_id")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per cluster, the document with the smallest id, preserving all columns."""
        duplicate_ids = (
            self.classes(documents).filter("doc_id != class_id").select("doc_id")
        )
        repeated_ids = stage(
            drop_null_ids(documents)
            .groupBy("doc_id")
            .count()
            .filter("count > 1")
            .select("doc_id")
        )
        # Run dropDuplicates only on the few rows with repeated ids to avoid shuffling every text.
        deduplicated = only(
            documents, repeated_ids.subtract(duplicate_ids)
        ).dropDuplicates(["doc_id"])
        return without(documents, duplicate_ids.union(repeated_ids)).union(deduplicated)

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, digest, size, bands)`` for each text. ``bands`` is empty for texts without words."""
        shingle_words = self.shingle_words
        n_bands = self.n_bands
        signature_size = self.n_bands * self.band_size

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.chunks(batches, max_bytes=1 << 18, max_rows=64):
                shingle_sets = darts.build_shingle_sets(chunk["text"], shingle_words)
                band_keys = darts.compute_band_keys(
                    darts.compute_signatures(shingle_sets, signature_size), n_bands
                )
                has_words = shingle_sets.totals() > 0
                bands = pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(has_words * n_bands),
                    band_keys[has_words].ravel(),
                )
                sizes = np.maximum(
                    np.diff(arrays.to_byte_buffer(chunk["text"])[1]), _LEAST_BYTES
                )
                columns = [chunk["doc_id"], chunk["digest"], sizes, bands]
                yield pa.record_batch(columns, ["doc_id", "digest", "size", "bands"])

        with_digest = texts.select("*", unhex(sha2("text", 256)).alias("digest"))
        return map_texts(
            with_digest,
            compute_sketches,
            "doc_id BIGINT, digest BINARY, size BIGINT, bands ARRAY<BIGINT>",
        )

    def _thinned(
        self, oversized: DataFrame, texts: DataFrame, n_members: int
    ) -> tuple[DataFrame, DataFrame, int]:
        """Prune oversized buckets using an upper bound on similarity.

        A shingle is common if it occurs in many documents and several clusters of these buckets. A document's
        *novelty* is the ratio of its non-common to its common shingle weight. Unless two documents share a rare
        shingle, their similarity is at most ``1 / (1 + novelty_a + novelty_b)``. The member with the lowest
        novelty becomes the new leader.

        Returns two ``(bucket, doc_id, size, leader)`` DataFrames, one for members that could match on common
        shingles and one bucketed by rare shingle, followed by the row count of the second.
        """
        shingle_words = self.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.chunks(batches):
                strips = darts.build_shingle_sets(chunk["text"], shingle_words).strips()
                exploded = chunk.drop_columns("text").take(strips.owners)
                yield exploded.append_column(
                    "strip", pa.array(strips.elements.view(np.int64))
                )

        member_texts = (
            oversized.select("doc_id", "size", "class_id")
            .distinct()
            .join(texts, "doc_id")
        )
        shingles = stage(
            member_texts.mapInArrow(
                explode_shingles,
                "doc_id BIGINT, size BIGINT, class_id BIGINT, strip BIGINT",
            )
        )
        shingle_stats = shingles.groupBy("strip").agg(
            expr("min(class_id) != max(class_id) AS is_shared"),
            expr(f"count(*) > {_FEW_HOLDERS} AS is_common"),
        )
        shared_shingles = Lookup.staged(
            shingle_stats.filter("is_shared").drop("is_shared"), "strip"
        )
        novelty = expr(
            "try_divide(count(*) - count_if(is_common), count_if(is_common)) AS novelty"
        )
        rare_shingles = expr("collect_list(if(NOT is_common, strip, NULL)) AS rare")
        per_document = (
            join_lookups(shingles, shared_shingles)
            .groupBy("doc_id", "size")
            .agg(novelty, rare_shingles)
        )
        document_stats, metrics = stage_with_metrics(
            per_document, n_rare="coalesce(sum(size(rare)), 0)"
        )
        release(shingles)
        with_novelty = oversized.join(
            document_stats.select("doc_id", "novelty").dropna(), "doc_id"
        )
        leaders = with_novelty.groupBy("bucket").agg(
            F.min(struct("novelty", "doc_id")).alias("plainest")
        )
        max_similarity = expr("1 / (1 + novelty + plainest.novelty)")
        candidates = skew_aware_join(
            with_novelty, compacted(leaders, n_members), "bucket"
        ).filter(max_similarity >= self.threshold - 1e-9)
        by_shingle = document_stats.selectExpr(
            "explode(rare) AS bucket", "doc_id", "size", "bigint(NULL) AS leader"
        )
        by_leader = stage(
            candidates.selectExpr(
                "bucket", "doc_id", "size", "plainest.doc_id AS leader"
            )
        )
        return by_leader, by_shingle, metrics["n_rare"]

    def _compare(
        self, members: DataFrame, texts: DataFrame, n_members: int
    ) -> DataFrame:
        """Return ``(node, root)`` edges that connect each probe to all similar members of its bucket."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            shingle_sets = darts.build_shingle_sets(tile["text"], shingle_words)
            adjacency = (
                darts.weighted_jaccard_similarities(
                    shingle_sets, tile["is_probe"].to_numpy()
                )
                >= threshold
            )
            return _build_spanning_forest(tile["doc_id"].to_numpy(), adjacency)

        tiled = _tiles(members, self.block_bytes, n_members).join(texts, "doc_id")
        return tiled.groupBy("bucket", "row", "column").applyInArrow(
            find_edges, "node BIGINT, root BIGINT"
        )


def _build_spanning_forest(doc_ids: np.ndarray, adjacency: np.ndarray) -> pa.Table:
    """Link each document to the smallest id in its component. Each ``adjacency`` row marks a probe and its matches."""
    roots = doc_ids.copy()
    for neighbours in adjacency[adjacency.sum(axis=1) > 1]:
        roots_to_merge = np.unique(roots[neighbours])
        roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
    return pa.table({"node": doc_ids, "root": roots}).filter(doc_ids != roots)


def _map_exact_duplicates(sketches: DataFrame, n_texts: int) -> DataFrame:
    """Return ``(doc_id, original)`` for each document, where ``original`` is the smallest id with identical text."""
    canonical_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    per_document = skew_aware_join(
        sketches, compacted(canonical_ids, n_texts), "digest"
    ).groupBy("doc_id")
    return compacted(per_document.agg(F.min("original").alias("original")), n_texts)


def _find_shared_buckets(sketches: DataFrame, n_entries: int) -> DataFrame:
    """Return ``(bucket, doc_id, size, leader)`` for buckets that contain more than one document."""
    entries = sketches.select("doc_id", "size", explode("bands").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return skew_aware_join(
        entries,
        compacted(id_ranges.filter("leader != last").drop("last"), n_entries),
        "bucket",
    )


def _build_leader_buckets(members: DataFrame, n_members: int) -> DataFrame:
    """Regroup members from all bands into one bucket per leader, with the leader as its only probe."""
    by_leader = members.selectExpr(
        "leader AS bucket", "doc_id", "size", "doc_id = leader AS is_probe"
    )
    return stage(compacted(by_leader.distinct(), n_members))


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, n_members: int
) -> DataFrame:
    """Return buckets whose non-leader members span several clusters, marking all but the largest cluster as probes.

    Buckets are rekeyed by a hash of their members, so the same set of documents is compared only once even if
    it collides in several bands.
    """
    with_roots = members.filter("NOT doc_id <=> leader").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    labelled = with_roots.selectExpr(
        "bucket", "doc_id", "size", "coalesce(root, doc_id) AS class_id"
    )
    cluster_stats = labelled.groupBy("bucket", "class_id").agg(
        F.sum("size").alias("weight"),
        expr("sum(CAST(xxhash64(doc_id) AS DECIMAL(28))) AS fingerprint"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        expr("count(*) AS n_classes"),
        expr("max(struct(weight, class_id)).class_id AS largest"),
        expr("sum(weight) - max(weight) AS probe_bytes"),
        expr("xxhash64(sum(fingerprint)) AS name"),
    )
    multi_cluster = skew_aware_join(
        labelled, compacted(bucket_stats.filter("n_classes > 1"), n_members), "bucket"
    )
    rekeyed = multi_cluster.selectExpr(
        "name AS bucket",
        "doc_id",
        "size",
        "class_id",
        "class_id != largest AS is_probe",
        "probe_bytes",
    )
    return compacted(rekeyed.distinct(), n_members)


def _tiles(members: DataFrame, block_bytes: int, n_members: int) -> DataFrame:
    """Hash-partition each bucket into blocks, probes first, and pair each probe block with itself and all later blocks.

    A small bucket forms a single block. In tile ``(row, column)``, only the probes in block ``row`` act as probes.
    When there are few probes they are cheap to replicate, so the other members are split into smaller blocks,
    which balance better across tasks.
    """
    probe_bytes = "sum(if(is_probe, size, 0))"
    non_probe_bytes = "sum(if(is_probe, 0, size))"
    non_probe_block_bytes = (
        f"least({block_bytes}, greatest({block_bytes // 16}, 4 * {probe_bytes}))"
    )
    block_counts = members.groupBy("bucket").agg(
        expr(
            f"sum(size) <= {block_bytes} AND {non_probe_bytes} <= {non_probe_block_bytes} AS is_small"
        ),
        expr(f"ceil({probe_bytes} / {block_bytes}) AS n_probing"),
        expr(f"ceil({non_probe_bytes} / {non_probe_block_bytes}) AS n_other"),
    )
    with_blocks = skew_aware_join(
        members, compacted(block_counts, n_members), "bucket"
    ).selectExpr(
        "*",
        "if(is_small, 1, n_probing + n_other) AS n_blocks",
        """CASE WHEN is_small THEN 0
                WHEN is_probe THEN pmod(xxhash64(doc_id), n_probing)
                ELSE n_probing + pmod(xxhash64(doc_id), n_other) END AS block""",
    )
    paired = with_blocks.selectExpr(
        "*", "explode(sequence(0, if(is_probe, n_blocks, n_probing) - 1)) AS partner"
    )
    return paired.selectExpr(
        "bucket",
        "least(block, partner) AS row",
        "greatest(block, partner) AS column",
        "doc_id",
        "is_probe AND block <= partner AS is_probe",
    )
