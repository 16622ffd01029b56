"""Mix sources according to target weights, with a cap on the number of epochs per source.

The word budget is allocated by *capped water-filling*: a source whose share exceeds ``max_epochs`` times its
size is clamped to that cap, and the excess is redistributed to the others by weight until none exceeds its cap.
For example, a target of 2.4 times a source's size yields two full epochs plus a seeded sample for the remainder.

The sample is a prefix of a seeded ordering, so it meets its target size on every run, not just in expectation.
To avoid a global sort, documents are hashed into buckets (*lots*) of a few hundred. Running totals of the bucket
sizes locate the bucket where the sample ends, and only that bucket is processed document by document. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from halfstar.functions.numbers import double
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.ranking import running_totals
from halfstar.sources.scratch import scratch_scope, stage, stage_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Greedily select a bucket's documents that fit, then add the shortest remaining one if that gets closer to the target.
_SELECTED_DRAWS_SQL = """aggregate(
    documents,
    named_struct('room', room, 'draws', CAST(array() AS ARRAY<BIGINT>)),
    (so_far, next) -> if(
        next.size <= so_far.room,
        named_struct('room', so_far.room - next.size, 'draws', array_append(so_far.draws, next.draw)),
        so_far),
    filled -> array_compact(array_append(filled.draws, array_min(transform(
        filter(documents, other -> other.size < 2 * filled.room AND NOT array_contains(filled.draws, other.draw)),
        other -> named_struct('size', other.size, 'draw', other.draw))).draw)))"""


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``sizes`` has one row per document and ``quotas`` has one row per source."""

    sizes: DataFrame
    quotas: Lookup
    seed: int

    def sources(self) -> DataFrame:
        """Return ``(source, n_documents, source_size, weight, target, epochs)`` for each source in the corpus."""
        epochs_sql = "coalesce(try_divide(target, source_size), 0) AS epochs"
        return self.quotas.table.selectExpr(
            "source", "n_documents", "source_size", "weight", "target", epochs_sql
        )

    def allotments(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies, taken)`` per row; ``taken`` is a word count."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )

    def apply(self, documents: DataFrame, epoch_column: str = "epoch") -> DataFrame:
        """Return the mixed corpus, with one row per planned copy of each row in ``documents``.

        Copies are numbered from 0 in ``epoch_column``, which replaces any column of that name. All other columns
        are preserved. Texts are shuffled only if there are too many sources to broadcast.
        """
        with_copies = self._with_copies(
            _compute_document_sizes(documents, struct("*").alias("row"))
        )
        exploded = with_copies.selectExpr(
            "row", "explode(if(copies > 0, sequence(0L, copies - 1), NULL)) AS epoch"
        )
        return exploded.select(
            col("row").withField(f"`{epoch_column}`", col("epoch")).alias("row")
        ).select("row.*")

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        is_sampled = "lot < last_lot OR lot = last_lot AND array_contains(picked, draw)"
        copies = expr(f"if(size = 0, 0, whole_epochs + if({is_sampled}, 1, 0))")
        return _with_sampling_order(
            join_lookups(sizes, self.quotas, how="inner"), self.seed
        ).withColumn("copies", copies)


@dataclass(frozen=True)
class SourceMixer:
    """Allocates ``budget`` times the corpus word count across sources, capping each at ``max_epochs`` times its size.

    A document's size is its number of words, split on ASCII whitespace. Documents are never truncated, so a source
    misses its target by at most half a document and usually by a few words. Sampling depends only on ``seed``,
    ``lot_size`` and the document ids and sizes, so it is deterministic regardless of row order or partitioning.

    Null and empty texts have size 0 and are never selected; long texts count in full. A null source is treated like
    any other source. Each input row is counted and produces one row, even if its id is null. Rows with the same id,
    source and size get the same number of copies. Other columns are ignored, and empty input returns no rows.
    """

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    lot_size: int = 256

    def plan(
        self, documents: DataFrame, weights: DataFrame | Sequence[float]
    ) -> MixPlan:
        """Build a mix plan for ``(doc_id, text, source)`` rows.

        ``weights`` is either a ``(source, weight)`` DataFrame or a sequence cycled over the sources in code point
        order, nulls last. Multiple weights for a source are summed, and sources without a positive, finite weight
        are excluded from the mix. If the caps total less than the budget, every weighted source gets its cap.
        """
        if self.budget < 0 or self.max_epochs < 0 or self.lot_size < 1:
            raise ValueError(
                "budget and max_epochs must not be negative, and lot_size must be at least 1"
            )
        sizes, metrics = stage_with_metrics(
            _compute_document_sizes(documents), size="coalesce(sum(size), 0)"
        )
        with scratch_scope(documents.sparkSession) as retain:
            sources = stage(_with_weights(_compute_source_sizes(sizes), weights))
            water_level = self._water_level(sources, self.budget * metrics["size"])
            targets = Lookup.staged(self._targets(sources, water_level), "key")
            samples = _select_samples(
                _with_sampling_order(
                    join_lookups(sizes, targets.select("n_lots", "rest"), how="inner"),
                    self.seed,
                )
            )
            quotas = Lookup.staged(targets.table.join(samples, "key", "left"), "key")
            retain(quotas.table)
        return MixPlan(sizes, quotas, self.seed)

    def _water_level(self, sources: DataFrame, budget: float) -> float:
        """Compute the words per unit of weight for unclamped sources. Each pass clamps all sources over their cap."""
        water_level, prev_n_clamped = 0.0, None
        while True:
            is_clamped = f"{double(water_level)} * weight > {double(self.max_epochs)} * source_size"
            n_clamped, clamped_size, unclamped_weight = sources.selectExpr(
                f"count_if({is_clamped})",
                f"sum(if({is_clamped}, source_size, 0))",
                # Sum as decimals so that the result does not depend on row order.
                f"double(sum(CAST(if({is_clamped}, 0, weight) AS DECIMAL(38, 20))))",
            ).first()
            if n_clamped == prev_n_clamped or not unclamped_weight:
                return water_level
            water_level = max(
                water_level,
                (budget - self.max_epochs * clamped_size) / unclamped_weight,
            )
            prev_n_clamped = n_clamped

    def _targets(self, sources: DataFrame, water_level: float) -> DataFrame:
        """Add ``target``, its split into ``whole_epochs`` and ``rest`` (remaining words), and the bucket count ``n_lots``."""
        target_sql = f"least({double(water_level)} * weight, {double(self.max_epochs)} * source_size) AS target"
        return sources.selectExpr("*", target_sql).selectExpr(
            "*",
            "floor(target + 0.5D) div greatest(source_size, 1) AS whole_epochs",
            "floor(target + 0.5D) % greatest(source_size, 1) AS rest",
            f"ceil(n_documents / {self.lot_size:d}) AS n_lots",
        )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return expr("coalesce('=' || string(source), '') AS key")


def _compute_document_sizes(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    word_count = regexp_count(
        coalesce(col("text").cast("string"), lit("")), lit(_WORD_PATTERN)
    ).cast("long")
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        _source_key(),
        word_count.alias("size"),
        *extra_columns,
    )


def _compute_source_sizes(sizes: DataFrame) -> DataFrame:
    totals = sizes.groupBy("key").agg(
        count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    return totals.selectExpr("*", "if(key = '', NULL, substring(key, 2)) AS source")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        if not weights:
            raise ValueError("a pattern needs at least one weight")
        unit_counts = sources.selectExpr("source", "0 AS corpus", "1L AS place")
        ranked = running_totals(
            unit_counts, "corpus", [asc_nulls_last("source")], ["place"]
        )
        pattern_sql = f"array({', '.join(map(double, weights))})"
        weights = ranked.selectExpr(
            "source", f"{pattern_sql}[int((place - 1) % {len(weights)})] AS weight"
        )
    valid_weights = weights.filter(
        "double(weight) > 0 AND double(weight) < double('inf')"
    )
    source_weights = valid_weights.groupBy(_source_key()).agg(
        expr("sum(double(weight)) AS weight")
    )
    return sources.join(source_weights, "key", "left").fillna(0.0, ["weight"])


def _with_sampling_order(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``lot`` (hash bucket) and ``draw`` (seeded hash), which define the sampling order within each source."""
    seeded_hash = xxhash64(lit(seed), "doc_id", "size")
    return sizes.withColumns(
        {"draw": seeded_hash, "lot": pmod(seeded_hash, col("n_lots"))}
    )


def _select_samples(bucketed: DataFrame) -> DataFrame:
    """Return ``(key, last_lot, picked)``: each sample is all buckets before ``last_lot`` plus its ``picked`` hashes."""
    eligible = bucketed.filter("rest > 0 AND size > 0")
    bucket_sizes = stage(
        eligible.groupBy("key", "lot", "rest").agg(F.sum("size").alias("lot_size"))
    )
    cumulative = running_totals(
        bucket_sizes.withColumn("so_far", col("lot_size")), "key", ["lot"], ["so_far"]
    )
    remaining_budgets = cumulative.selectExpr(
        "key", "lot", "lot_size", "rest - (so_far - lot_size) AS room"
    )
    cutoff_buckets = Lookup.staged(
        remaining_budgets.filter("room >= 0 AND room < lot_size").drop("lot_size"),
        "key",
        "lot",
    )
    candidates = (
        join_lookups(eligible, cutoff_buckets, how="inner")
        .groupBy("key", "lot", "room", "draw")
        .agg(F.sum("size").alias("size"))
    )
    sorted_documents = expr("sort_array(collect_list(struct(draw, size))) AS documents")
    grouped = candidates.groupBy("key", "lot", "room").agg(sorted_documents)
    return grouped.selectExpr(
        "key", "lot AS last_lot", f"{_SELECTED_DRAWS_SQL} AS picked"
    )
