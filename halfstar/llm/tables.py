"""Helpers for the corpus tables. Each is stored at ``<data_dir>/<name>.parquet``, as a file or a directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, make_valid_utf8

from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import estimate_partitions, set_defaults
from halfstar.sources.scratch import stage

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Maximum Bloom filter size in 64-bit words, which takes 32 MB as a table.
_MAX_BLOOM_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a short hash that changes whenever a file in these tables is added, removed or rewritten."""
    files = spark.read.load(
        [f"{data_dir}/{name}.parquet" for name in table_names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files.selectExpr(
        "lower(hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)))"
    ).first()[0]


def clean_text(column: str = "text") -> Column:
    """Normalise a text column for the operators: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)``, so the caller's other columns cannot collide with an operator's own."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def map_texts(
    texts: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over a corpus, setting the session's Arrow batch size to 2 MB unless already configured.

    The setting persists for the session and does not affect results. Spark's default of 10,000 texts per batch
    uses about 150 MB of off-heap memory per task.
    """
    set_defaults(texts.sparkSession, _ARROW_BATCH_CONF)
    return texts.mapInArrow(func, schema)


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``. Cross-document operators only process the remaining rows."""
    return documents.filter(col("doc_id").isNotNull())


def skew_aware_join(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate to a DataFrame that may be skewed on ``key``.

    Spark only splits a hot key across tasks if each side of the join reads directly from its own
    shuffle. Staging the aggregate ensures that it does.
    """
    return df.join(stage(aggregated), key, how)


def compacted(aggregated: DataFrame, n_rows: int | None) -> DataFrame:
    """Coalesce an aggregate over about ``n_rows`` narrow rows to one partition per core, or more if needed.

    Staging costs one task and one file per partition, however small, and Spark only coalesces small partitions
    if the session enables it. Stages before the aggregate's shuffle keep their parallelism, and an
    aggregate of unknown size is returned unchanged. ``n_rows`` does not affect the result.
    """
    if n_rows is None:
        return aggregated
    spark = aggregated.sparkSession
    return aggregated.coalesce(
        estimate_partitions(
            spark, n_rows, at_least=spark.sparkContext.defaultParallelism
        )
    )


def filter_by_index(df: DataFrame, index: Lookup, exact: bool = True) -> DataFrame:
    """Return the rows whose 64-bit hash ``key`` is in the index, with a few false positives allowed unless ``exact``.

    Uses a bounded-size Bloom filter, unless the result must be exact and the index is small enough to broadcast.
    For an exact result, only the rows that pass the filter are shuffled to remove false positives.
    """
    keys = Lookup(index.table.select("key"), ("key",), index.n_rows)
    if exact and keys.fits_in_memory:
        return join_lookups(df, keys, how="left_semi")
    n_words = min(index.n_rows // (1 if exact else 8) + 1, _MAX_BLOOM_FILTER_WORDS)
    word_index = expr(f"pmod(shiftright(key, 18), {n_words}) AS filter_word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = broadcast(
        keys.table.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS set_bits"))
    )
    candidates = (
        df.select("*", word_index)
        .join(bloom_filter, "filter_word")
        .filter(f"({bitmask}) & ~set_bits = 0")
        .select(df.columns)
    )
    return (
        join_lookups(stage(candidates), keys, how="left_semi") if exact else candidates
    )


def without(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose ``doc_id`` is non-null and not in ``excluded_ids``."""
    return _filter_by_ids(documents, excluded_ids, "left_anti")


def only(
    documents: DataFrame, included_ids: DataFrame, n_ids: int | None = None
) -> DataFrame:
    """Return the rows, unchanged, whose ``doc_id`` is in ``included_ids``. ``n_ids`` is only a partitioning hint."""
    return _filter_by_ids(documents, included_ids, "left_semi", n_ids)


def _filter_by_ids(
    documents: DataFrame, doc_ids: DataFrame, how: str, n_ids: int | None = None
) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Ids are counted first and broadcast if few, to avoid shuffling the texts."""
    id_lookup = Lookup.staged(
        compacted(doc_ids.select("doc_id").distinct(), n_ids), "doc_id"
    )
    ids_df = id_lookup.table.hint("broadcast" if id_lookup.fits_in_memory else "merge")
    valid_df = drop_null_ids(documents)
    return valid_df.join(ids_df, valid_df["doc_id"] == ids_df["doc_id"], how)
