"""Ingestion jobs that load raw lines and archives into typed tables, plus data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, timestamp_seconds

from halfstar.functions.catalogue import NO_GENRES, extract_release_year
from halfstar.functions.times import epoch_to_utc_year
from halfstar.operators.activity import sum_by_key
from halfstar.operators.distributions import value_counts
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.plans.inputs import films, read_history
from halfstar.sources import text
from halfstar.sources.archives import LANDED_SCHEMA, extract_archives
from halfstar.sources.releases import ReleaseStore
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table

LANDINGS = "landed"


def load_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw rating lines into a typed table and quarantine invalid lines with a rejection reason."""
    return land_rating_lines(
        read_table(spark, data_dir, "rating_lines"), Store.at(spark, output)
    )


def load_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw catalogue lines into a typed table with production years and quarantine invalid lines."""
    return land_catalogue_lines(
        read_table(spark, data_dir, "catalogue_lines"), Store.at(spark, output)
    )


def load_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest new ZIP releases and return all ingested ratings with their film metadata."""
    return land_archives(
        read_table(spark, data_dir, "release_archives"), Store.at(spark, output)
    )


def reload_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each release's ratings from its latest valid download, ignoring corrupt downloads.

    Runs two batches: the first download of each release, then all later downloads.
    """
    archives = read_table(spark, data_dir, "release_archives")
    release_store = ReleaseStore(Store.at(spark, output))
    first_ids = (
        archives.groupBy("file_name")
        .agg(F.min("archive_id").alias("archive_id"))
        .select("archive_id")
    )
    release_store.land(
        join_lookups(archives, Lookup.staged(first_ids, "archive_id"), how="left_semi")
    )
    return release_store.land(archives)


def ratings_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ratings enriched with title, genres, production year, rating timestamp and rating year."""
    item_lookup = films(
        spark, data_dir, "title", "genres", extract_release_year().alias("prod_year")
    )
    enriched = join_lookups(read_history(spark, data_dir), item_lookup).select(
        *("user_id", "item_id", "rating", "title", "genres", "prod_year"),
        timestamp_seconds("rated_epoch").alias("rated_at"),
        epoch_to_utc_year("rated_epoch").alias("rate_year"),
    )
    return Store.at(spark, output).write("ratings_enriched", enriched)


def rating_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rating lines by file and validation result to diagnose malformed exports."""
    lines = read_table(spark, data_dir, "rating_lines")
    return value_counts(
        lines, "file_name", text.classify_rating_line().alias("verdict")
    )


def ratings_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, unrated films, orphaned ratings, and ratings missing a timestamp, year or genres."""
    row_counts = value_counts(read_history(spark, data_dir), *RATING_COLUMNS)
    per_row = row_counts.selectExpr(
        "user_id",
        "item_id",
        "n",
        "1L AS n_rows",
        "IF(rated_epoch IS NULL, n, 0) AS n_untimed",
    )
    per_pair = sum_by_key(["user_id", "item_id"], per_row).selectExpr(
        "*", "1L AS n_pairs"
    )
    per_item = sum_by_key(["item_id"], per_pair.drop("user_id"))
    catalogue_flags = read_table(spark, data_dir, "catalogue").select(
        "item_id",
        extract_release_year().isNull().alias("no_year"),
        coalesce("genres", lit("")).isin("", NO_GENRES).alias("no_genres"),
    )
    checks = {
        "repeated_row": "sum(n - n_rows)",
        "repeated_pair": "sum(n - n_pairs)",
        "unrated_item": "count_if(n IS NULL)",
        "missing_time": "sum(n_untimed)",
        "unlisted_item": "sum(n) FILTER (WHERE no_year IS NULL)",
        "missing_year": "sum(n) FILTER (WHERE no_year)",
        "missing_genres": "sum(n) FILTER (WHERE no_genres)",
    }
    agg_exprs = (f"coalesce({sql}, 0) AS {name}" for name, sql in checks.items())
    return (
        per_item.join(catalogue_flags, "item_id", "full")
        .selectExpr(*agg_exprs)
        .unpivot([], None, "finding", "n")
    )


def land_rating_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Write the ``loaded_ratings`` bundle (``ratings`` and ``quarantine``) and return ``ratings``."""
    tables = {
        "ratings": text.parse_ratings(lines),
        "quarantine": text.get_rejected_rating_lines(lines),
    }
    return store.write_bundle("loaded_ratings", tables)["ratings"]


def land_catalogue_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Write the ``loaded_catalogue`` bundle (``catalogue`` and ``quarantine``) and return ``catalogue``."""
    catalogue = text.parse_catalogue(lines).withColumn(
        "prod_year", extract_release_year()
    )
    tables = {
        "catalogue": catalogue,
        "quarantine": text.get_rejected_catalogue_lines(lines),
    }
    return store.write_bundle("loaded_catalogue", tables)["catalogue"]


def land_archives(archives: DataFrame, store: Store) -> DataFrame:
    """Ingest unprocessed archives as a new batch and return the ratings from all batches.

    A batch's ratings, quarantine tables and archive ids are committed atomically, so an interrupted run
    never leaves an archive duplicated or partially ingested.
    """
    if not store.has(LANDINGS):
        store.write_bundle(LANDINGS, extract_archives(archives))
    else:
        ingested_ids = Lookup.measured(
            store.read_all(LANDINGS, "archives", "archive_id BIGINT"), "archive_id"
        )
        new_archives = join_lookups(archives, ingested_ids, how="left_anti")
        if not new_archives.isEmpty():
            store.write_bundle(LANDINGS, extract_archives(new_archives))
    return store.read_all(LANDINGS, "ratings", LANDED_SCHEMA)


def land_folder(archives: DataFrame, store: Store) -> DataFrame:
    """Sync the ingested ratings with the files found by ``read_archives`` and return the result."""
    return ReleaseStore(store, follows_folder=True).land(archives)
