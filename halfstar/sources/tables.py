"""Input table schemas and readers. Each table is ``<data_dir>/<name>.parquet``, a single file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    "catalogue": "item_id BIGINT, title STRING, genres STRING",
    "rating_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "catalogue_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "release_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_epoch BIGINT, received_at TIMESTAMP"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP",
}

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_epoch")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream, picking up new files regardless of their modification time."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
