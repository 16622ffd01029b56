"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.operators import splits
from halfstar.operators.exploration import RatingsExplorer
from halfstar.operators.joins import Lookup
from halfstar.sources.feed import valid_events
from halfstar.sources.tables import RATING_COLUMNS, read_table


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical ratings."""
    return read_table(spark, data_dir, "ratings")


def load_standard_split(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Split the history into ``train`` and ``validation``. Never use ``validation`` for tuning or fitting."""
    return splits.separate_train_validation(
        splits.assign_holdout(read_history(spark, data_dir)), RATING_COLUMNS
    )


def read_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated feed events. They come after the history, so they form an out-of-time test set."""
    return valid_events(read_table(spark, data_dir, "rating_feed"))


def films(spark: SparkSession, data_dir: str, *columns: Column | str) -> Lookup:
    """Build a catalogue lookup for joining to ratings, with ``columns`` evaluated once per film."""
    return Lookup.measured(
        read_table(spark, data_dir, "catalogue").select("item_id", *columns), "item_id"
    )


def build_explorer(spark: SparkSession, data_dir: str) -> RatingsExplorer:
    """Build a ``RatingsExplorer`` over the historical ratings and the catalogue."""
    return RatingsExplorer(
        read_history(spark, data_dir), read_table(spark, data_dir, "catalogue")
    )
