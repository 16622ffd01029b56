"""The feed of new ratings. Events arrive unvalidated, and redelivered events are exact duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.ratings import is_valid_rating
from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)


def is_valid_event() -> Column:
    """Check that an event has a user id, an item id and a valid rating. Never evaluates to null."""
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL") & is_valid_rating()


def valid_events(feed: DataFrame) -> DataFrame:
    """Return the valid events of a batch or streaming DataFrame, deduplicated by ``event_id``.

    When streaming, ids are kept in the state store without a watermark. Duplicates can arrive weeks late
    and events arrive out of order, so there is no safe threshold for evicting state or dropping late events.
    """
    events = feed.filter(is_valid_event())
    if events.isStreaming:
        # Unlike batch, streaming has no map-side deduplication, so a heavily duplicated event would skew the shuffle.
        events = events.mapInArrow(_deduplicate_within_batches, events.schema)
    return events.dropDuplicates(["event_id"])


def get_rejected_events(feed: DataFrame) -> DataFrame:
    """Return the invalid events unchanged, with the rejection reason in ``fault``."""
    fault_expr = (
        "IF(user_id IS NULL OR item_id IS NULL, 'missing_id', 'bad_rating') AS fault"
    )
    return feed.filter(~is_valid_event()).selectExpr("*", fault_expr)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["event_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
