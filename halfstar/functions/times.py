"""Date and time expressions. They count days from the Unix epoch, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, year

SECONDS_PER_DAY = 86400


def epoch_to_utc_date(epoch: str) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(CAST(floor({epoch} / {SECONDS_PER_DAY}) AS INT))")


def timestamp_to_utc_date(timestamp: str) -> Column:
    """Convert a TIMESTAMP to a UTC date."""
    return epoch_to_utc_date(f"unix_seconds({timestamp})")


def epoch_to_utc_year(epoch: str) -> Column:
    """Convert Unix epoch seconds to a UTC calendar year."""
    return year(epoch_to_utc_date(epoch))


def sqrt_days(epoch: str, start_epoch: str) -> Column:
    """Return the square root of the fractional days elapsed, which gives finer resolution to the early days."""
    return expr(f"sqrt(({epoch} - {start_epoch}) / {SECONDS_PER_DAY})")
