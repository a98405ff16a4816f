"""UTC calendar fields of a timestamp, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def within_days_after(end: Column | str, start: Column | str, days: int) -> Column:
    """Check whether `end` is 0 to `days` days after `start`, inclusive. A day is exactly 24 hours."""
    return (unix_micros(end) - unix_micros(start)).between(
        0, days * SECONDS_PER_DAY * 1_000_000
    )
