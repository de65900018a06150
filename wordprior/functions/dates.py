"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR
