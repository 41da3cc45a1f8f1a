"""Timestamp expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def subtract_millis(timestamp: Column | str, milliseconds: int) -> Column:
    """Subtract elapsed milliseconds from a timestamp. Interval arithmetic would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) - milliseconds * 1000)


def utc_month(timestamp: Column | str) -> Column:
    """Return the timestamp's month in UTC, formatted as ``yyyy-MM``."""
    utc_date = F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400))
    return F.substring_index(utc_date.cast("string"), "-", 2)
