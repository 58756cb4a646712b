"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def is_iso_date(text: Column) -> Column:
    """Check for a valid Gregorian date in strict ``YYYY-MM-DD`` format (years 1 to 9999)."""
    matches_format = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return text.isNotNull() & matches_format & text.try_cast("date").isNotNull()
