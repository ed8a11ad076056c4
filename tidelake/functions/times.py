"""Arithmetic on `timestamp_ntz` values, which this library always interprets as UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND

# Options for `to_json` and `from_json`, whose default formats only have millisecond precision.
JSON_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def time_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def now() -> Column:
    """Return the current UTC timestamp as a literal, so retried tasks write the same value."""
    return time_literal(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return Unix epoch microseconds. Unlike `unix_micros`, this ignores the session time zone."""
    date = timestamp.cast("date")
    micros_of_day = ((timestamp - date) * _MICROS_PER_SECOND).cast("long")
    return F.unix_date(date) * _MICROS_PER_DAY + micros_of_day


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.floor(seconds_between(start, end)).cast("long")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal("1970-01-01")
    )


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)
