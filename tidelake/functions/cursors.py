"""Serialize cursor values as strings so one marker table can support every cursor type."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tidelake.functions.times import to_utc_timestamp_ntz

# Stricter than Spark's casts, which also accept padding, signs, partial dates and time zones.
TIME_OF_DAY_PATTERN = (
    r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?"
)
TIMESTAMP_PATTERN = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{TIME_OF_DAY_PATTERN}"
DIGITS_PATTERN = r"[0-9]{1,18}"

CURSOR_TYPES = TimestampNTZType | TimestampType | DateType | IntegralType


def is_temporal_cursor(cursor_type: DataType) -> bool:
    """Return True for timestamp or date cursors and False for integers; raise for other types."""
    if not isinstance(cursor_type, CURSOR_TYPES):
        raise TypeError(
            f"a cursor is a time, date or integer, not {cursor_type.simpleString()}"
        )
    return not isinstance(cursor_type, IntegralType)


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS[.ffffff]]`, returning null for other formats or invalid dates."""
    return F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_cursor(text: Column, cursor_type: DataType) -> Column:
    """Parse a string as a bound for the given cursor type, returning null if it is invalid."""
    if not is_temporal_cursor(cursor_type):
        return F.when(text.rlike(rf"\A{DIGITS_PATTERN}\z"), text.try_cast("long"))
    timestamp = parse_timestamp(text)
    if isinstance(cursor_type, TimestampType):
        return F.concat(timestamp.cast("string"), F.lit("Z")).cast("timestamp")
    return timestamp.cast(cursor_type.simpleString())


def format_cursor(value: Column, cursor_type: DataType) -> Column:
    """Format a cursor value at full precision, as `YYYY-MM-DD HH:MM:SS.ffffff` or plain digits.

    Truncating a marker to whole seconds would re-export the rows from its last second.
    """
    if not is_temporal_cursor(cursor_type):
        return value.cast("string")
    if isinstance(cursor_type, TimestampType):
        value = to_utc_timestamp_ntz(value)
    # The cast drops trailing fractional zeros, and omits the decimal point for whole seconds.
    text = value.cast("timestamp_ntz").cast("string")
    return F.rpad(F.overlay(text, F.lit("."), 20), 26, "0")


def previous_cursor_value(value: Column, cursor_type: DataType) -> Column:
    """Return the highest marker from which an export would still include `value`."""
    is_timestamp = isinstance(cursor_type, TimestampNTZType | TimestampType)
    return value - (F.expr("INTERVAL 1 MICROSECOND") if is_timestamp else 1)


def cursor_literal(text: str, cursor_type: DataType) -> Column:
    """Build a cursor bound literal. Raise on invalid input, since null would match no rows."""
    validate_bound(text, cursor_type)
    if not is_temporal_cursor(cursor_type):
        return F.lit(int(text))
    if isinstance(cursor_type, TimestampType):
        text = f"{datetime.fromisoformat(text)}Z"
    return F.lit(text).cast(cursor_type.simpleString())


def validate_bound(text: str, cursor_type: DataType) -> None:
    if not _is_valid_bound(text, cursor_type):
        raise ValueError(
            f"unreadable bound for a {cursor_type.simpleString()} cursor: {text!r}"
        )


def _is_valid_bound(text: str, cursor_type: DataType) -> bool:
    if not is_temporal_cursor(cursor_type):
        return bool(re.fullmatch(DIGITS_PATTERN, str(text)))
    try:
        return bool(
            re.fullmatch(TIMESTAMP_PATTERN, str(text)) and datetime.fromisoformat(text)
        )
    except ValueError:
        return False
