"""Directory layout of the landing area and the lake.

A landing path is `Structured/DB/TABLE/YYYY/MM/DD/BATCH_ID/JOB_ID/TABLE`, the common prefix of
the files for one export page. Sources with an integer cursor omit the date segments.

A dataset path is `Structured/DB/TABLE/TABLE`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidelake.functions.cursors import (
    format_cursor,
    is_temporal_cursor,
    parse_timestamp,
)
from tidelake.model import SOURCE_TYPE

_DB = 1
_TABLE = 2
_YEAR = 3
_BATCH = 6
_JOB = 7
_LEAF = 8


def _split_path(path: Column) -> Column:
    return F.split(path, "/")


def _build_path(*segments: Column) -> Column:
    escaped = [F.replace(segment, F.lit("/"), F.lit("%2F")) for segment in segments]
    return F.concat_ws("/", F.lit(SOURCE_TYPE), *escaped)


def extract_database(path: Column) -> Column:
    """Return the database name (second path segment), or null if it is missing."""
    return F.get(_split_path(path), _DB)


def extract_table(path: Column) -> Column:
    """Return the table name (third path segment), or null if it is missing."""
    return F.get(_split_path(path), _TABLE)


def extract_landing_date(path: Column) -> Column:
    """Parse the fourth to sixth path segments as a date, returning null if missing or invalid."""
    return parse_timestamp(
        F.array_join(F.slice(_split_path(path), _YEAR + 1, 3), "-")
    ).cast("date")


def dataset_path(db_name: Column, table: Column) -> Column:
    return _build_path(db_name, table, table)


def is_dataset_path(path: str) -> bool:
    return bool(re.fullmatch(rf"{SOURCE_TYPE}/[^/]*/([^/]+)/\1", path))


def to_dataset_path(landing_path: Column) -> Column:
    """Map a landing path to its target dataset path."""
    return dataset_path(extract_database(landing_path), extract_table(landing_path))


def batch_folder(
    db_name: Column, table: str, start: Column, cursor_type: DataType, batch_id: Column
) -> Column:
    """Build the directory path for an increment's pages, using its start date, not row dates."""
    date_segments = []
    if is_temporal_cursor(cursor_type):
        text = format_cursor(start, cursor_type)
        date_segments = [
            F.substring(text, 1, 4),
            F.substring(text, 6, 2),
            F.substring(text, 9, 2),
        ]
    return _build_path(db_name, F.lit(table), *date_segments, batch_id)


def parent_path(path: Column, levels: int) -> Column:
    """Strip the last `levels` segments from `path`."""
    return F.regexp_replace(path, rf"(/[^/]*){{{levels}}}\z", "")


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes in a path. A lone `%` represents an empty name."""
    # Escape plus signs first, or `url_decode` would decode them as spaces.
    escaped = F.replace(
        F.regexp_replace(text, r"%(?=/|\z)", ""), F.lit("+"), F.lit("%2B")
    )
    return F.coalesce(F.try_url_decode(escaped), text)


def relative_path(uri: Column, depth: int) -> Column:
    """Convert a file URI to a path relative to the directory `depth` levels below the root."""
    return percent_decode(
        F.regexp_replace(uri, rf"\A[^:/]+:(//[^/]*)?+(/[^/]+){{{depth}}}/", "")
    )


def parse_landing_path(path: Column) -> Column:
    """Parse a date-partitioned landing path into a struct, returning null if it is malformed.

    The fields are `db_name`, `source_table`, `landing_date`, `batch_id` and `job_id`.
    """
    segments = _split_path(path)
    landing_date = extract_landing_date(path)
    is_valid = (
        path.rlike(
            rf"\A{SOURCE_TYPE}(/[^/]+){{2}}/[0-9]{{4}}(/[0-9]{{2}}){{2}}(/[^/]+){{3}}\z"
        )
        & (F.get(segments, _LEAF) == F.get(segments, _TABLE))
        & landing_date.isNotNull()
    )
    return F.when(
        is_valid,
        F.struct(
            F.get(segments, _DB).alias("db_name"),
            F.get(segments, _TABLE).alias("source_table"),
            landing_date.alias("landing_date"),
            F.get(segments, _BATCH).alias("batch_id"),
            F.get(segments, _JOB).alias("job_id"),
        ),
    )
