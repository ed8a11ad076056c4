"""Cursor and key range filters for incremental exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidelake.functions.cursors import cursor_literal, format_cursor
from tidelake.operators.joins import broadcast_if_small
from tidelake.operators.windows import SlicedWindow, max_before
from tidelake.workspace import materialize

# Up to this many databases, looking up start cursors in a map literal is faster than a join.
MAX_INLINE_STARTS = 64


def in_range(
    cursor_col: str, cursor_type: DataType, start: str, stop: str | None
) -> Column:
    """Build the predicate `start < cursor_col <= stop`, with no upper bound if `stop` is `None`."""
    cursor = F.col(cursor_col)
    above_start = cursor > cursor_literal(start, cursor_type)
    return (
        above_start
        if stop is None
        else above_start & (cursor <= cursor_literal(stop, cursor_type))
    )


def select_increment(
    df: DataFrame, cursor_col: str, marker: str, upper_bound: str | None = None
) -> DataFrame:
    """Return the rows with `marker < cursor_col <= upper_bound`, excluding null cursors.

    Adjacent ranges don't overlap. Raises `ValueError` if a bound can't be parsed.
    """
    return df.filter(
        in_range(cursor_col, df.schema[cursor_col].dataType, marker, upper_bound)
    )


def filter_above_starts(
    feed: DataFrame, cursor_col: str, bounds: DataFrame
) -> DataFrame:
    """Filter a multi-database feed to the rows strictly above their database's start cursor.

    `bounds` has at most one row per `db_name`, with a typed `start` and an optional inclusive
    `stop` column. A null bound matches no rows. The outermost bounds are pushed down to the scan
    for file skipping, and the feed isn't shuffled.
    """
    bound_cols = [name for name in ("start", "stop") if name in bounds.columns]
    bounds = bounds.select("db_name", *bound_cols).dropna()
    bound_rows = cast_bounds_to_string(bounds).take(MAX_INLINE_STARTS + 1)
    if not bound_rows:
        return feed.limit(0)
    cursor = F.col(cursor_col)
    db_name = F.col("db_name")
    cursor_type = feed.schema[cursor_col].dataType
    if len(bound_rows) > MAX_INLINE_STARTS:
        in_bounds = (db_name == F.col("_db_name")) & (cursor > F.col("_start"))
        if "stop" in bound_cols:
            in_bounds &= cursor <= F.col("_stop")
        lookup = broadcast_if_small(
            bounds.toDF(*[f"_{name}" for name in bounds.columns])
        )
        return select_increment(feed, cursor_col, get_min_start(bounds)).join(
            lookup, in_bounds, "semi"
        )

    start_map = _build_literal_map(
        {row.db_name: row.start for row in bound_rows}, cursor_type
    )
    in_bounds = db_name.isin([row.db_name for row in bound_rows])
    in_bounds &= (cursor > F.array_min(F.map_values(start_map))) & (
        cursor > start_map[db_name]
    )
    if "stop" in bound_cols:
        stop_map = _build_literal_map(
            {row.db_name: row.stop for row in bound_rows}, cursor_type
        )
        in_bounds &= (cursor <= F.array_max(F.map_values(stop_map))) & (
            cursor <= stop_map[db_name]
        )
    return feed.filter(in_bounds)


def _build_literal_map(bounds: Mapping[str, str], cursor_type: DataType) -> Column:
    pairs = [
        (F.lit(name), cursor_literal(bound, cursor_type))
        for name, bound in bounds.items()
    ]
    return F.create_map(*[literal for pair in pairs for literal in pair])


def cast_bounds_to_string(bounds: DataFrame) -> DataFrame:
    """Format the `start` and `stop` columns as strings, which stay exact outside Spark."""
    return bounds.withColumns(
        {
            field.name: format_cursor(F.col(field.name), field.dataType)
            for field in bounds.schema
            if field.name in ("start", "stop")
        }
    )


def get_min_start(bounds: DataFrame) -> str | None:
    """Return the minimum non-null `start` as a string, or `None` if there is none."""
    min_row = cast_bounds_to_string(
        bounds.filter("start IS NOT NULL").orderBy("start").limit(1)
    ).first()
    return min_row and min_row.start


def filter_by_key_ranges(df: DataFrame, key_col: str, ranges: DataFrame) -> DataFrame:
    """Return the rows whose unique `key_col` falls in any of the ranges, without duplicates.

    `ranges` has inclusive `first_id` and `last_id` columns and may hold any number of ranges,
    including overlapping ones. A single ordered scan over just the keys avoids a non-equi join.
    """
    key_type = df.schema[key_col].dataType
    keys = df.select(F.col(key_col).alias("key"), F.lit(True).alias("is_row"))
    range_starts = ranges.dropna(subset=["first_id", "last_id"]).select(
        F.col("first_id").cast(key_type).alias("key"),
        F.lit(False).alias("is_row"),
        "last_id",
    )
    scanned = SlicedWindow.fit(keys, [], ["key", "is_row"]).scan(
        keys.unionByName(range_starts, allowMissingColumns=True),
        reach=max_before(F.col("last_id")),
    )
    matched_keys = materialize(
        scanned.filter("is_row AND key <= reach").select(F.col("key").alias(key_col))
    )
    return df.join(broadcast_if_small(matched_keys), key_col, "semi").select(
        *df.columns
    )


def measure_increment(
    df: DataFrame, cursor_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `row_count` and string cursor bounds, `column_start` and `column_end`."""
    cursor_type = df.schema[cursor_col].dataType
    return df.groupBy(*by).agg(
        F.count(cursor_col).alias("row_count"),
        format_cursor(F.min(cursor_col), cursor_type).alias("column_start"),
        format_cursor(F.max(cursor_col), cursor_type).alias("column_end"),
    )
