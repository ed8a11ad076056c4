"""Deduplication, version history and as-of joins for tables with multiple versions per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rows import changed_columns
from tidelake.operators.windows import (
    SlicedWindow,
    last_before,
    next_value,
    rows_before,
)
from tidelake.workspace import materialize


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], recency: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, ordered by `recency`.

    The remaining columns break ties in column order, and nulls sort lowest. `aggregates` are
    computed over all rows of a key; any column they replace is excluded from the ordering. Partial
    aggregation reduces hot keys before the shuffle.
    """
    columns = [name for name in df.columns if name not in aggregates]
    order_cols = [
        *recency,
        *[name for name in columns if name not in (*key_cols, *recency)],
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*order_cols)).alias("_newest"), *agg_exprs)
        .select(
            *[name if name in key_cols else f"_newest.`{name}`" for name in columns],
            *aggregates,
        )
    )


def get_first_rows(df: DataFrame, key_cols: Sequence[str], by: str) -> DataFrame:
    """Return the first row per key, ordered by the unique column `by`."""
    value_cols = [name for name in df.columns if name not in key_cols]
    first_row = F.min_by(F.struct(*value_cols), by).alias("_first")
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "_first.*")


def build_version_history(
    df: DataFrame,
    key_col: str,
    time_col: str,
    recency: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build numbered versions with validity intervals (SCD Type 2) from appended row snapshots.

    Rows are deduplicated by key and time, keeping the latest by `recency`. A row starts a new
    version if it is the first for its key or differs from the previous row in any tracked column.
    """
    window = SlicedWindow.fit(df, [key_col], [time_col])
    snapshots = get_latest_rows(df, [key_col, time_col], recency).select(
        key_col, time_col, F.struct(*tracked_cols).alias("_values")
    )
    current = F.col("_values")
    previous = F.col("_before")
    changes = window.scan(snapshots, _before=last_before(current)).filter(
        ~current.eqNullSafe(previous)
    )
    diff = F.when(previous.isNull(), "").otherwise(
        changed_columns(previous, current, tracked_cols)
    )
    versions = materialize(
        changes.select(key_col, time_col, "_values.*", diff.alias("changed_columns"))
    )
    return window.scan(
        versions, _earlier=rows_before(), valid_to=next_value(F.col(time_col))
    ).select(
        key_col,
        (F.col("_earlier") + 1).alias("version_no"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        "valid_to",
        "changed_columns",
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    *,
    event_id: str,
    keys: tuple[str, str],
    times: tuple[str, str],
    recency: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Join each event to the `values` of its key's latest version at or before the event time.

    `keys` and `times` are `(events column, versions column)` pairs. Unmatched events get nulls.
    Both sides are unioned into one sorted timeline and the latest version is forward-filled, so an
    event is never paired with more than one version.
    """
    (event_key, version_key), (event_time, version_time) = keys, times
    event_rows = events.select(
        F.col(event_key).alias("key"),
        F.col(event_time).alias("time"),
        F.lit(True).alias("is_event"),
        F.col(event_id).alias("event_id"),
        F.struct("*").alias("event"),
    )

    def build_timeline(versions_df: DataFrame) -> DataFrame:
        version_rows = versions_df.select(
            F.col(version_key).alias("key"),
            F.col(version_time).alias("time"),
            F.lit(False).alias("is_event"),
            F.struct(*values).alias("version"),
        )
        return event_rows.unionByName(version_rows, allowMissingColumns=True)

    versions = versions.dropna(subset=[version_key, version_time])
    window = SlicedWindow.fit(
        build_timeline(versions), ["key"], ["time", "is_event", "event_id"]
    )
    timeline = build_timeline(
        get_latest_rows(versions, [version_key, version_time], recency)
    )
    matched = window.scan(timeline, match=last_before(F.col("version")))
    return matched.filter("is_event").select("event.*", "match.*")
