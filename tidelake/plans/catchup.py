"""Direct-to-Parquet loads for late-arriving rows and backlogs too large for a regular run.

Each load keeps its target and its markers in one store, so both are committed atomically.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidelake.functions.cursors import cursor_literal, is_temporal_cursor
from tidelake.functions.numbers import ceil_div
from tidelake.model import LONG, TEXT, SourceTable, build_schema
from tidelake.operators.frames import materialize_if_small
from tidelake.operators.increments import filter_above_starts
from tidelake.operators.joins import broadcast_if_small
from tidelake.operators.windows import next_value, rows_before, scan_in_order
from tidelake.sources.feeds import Feed
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.workspace import new_folder_path, save_table

MARKERS_TABLE = "markers"
ROUNDS_TABLE = "rounds"


def reload_with_lookback(
    target: VersionedStore, feed: Feed, first_marker: str, lookback: timedelta | int
) -> None:
    """Read from each database's marker minus `lookback`, and insert rows with new keys.

    This captures late-arriving rows whose cursor the marker has already passed. These rows are
    flagged as `recovered`, and every row is tagged with `run_no`. Markers never move backward.
    """
    table = feed.table
    run_no = target.notes.get("last_run", 0) + 1
    saved_markers = target.read(
        MARKERS_TABLE, if_missing=build_schema(db_name=TEXT, marker=table.cursor_type)
    )
    markers = materialize_if_small(
        feed.databases()
        .join(saved_markers, "db_name", "full")
        .withColumn(
            "marker",
            F.coalesce("marker", cursor_literal(first_marker, table.cursor_type)),
        )
    )
    start = F.col("marker") - F.lit(lookback)
    if not is_temporal_cursor(table.cursor_type):
        start = F.greatest(start, F.lit(0))
    increment = feed.increment(markers.withColumn("start", start))
    bounds = materialize_if_small(
        increment.groupBy("db_name").agg(
            F.max(table.cursor).alias("highest"), F.min(table.key).alias("first_key")
        )
    )

    new_rows = increment
    if ROWS_TABLE in target.tables:
        # When keys increase over time, this lower bound lets the scan skip all older files.
        in_key_range = F.col(table.key) >= bounds.agg(F.min("first_key")).scalar()
        new_rows = increment.join(
            target.read(ROWS_TABLE).filter(in_key_range), ["db_name", table.key], "anti"
        )
    inserts = new_rows.join(broadcast_if_small(markers), "db_name").select(
        *increment.columns,
        F.lit(run_no).alias("run_no"),
        (F.col(table.cursor) <= markers["marker"]).alias("recovered"),
    )
    updated_markers = markers.join(bounds, "db_name", "left").selectExpr(
        "db_name", "greatest(marker, highest) AS marker"
    )
    target.commit(
        {MARKERS_TABLE: updated_markers},
        append={ROWS_TABLE: inserts},
        notes={"last_run": run_no},
    )


def drain_backlog(
    target: VersionedStore, feed: Feed, starts: DataFrame, parts: int
) -> DataFrame:
    """Load each database's backlog in at most `parts` rounds, and return the log of all rounds.

    Each round loads the next `1 / parts` of the backlog in cursor order, plus any ties with the
    last row, because a marker can't split rows with the same cursor. A database resumes from its
    marker in `target` if one exists, e.g. after an interruption, or else its `start` in `starts`.
    """
    cursor = feed.table.cursor
    cursor_type = feed.table.cursor_type
    saved_markers = target.read(
        MARKERS_TABLE, if_missing=build_schema(db_name=TEXT, marker=cursor_type)
    )
    starts_with_markers = starts.join(saved_markers, "db_name", "full")
    starts = materialize_if_small(
        starts_with_markers.selectExpr("db_name", "coalesce(marker, start) AS start")
    )
    backlog = feed.increment(starts)
    cumulative_counts = _cumulative_cursor_counts(backlog, feed.table)
    backlog_sizes = cumulative_counts.groupBy("db_name").agg(
        F.max("rows_up_to").alias("size")
    )
    progress = materialize_if_small(
        starts.join(backlog_sizes, "db_name", "left").select(
            "db_name",
            "start",
            "size",
            ceil_div(F.col("size"), parts).alias("quota"),
            F.lit(0).cast("long").alias("done"),
        )
    )
    while not progress.filter("done < size").isEmpty():
        round_bounds = materialize_if_small(
            progress.join(
                _get_next_round_bounds(cumulative_counts, progress), "db_name", "left"
            )
        )
        _commit_round(target, backlog, cursor, round_bounds)
        progress = materialize_if_small(
            round_bounds.selectExpr(
                "db_name",
                "coalesce(stop, start) AS start",
                "size",
                "quota",
                "coalesce(done_after, done) AS done",
            )
        )
    log_schema = build_schema(
        db_name=TEXT,
        round_no=IntegerType(),
        marker_before=cursor_type,
        marker_after=cursor_type,
        row_count=LONG,
    )
    return target.read(ROUNDS_TABLE, if_missing=log_schema)


def _cumulative_cursor_counts(backlog: DataFrame, table: SourceTable) -> DataFrame:
    """Return each database's distinct cursor values with the row count at or below each."""
    value = F.col("value")
    keys = backlog.select("db_name", table.cursor, table.key).toDF(
        "db_name", "value", "key"
    )
    numbered = scan_in_order(
        keys,
        ["db_name"],
        ["value", "key"],
        below=rows_before(),
        following=next_value(value),
    )
    last_per_value = numbered.filter(~value.eqNullSafe(F.col("following")))
    cumulative_counts = last_per_value.selectExpr(
        "db_name", "value", "below + 1 AS rows_up_to"
    )
    return save_table(
        cumulative_counts, new_folder_path(backlog.sparkSession, "cursors")
    )


def _get_next_round_bounds(
    cumulative_counts: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return the next round's upper cursor bound (`stop`) for each unfinished database."""
    return (
        cumulative_counts.join(broadcast_if_small(progress), "db_name")
        .filter("done < size AND rows_up_to >= least(done + quota, size)")
        .groupBy("db_name")
        .agg(F.min("value").alias("stop"), F.min("rows_up_to").alias("done_after"))
    )


def _commit_round(
    target: VersionedStore, backlog: DataFrame, cursor: str, round_bounds: DataFrame
) -> None:
    round_no = target.notes.get("last_round", 0) + 1
    active_bounds = round_bounds.filter("stop IS NOT NULL")
    target.commit(
        replace={
            MARKERS_TABLE: round_bounds.selectExpr(
                "db_name", "coalesce(stop, start) AS marker"
            )
        },
        append={
            ROWS_TABLE: filter_above_starts(backlog, cursor, active_bounds),
            ROUNDS_TABLE: active_bounds.selectExpr(
                "db_name",
                f"{round_no} AS round_no",
                "start AS marker_before",
                "stop AS marker_after",
                "done_after - done AS row_count",
            ),
        },
        notes={"last_round": round_no},
    )
