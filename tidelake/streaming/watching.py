"""Streaming jobs that monitor the landing area and the manifest."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.paths import extract_database
from tidelake.functions.records import record_bytes
from tidelake.model import SOURCE_TYPE, TEXT
from tidelake.operators.joins import join_lookup
from tidelake.plans.manifest import export_entries
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.streaming.days import (
    DayPartitionedTable,
    day_of,
    days_between,
    collect_distinct_days,
)
from tidelake.streaming.runner import BatchChanges, merge_into_store, run_into_store
from tidelake.workspace import materialize

SESSIONS_TABLE = "sessions"
FILES_TABLE = "files"
ENTRIES_TABLE = "entries"
MATCHES_TABLE = "matches"
ALERTS_TABLE = "alerts"

_SLOT_KEYS = ["batch_id", "slot"]


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def aggregate_throughput(
    records_df: DataFrame,
    window_duration: timedelta,
    slide_duration: timedelta,
    root: str,
) -> DataFrame:
    """Maintain and return record, byte and new-file counts per database and sliding window.

    Windows can never be finalized, so the totals are stored in a table instead of streaming state.
    """
    path = F.col("file_path")
    db_name = F.when(
        path.startswith(f"{SOURCE_TYPE}/"), extract_database(path)
    ).otherwise("unknown")
    metrics = {
        "record_count": F.lit(1).cast("long"),
        "byte_count": record_bytes(F.col("record_text")),
        "files_started": (F.col("record_no") == 1).cast("long"),
    }
    windowed_df = (
        records_df.withColumns({"db_name": db_name, **metrics})
        .withColumn(
            "window",
            F.window(
                "landed_at",
                _format_interval(window_duration),
                _format_interval(slide_duration),
            ),
        )
        .selectExpr(
            "db_name", "window.start window_start", "window.end window_end", *metrics
        )
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        by_window = df.groupBy("db_name", "window_start", "window_end")
        return by_window.agg(*[F.sum(name).alias(name) for name in metrics])

    return merge_into_store(windowed_df, root, sum_metrics)


def find_sessions(manifest_df: DataFrame, gap: timedelta, root: str) -> DataFrame:
    """Maintain and return each source's export sessions, split on inactivity longer than `gap`.

    Entries are pre-aggregated per run into tumbling windows (slots) of length `gap`. A session
    boundary can't fall within a slot, so sessions consist of whole slots, and a late entry can
    still merge two sessions. Each batch recomputes only the sessions that overlap its days. A
    session is stored in every day partition it spans.
    """
    finished_df = export_entries(manifest_df).filter("end_time IS NOT NULL")
    entries_df = finished_df.withColumn(
        "slot", F.window("end_time", _format_interval(gap))["start"]
    ).selectExpr(
        *_SLOT_KEYS,
        "process_id",
        "end_time AS first_end",
        "end_time AS last_end",
        "1L AS entry_count",
    )
    first_end = F.col("first_end")
    last_end = F.col("last_end")
    day_col = F.col("day")
    session_days = days_between(first_end, last_end)
    schema = _sessionize(entries_df, gap).schema.add("day", TEXT)

    def compute_changes(batch_df: DataFrame, store: VersionedStore) -> BatchChanges:
        activity_table = DayPartitionedTable(store, ROWS_TABLE, batch_df.schema)
        sessions_table = DayPartitionedTable(store, SESSIONS_TABLE, schema)
        incoming_df = materialize(
            batch_df.groupBy(*_SLOT_KEYS, "process_id").agg(*_activity_aggregates())
        )
        affected_days = collect_distinct_days(
            incoming_df,
            F.explode(days_between(first_end - F.lit(gap), last_end + F.lit(gap))),
        )
        is_affected = F.arrays_overlap(
            session_days, F.split(F.lit(",".join(affected_days)), ",")
        )
        days_to_rewrite = affected_days | collect_distinct_days(
            sessions_table.read(affected_days), F.explode(session_days)
        )
        recomputed_df = _sessionize(
            activity_table.read(days_to_rewrite).union(incoming_df), gap
        ).filter(is_affected)
        updated_df = (
            sessions_table.read(days_to_rewrite)
            .filter(~is_affected)
            .union(recomputed_df.select("*", F.explode(session_days)))
        )
        return BatchChanges(
            {
                SESSIONS_TABLE: sessions_table.replaced(
                    days_to_rewrite, updated_df, day_col
                )
            },
            {ROWS_TABLE: activity_table.added(incoming_df, day_of("first_end"))},
        )

    sessions_df = run_into_store(entries_df, root, compute_changes).read(
        SESSIONS_TABLE, schema
    )
    return sessions_df.filter(day_col == day_of("first_end")).drop("day")


def _activity_aggregates() -> list[Column]:
    return [
        F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"),
        F.sum("entry_count").alias("entry_count"),
    ]


def _sessionize(activity_df: DataFrame, gap: timedelta) -> DataFrame:
    # Each source's window partition has at most one row per slot, regardless of entry or run count.
    source_window = Window.partitionBy("batch_id").orderBy("slot")
    is_new_session = F.col("first_end") > F.lag("last_end").over(source_window) + F.lit(
        gap
    )
    session_ids_df = (
        activity_df.groupBy(*_SLOT_KEYS)
        .agg(*_activity_aggregates())
        .withColumn("after_pause", is_new_session)
        .select(
            *_SLOT_KEYS, F.count_if("after_pause").over(source_window).alias("session")
        )
    )
    return (
        activity_df.join(session_ids_df, _SLOT_KEYS)
        .groupBy("batch_id", "session")
        .agg(*_activity_aggregates(), F.count_distinct("process_id").alias("run_count"))
        .drop("session")
    )


def match_files_with_entries(
    records_df: DataFrame, manifest_df: DataFrame, tolerance: timedelta, root: str
) -> DataFrame:
    """Join files to their manifest entries within `tolerance`, regardless of arrival order.

    Returns all matches so far, plus an alert for each unmatched file. An alert is retracted if a
    matching entry arrives later. Each batch is joined only with day partitions within `tolerance`.
    """
    files_df = records_df.filter("record_no = 1").select("file_path", "landed_at")
    entries_df = export_entries(manifest_df).filter("end_time IS NOT NULL")
    entries_df = entries_df.selectExpr(
        "file_path", "end_time", "id AS entry_id", "process_id"
    )
    events_df = files_df.unionByName(entries_df, allowMissingColumns=True)
    within_tolerance = F.abs(F.col("end_time") - F.col("landed_at")) <= F.lit(tolerance)
    event_time = F.coalesce("landed_at", "end_time")
    tolerance_col = F.lit(tolerance)
    landing_day = day_of("landed_at")

    def compute_changes(batch_df: DataFrame, store: VersionedStore) -> BatchChanges:
        files_table, alerts_table = (
            DayPartitionedTable(store, name, files_df.schema)
            for name in (FILES_TABLE, ALERTS_TABLE)
        )
        entries_table = DayPartitionedTable(store, ENTRIES_TABLE, entries_df.schema)
        batch_df = materialize(batch_df)
        new_files_df = batch_df.filter("entry_id IS NULL").select(*files_df.columns)
        new_entries_df = batch_df.filter("entry_id IS NOT NULL").select(
            *entries_df.columns
        )
        days = collect_distinct_days(
            batch_df,
            F.explode(
                days_between(event_time - tolerance_col, event_time + tolerance_col)
            ),
        )

        new_entry_paths_df = new_entries_df.select("file_path").distinct()
        candidate_files_df = join_lookup(
            files_table.read(days), new_entry_paths_df, ["file_path"], "semi"
        )
        joined_df = join_lookup(
            entries_table.read(days), new_files_df, ["file_path"]
        ).union(
            join_lookup(
                new_entries_df, candidate_files_df.union(new_files_df), ["file_path"]
            )
        )
        matches_df = materialize(
            joined_df.filter(within_tolerance).select(
                *events_df.drop("end_time").columns
            )
        )
        matched_paths_df = matches_df.select("file_path").distinct()
        unmatched_df = (
            alerts_table.read(days)
            .union(new_files_df)
            .join(matched_paths_df, "file_path", "anti")
        )
        return BatchChanges(
            replace={
                ALERTS_TABLE: alerts_table.replaced(days, unmatched_df, landing_day)
            },
            append={
                FILES_TABLE: files_table.added(new_files_df, landing_day),
                ENTRIES_TABLE: entries_table.added(new_entries_df, day_of("end_time")),
                MATCHES_TABLE: matches_df,
            },
        )

    store = run_into_store(events_df, root, compute_changes)
    matches_df = store.read(MATCHES_TABLE, events_df.drop("end_time").schema)
    result_df = matches_df.unionByName(
        store.read(ALERTS_TABLE, files_df.schema), allowMissingColumns=True
    )
    return result_df.withColumn("registered", F.isnotnull("entry_id"))
