"""Queries that replay the wiki farm's history through the streaming jobs.

Each takes a Spark session and the directory of its input tables. The job stops after every
delivery of files and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.times import format_month, time_literal
from tidelake.model import MANIFEST
from tidelake.streaming import loading, watching
from tidelake.streaming.replay import replay, assign_delivery_by_hash
from tidelake.wiki import DATED_TABLES, PAGE, PAGE_RECENCY_COLUMNS, REVISION, load
from tidelake.workspace import new_folder_path

NUM_DELIVERIES = 3
RESTART_AT = "2024-02-20 00:00:00"
INITIAL_MARKER = "2024-01-01 00:00:00"
SESSION_GAP = timedelta(minutes=10)
REGISTRATION_TOLERANCE = timedelta(minutes=10)


def _run_with_replay(
    df: DataFrame, delivery_key: Column, job: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    work_dir = new_folder_path(df.sparkSession, "stream")
    return [
        job(stream_df, f"{work_dir}/target")
        for stream_df in replay(df, delivery_key, work_dir)
    ][-1]


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming revision records to Parquet exactly once, across a restart."""
    return _run_with_replay(
        load(spark, data_dir, "landing_records"),
        (F.col("landed_at") >= time_literal(RESTART_AT)).cast("int"),
        lambda stream_df, root: loading.convert_records(stream_df, REVISION, root),
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exported row versions that retries delivered more than once."""
    return _run_with_replay(
        load(spark, data_dir, "landing_records"),
        assign_delivery_by_hash(NUM_DELIVERIES, "file_path"),
        lambda stream_df, root: loading.deduplicate_versions(
            stream_df, DATED_TABLES, root
        ),
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of page versions into a table of current pages."""
    return _run_with_replay(
        load(spark, data_dir, "lake_page"),
        assign_delivery_by_hash(NUM_DELIVERIES, "process_id"),
        lambda stream_df, root: loading.upsert_latest_rows(
            stream_df, PAGE.key, PAGE_RECENCY_COLUMNS, root
        ),
    )


def stream_marker_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each database's high-water mark over monthly batches, and count late revisions."""
    return _run_with_replay(
        load(spark, data_dir, "wiki_revision"),
        format_month(F.col("inserted_at")),
        lambda stream_df, root: loading.track_high_water_marks(
            stream_df, REVISION.cursor, INITIAL_MARKER, root
        ),
    )


def stream_landing_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum landed records and bytes per database over 24-hour windows that slide every 6 hours."""
    window_duration = timedelta(hours=24)
    slide_duration = timedelta(hours=6)
    return _run_with_replay(
        load(spark, data_dir, "landing_records"),
        assign_delivery_by_hash(NUM_DELIVERIES, "file_path"),
        lambda stream_df, root: watching.aggregate_throughput(
            stream_df, window_duration, slide_duration, root
        ),
    )


def stream_export_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's exports. Its conversion can start once a session ends."""
    return _run_with_replay(
        load(spark, data_dir, MANIFEST),
        assign_delivery_by_hash(NUM_DELIVERIES, "id"),
        lambda stream_df, root: watching.find_sessions(stream_df, SESSION_GAP, root),
    )


def stream_manifest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams of landed files and manifest entries, and alert on unregistered files."""
    work_dir = new_folder_path(spark, "stream")
    records_df = load(spark, data_dir, "landing_records")
    manifest_df = load(spark, data_dir, MANIFEST)
    landing_replay = replay(
        records_df,
        assign_delivery_by_hash(NUM_DELIVERIES, "file_path"),
        f"{work_dir}/landing",
    )
    manifest_replay = replay(
        manifest_df,
        assign_delivery_by_hash(NUM_DELIVERIES, "id"),
        f"{work_dir}/manifest",
    )
    streams = next(landing_replay), next(manifest_replay)

    def run_matching() -> DataFrame:
        root = f"{work_dir}/target"
        return watching.match_files_with_entries(*streams, REGISTRATION_TOLERANCE, root)

    result_df = run_matching()
    for _ in zip_longest(landing_replay, manifest_replay):
        result_df = run_matching()
    return result_df
