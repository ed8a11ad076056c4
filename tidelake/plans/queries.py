"""Ingestion jobs for the wiki farm dataset.

Each job takes a Spark session and an input directory. It initializes its state from the tables in
that directory and writes its output to a new directory in the shared working storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.cursors import is_temporal_cursor, parse_cursor
from tidelake.functions.paths import to_dataset_path, extract_landing_date, parent_path
from tidelake.functions.times import time_literal
from tidelake.lake import repair
from tidelake.lake.queries import versioned_pages
from tidelake.model import MANIFEST, MARKERS, RUNS, SOURCE_KEY, STATISTICS, SourceTable
from tidelake.operators.frames import materialize_if_small, union_by_name
from tidelake.operators.joins import broadcast_if_small, join_lookup
from tidelake.plans import catchup, markers, settings
from tidelake.plans.convert import consolidate
from tidelake.plans.maintenance import Maintenance
from tidelake.plans.manifest import pending_entries
from tidelake.plans.publish import publish_from_listing
from tidelake.plans.state import State
from tidelake.plans.statistics import record_pending_loads
from tidelake.plans.transitions import update_manifest
from tidelake.reporting import log_findings
from tidelake.sources.catalog import get_catalog
from tidelake.sources.feeds import FrameFeed
from tidelake.sources.lake import Lake
from tidelake.sources.landing import LandingArea, extract_page_no
from tidelake.sources.records import RecordLanding
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.wiki import (
    DATED_TABLES,
    LOGGING,
    PAGE,
    REVISION,
    TABLES,
    load_feed,
    feeds,
    load,
    load_all,
    table_path,
)
from tidelake.workspace import new_folder_path, save_table, unique_name

FIRST_MARKER = "2024-01-01 00:00:00"
SCHEDULE = ("2024-02-01 00:00:00", "2024-03-01 00:00:00")
SCHEDULED_PAGE_SIZE = 100_000
LOOKBACK = timedelta(hours=48)
BACKLOG_PARTS = 8

_TEXT_COLUMN = {"revision": "rev_comment", "page": "page_title", "logging": "log_type"}
_LENGTH_COLUMN = {"revision": "rev_len", "page": "page_len"}


def load_initial_state(spark: SparkSession, data_dir: str, *tables: str) -> State:
    """Create a new state initialized from the named tables in `data_dir`."""
    paths = {name: table_path(data_dir, name) for name in tables}
    return State.adopt(spark, new_folder_path(spark, "state"), paths)


def _load_resolved_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings.resolve_sources(
        *load_all(spark, data_dir, "table_specs", MARKERS), TABLES
    )


def _with_common_columns(records: DataFrame, table: SourceTable) -> DataFrame:
    """Add the source, key and timestamp cursor of each `row` under table-independent names."""
    row = F.col("row")
    cursor = row[table.cursor] if is_temporal_cursor(table.cursor_type) else F.lit(None)
    return records.withColumns(
        {
            "db_name": row["db_name"],
            "source_table": F.lit(table.name),
            "row_id": row[table.key],
            "cursor_time": cursor.cast("timestamp_ntz"),
        }
    )


def _iter_scheduled_snapshots(revisions: DataFrame) -> Iterator[FrameFeed]:
    """Yield a snapshot of the revisions as of each scheduled run, then the current snapshot."""
    for run_time in SCHEDULE:
        yield FrameFeed(
            REVISION, revisions.filter(F.col("inserted_at") < time_literal(run_time))
        )
    yield FrameFeed(REVISION, revisions)


def _init_marker_state(revisions: DataFrame) -> State:
    """Create a new state with every database's revision marker set to `FIRST_MARKER`."""
    state = State(
        revisions.sparkSession, new_folder_path(revisions.sparkSession, "state")
    )
    marker_ends = (
        revisions.select("db_name")
        .distinct()
        .withColumn("end", time_literal(FIRST_MARKER))
    )
    markers.rewind_markers(state, REVISION, marker_ends, SCHEDULED_PAGE_SIZE)
    return state


def consolidate_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending landing files into typed datasets, publish them and return their rows."""
    lake = Lake(spark, new_folder_path(spark, "lake"))
    consolidate(
        spark,
        RecordLanding(load(spark, data_dir, "landing_records"), DATED_TABLES),
        state_dir=str(load_initial_state(spark, data_dir, MANIFEST, MARKERS).root),
        lake_dir=str(lake.root),
        database=f"wiki_{unique_name()}",
    )
    return union_by_name(
        lake.read_table(table).select(
            to_dataset_path(F.col("landing_path")).alias("dataset_path"),
            F.col("landing_path").alias("file_path"),
            F.col("landing_record_no").alias("record_no"),
            F.col(table.key).alias("row_id"),
            F.col(table.cursor).alias("cursor_time"),
            F.col(_LENGTH_COLUMN[table.name]).alias("row_len"),
            F.col(_TEXT_COLUMN[table.name]).alias("row_text"),
        )
        for table in DATED_TABLES
    )


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, page count and cursor bounds of each known source's export backlog."""
    sources = _load_resolved_sources(spark, data_dir)
    known_sources = sources.filter("NOT skip_reason <=> 'unknown_table'")
    return markers.measure_increments(known_sources, feeds(spark, data_dir)).selectExpr(
        *SOURCE_KEY,
        "start_from",
        "skip_reason IS NULL AS usable",
        "row_count",
        "page_count",
        "column_start",
        "column_end",
    )


def resume_from_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log entries incrementally from each database's marker, falling back to its spec."""
    log_feed = load_feed(spark, data_dir, LOGGING)
    starts = (
        _load_resolved_sources(spark, data_dir)
        .filter(F.col("source_table") == LOGGING.name)
        .withColumn("start", parse_cursor(F.col("starting_value"), LOGGING.cursor_type))
        .filter("start IS NOT NULL")
    )
    skipped_databases = log_feed.databases().join(starts, "db_name", "anti")
    log_findings(
        save_table(skipped_databases, new_folder_path(spark, "no-start")),
        "databases without a start",
    )
    new_entries = log_feed.increment(starts).join(broadcast_if_small(starts), "db_name")
    return new_entries.selectExpr(
        "log_id",
        "db_name",
        "log_type",
        "start AS start_value",
        "start_from",
        "if(start_from = 'marker', batch_id, NULL) AS batch_id",
    )


def validate_table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table specs against the sources and count the rows they would never export."""
    return settings.validate_specs(
        load(spark, data_dir, "table_specs"), feeds(spark, data_dir)
    )


def advance_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each source's new cursor bounds into the markers and report the changes."""
    state = load_initial_state(spark, data_dir, MARKERS)
    updated_markers = markers.advance(
        state, feeds(spark, data_dir), load(spark, data_dir, "table_specs")
    )
    return updated_markers.select(
        *SOURCE_KEY,
        "source_column",
        "column_start",
        "column_end",
        "jobs_count",
        "data_size",
        "status",
        "updated_by",
        "change",
    )


def rebuild_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the page table's markers from the lake and flag saved markers that are ahead of it."""
    tables = load_all(spark, data_dir, MARKERS, "lake_page", "wiki_page")
    rebuilt_markers = markers.compare_markers_with_lake(*tables, PAGE)
    return save_table(rebuilt_markers, new_folder_path(spark, "rebuilt-markers"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the manifest entries pending conversion for every source that has a marker."""
    return pending_entries(*load_all(spark, data_dir, MANIFEST, MARKERS))


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the record count and file list of each source's pending load."""
    state = load_initial_state(spark, data_dir, MANIFEST, MARKERS)
    loads = record_pending_loads(state, load(spark, data_dir, "landing_records"))
    return loads.join(
        state[MARKERS].select("batch_id", *SOURCE_KEY), "batch_id"
    ).select(
        "batch_id",
        *SOURCE_KEY,
        "process_id",
        "file_count",
        "empty_files",
        "job_records_count",
        "file_paths",
    )


def manifest_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested status changes with sequential semantics and commit the manifest."""
    state = load_initial_state(spark, data_dir, MANIFEST)
    updated_manifest = update_manifest(state, load(spark, data_dir, "status_changes"))
    return updated_manifest.select(
        "id", "batch_id", "stage", "status", "updated_by", "last_change_id"
    )


def publish_pending_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, drop or reject each dataset with pending loads and close its manifest entries."""
    state = load_initial_state(spark, data_dir, MANIFEST)
    return publish_from_listing(state, load(spark, data_dir, "lake_files"))


def lookback_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revisions on a schedule, with a 48-hour lookback window for late-arriving rows."""
    target = VersionedStore(spark, new_folder_path(spark, "revisions"))
    for snapshot in _iter_scheduled_snapshots(load(spark, data_dir, "wiki_revision")):
        catchup.reload_with_lookback(target, snapshot, FIRST_MARKER, LOOKBACK)
    return target.read(ROWS_TABLE).select(
        "rev_id", "db_name", "rev_timestamp", "run_no", "recovered"
    )


def drain_backlog_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an eighth of each database's revision backlog per round and summarize each round."""
    starts = settings.get_marker_starts(load(spark, data_dir, MARKERS), REVISION)
    return catchup.drain_backlog(
        VersionedStore(spark, new_folder_path(spark, "revisions")),
        load_feed(spark, data_dir, REVISION),
        starts.filter("start IS NOT NULL").select("db_name", "start"),
        BACKLOG_PARTS,
    )
