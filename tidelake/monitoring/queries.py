"""Monitoring reports for the wiki farm. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.model import MANIFEST, MARKERS, RUNS, STATISTICS
from tidelake.monitoring import failures, runs, timing, volume
from tidelake.reporting import log_findings
from tidelake.wiki import DATED_TABLES, PAGE, feeds, load, load_all
from tidelake.workspace import new_folder_path, save_table


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's outcome from its pages, and flag mismatches with the recorded status."""
    return runs.summarize_runs(*load_all(spark, data_dir, RUNS, STATISTICS, MANIFEST))


def load_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's planned row count for the page table with the rows in the lake."""
    tables = load_all(spark, data_dir, STATISTICS, MANIFEST, "lake_page")
    return runs.reconcile_counts(*tables, PAGE.name)


def page_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of each planned increment that no completed page covers."""
    return runs.find_coverage_gaps(load(spark, data_dir, STATISTICS))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each exported file to its loads, flagging files loaded twice or closed without one."""
    loads = runs.parse_loads(load(spark, data_dir, STATISTICS))
    loads = save_table(loads, new_folder_path(spark, "load-inputs"))
    log_findings(
        loads.filter("paths IS NULL").select("load_id"),
        "loads with unreadable file lists",
    )
    return runs.trace_file_lineage(load(spark, data_dir, MANIFEST), loads)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed exports by normalized error message."""
    return failures.group_errors(load(spark, data_dir, STATISTICS))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's streaks of consecutive failed runs, and when it recovered."""
    return failures.find_failure_streaks(*load_all(spark, data_dir, STATISTICS, RUNS))


def export_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact export duration percentiles per source, and count stragglers."""
    return timing.compute_duration_percentiles(load(spark, data_dir, MANIFEST))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export and conversion lag of each source."""
    sources = feeds(spark, data_dir, DATED_TABLES)
    return timing.compute_freshness(
        sources, *load_all(spark, data_dir, MARKERS, MANIFEST)
    )


def ingest_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exported page and row counts by database, table and day, with subtotals."""
    return volume.roll_up_exports(*load_all(spark, data_dir, STATISTICS, RUNS, MARKERS))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a database's revision count was zero, unusually low or unusually high."""
    revisions = load(spark, data_dir, "wiki_revision")
    return volume.detect_volume_anomalies(volume.count_by_day(revisions, "inserted_at"))
