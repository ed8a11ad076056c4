"""Inventory reports for the landing area. Records are first aggregated to one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import cursor_literal
from tidelake.functions.paths import parse_landing_path
from tidelake.functions.records import record_bytes
from tidelake.model import SOURCE_KEY, TIME, SourceTable, Stage, Status
from tidelake.operators.frames import evaluate_once
from tidelake.operators.joins import broadcast_if_small, join_lookup
from tidelake.plans.manifest import export_entries, first_export_entries
from tidelake.sources.records import extract_row_versions


def landed_files(records: DataFrame) -> DataFrame:
    """Return `record_count`, `byte_count` and the latest `landed_at` for each `file_path`."""
    return records.groupBy("file_path").agg(
        F.count("*").alias("record_count"),
        F.sum(record_bytes(F.col("record_text"))).alias("byte_count"),
        F.max("landed_at").alias("landed_at"),
    )


def with_layout(files: DataFrame) -> DataFrame:
    """Add a `layout` struct parsed from `file_path`, or null if the path is malformed."""
    return evaluate_once(files, layout=parse_landing_path(F.col("file_path")))


def count_by_landing_date(files: DataFrame) -> DataFrame:
    """Count files, records and bytes per source and landing date.

    Malformed paths are grouped into a single row with null keys.
    """
    return (
        with_layout(files)
        .groupBy("layout.db_name", "layout.source_table", "layout.landing_date")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
            F.sum("byte_count").alias("byte_count"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def rebuild_manifest(files: DataFrame, markers: DataFrame) -> DataFrame:
    """Build a pending export entry for each valid path, using only the path and its records."""
    batch_key = [*SOURCE_KEY, "batch_id"]
    known_batches = broadcast_if_small(
        markers.select(*batch_key, F.lit(True).alias("known"))
    )
    return (
        with_layout(files)
        .filter("layout IS NOT NULL")
        .select("*", "layout.*")
        .join(known_batches, batch_key, "left")
        .select(
            "file_path",
            *batch_key,
            "job_id",
            F.col("record_count").alias("row_count"),
            F.col("landed_at").alias("end_time"),
            F.lit(Stage.EXPORT).alias("stage"),
            F.lit(Status.PENDING).alias("status"),
            F.isnotnull("known").alias("known_batch"),
        )
    )


def malformed_paths(files: DataFrame) -> DataFrame:
    return with_layout(files).filter("layout IS NULL").select("file_path")


def _summarize_manifest_by_path(manifest: DataFrame) -> DataFrame:
    status = F.col("status")
    return (
        export_entries(manifest)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(status == Status.PENDING).alias("pending_count"),
            F.every(status == Status.COMPLETED).alias("converted"),
            F.min("id").alias("first_entry_id"),
        )
    )


def purgeable_files(
    files: DataFrame, manifest: DataFrame, landed_before: str
) -> DataFrame:
    """Return expired files that have no manifest entries or whose entries are all converted."""
    return (
        files.filter(F.col("landed_at") < cursor_literal(landed_before, TIME))
        .join(_summarize_manifest_by_path(manifest), "file_path", "left")
        .filter("converted IS NOT FALSE")
        .selectExpr(
            "file_path",
            "if(converted, 'converted', 'unlisted') AS reason",
            "landed_at",
            "record_count",
            "byte_count",
        )
    )


def reconcile_with_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the paths that are `unlisted`, `lost` before conversion, or `listed_twice`."""
    count_cols = ["entry_count", "pending_count", "record_count"]
    return (
        files.join(_summarize_manifest_by_path(manifest), "file_path", "full")
        .fillna(0, count_cols)
        .selectExpr(
            "file_path",
            """CASE WHEN entry_count = 0 THEN 'unlisted'
                    WHEN pending_count > 0 AND record_count = 0 THEN 'lost'
                    WHEN entry_count > 1 THEN 'listed_twice' END AS problem""",
            *count_cols,
            "first_entry_id",
        )
        .filter("problem IS NOT NULL")
    )


def find_duplicate_versions(
    records: DataFrame, manifest: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Find duplicate row versions in listed files, and report whether they came from one run."""
    version_key = ["source_table", "row_id", "cursor_time"]
    file_runs = first_export_entries(manifest, "process_id")
    return (
        join_lookup(
            extract_row_versions(records, tables),
            file_runs,
            ["file_path"],
            keys_like=records,
        )
        # Each file belongs to one run, so entry ids can be counted per run instead of file paths.
        .groupBy(*version_key, "process_id")
        .agg(F.count("*").alias("copies"), F.count_distinct("id").alias("files"))
        .groupBy(*version_key)
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("files").alias("file_count"),
            F.count("*").alias("run_count"),
        )
        .filter("copies > 1")
        .selectExpr(
            "*",
            "CASE run_count WHEN 1 THEN 'same_run' WHEN copies THEN 'across_runs' ELSE 'both' END"
            " AS cause",
        )
    )
