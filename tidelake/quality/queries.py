"""Data quality checks for the wiki farm. Each takes a Spark session and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.chains import resolve_parent_chains
from tidelake.operators.frames import union_by_name
from tidelake.operators.increments import filter_by_key_ranges
from tidelake.operators.versions import get_latest_rows
from tidelake.quality import comparison, cursors, profile
from tidelake.sources.csv_files import read_csv, write_csv
from tidelake.wiki import (
    LOGGING,
    PAGE,
    PAGE_RECENCY_COLUMNS,
    REVISION,
    feeds,
    load,
    load_all,
)
from tidelake.workspace import new_folder_path, save_table

AUDIT_SAMPLE_ROWS = 500
HOT_KEY_SHARE = 0.01
LOOKBACK_HOURS = (1, 6, 24, 48, 7 * 24, 30 * 24)


def _load_source_and_lake(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "wiki_page", "lake_page")


def _load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "wiki_revision")


def source_lake_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that are missing from the lake, deleted, outdated or silently changed."""
    source_df, lake_df = _load_source_and_lake(spark, data_dir)
    return comparison.diff_rows(
        source_df, get_latest_rows(lake_df, [PAGE.key], PAGE_RECENCY_COLUMNS), PAGE
    )


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the page IDs missing from the lake into ranges for a repair export."""
    return comparison.find_missing_ranges(
        *_load_source_and_lake(spark, data_dir), PAGE.key
    )


def repair_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all key ranges missing from the lake to CSV in one job, and read the pages back."""
    output_dir = new_folder_path(spark, "repair")
    ranges_df = save_table(missing_key_ranges(spark, data_dir), f"{output_dir}/ranges")
    write_csv(
        filter_by_key_ranges(load(spark, data_dir, "wiki_page"), PAGE.key, ranges_df),
        f"{output_dir}/csv",
    )
    return read_csv(spark, f"{output_dir}/csv")


def export_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back each page in the requested key ranges once, even if ranges overlap."""
    pages_df, ranges_df = load_all(spark, data_dir, "wiki_page", "repair_ranges")
    output_dir = new_folder_path(spark, "repair")
    write_csv(filter_by_key_ranges(pages_df, PAGE.key, ranges_df), output_dir)
    return read_csv(spark, output_dir)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions and log entries whose page is in the lake, not yet loaded, or nonexistent."""
    child_dfs = {
        feed.table.name: feed.rows
        for feed in feeds(spark, data_dir, [REVISION, LOGGING])
    }
    return comparison.check_referential_integrity(
        child_dfs, "page_id", *_load_source_and_lake(spark, data_dir), PAGE.key
    )


def parent_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each revision's parent chain. Loading by ascending depth puts parents first."""
    revisions_df = _load_revisions(spark, data_dir)
    return resolve_parent_chains(
        revisions_df, REVISION.key, "parent_id", mostly_within=["page_id"]
    )


def sampled_lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of pages with an exact match in the lake, sampling 500 per database."""
    source_df, lake_df = _load_source_and_lake(spark, data_dir)
    sample_df = comparison.draw_sample(source_df, PAGE.key, AUDIT_SAMPLE_ROWS, seed=0)
    results_df = comparison.check_sample(sample_df, lake_df, PAGE)
    return comparison.estimate_coverage(
        save_table(results_df, new_folder_path(spark, "audit-sample"))
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revisions that a nightly export skips, and the lookback each would have needed."""
    return cursors.find_missed_late_rows(
        _load_revisions(spark, data_dir),
        REVISION.key,
        REVISION.cursor,
        arrival="inserted_at",
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late revisions that each lookback window would recover, per database."""
    return cursors.evaluate_lookbacks(late_rows_missed(spark, data_dir), LOOKBACK_HOURS)


def cursor_column_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile three candidate revision cursors for nulls, ties and out-of-order rows."""
    candidates = ["rev_id", "rev_timestamp", "inserted_at"]
    return cursors.profile_cursor_candidates(
        _load_revisions(spark, data_dir),
        REVISION.key,
        candidates,
        arrival="inserted_at",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each page column in the source and the lake to detect data loss or corruption."""
    return union_by_name(
        profile.profile_columns(df.select(*PAGE.columns)).select(
            F.lit(side).alias("side"), "*"
        )
        for side, df in zip(("source", "lake"), _load_source_and_lake(spark, data_dir))
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages are edited per database and month, from saved daily sketches."""
    daily_df = profile.build_daily_sketches(
        _load_revisions(spark, data_dir), "page_id", "inserted_at"
    )
    monthly_df = profile.merge_sketches_by_month(
        save_table(daily_df, new_folder_path(spark, "page-sketches"))
    )
    return monthly_df.withColumnRenamed("estimate", "page_estimate")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages and users with at least 1% of all revisions, which would cause data skew."""
    return profile.find_hot_keys(
        _load_revisions(spark, data_dir), ["page_id", "user_id"], HOT_KEY_SHARE
    )
