"""Lake maintenance jobs for the wiki farm. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.lake import footers, repair
from tidelake.lake.compaction import plan_rewrite_tasks
from tidelake.lake.erasure import RECORDS, erase_deleted
from tidelake.lake.upsert import create_keyed_copy, merge_source
from tidelake.model import RUNS
from tidelake.operators.versions import (
    as_of_join,
    get_latest_rows,
    build_version_history,
)
from tidelake.reporting import log_findings
from tidelake.sources.storage import HadoopPath
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.wiki import PAGE, PAGE_RECENCY_COLUMNS, REVISION, load, table_path
from tidelake.workspace import new_folder_path, save_table, save_tables

TRACKED_PAGE_COLUMNS = (
    "page_namespace",
    "page_title",
    "is_redirect",
    "page_len",
    "content_model",
)


def versioned_pages(spark: SparkSession, data_dir: str) -> VersionedStore:
    """Create a dataset whose first version links to the lake's page files, leaving them intact."""
    dataset = VersionedStore(spark, new_folder_path(spark, "pages"))
    schema = load(spark, data_dir, "lake_page").schema
    dataset.commit(
        {ROWS_TABLE: dataset.link(table_path(data_dir, "lake_page"), schema)}
    )
    return dataset


def lake_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest version of each page in the append-only lake."""
    latest_pages = get_latest_rows(
        load(spark, data_dir, "lake_page"), [PAGE.key], PAGE_RECENCY_COLUMNS
    )
    return save_table(latest_pages, new_folder_path(spark, "page-snapshot"))


def lake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyed copy of the lake's pages, then apply upserts and deletes from the source."""
    target = VersionedStore(spark, new_folder_path(spark, "keyed-pages"))
    create_keyed_copy(
        target, load(spark, data_dir, "lake_page"), PAGE, PAGE_RECENCY_COLUMNS
    )
    merge_source(target, load(spark, data_dir, "wiki_page"), PAGE)
    return target.read(ROWS_TABLE)


def lake_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each page's version history with validity intervals and changed columns."""
    pages = load(spark, data_dir, "lake_page")
    history = build_version_history(
        pages, PAGE.key, PAGE.cursor, ["process_id"], TRACKED_PAGE_COLUMNS
    )
    return save_table(history, new_folder_path(spark, "page-history"))


def lake_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each revision to the lake's version of its page as of the revision timestamp."""
    return as_of_join(
        load(spark, data_dir, "wiki_revision").select(
            REVISION.key, "page_id", REVISION.cursor
        ),
        load(spark, data_dir, "lake_page"),
        event_id=REVISION.key,
        keys=("page_id", PAGE.key),
        times=(REVISION.cursor, PAGE.cursor),
        recency=["process_id"],
        values=[PAGE.cursor, "page_title", "page_len"],
    )


def lake_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate page rows caused by retries, preserving every distinct version."""
    dataset = versioned_pages(spark, data_dir)
    repair.remove_repeats(dataset, PAGE.columns, run="process_id")
    return dataset.read(ROWS_TABLE)


def rollback_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back pages loaded by unfinished runs and return the reset value for each marker."""
    dataset = versioned_pages(spark, data_dir)
    return repair.rollback_unfinished(
        dataset, PAGE, "process_id", load(spark, data_dir, RUNS)
    )


def erase_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate page deletes from the source to copies of the lake and the landing area.

    This job creates the copies, so it also cleans up their pre-erasure files.
    """
    store = VersionedStore(spark, new_folder_path(spark, "erased"))
    staging_path = HadoopPath(spark, new_folder_path(spark, "unerased"))
    pages = load(spark, data_dir, "lake_page")
    records = load(spark, data_dir, "landing_records")
    try:
        tables = save_tables(str(staging_path), **{ROWS_TABLE: pages, RECORDS: records})
        store.commit(
            {
                name: store.link(str(staging_path / name), df.schema)
                for name, df in tables.items()
            }
        )
        return erase_deleted(store, PAGE, load(spark, data_dir, "wiki_page"))
    finally:
        staging_path.discard()


def lake_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each dataset's small files into rewrite tasks of at most 128 MiB."""
    return plan_rewrite_tasks(load(spark, data_dir, "lake_files"))


def catalog_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas from each dataset's file footers and flag type conflicts."""
    listing = load(spark, data_dir, "lake_files")
    unreadable = save_table(
        footers.unreadable_files(listing), new_folder_path(spark, "unreadable")
    )
    log_findings(unreadable, "files whose footer can't be read")
    return footers.merge_schemas(footers.live_files(listing))


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added, dropped or changed type in each dataset."""
    return footers.schema_changes(load(spark, data_dir, "lake_files"))
