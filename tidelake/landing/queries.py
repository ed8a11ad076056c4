"""Landing area jobs for the wiki farm. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.landing import inventory
from tidelake.landing.inference import infer_types
from tidelake.model import MANIFEST, MARKERS
from tidelake.reporting import log_findings
from tidelake.sources.records import (
    ORIGIN_COLUMNS,
    validate_records,
    find_invalid_records,
    filter_table_records,
)
from tidelake.wiki import DATED_TABLES, PAGE, load
from tidelake.workspace import materialize, new_folder_path, save_table, save_tables

RETENTION_CUTOFF = "2024-02-16 00:00:00"


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "landing_records")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.landed_files(_load_records(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed records against their schemas and quarantine invalid ones with a reason."""
    invalid_df = find_invalid_records(_load_records(spark, data_dir), DATED_TABLES)
    return save_table(invalid_df, new_folder_path(spark, "quarantine"))


def landing_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load page records from before and after `content_model` was added into one dataset."""
    records = _load_records(spark, data_dir)
    valid_df = validate_records(records, PAGE).sound.select(
        *ORIGIN_COLUMNS, "field_count", "row.*"
    )
    invalid_df = find_invalid_records(filter_table_records(records, PAGE), [PAGE])
    return save_tables(
        new_folder_path(spark, "pages"), rows=valid_df, quarantine=invalid_df
    )["rows"]


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's column types from the landed values, allowing up to 5% parse failures."""
    return infer_types(_load_records(spark, data_dir))


def dated_landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and bytes by source and by the landing date in the path."""
    return inventory.count_by_landing_date(_files(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost manifest from the landing area and report malformed paths."""
    files = materialize(_files(spark, data_dir).drop("byte_count"))
    saved_tables = save_tables(
        new_folder_path(spark, "rebuilt-manifest"),
        manifest=inventory.rebuild_manifest(files, load(spark, data_dir, MARKERS)),
        malformed_paths=inventory.malformed_paths(files),
    )
    log_findings(saved_tables["malformed_paths"], "malformed landing paths")
    return saved_tables["manifest"]


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the list of expired landing files that are safe to purge. Nothing is deleted."""
    manifest = load(spark, data_dir, MANIFEST)
    purgeable_df = inventory.purgeable_files(
        _files(spark, data_dir), manifest, RETENTION_CUTOFF
    )
    return save_table(purgeable_df, new_folder_path(spark, "purge-list"))


def manifest_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are not in the manifest, missing from the landing area, or listed twice."""
    manifest = load(spark, data_dir, MANIFEST)
    return inventory.reconcile_with_manifest(_files(spark, data_dir), manifest)


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row versions that were exported more than once, in one run or across runs."""
    manifest = load(spark, data_dir, MANIFEST)
    return inventory.find_duplicate_versions(
        _load_records(spark, data_dir), manifest, DATED_TABLES
    )
