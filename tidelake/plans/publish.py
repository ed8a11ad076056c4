"""Publish datasets with pending loads and close their manifest entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.paths import is_dataset_path
from tidelake.lake.footers import live_files, merge_schemas
from tidelake.model import MANIFEST, TEXT, Stage, Status, build_schema
from tidelake.operators.frames import create_local_df, materialize_if_small
from tidelake.operators.joins import join_lookup, update_matching
from tidelake.plans.manifest import is_at_stage
from tidelake.plans.state import State
from tidelake.reporting import log, log_findings
from tidelake.sources.catalog import SchemaConflict, get_catalog
from tidelake.sources.lake import Lake
from tidelake.workspace import run_concurrently, materialize

PUBLISHED_SCHEMAS = "published_schemas"


def get_publish_targets(manifest: DataFrame) -> DataFrame:
    """Return each `dataset_path` that has pending load entries, with its `entry_count`."""
    pending = manifest.filter(is_at_stage(Stage.LOAD, Status.PENDING))
    by_dataset = pending.groupBy(F.col("file_path").alias("dataset_path"))
    return by_dataset.agg(F.count("*").alias("entry_count"))


def _close_load_entries(state: State, outcomes: DataFrame) -> None:
    """Move each dataset's pending load entries to the publish stage with its `new_status`."""
    changes = outcomes.select(
        F.col("dataset_path").alias("file_path"),
        F.lit(Stage.LOAD).alias("stage"),
        F.lit(Status.PENDING).alias("status"),
        "new_status",
    )
    entries = update_matching(
        state.open_entries(),
        changes,
        ["file_path", "stage", "status"],
        stage=Stage.PUBLISH,
        status=F.col("change.new_status"),
        updated_by=Stage.PUBLISH,
    )
    state.commit({MANIFEST: state.manifest_with(entries)})


def publish_pending(state: State, lake: Lake, database: str) -> None:
    """Register or refresh a catalog table for each dataset with pending loads.

    A malformed path or a type conflict fails only the affected dataset. Any other error propagates
    and leaves the entries pending for the next run.
    """
    targets = [
        row.dataset_path for row in get_publish_targets(state.open_entries()).collect()
    ]
    if not targets:
        return
    catalog = get_catalog(lake, database)

    def publish_dataset(dataset_path: str) -> str:
        if not is_dataset_path(dataset_path):
            log.warning("not published: %r is no dataset path", dataset_path)
            return Status.FAILED
        try:
            catalog.publish_new_loads(dataset_path, lake.location(dataset_path))
        except SchemaConflict as conflict:
            log.warning("not published: %s", conflict)
            return Status.FAILED
        return Status.COMPLETED

    statuses = [
        {"dataset_path": dataset_path, "new_status": status}
        for dataset_path, status in zip(
            targets, run_concurrently(state.spark, publish_dataset, targets)
        )
    ]
    outcomes = create_local_df(
        state.spark, statuses, build_schema(dataset_path=TEXT, new_status=TEXT)
    )
    _close_load_entries(state, outcomes)


def publish_from_listing(state: State, lake_files: DataFrame) -> DataFrame:
    """Publish all pending datasets in bulk from a listing of file footers, without opening files.

    Each dataset's merged schema replaces its rows in the `published_schemas` state table. The rows
    are deleted if it has no files (`drop`) and left unchanged if its types conflict (`reject`).
    Returns one row per dataset with its counts, `action` and `new_status`.
    """
    with state.lease("publication"):
        targets = materialize_if_small(get_publish_targets(state.open_entries()))
        files = join_lookup(live_files(lake_files), targets, ["dataset_path"], "semi")
        columns = materialize(merge_schemas(files))
        outcomes = materialize(_classify_targets(targets, files, columns))

        accepted = outcomes.filter("action <> 'reject'")
        existing_schemas = state.read(PUBLISHED_SCHEMAS, if_missing=columns.schema)
        schemas = existing_schemas.join(accepted, "dataset_path", "anti").unionByName(
            columns.join(accepted, "dataset_path", "semi")
        )
        state.commit({PUBLISHED_SCHEMAS: schemas})
        _close_load_entries(state, outcomes)
    log_findings(
        outcomes.filter("action = 'reject'").select("dataset_path"), "rejected datasets"
    )
    return outcomes


def _classify_targets(
    targets: DataFrame, files: DataFrame, columns: DataFrame
) -> DataFrame:
    file_counts = files.groupBy("dataset_path").agg(F.count("*").alias("file_count"))
    column_counts = columns.groupBy("dataset_path").agg(
        F.count("*").alias("column_count"),
        F.count_if("has_conflict").alias("conflict_count"),
    )
    has_conflicts = F.col("conflict_count") > 0
    action = (
        F.when(F.col("file_count") == 0, "drop")
        .when(has_conflicts, "reject")
        .otherwise("publish")
    )
    return (
        targets.join(file_counts, "dataset_path", "left")
        .join(column_counts, "dataset_path", "left")
        .fillna(0)
        .withColumn("action", action)
        .withColumn(
            "new_status",
            F.when(has_conflicts, Status.FAILED).otherwise(Status.COMPLETED),
        )
    )
