"""The file manifest, which tracks each file's processing stage and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.model import (
    DATA_SOURCE,
    MANIFEST,
    SOURCE_TYPE,
    STATE_SCHEMAS,
    Author,
    Stage,
    Status,
)
from tidelake.operators.frames import conform_to_schema
from tidelake.operators.joins import broadcast_if_small
from tidelake.operators.versions import get_first_rows
from tidelake.plans.state import State
from tidelake.sources.landing import extract_job_id

# Manifest columns passed to a conversion for each input file.
INPUT_COLUMNS = [
    "id",
    "source_type",
    "data_source",
    "process_id",
    "file_path",
    "source_table",
    "batch_id",
    "job_id",
    "status",
]


def is_at_stage(stage: str, status: str | None = None) -> Column:
    """Return a predicate matching manifest or statistics rows by stage and, optionally, status."""
    at_stage = F.col("stage") == stage
    return at_stage if status is None else at_stage & (F.col("status") == status)


def export_entries(manifest: DataFrame) -> DataFrame:
    """Return the manifest entries for landing files, regardless of status."""
    return manifest.filter(is_at_stage(Stage.EXPORT))


def first_export_entries(manifest: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate export entries by landing path, keeping the first entry for each."""
    entries = export_entries(manifest).select("file_path", "id", *columns)
    return get_first_rows(entries, ["file_path"], by="id")


def pending_entries(manifest: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the entries pending conversion for sources that have a marker."""
    marker_batch_ids = broadcast_if_small(markers.select("batch_id"))
    pending = manifest.filter(is_at_stage(Stage.EXPORT, Status.PENDING))
    return pending.join(marker_batch_ids, "batch_id", "semi").select(*INPUT_COLUMNS)


def build_export_entries(state: State, pages: DataFrame) -> DataFrame:
    """Build a pending entry for each page, with its run, path, table, batch and timestamps."""
    return conform_to_schema(
        pages,
        STATE_SCHEMAS[MANIFEST],
        id=state.new_ids(MANIFEST, ["file_path"]),
        source_type=SOURCE_TYPE,
        data_source=DATA_SOURCE,
        stage=Stage.EXPORT,
        job_id=extract_job_id(F.col("file_path")),
        status=Status.PENDING,
        created_by=Author.EXPORT,
        updated_by=Author.EXPORT,
    )
