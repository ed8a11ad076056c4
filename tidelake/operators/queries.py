"""Incremental and paginated queries on sample tables. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.functions.rows import row_position_hash
from tidelake.operators.increments import measure_increment, select_increment
from tidelake.wiki import REVISION, load

PAGE_SIZE = 1_000
REVISION_MARKER = "2024-01-01 00:00:00"
EVENT_MARKER = "2024-01-15 00:00:00"
EVENT_UPPER_BOUND = "2024-01-29 12:00:00.500000"
SHIPMENT_MARKER = "1996-01-01 00:00:00"


def _load_new_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    revisions = load(spark, data_dir, "wiki_revision")
    return select_increment(revisions, REVISION.cursor, REVISION_MARKER)


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the events between a saved marker and an upper bound fixed at planning time."""
    return select_increment(
        load(spark, data_dir, "events"), "ts", EVENT_MARKER, EVENT_UPPER_BOUND
    )


def cursor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new revisions per database and return their cursor bounds in marker format."""
    return measure_increment(
        _load_new_revisions(spark, data_dir), REVISION.cursor, by=["db_name"]
    )
