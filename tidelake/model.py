"""The data model shared by all jobs: source tables, stages, statuses and state table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# The top-level directory of every landing and lake path, and the `source_type` of every state row.
SOURCE_TYPE = "Structured"
DATA_SOURCE = "Relational"

SOURCE_KEY = ["db_name", "source_table"]


class Stage:
    """Values of the `stage` column in the statistics and manifest tables."""

    PLAN = "Ingestion-Driver"
    EXPORT = "Ingestion-Worker"
    LOAD = "Parquet-Worker"
    PUBLISH = "Parquet-Crawler"


class Status:
    """Values of the `status` column for pages, manifest entries and watermarks."""

    PENDING = "pending"
    COMPLETED = "completed"
    FAILED = "failed"


class RunStatus:
    """Values of the `status` column for runs. `OPENED` and `DISPATCHED` differ only in case."""

    OPENED = "pending"
    DISPATCHED = "Pending"
    COMPLETED = "Completed"
    FAILED = "Failed"


class Author:
    """Values of `created_by` and `updated_by` that are not stage names."""

    MARKER = "Ingest-Driver"
    EXPORT = "Worker"


def build_schema(*, required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """Build a schema from keyword arguments. Only the `required` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


@dataclass(frozen=True)
class SourceTable:
    """A table that exists in one or more databases. Each database's copy is one *source*.

    Attributes:
        name: The table name used in specs, watermarks and paths.
        key: The unique key column, which breaks ties between equal cursor values. It must be unique
            per database for loads, and unique across the input rows for merges and comparisons.
        cursor: The timestamp, date or integer column that orders the table's changes.
        schema: All columns in table order, including `db_name`.
        added_columns: The number of trailing columns missing from older extracts.
        db_names: The databases this definition applies to, if others use a different key.
    """

    name: str
    key: str
    cursor: str
    schema: StructType
    added_columns: int = 0
    db_names: tuple[str, ...] | None = None

    @property
    def cursor_type(self) -> DataType:
        return self.schema[self.cursor].dataType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def order(self) -> list[str]:
        """The sort columns used to paginate an increment."""
        return list(dict.fromkeys([self.cursor, self.key]))


MARKERS = "table_marker"
RUNS = "process_status"
STATISTICS = "process_statistics"
MANIFEST = "file_status"

STATE_SCHEMAS = {
    # One row per source. `batch_id` identifies the source across runs, `column_end` is the
    # watermark and `data_size` is the page size in rows.
    MARKERS: build_schema(
        batch_id=TEXT,
        process_id=LONG,
        source_type=TEXT,
        data_source=TEXT,
        source_table=TEXT,
        source_column=TEXT,
        status=TEXT,
        column_start=TEXT,
        column_end=TEXT,
        jobs_count=LONG,
        data_size=LONG,
        created_by=TEXT,
        updated_by=TEXT,
        db_name=TEXT,
    ),
    # One row per run. The other tables reference its `id` as `process_id`.
    RUNS: build_schema(
        id=LONG,
        source_type=TEXT,
        data_source=TEXT,
        status=TEXT,
        start_time=TIME,
        created_by=TEXT,
        updated_by=TEXT,
    ),
    # One *plan row* per page and one *load row* per Parquet load. `rerun_params` is JSON: either
    # the parameters needed to re-export the page, or the list of the load's inputs.
    STATISTICS: build_schema(
        id=LONG,
        process_id=LONG,
        source_type=TEXT,
        data_source=TEXT,
        source_table=TEXT,
        target_table=TEXT,
        stage=TEXT,
        status=TEXT,
        column_start=TEXT,
        column_end=TEXT,
        batch_limit=LONG,
        batch_offset=LONG,
        batch_id=TEXT,
        column_name=TEXT,
        created_by=TEXT,
        updated_by=TEXT,
        starting_value=TEXT,
        job_records_count=LONG,
        rerun_params=TEXT,
        job_type=TEXT,
        error=TEXT,
    ),
    # An *export entry* records a landing path and is pending until that is converted. Conversion
    # adds a *load entry*, which records the dataset and is pending until that is published.
    MANIFEST: build_schema(
        id=LONG,
        source_type=TEXT,
        data_source=TEXT,
        process_id=LONG,
        file_path=TEXT,
        source_table=TEXT,
        stage=TEXT,
        batch_id=TEXT,
        job_id=TEXT,
        status=TEXT,
        start_time=TIME,
        end_time=TIME,
        created_by=TEXT,
        updated_by=TEXT,
    ),
}

# Ingestion configuration: one row per listed table.
SPEC_SCHEMA = build_schema(
    spec_id=LONG,
    db_name=TEXT,
    table_name=TEXT,
    batch_size=LONG,
    column_name=TEXT,
    starting_value=TEXT,
    column_type=TEXT,
)

# Landing zone contents: one row per CSV record.
RECORD_SCHEMA = build_schema(
    file_path=TEXT, record_no=LONG, record_text=TEXT, landed_at=TIME
)

QUARANTINE_SCHEMA = build_schema(
    file_path=TEXT, record_no=LONG, record_text=TEXT, reason=TEXT, bad_column=TEXT
)

# Lake file listing: one row per data file, with the columns from its footer.
LISTING_SCHEMA = build_schema(
    file_path=TEXT,
    dataset_path=TEXT,
    file_bytes=LONG,
    written_at=TIME,
    removed_at=TIME,
    file_columns=ArrayType(build_schema(col_name=TEXT, col_type=TEXT)),
)
