"""Streaming jobs that ingest incoming rows into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import cursor_literal
from tidelake.model import LONG, SOURCE_TYPE, TEXT, SourceTable, build_schema
from tidelake.operators.joins import find_missing_rows, broadcast_if_small
from tidelake.operators.versions import get_latest_rows
from tidelake.plans.convert import get_pending_files, load_files
from tidelake.plans.state import State
from tidelake.sources.lake import Lake
from tidelake.sources.landing import LandingArea, extract_job_id
from tidelake.sources.records import (
    ORIGIN_COLUMNS,
    validate_records,
    find_invalid_records,
    filter_table_records,
    extract_row_versions,
)
from tidelake.sources.storage import ALL_FILES_OPTIONS
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.streaming.days import DayPartitionedTable, day_of, collect_distinct_days
from tidelake.streaming.runner import (
    BatchChanges,
    merge_into_store,
    run_available_now,
    run_into_store,
)
from tidelake.workspace import materialize

MARKERS_TABLE = "markers"
LATE_ROWS_TABLE = "late_rows"


def convert_records(records_df: DataFrame, table: SourceTable, root: str) -> DataFrame:
    """Append a table's valid records to `root/rows` as typed rows, and return that dataset.

    Invalid records go to `root/quarantine`. Spark's file sink guarantees exactly-once writes.
    """
    outputs = {
        "rows": validate_records(records_df, table).sound.select(
            *ORIGIN_COLUMNS, "row.*"
        ),
        "quarantine": find_invalid_records(
            filter_table_records(records_df, table), [table]
        ),
    }
    run_available_now(
        *[
            df.writeStream.format("parquet").options(
                path=f"{root}/{name}", checkpointLocation=f"{root}/_checkpoints/{name}"
            )
            for name, df in outputs.items()
        ]
    )
    return records_df.sparkSession.read.schema(outputs["rows"].schema).parquet(
        f"{root}/rows"
    )


def convert_landed_pages(
    state: State, landing: LandingArea, lake: Lake, checkpoint_dir: str
) -> None:
    """Incrementally load the export pages that reached the landing area since the last call.

    Only pages listed in the manifest are loaded. Exports can't run concurrently with this job, so
    any unlisted pages come from an interrupted export and will be re-exported under new names.
    """
    job_ids_df = (
        state.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(
            str(landing.root / f"{SOURCE_TYPE}*"),
            ignoreMissingFiles=True,
            **ALL_FILES_OPTIONS,
        )
        .select(extract_job_id(F.col("path")).alias("job_id"))
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = materialize(
            get_pending_files(state).join(batch_df, "job_id", "semi")
        )
        load_files(state, landing, lake, pending_df)

    with state.lease("stream conversion"):
        writer = job_ids_df.writeStream.foreachBatch(load_batch)
        run_available_now(writer.option("checkpointLocation", checkpoint_dir))


def deduplicate_versions(
    records_df: DataFrame, tables: Sequence[SourceTable], root: str
) -> DataFrame:
    """Deduplicate incoming row versions into a store, and return all stored versions.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. Batches are
    checked against the stored table because `dropDuplicates` state would grow without bound on the
    executors. Each batch reads only the partitions (source table and cursor day) it has rows for.
    """
    versions_df = extract_row_versions(records_df, tables).drop("file_path")
    partition_key = F.concat_ws("-", F.hex("source_table"), day_of("cursor_time"))

    def compute_changes(batch_df: DataFrame, store: VersionedStore) -> BatchChanges:
        target_table = DayPartitionedTable(store, ROWS_TABLE, versions_df.schema)
        incoming_df = materialize(batch_df.distinct())
        existing_df = target_table.read(
            collect_distinct_days(incoming_df, partition_key)
        )
        return BatchChanges(
            append={
                ROWS_TABLE: target_table.added(
                    find_missing_rows(incoming_df, existing_df), partition_key
                )
            }
        )

    return run_into_store(versions_df, root, compute_changes).read(
        ROWS_TABLE, if_missing=versions_df.schema
    )


def upsert_latest_rows(
    versions_df: DataFrame, key_col: str, recency_cols: Sequence[str], root: str
) -> DataFrame:
    """Upsert row versions and return the latest row per key, regardless of arrival order.

    `seen_rows` counts every version of the key, including those already superseded on arrival.
    """

    def merge_versions(df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df, [key_col], recency_cols, seen_rows=F.sum("seen_rows")
        )

    counted_df = versions_df.withColumn("seen_rows", F.lit(1).cast("long"))
    return merge_into_store(counted_df, root, merge_versions)


def track_high_water_marks(
    df: DataFrame, cursor_col: str, initial_marker: str, root: str
) -> DataFrame:
    """Track a high-water mark per database, and return the marks with their row counts.

    A row is accepted if its cursor exceeds the marker as of the start of its batch. Rows at or
    below it are late and go to the `late_rows` side table in the commit that advances the markers.
    """
    cursor_type = df.schema[cursor_col].dataType
    counters = ["accepted_rows", "late_rows", "null_rows", "advances"]
    schema = build_schema(
        db_name=TEXT, marker=cursor_type, **dict.fromkeys(counters, LONG)
    )
    cursor_value = F.col(cursor_col)
    marker = F.coalesce("marker", cursor_literal(initial_marker, cursor_type))

    def compute_changes(batch_df: DataFrame, store: VersionedStore) -> BatchChanges:
        markers_df = store.read(MARKERS_TABLE, if_missing=schema)
        joined_df = batch_df.join(
            broadcast_if_small(markers_df.select("db_name", "marker")),
            "db_name",
            "left",
        )
        batch_stats_df = joined_df.groupBy("db_name").agg(
            F.max(F.greatest(cursor_value, marker)).alias("marker"),
            F.count_if(cursor_value > marker).alias("accepted_rows"),
            F.count_if(cursor_value <= marker).alias("late_rows"),
            F.count_if(cursor_value.isNull()).alias("null_rows"),
            (F.count_if(cursor_value > marker) > 0).cast("long").alias("advances"),
        )
        updated_markers_df = (
            markers_df.unionByName(batch_stats_df)
            .groupBy("db_name")
            .agg(
                F.max("marker").alias("marker"),
                *[F.sum(name).alias(name) for name in counters],
            )
        )
        late_df = joined_df.withColumn("marker", marker).filter(
            cursor_value <= F.col("marker")
        )
        return BatchChanges(
            replace={MARKERS_TABLE: updated_markers_df},
            append={LATE_ROWS_TABLE: late_df},
        )

    return run_into_store(df, root, compute_changes).read(
        MARKERS_TABLE, if_missing=schema
    )
