"""The statistics table: one row per planned page and one per Parquet load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.json_text import parse_whole_json
from tidelake.functions.numbers import sum_or_zero
from tidelake.model import (
    DATA_SOURCE,
    MARKERS,
    SOURCE_TYPE,
    STATE_SCHEMAS,
    STATISTICS,
    Author,
    Stage,
    Status,
)
from tidelake.operators.frames import conform_to_schema
from tidelake.operators.versions import get_latest_rows
from tidelake.plans.manifest import INPUT_COLUMNS, pending_entries
from tidelake.plans.state import State
from tidelake.workspace import materialize

# Error code for a page that was exported successfully but whose files are now missing records.
LOST_RECORDS = "lost_records"


def plan_rows(statistics: DataFrame) -> DataFrame:
    """Return the statistics rows for planned pages, whether or not their export has started."""
    return statistics.filter(F.col("stage").isin(Stage.PLAN, Stage.EXPORT))


def build_plan_rows(state: State, pages: DataFrame, run_id: int) -> DataFrame:
    """Build a plan-stage statistics row for each page, preserving the page's `status`."""
    return conform_to_schema(
        pages,
        STATE_SCHEMAS[STATISTICS],
        id=state.new_ids(STATISTICS, ["batch_id", "batch_offset"]),
        process_id=run_id,
        source_type=SOURCE_TYPE,
        data_source=DATA_SOURCE,
        target_table=F.col("source_table"),
        stage=Stage.PLAN,
        batch_limit=F.col("batch_size"),
        column_name=F.col("source_column"),
        created_by=Stage.PLAN,
        updated_by=Stage.PLAN,
    )


def started_page_updates() -> dict[str, Column]:
    """Return the column updates for a plan row after an export attempt, regardless of outcome."""
    # These JSON keys for page parameters are also used in statistics imported by `State.adopt`.
    rerun_params = F.struct(
        F.col("batch_id").alias("BatchID"),
        F.col("source_table").alias("TableName"),
        F.col("column_name").alias("ColumnName"),
        F.col("starting_value").alias("ColumnStart"),
        F.lit("overwrite").alias("OverrideInfo"),
    )
    return {
        "stage": F.lit(Stage.EXPORT),
        "updated_by": F.lit(Stage.EXPORT),
        "job_type": F.lit(Author.EXPORT),
        "rerun_params": F.to_json(rerun_params),
    }


def page_parameters(rerun_params: Column) -> Column:
    """Parse a started page's `BatchID`, `TableName` and `ColumnStart`; null for invalid JSON."""
    return parse_whole_json(
        rerun_params, "struct<BatchID: string, TableName: string, ColumnStart: string>"
    )


def load_inputs(rerun_params: Column) -> Column:
    """Parse a load row's inputs into `file_path` structs; null if the value is not a JSON array."""
    return parse_whole_json(rerun_params, "array<struct<file_path: string>>")


def build_load_rows(state: State, files: DataFrame, by: str) -> DataFrame:
    """Build one statistics row per load, grouping `files` by the `by` column.

    `files` has one manifest entry per load and path, with its record count in `records`. Each row
    takes its run and source from the load's last input.
    """
    loads = (
        files.groupBy(by)
        .agg(
            sum_or_zero("records").alias("job_records_count"),
            F.sort_array(F.collect_list(F.struct(*INPUT_COLUMNS))).alias("inputs"),
        )
        .withColumn("last_input", F.element_at("inputs", -1))
    )
    return conform_to_schema(
        loads.select("last_input.*", "job_records_count", "inputs"),
        STATE_SCHEMAS[STATISTICS],
        id=state.new_ids(STATISTICS, ["id"]),
        target_table=F.col("source_table"),
        stage=Stage.LOAD,
        status=Status.PENDING,
        created_by=Stage.LOAD,
        updated_by=Stage.LOAD,
        rerun_params=F.to_json("inputs", {"ignoreNullFields": "false"}),
    )


def record_pending_loads(state: State, records: DataFrame) -> DataFrame:
    """Append a load row for each source's pending files and return one summary per `batch_id`.

    Paths are deduplicated per batch. Records are pre-aggregated to a count per file, so only the
    `file_paths` column grows with load size, and Spark prunes it unless it is selected.
    """
    with state.lease("load statistics"):
        counts = records.groupBy("file_path").agg(F.count("*").alias("records"))
        entries = pending_entries(state.open_entries(), state[MARKERS])
        latest_entries = get_latest_rows(entries, ["batch_id", "file_path"], ["id"])
        files = materialize(latest_entries.join(counts, "file_path", "left"))
        state.commit(append={STATISTICS: build_load_rows(state, files, by="batch_id")})
    return files.groupBy("batch_id").agg(
        F.max_by("process_id", "id").alias("process_id"),
        F.count("*").alias("file_count"),
        F.count_if(F.isnull("records")).alias("empty_files"),
        sum_or_zero("records").alias("job_records_count"),
        F.sort_array(F.collect_list("file_path")).alias("file_paths"),
    )
