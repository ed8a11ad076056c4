"""Load pending landing files into the lake with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.paths import to_dataset_path, extract_table
from tidelake.functions.times import now
from tidelake.model import MANIFEST, MARKERS, STATE_SCHEMAS, STATISTICS, Stage, Status
from tidelake.operators.frames import materialize_if_small, conform_to_schema
from tidelake.operators.joins import update_matching
from tidelake.operators.versions import get_first_rows
from tidelake.plans.maintenance import finish_rewrite
from tidelake.plans.manifest import pending_entries
from tidelake.plans.publish import publish_pending
from tidelake.plans.state import DEFAULT_LEASE, State
from tidelake.plans.statistics import LOST_RECORDS, build_load_rows
from tidelake.reporting import log_step, log_findings
from tidelake.sources.lake import LINEAGE_SCHEMA, QUARANTINE, Lake
from tidelake.sources.landing import LandingArea, extract_job_id, extract_job_id_part
from tidelake.sources.records import ORIGIN_COLUMNS, Extract
from tidelake.sources.storage import HadoopPath
from tidelake.workspace import run_concurrently, materialize

SHORT_PAGES = "short_pages"


class Landing(Protocol):
    """Record source for a conversion. `files` has one row per `file_path`."""

    def read(self, files: DataFrame) -> list[Extract]:
        """Read and validate the records in `files`, including the columns of `files`."""

    def read_damaged(self, files: DataFrame) -> DataFrame:
        """Read the records in `files` that should be quarantined."""

    def promised_records(self, path: Column) -> Column:
        """Return a path's expected valid record count, or null if it isn't known for certain."""


def consolidate(
    spark: SparkSession,
    landing: Landing | str,
    state_dir: str,
    lake_dir: str,
    database: str | None = None,
    lease_duration: timedelta = DEFAULT_LEASE,
    on_step: Callable[[str], None] = log_step,
) -> State:
    """Append all pending files to their datasets, and return the updated state.

    The steps are `parquet`, `manifest` and, if a catalog `database` is given, `catalog`; `on_step`
    is called after each. Invalid records are quarantined. Paths without records stay pending.
    A page with fewer valid records than were exported also stays pending: it is skipped entirely
    and listed in the `short_pages` state table.

    A run can be interrupted at any point. Load numbers are committed before use and each stored
    row records its landing path, so the next run can detect and skip files already in the lake.
    """
    landing = LandingArea(spark, landing) if isinstance(landing, str) else landing
    lake = Lake(spark, lake_dir)
    with State(spark, state_dir).lease("conversion", lease_duration) as state:
        load_files(state, landing, lake, get_pending_files(state), on_step)
        if database is not None:
            publish_pending(state, lake, database)
            on_step("catalog")
    return state


def get_pending_files(state: State) -> DataFrame:
    """Return the first pending entry for each landing path, with its `dataset_path`."""
    pending = pending_entries(state.open_entries(), state[MARKERS])
    eligible = pending.filter(~F.col("process_id").eqNullSafe(state.open_run))
    files = get_first_rows(eligible, ["file_path"], by="id")
    return materialize(
        files.withColumn("dataset_path", to_dataset_path(F.col("file_path")))
    )


def load_files(
    state: State,
    landing: Landing,
    lake: Lake,
    files: DataFrame,
    on_step: Callable[[str], None] = log_step,
) -> None:
    """Append `files` as a single load, and mark their manifest entries completed.

    `files` is a subset of the result of `get_pending_files`. The caller must hold the lease.
    """
    finish_rewrite(state, lake)
    if files.isEmpty():
        return
    start_time = now()
    interrupted_loads = state.notes.get("open_loads", [])
    load_no = state.notes.get("last_load", 0) + 1
    state.commit(
        notes={"last_load": load_no, "open_loads": [*interrupted_loads, load_no]}
    )

    staging_dirs = _stage_load(landing, lake, files, interrupted_loads)
    valid_counts = _count_valid_records(lake, staging_dirs, interrupted_loads)
    if _report_short_pages(state, landing, files, valid_counts):
        for staging_dir in staging_dirs:
            staging_dir.discard()
        staging_dirs = _stage_load(
            landing,
            lake,
            _exclude_stored_files(files, state[SHORT_PAGES]),
            interrupted_loads,
        )
        valid_counts = _count_valid_records(lake, staging_dirs, interrupted_loads)
    # Fail before any rows become visible if another job has taken over the lease.
    state.renew()
    for staging_dir in staging_dirs:
        lake.add_load(staging_dir, load_no)
        staging_dir.discard()
    on_step("parquet")

    record_counts = _add_fully_invalid_files(
        valid_counts, lake.quarantine([*interrupted_loads, load_no])
    )
    converted_files = materialize(files.join(record_counts, "file_path"))
    # A file with only invalid records counts as converted, but adds no rows to any dataset.
    loaded_files = converted_files.filter("records > 0")
    entries = _complete_converted_entries(state, converted_files).union(
        _build_load_entries(state, loaded_files, load_no, start_time)
    )
    state.commit(
        {MANIFEST: state.manifest_with(entries)},
        append={STATISTICS: build_load_rows(state, loaded_files, by="dataset_path")},
        notes={"open_loads": []},
    )
    on_step("manifest")


def _report_short_pages(
    state: State, landing: Landing, files: DataFrame, valid_counts: DataFrame
) -> bool:
    """Report pages with missing records, and mark their plan rows failed so a rerun fixes them."""
    expected_counts = files.withColumn(
        "promised", landing.promised_records(F.col("file_path"))
    )
    short_pages = materialize_if_small(
        expected_counts.filter("promised > 0")
        .join(valid_counts, "file_path", "left")
        .withColumn("found", F.zeroifnull("records"))
        .select("file_path", "process_id", "batch_id", "promised", "found")
        .filter("found < promised")
    )
    if short_pages.isEmpty():
        if SHORT_PAGES in state.tables:
            state.commit({SHORT_PAGES: state.tables[SHORT_PAGES].only([])})
        return False

    page_columns = {
        name: extract_job_id_part(extract_job_id(F.col("file_path")), name).cast("long")
        for name in ("batch_offset", "batch_limit")
    }
    plan_key = ["process_id", "batch_id", *page_columns]
    failed_keys = short_pages.withColumns(page_columns).select(*plan_key).distinct()
    failure_values = {"status": Status.FAILED, "error": LOST_RECORDS}
    updated_statistics = update_matching(
        state[STATISTICS], failed_keys, plan_key, **failure_values
    )
    state.commit({SHORT_PAGES: short_pages, STATISTICS: updated_statistics})
    log_findings(
        short_pages.select("file_path", "promised", "found"),
        "pages that have lost records",
    )
    return True


def _stage_load(
    landing: Landing, lake: Lake, files: DataFrame, interrupted_loads: list[int]
) -> list[HadoopPath]:
    """Stage valid and invalid records, skipping files already stored by interrupted loads.

    A table's files are read a second time to quarantine invalid records, unless the first read
    found all their records valid.
    """
    files = files.select("file_path", "process_id", "dataset_path")
    extracts = landing.read(
        _exclude_stored_files(files, lake.loaded_origins(interrupted_loads))
    )
    tables = sorted({extract.table for extract in extracts})

    def stage_table(table: str) -> tuple[HadoopPath, bool]:
        return _stage_valid_rows(
            lake, [extract for extract in extracts if extract.table == table]
        )

    results = run_concurrently(lake.spark, stage_table, tables)
    staging_dirs = [staging_dir for staging_dir, _ in results]
    # Files stored by an interrupted load were skipped above, so they may have invalid records.
    valid_tables = [
        table
        for table, (_, all_valid) in zip(tables, results)
        if all_valid and not interrupted_loads
    ]
    files_to_recheck = files.filter(
        ~extract_table(F.col("file_path")).isin(valid_tables).eqNullSafe(True)
    )
    if not files_to_recheck.isEmpty():
        invalid_records = landing.read_damaged(
            _exclude_stored_files(files_to_recheck, lake.quarantine(interrupted_loads))
        )
        staging_dirs.append(
            lake.stage([invalid_records.withColumn("dataset_path", F.lit(QUARANTINE))])
        )
    return staging_dirs


def _stage_valid_rows(
    lake: Lake, extracts: Sequence[Extract]
) -> tuple[HadoopPath, bool]:
    """Stage the valid rows, and return the staging path and whether all records were valid."""
    observations = [Observation() for _ in extracts]
    staging_dir = lake.stage(
        extract.records.observe(
            observation, F.expr("count_if(NOT is_sound) AS damaged")
        )
        .filter("is_sound")
        .withColumn(
            "lineage", F.struct(*ORIGIN_COLUMNS, "process_id").cast(LINEAGE_SCHEMA)
        )
        .select("row.*", "lineage.*", "dataset_path")
        for extract, observation in zip(extracts, observations)
    )
    return staging_dir, all(
        observation.get.get("damaged") == 0 for observation in observations
    )


def _exclude_stored_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    return files.join(stored.select("file_path").distinct(), "file_path", "anti")


def _count_valid_records(
    lake: Lake, staging_dirs: Sequence[HadoopPath], interrupted_loads: Sequence[int]
) -> DataFrame:
    """Count the valid `records` per `file_path` across staged data and interrupted loads."""
    origins = lake.staged_origins(staging_dirs).union(
        lake.loaded_origins(interrupted_loads)
    )
    return materialize(origins.groupBy("file_path").agg(F.count("*").alias("records")))


def _add_fully_invalid_files(
    valid_counts: DataFrame, invalid_records: DataFrame
) -> DataFrame:
    """Extend `valid_counts` with 0 `records` for each `file_path` with only invalid records."""
    combined = valid_counts.union(
        invalid_records.selectExpr("file_path", "0 AS records")
    )
    return combined.groupBy("file_path").agg(F.sum("records").alias("records"))


def _complete_converted_entries(state: State, converted_files: DataFrame) -> DataFrame:
    """Return the open entries, with all pending entries for converted paths marked completed."""
    pending_keys = converted_files.select(
        "file_path",
        F.lit(Stage.EXPORT).alias("stage"),
        F.lit(Status.PENDING).alias("status"),
    )
    updates = {"status": Status.COMPLETED, "updated_by": Stage.LOAD}
    return update_matching(
        state.open_entries(), pending_keys, pending_keys.columns, **updates
    )


def _build_load_entries(
    state: State, loaded_files: DataFrame, load_no: int, start_time: Column
) -> DataFrame:
    """Build a manifest entry per loaded file, pointing to its dataset and pending publication."""
    return conform_to_schema(
        loaded_files,
        STATE_SCHEMAS[MANIFEST],
        id=state.new_ids(MANIFEST, ["id"]),
        file_path=F.col("dataset_path"),
        stage=Stage.LOAD,
        job_id=f"load-{load_no}",
        status=Status.PENDING,
        start_time=start_time,
        end_time=now(),
        created_by=Stage.LOAD,
        updated_by=Stage.LOAD,
    )
