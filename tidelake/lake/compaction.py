"""Compact the small files produced by appends into fewer, larger files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.numbers import ceil_div, trunc_div
from tidelake.functions.rows import row_position_hash, stable_id
from tidelake.functions.times import format_month
from tidelake.lake.footers import live_files
from tidelake.lake.repair import check_row_count
from tidelake.model import SourceTable
from tidelake.operators.joins import join_lookup
from tidelake.operators.windows import scan_in_order, sum_before
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.workspace import get_parallelism

TASK_BYTES = 128 * 2**20
ROWS_PER_FILE = 500_000

_PARTITION_COLUMNS = ["source_db", "cursor_month"]


def plan_rewrite_tasks(listing: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Bin-pack small files with the same dataset and schema into tasks of at most `task_bytes`.

    Only files smaller than half of `task_bytes` are eligible. They are assigned to fixed-width bins
    by cumulative byte offset. The bin width (`stride`) leaves just enough headroom for the group's
    largest file, so no task exceeds the limit and tasks are more than half full on average.
    """
    small_files = live_files(listing).filter(
        F.col("file_bytes").between(1, task_bytes // 2 - 1)
    )
    files = small_files.select(
        "file_path",
        "dataset_path",
        "file_bytes",
        "written_at",
        stable_id(F.col("dataset_path"), F.col("file_columns")).alias("layout"),
    )
    strides = (
        files.groupBy("layout")
        .agg(
            F.count("*").alias("files"),
            (task_bytes + 1 - F.max("file_bytes")).alias("stride"),
        )
        .filter("files > 1")
    )
    file_offsets = scan_in_order(
        files,
        ["layout"],
        ["written_at", "file_path"],
        offset=sum_before(F.col("file_bytes")),
    )
    task_index = trunc_div(F.col("offset"), F.col("stride")).cast("string")
    task_id = F.concat_ws("-", "layout", task_index).alias("task_id")
    return join_lookup(file_offsets, strides, ["layout"], keys_like=files).select(
        "file_path", "dataset_path", "file_bytes", task_id
    )


def compact(
    dataset: VersionedStore, table: SourceTable, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Rewrite a dataset partitioned by database and month, targeting `rows_per_file` rows per file.

    Large partitions are written by multiple tasks. The new version is committed only if its row
    count matches the previous version.
    """
    month = F.coalesce(format_month(F.col(table.cursor)), F.lit("none"))
    df = dataset.read(ROWS_TABLE).withColumns(
        {"source_db": F.col("db_name"), "cursor_month": month}
    )
    row_count = df.count()
    file_counts = df.groupBy(*_PARTITION_COLUMNS).agg(
        ceil_div(F.count("*"), rows_per_file).alias("_files")
    )
    position_hash = row_position_hash() if row_count else F.lit(0)
    num_tasks = max(
        get_parallelism(dataset.spark), math.ceil(row_count / rows_per_file)
    )
    # Assign a partition's files to consecutive tasks so they can't collide and merge into one file.
    task_id = F.pmod(
        F.hash(*_PARTITION_COLUMNS) + F.pmod("_place", "_files"), F.lit(num_tasks)
    ).cast("int")
    repartitioned = (
        join_lookup(
            df.withColumn("_place", position_hash), file_counts, _PARTITION_COLUMNS
        )
        .repartitionById(num_tasks, task_id)
        .select(*df.columns)
        .sortWithinPartitions(*_PARTITION_COLUMNS, *table.order)
    )
    compacted = dataset.stage_parts(ROWS_TABLE, repartitioned, *_PARTITION_COLUMNS)
    check_row_count(row_count, dataset.scan(compacted).count())
    dataset.commit({ROWS_TABLE: compacted})
