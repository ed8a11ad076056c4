"""Repair datasets after faulty runs by rewriting them. The previous version stays readable."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import (
    cursor_literal,
    format_cursor,
    previous_cursor_value,
)
from tidelake.functions.numbers import sum_or_zero
from tidelake.functions.paths import parent_path, relative_path
from tidelake.functions.records import NULL_FIELD, parse_field
from tidelake.model import TEXT, RunStatus, SourceTable
from tidelake.operators.frames import materialize_if_small
from tidelake.operators.joins import join_lookup
from tidelake.sources.store import ROWS_TABLE, VersionedStore, Table

REMOVED = "removed_rows"
UNTYPED = "untyped_rows"


class RowCountMismatch(RuntimeError):
    """Raised when a rewrite fails row count validation. The rewrite is not committed."""


def check_row_count(expected: int, actual: int) -> None:
    if actual != expected:
        raise RowCountMismatch(f"the rewrite accounts for {actual} of {expected} rows")


def remove_repeats(dataset: VersionedStore, columns: Sequence[str], run: str) -> None:
    """Deduplicate on `columns`, keeping the earliest `run` and the occurrence count in `copies`."""
    df = dataset.read(ROWS_TABLE)
    copies = F.col("copies") if "copies" in df.columns else F.lit(1)
    deduped_df = df.groupBy(*columns).agg(
        F.min(run).alias(run), F.sum(copies).alias("copies")
    )
    staged = dataset.stage(ROWS_TABLE, deduped_df)
    check_row_count(
        df.agg(sum_or_zero(copies)).first()[0],
        dataset.scan(staged).agg(sum_or_zero("copies")).first()[0],
    )
    dataset.commit({ROWS_TABLE: staged})


def rollback_unfinished(
    dataset: VersionedStore, table: SourceTable, run: str, runs_df: DataFrame
) -> DataFrame:
    """Move rows whose `run` is not completed in `runs_df` to the `removed_rows` side table.

    Returns a report with one row per database. Its `restart_marker` is the cursor value just before
    the earliest removed row, so restarting the export from there fetches all removed rows again.
    """
    completed_runs = runs_df.filter(F.col("status") == RunStatus.COMPLETED)
    completed_runs = materialize_if_small(completed_runs.select(F.col("id").alias(run)))
    df = dataset.read(ROWS_TABLE)
    removed_table = dataset.stage(
        REMOVED, join_lookup(df, completed_runs, [run], "anti")
    )
    retained_df = join_lookup(df, completed_runs, [run], "semi").select(*df.columns)
    dataset.commit(replace={ROWS_TABLE: retained_df}, append={REMOVED: removed_table})
    return _rollback_report(
        dataset.read(ROWS_TABLE), dataset.scan(removed_table), table, run
    )


def _rollback_report(
    retained_df: DataFrame, removed_df: DataFrame, table: SourceTable, run: str
) -> DataFrame:
    flagged_df = retained_df.withColumn("kept", F.lit(1)).unionByName(
        removed_df.withColumn("kept", F.lit(0))
    )
    retained_stats = (
        flagged_df.groupBy("db_name", table.key)
        .agg(F.sum("kept").alias("kept"))
        .groupBy("db_name")
        .agg(F.sum("kept").alias("kept_rows"), F.expr("count_if(kept = 0) AS lost_ids"))
    )
    removed_stats = removed_df.groupBy("db_name").agg(
        F.count("*").alias("removed_rows"),
        F.count_distinct(run).alias("removed_runs"),
        previous_cursor_value(F.min(table.cursor), table.cursor_type).alias(
            "restart_marker"
        ),
    )
    count_cols = ["kept_rows", "removed_rows", "removed_runs", "lost_ids"]
    report_df = retained_stats.join(removed_stats, "db_name", "left").fillna(
        0, count_cols
    )
    return report_df.select("db_name", *count_cols, "restart_marker")


def append_missing_rows(
    dataset: VersionedStore, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append and return the rows with no stored match on `columns`, using null-safe equality."""
    version = F.struct(*columns).alias("version")
    existing_df = dataset.read(ROWS_TABLE).select(version).distinct()
    missing_df = (
        df.select("*", version).join(existing_df, "version", "anti").drop("version")
    )
    staged = dataset.stage(ROWS_TABLE, missing_df)
    dataset.commit(append={ROWS_TABLE: staged})
    return dataset.scan(staged)


def restore_types(dataset: VersionedStore, table: SourceTable) -> None:
    """Apply the table's column names and types to a dataset of positional string columns.

    Such datasets come from converting headerless exports without a schema. Rows with a value that
    violates the schema are moved unchanged to the `untyped_rows` side table.
    """
    df = dataset.read(ROWS_TABLE)
    n_columns = len(table.schema)
    if not n_columns - table.added_columns <= len(df.columns) <= n_columns:
        raise ValueError(
            f"{table.name} has {n_columns} columns, but the dataset {len(df.columns)}"
        )
    raw_cols = [F.nullif(F.col(name), F.lit(NULL_FIELD)) for name in df.columns]
    typed_cols, is_valid = [], F.lit(True)
    for field, raw_col in zip_longest(
        table.schema, raw_cols, fillvalue=F.lit(None).cast("string")
    ):
        typed_col = (
            raw_col if field.dataType == TEXT else parse_field(raw_col, field.dataType)
        )
        typed_cols.append(typed_col.alias(field.name))
        is_valid &= typed_col.isNotNull() | (raw_col.isNull() & F.lit(field.nullable))
    dataset.commit(
        {ROWS_TABLE: df.filter(is_valid).select(*typed_cols)},
        append={UNTYPED: df.filter(~is_valid)},
    )


def write_daily_partitions(dataset: VersionedStore, df: DataFrame, cursor: str) -> None:
    """Overwrite the dataset with `df`, partitioned by day of `cursor`. Null cursors are dropped."""
    dataset.commit(
        {
            ROWS_TABLE: _stage_daily_partitions(
                dataset, df.filter(F.isnotnull(cursor)), cursor
            )
        }
    )


def backfill_days(
    dataset: VersionedStore, source_df: DataFrame, cursor: str, start: date, end: date
) -> None:
    """Overwrite the date range [`start`, `end`) with the current source data.

    Days no longer in the source become empty. Daily partitions outside the range are neither read
    nor written. Multi-day parts, which other rewrites produce, are rewritten without the rows in
    the range if they contain any.
    """
    in_range = within_days(source_df, cursor, start, end)
    current = dataset.tables[ROWS_TABLE]
    daily_parts = {
        part for part in current.parts if re.fullmatch(r"\d{4}-\d\d-\d\d", part)
    }
    overlapping = _find_matching_parts(
        dataset, current.only(current.parts.keys() - daily_parts), in_range
    )
    replaced_parts = {
        *overlapping.parts,
        *(day for day in daily_parts if str(start) <= day < str(end)),
    }
    retained = current.only(current.parts.keys() - replaced_parts)
    if overlapping.parts:
        retained = retained.plus(
            dataset.stage(
                ROWS_TABLE, dataset.scan(overlapping).filter(~in_range.eqNullSafe(True))
            )
        )
    dataset.commit(
        {
            ROWS_TABLE: retained.plus(
                _stage_daily_partitions(dataset, source_df.filter(in_range), cursor)
            )
        }
    )


def within_days(df: DataFrame, cursor: str, start: date, end: date) -> Column:
    """Return a predicate that checks whether the cursor is in the date range [`start`, `end`)."""
    cursor_type = df.schema[cursor].dataType
    lower, upper = (
        cursor_literal(day.isoformat(), cursor_type) for day in (start, end)
    )
    return (F.col(cursor) >= lower) & (F.col(cursor) < upper)


def _find_matching_parts(
    dataset: VersionedStore, table: Table, condition: Column
) -> Table:
    if not table.parts:
        return table
    # A part is either a directory or a single linked file, so check each path and its parent.
    file_path = relative_path(F.col("_metadata.file_path"), 0)
    paths_df = (
        dataset.scan(table).filter(condition).select(file_path.alias("file")).distinct()
    )
    paths_df = paths_df.select(
        F.explode(F.array("file", parent_path(F.col("file"), 1))).alias("place")
    )
    parts_by_path = {
        re.sub(r"^[^:/]+:(//[^/]*)?/", "", uri): part
        for part, uri in table.parts.items()
    }
    matched_paths = (
        paths_df.filter(F.col("place").isin(list(parts_by_path))).distinct().collect()
    )
    return table.only(parts_by_path[path] for (path,) in matched_paths)


def _stage_daily_partitions(
    dataset: VersionedStore, df: DataFrame, cursor: str
) -> Table:
    day = F.substring(format_cursor(F.col(cursor), df.schema[cursor].dataType), 1, 10)
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    return dataset.stage_parts(
        ROWS_TABLE, df.withColumn("part", day).hint("rebalance", "part"), "part"
    )
