"""Rewrite the datasets that conversions populate and the catalog exposes.

A rewrite is staged and validated before it is recorded in the state. Once recorded, it is
guaranteed to complete, by the next job if necessary: its rows are added as a load, the replaced
files are moved out of the dataset, and the catalog is updated. A single Spark job handles a
table's datasets across all databases.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.numbers import sum_or_zero
from tidelake.functions.paths import dataset_path, parent_path, relative_path
from tidelake.functions.rows import quoted
from tidelake.lake.compaction import ROWS_PER_FILE
from tidelake.lake.repair import check_row_count, within_days
from tidelake.model import MARKERS, SourceTable
from tidelake.operators.frames import materialize_if_small, union_by_name
from tidelake.operators.joins import join_lookup
from tidelake.plans.manifest import pending_entries
from tidelake.plans.markers import set_marker_positions
from tidelake.plans.state import State
from tidelake.scratch import Scratch
from tidelake.sources.catalog import get_catalog
from tidelake.sources.lake import LINEAGE_SCHEMA, Lake, staged_datasets
from tidelake.sources.storage import HadoopPath
from tidelake.workspace import run_concurrently

_PENDING_REWRITE = "open_rewrite"
_REPLACED_FILE = "_replaced.json"
_DEFAULT_PAGE_SIZE = 100_000


@dataclass(frozen=True)
class Maintenance:
    """Maintenance jobs for one table's datasets and their catalog tables in `database`."""

    state: State
    lake: Lake
    table: SourceTable
    database: str | None = None
    rows_per_file: int = ROWS_PER_FILE

    def compact(self) -> None:
        """Compact each dataset's loads that average at most half of `rows_per_file` per file.

        Datasets with only one file to compact are skipped.
        """
        with self._stored_rows("compaction") as rows:
            files = self._files_of(rows)
            loads = files.groupBy("dataset_path", "_load").agg(
                F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files")
            )
            small_file_loads = materialize_if_small(
                loads.filter(f"2 * n_rows <= n_files * {self.rows_per_file}")
            )
            file_counts = small_file_loads.groupBy("dataset_path").agg(
                F.sum("n_files").alias("n_files")
            )
            loads_to_compact = small_file_loads.join(
                file_counts.filter("n_files > 1"), "dataset_path", "semi"
            )
            files_to_compact = materialize_if_small(
                files.join(loads_to_compact, "_load", "semi")
            )
            (n_rows,) = files_to_compact.agg(sum_or_zero("n_rows")).first()
            self._replace(
                files_to_compact,
                "_load",
                _filter_by_files(rows, files_to_compact),
                n_rows,
            )

    def remove_repeats(self) -> None:
        """Deduplicate rows, ignoring lineage columns and treating nulls as equal.

        Only rows that share a hash of database, cursor and key are compared in full.
        """
        job = "removal of repeats"
        lineage_columns = LINEAGE_SCHEMA.names[::-1]
        with self._stored_rows(job) as rows, Scratch(
            self.lake.spark, "repeats"
        ) as scratch:
            rows = rows.withColumn("_hash", F.xxhash64("db_name", *self.table.order))
            duplicate_hashes = scratch.save(
                rows.groupBy("_hash").count().filter("count > 1").drop("count")
            )
            distinct_rows = scratch.save(
                join_lookup(rows, duplicate_hashes, ["_hash"], "semi")
                .groupBy(
                    *map(quoted, rows.drop(*lineage_columns, "_uri", "_hash").columns)
                )
                .agg(
                    F.min(F.struct(*lineage_columns)).alias("_first"),
                    F.count("*").alias("_copies"),
                )
                .select("*", "_first.*")
                .drop("_first")
            ).rows
            duplicate_count = F.sum(F.col("_copies") - 1).alias("surplus")
            affected_datasets = (
                distinct_rows.filter("_copies > 1")
                .groupBy("dataset_path")
                .agg(duplicate_count)
            )
            affected_datasets = materialize_if_small(affected_datasets)
            files = self._files_of(
                join_lookup(rows, affected_datasets, ["dataset_path"], "semi")
            )
            unique_rows = join_lookup(
                _filter_by_files(rows, files), duplicate_hashes, ["_hash"], "anti"
            ).drop("_hash")
            deduplicated_rows = join_lookup(
                distinct_rows, affected_datasets, ["dataset_path"], "semi"
            ).drop("_copies")
            (n_stored,) = files.agg(sum_or_zero("n_rows")).first()
            (n_duplicates,) = affected_datasets.agg(sum_or_zero("surplus")).first()
            self._replace(
                files,
                "_load",
                union_by_name([deduplicated_rows, unique_rows]),
                n_stored - n_duplicates,
            )

    def backfill(self, source: DataFrame, start_date: date, end_date: date) -> None:
        """Replace the rows in `[start_date, end_date)` with the current source rows.

        Only files that contain rows in this range are rewritten.
        """
        in_range = within_days(source, self.table.cursor, start_date, end_date)
        with self._stored_rows("backfill") as rows:
            files = self._files_of(rows.filter(in_range))
            existing_rows = _filter_by_files(rows, files)
            new_rows = self._addressed(source.filter(in_range))
            combined = union_by_name(
                [new_rows, existing_rows.filter(~in_range.eqNullSafe(True))]
            )
            self._replace(files, "_file", combined, combined.count())

    def switch_cursor(self, source: DataFrame, db_names: Sequence[str]) -> None:
        """Migrate the given databases from their current cursor column to that of `table`.

        Rows of `source` whose keys are missing from the lake are appended first, under a new run
        id. Each marker is then set to the new column and its maximum value in a single commit.
        """
        state, table = self.state, self.table
        is_selected_db = F.col("db_name").isin(list(db_names))
        with self._stored_rows("cursor switch") as rows:
            markers = state[MARKERS].filter(
                is_selected_db & (F.col("source_table") == table.name)
            )
            if not pending_entries(state.open_entries(), markers).isEmpty():
                raise RuntimeError(
                    "convert the pending pages first, or their rows would double"
                )
            run_id, source = state.next_run_id(), source.filter(is_selected_db)
            missing = source.join(
                rows.filter(is_selected_db), ["db_name", table.key], "anti"
            )
            missing = self._addressed(
                missing.select(*map(quoted, source.columns)), run_id
            )
            self._replace(
                self._files_of(rows.limit(0)), "_file", missing, missing.count()
            )

            cursor_values = source.select("db_name", F.col(table.cursor).alias("end"))
            ends = union_by_name([cursor_values, markers.select("db_name")]).groupBy(
                "db_name"
            )
            ends = materialize_if_small(ends.agg(F.max("end").alias("end")))
            updated_markers = set_marker_positions(
                state, table, ends, _DEFAULT_PAGE_SIZE
            )
            state.commit({MARKERS: updated_markers}, notes={"last_run": run_id})

    @contextmanager
    def _stored_rows(self, job: str) -> Iterator[DataFrame]:
        """Acquire the lease and yield all rows, with the merged schema and their file's `_uri`."""
        with self.state.lease(job):
            if self.state.notes.get("open_loads"):
                raise RuntimeError("a conversion was stopped; run it again first")
            finish_rewrite(self.state, self.lake)
            rows = self.lake.read_table(self.table)
            uri = F.lit("")
            if rows.inputFiles():
                dataset_dirs = map(str, self.lake.datasets(self.table.name))
                reader = self.lake.spark.read.options(
                    mergeSchema=True, recursiveFileLookup=True
                )
                rows = reader.parquet(*dataset_dirs)
                uri = F.col("_metadata.file_path")
            yield self._addressed(rows.withColumn("_uri", uri))

    def _files_of(self, rows: DataFrame) -> DataFrame:
        """Return the files containing `rows`, with `n_rows` and the `_file` and `_load` paths.

        Decoding a path costs more than reading a row, so it is done once per file.
        """
        files = rows.groupBy("dataset_path", "_uri").agg(F.count("*").alias("n_rows"))
        file_path = relative_path(F.col("_uri"), self.lake.root.depth)
        return materialize_if_small(
            files.withColumns({"_file": file_path, "_load": parent_path(file_path, 1)})
        )

    def _addressed(self, rows: DataFrame, run_id: int | None = None) -> DataFrame:
        """Add `dataset_path`, plus lineage columns for rows read directly from the source."""
        lineage_columns = {
            field.name: F.lit({"export_run_id": run_id}.get(field.name)).cast(
                field.dataType
            )
            for field in LINEAGE_SCHEMA
            if field.name not in rows.columns
        }
        path = dataset_path(F.col("db_name"), F.lit(self.table.name))
        return rows.withColumns({**lineage_columns, "dataset_path": path})

    def _replace(
        self, old_files: DataFrame, path_column: str, rows: DataFrame, n_rows: int
    ) -> None:
        """Replace the files or loads listed in `path_column` with `rows`, sorted by cursor."""
        replaced_paths = (
            old_files.select("dataset_path", path_column).distinct().collect()
        )
        if not replaced_paths and not n_rows:
            return
        sort_columns = ["dataset_path", *self.table.order]
        n_files = max(1, math.ceil(n_rows / self.rows_per_file))
        partitioned = rows.drop("_uri").repartitionByRange(n_files, *sort_columns)
        staging_dir = self.lake.stage([partitioned.sortWithinPartitions(*sort_columns)])
        check_row_count(n_rows, self.lake.staged_origins([staging_dir]).count())

        datasets = sorted(
            {*staged_datasets(staging_dir), *(dataset for dataset, _ in replaced_paths)}
        )
        rewrite_plan = {
            "datasets": datasets,
            "paths": [path for _, path in replaced_paths],
        }
        (staging_dir / _REPLACED_FILE).write_text(json.dumps(rewrite_plan))
        load_no = self.state.notes.get("last_load", 0) + 1
        rewrite = {
            "staging": str(staging_dir),
            "load_no": load_no,
            "database": self.database,
        }
        self.state.commit(notes={"last_load": load_no, _PENDING_REWRITE: rewrite})
        finish_rewrite(self.state, self.lake)
        staging_dir.discard()


def _filter_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Filter `rows` to those in `files`. Unlike a join, an IN list lets the scan prune files."""
    return rows.filter(
        F.col("_uri").isin([uri for (uri,) in files.select("_uri").collect()])
    )


def finish_rewrite(state: State, lake: Lake) -> None:
    """Apply the pending rewrite recorded in the state, if any. Every step is idempotent."""
    rewrite = state.notes.get(_PENDING_REWRITE)
    if not rewrite:
        return
    staging_dir = HadoopPath(lake.spark, rewrite["staging"])
    rewrite_plan = json.loads((staging_dir / _REPLACED_FILE).read_text())

    def archive_path(path: str) -> None:
        if (lake.root / path).exists():
            (lake.root / path).set_aside(lake.root, staging_dir.name)

    def publish(dataset: str) -> None:
        catalog.publish(dataset, lake.location(dataset))

    run_concurrently(lake.spark, archive_path, rewrite_plan["paths"])
    lake.add_load(staging_dir, rewrite["load_no"])
    if rewrite["database"]:
        catalog = get_catalog(lake, rewrite["database"])
        run_concurrently(lake.spark, publish, rewrite_plan["datasets"])
    state.commit(notes={_PENDING_REWRITE: None})
