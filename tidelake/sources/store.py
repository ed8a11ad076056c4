"""Versioned Parquet tables backed by immutable data files and a commit log.

Parquet doesn't support in-place updates, and a directory can't be overwritten while it is being
read. Each change is therefore written to a new directory, and a small numbered commit file lists
the directories that make up every table. Commits are atomic, earlier versions stay readable, and
concurrency is optimistic: if two writers start from the same version, only one can commit.
"""

from __future__ import annotations

import bisect
import json
import posixpath
import threading
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelake.operators.frames import create_local_df
from tidelake.sources.storage import HadoopPath
from tidelake.workspace import run_concurrently, unique_name

# Name of the main data table in a store that represents a single dataset.
ROWS_TABLE = "rows"

_COMMIT_FILE = "commit.json"
_MAX_PARTS = 32
_MERGE_RATIO = 4


class CommitConflictError(RuntimeError):
    """Another writer has committed since this one read the store."""


@dataclass(frozen=True)
class Table:
    """A schema and data directories keyed by part name. Grouped parts are named `GROUP/NAME`."""

    schema: StructType
    parts: Mapping[str, str]

    def plus(self, other: Table) -> Table:
        """Merge both tables' schemas and parts. `other` takes precedence for same-named parts."""
        fields = {field.name: field for field in self.schema}
        for field in other.schema:
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise TypeError(
                    f"column {field.name} can't become {field.dataType.simpleString()}"
                )
        return Table(StructType(list(fields.values())), {**self.parts, **other.parts})

    def only(self, parts: Iterable[str]) -> Table:
        return Table(self.schema, {part: self.parts[part] for part in parts})

    def split(self, groups: Container[str]) -> tuple[Table, Table]:
        """Split into two tables: the parts in `groups` and the remaining parts."""
        matching_parts = [
            part for part in self.parts if posixpath.dirname(part) in groups
        ]
        return self.only(matching_parts), self.only(self.parts.keys() - matching_parts)


# New content for a table: a DataFrame to write, staged files, or a function that stages them.
TableContent = DataFrame | Table | Callable[[], Table]


class VersionedStore:
    """A snapshot of the tables under a root directory, at the latest version by default.

    Disable `renames_folders` on an object store. A commit then creates a single file; that write
    must be atomic and must fail if the file already exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        renames_folders: bool = True,
    ) -> None:
        self.spark = spark
        self._renames_folders = renames_folders
        self.root = HadoopPath(spark, root)
        self.version = self._newest_version() if version is None else version
        self.tables: dict[str, Table] = {}
        self.notes: dict[str, object] = {}
        self._committing = threading.Lock()
        if self.version:
            snapshot = json.loads(
                (self._commit_folder(self.version) / _COMMIT_FILE).read_text()
            )
            self.notes = snapshot["notes"]
            for name, table in snapshot["tables"].items():
                self.tables[name] = Table(
                    StructType.fromJson(table["schema"]), table["parts"]
                )

    def read(self, name: str, if_missing: StructType | None = None) -> DataFrame:
        """Read a table. If an `if_missing` schema is given, a missing table reads as empty."""
        if name not in self.tables and if_missing is not None:
            return self.scan(Table(if_missing, {}))
        return self.scan(self.tables[name])

    def scan(self, table: Table) -> DataFrame:
        if not table.parts:
            return create_local_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*table.parts.values())

    def link(self, path: str, schema: StructType) -> Table:
        """Reference existing Parquet files as a table without copying them."""
        return Table(
            schema.toNullable(), {unique_name(): str(HadoopPath(self.spark, path))}
        )

    def stage(self, name: str, df: DataFrame, group: str = "") -> Table:
        """Write `df` for a later commit. Staged data isn't visible to readers until committed."""
        staging_dir = self.root / name / unique_name()
        df.write.parquet(str(staging_dir))
        return Table(
            df.schema.toNullable(),
            {posixpath.join(group, staging_dir.name): str(staging_dir)},
        )

    def stage_parts(self, name: str, df: DataFrame, *partition_cols: str) -> Table:
        """Stage `df` with one part per partition. `partition_cols` are dropped from the table."""
        staging_dir = self.root / name / unique_name()
        df.write.partitionBy(*partition_cols).parquet(str(staging_dir))
        parts = {}
        for path in map(
            str, staging_dir.glob("/".join(f"{column}=*" for column in partition_cols))
        ):
            values = (
                unquote(segment.partition("=")[2])
                for segment in path.split("/")[-len(partition_cols) :]
            )
            parts["/".join(values)] = path
        return Table(df.drop(*partition_cols).schema.toNullable(), parts)

    def merge_parts(
        self,
        name: str,
        table: Table,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        """Stage `table` with its smaller parts compacted into one, applying `merge_fn` if given.

        Compaction is size-tiered: a part is skipped while it is several times larger than all
        smaller parts combined. Part count and write amplification thus grow logarithmically with
        table size.
        """
        sizes = {
            part: HadoopPath(self.spark, path).size()
            for part, path in table.parts.items()
        }
        small_parts = sorted(sizes, key=sizes.get)
        while small_parts and sizes[small_parts[-1]] >= _MERGE_RATIO * sum(
            map(sizes.get, small_parts[:-1])
        ):
            small_parts.pop()
        if not small_parts:
            return table
        df = self.scan(table.only(small_parts))
        compacted = self.stage(
            name, merge_fn(df) if merge_fn else df, posixpath.dirname(small_parts[0])
        )
        return table.only(sizes.keys() - small_parts).plus(compacted)

    def tidy(self) -> None:
        """Compact groups fragmented by repeated appends. Compacted parts don't keep their names."""
        for name, table in self.tables.items():
            for group, num_parts in Counter(
                map(posixpath.dirname, table.parts)
            ).items():
                if num_parts > _MAX_PARTS:
                    fragmented, remaining = self.tables[name].split({group})
                    self.commit(
                        {name: remaining.plus(self.merge_parts(name, fragmented))}
                    )

    def commit(
        self,
        replace: Mapping[str, TableContent] | None = None,
        append: Mapping[str, TableContent] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically replace or append to tables and set `notes`, advancing to the new version."""
        replace, append = replace or {}, append or {}
        changes = {**replace, **append}

        def stage_change(name: str) -> Table:
            table = changes[name]
            if isinstance(table, DataFrame):
                table = self.stage(name, table)
            elif not isinstance(table, Table):
                table = table()
            appends_to_existing = name in append and name in self.tables
            return self.tables[name].plus(table) if appends_to_existing else table

        staged_tables = dict(
            zip(changes, run_concurrently(self.spark, stage_change, changes))
        )
        with self._committing:
            self._write_commit(
                self.tables | staged_tables, self.notes | dict(notes or {})
            )

    def unused_folders(self) -> list[str]:
        """List directories used only by earlier versions or uncommitted writes. Deletes nothing."""
        part_paths = [
            path for table in self.tables.values() for path in table.parts.values()
        ]
        depth = str(self.root).count("/") + 3
        referenced_dirs = {"/".join(path.split("/")[:depth]) for path in part_paths}
        existing_dirs = [
            str(directory)
            for name in self.tables
            for directory in self.root.glob(f"{name}/*")
        ]
        return [
            directory for directory in existing_dirs if directory not in referenced_dirs
        ]

    def _write_commit(self, tables: dict[str, Table], notes: dict[str, object]) -> None:
        writer_id = unique_name()
        table_metadata = {
            name: {"schema": table.schema.jsonValue(), "parts": dict(table.parts)}
            for name, table in tables.items()
        }
        commit_json = json.dumps(
            {"writer": writer_id, "notes": notes, "tables": table_metadata}
        )
        commit_dir = self._commit_folder(self.version + 1)
        version_available = not self._is_committed(self.version + 1)
        if version_available and self._renames_folders:
            temp_dir = self.root / "_commits" / f"draft-{writer_id}"
            (temp_dir / _COMMIT_FILE).write_text(commit_json)
            temp_dir.move_to(commit_dir)
        elif version_available:
            (commit_dir / _COMMIT_FILE).write_text(commit_json)
        # A rename doesn't replace an existing directory, so read the file back to detect conflicts.
        if (commit_dir / _COMMIT_FILE).read_text() != commit_json:
            raise CommitConflictError(
                f"{self.root} has changed since version {self.version}"
            )
        self.version, self.tables, self.notes = self.version + 1, tables, notes

    def _commit_folder(self, version: int) -> HadoopPath:
        return self.root / "_commits" / f"{version:010d}"

    def _is_committed(self, version: int) -> bool:
        return (self._commit_folder(version) / _COMMIT_FILE).exists()

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        first_missing = bisect.bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._is_committed(n),
        )
        return first_missing - 1
