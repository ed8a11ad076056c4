"""The landing area: exported pages stored as headerless CSV files in dated directories.

An *export* is a single write of one table's pages. Each page has its own directory. The export ID
is part of the directory name and the file names, and the export's schema is saved under that ID.

Pages are written to staging and then replace those of earlier attempts, so that a plain scan of
the landing area reads each page exactly once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tidelake.functions.cursors import format_cursor
from tidelake.functions.numbers import trunc_div
from tidelake.functions.paths import parent_path, extract_table
from tidelake.functions.rows import quoted, stable_id
from tidelake.functions.times import now, to_utc_timestamp_ntz
from tidelake.model import QUARANTINE_SCHEMA, SourceTable
from tidelake.operators.frames import (
    materialize_if_small,
    union_by_name,
    conform_to_schema,
)
from tidelake.operators.joins import join_lookup
from tidelake.sources.csv_files import CsvFormat
from tidelake.sources.page_files import write_page_files
from tidelake.sources.records import Extract
from tidelake.sources.storage import HadoopPath, escape_path
from tidelake.workspace import (
    run_concurrently,
    new_folder_path,
    get_parallelism,
    save_table,
    unique_name,
)

# Job IDs have the form `job=EXPORT_LOAD_OFFSET_LIMIT_ROWS`. `LOAD_OFFSET_LIMIT` is the page key.
_JOB_ID_PATTERN = r"^job=([0-9a-f]+)_(([0-9a-f]+)_([0-9]+)_([0-9]+))(?:_([0-9]+))?$"
_JOB_ID_PARTS = [
    "export_id",
    "page_key",
    "load_id",
    "batch_offset",
    "batch_limit",
    "page_rows",
]
_JOB_FIELD = "_job_id"
_MALFORMED = "_malformed"

# Above this page count, Spark's per-file write overhead exceeds the Python worker startup cost.
_SMALL_READ_MAX_PAGES = 250
# Row budget per read task when coalescing small pages. Each file open also counts against it.
_ROWS_PER_READ = 200_000
_FILE_OPEN_COST_ROWS = 200


def load_id(
    batch_id: Column, table: str, start: Column, cursor_type: DataType
) -> Column:
    """Build an increment's ID from its start cursor, so retries keep it even if the source grew."""
    return stable_id(
        batch_id, F.lit(table), format_cursor(start, cursor_type), length=16
    )


def page_key(load_id_col: Column, offset: Column, limit: Column) -> Column:
    """Build a page key that is stable across retries. Keys within a load sort in page order."""
    return F.concat_ws(
        "_", load_id_col, F.lpad(offset.cast("string"), 19, "0"), limit.cast("string")
    )


def extract_job_id_part(job_id: Column, part: str) -> Column:
    """Extract one part of a job ID as a string, or null if the ID has a different format."""
    value = F.regexp_extract(job_id, _JOB_ID_PATTERN, _JOB_ID_PARTS.index(part) + 1)
    return F.nullif(value, F.lit(""))


def extract_job_id(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def extract_page_no(path: Column) -> Column:
    """Extract a page's zero-based index within its increment from its landing path."""
    offset, limit = (
        extract_job_id_part(extract_job_id(path), part)
        for part in ("batch_offset", "batch_limit")
    )
    return trunc_div(offset.cast("long"), limit.cast("long"))


@dataclass(frozen=True)
class Export:
    """One attempt to write a table's pages, each defined by `folder`, `page_key` and `page_rows`.

    Attributes:
        replaces: The key used to match existing pages for replacement: `load_id` or `page_key`.
        confirm: Called before any page becomes visible. Raises if the run has lost its lease.
        page_count: The number of pages, if known.
    """

    table: str
    replaces: str = "load_id"
    confirm: Callable[[], None] = lambda: None
    id: str = field(default_factory=unique_name)
    page_count: int = 0

    @property
    def job(self) -> Column:
        return F.concat_ws("_", F.lit(self.id), "page_key", "page_rows")

    @property
    def file_path(self) -> Column:
        """A page's landing path."""
        return F.concat("folder", F.lit("/job="), self.job, F.lit(f"/{self.table}"))

    def claim_of(self, page_dir: HadoopPath) -> str | None:
        """Return a page directory's replacement key. Only the latest export per key is kept."""
        match = re.match(_JOB_ID_PATTERN, page_dir.name)
        return match and match[_JOB_ID_PARTS.index(self.replaces) + 1]


@dataclass
class _PageFileGroup:
    """Locations, page count and maximum rows per page for one table and schema."""

    folders: set[str] = field(default_factory=set)
    export_ids: set[str] = field(default_factory=set)
    page_count: int = 0
    most_rows: int = 0


class LandingArea:
    """Reads and writes exported pages under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)

    def write(self, export: Export, rows: DataFrame) -> DataFrame:
        """Write all pages in one Spark job, then move them to their dated directories.

        `rows` contains the page columns, `row_offset` and the source row in the `row` struct. It
        is not reshuffled, so a page that spans several tasks is written as several files. Returns
        each page's `job_id`, `start_time` and `end_time`.
        """
        csv_format = CsvFormat(rows.schema["row"].dataType)
        start_time = now()
        staging_dir = self.root / "_staging" / export.id
        fields = [
            column.alias(f"field_{position}")
            for position, column in enumerate(csv_format.encode(F.col("row")))
        ]
        sorted_df = (
            rows.withColumn("job", export.job)
            .sortWithinPartitions("folder", "job", "row_offset")
            .select("folder", "job", *fields)
        )
        time_aggs = F.min("opened").alias("start_time"), F.max("closed").alias(
            "end_time"
        )
        dialect = csv_format.dialect
        basename = f"{escape_path(export.table)}.{export.id}"
        try:
            if export.page_count > _SMALL_READ_MAX_PAGES and staging_dir.mounted_path:
                files_df = write_page_files(
                    sorted_df, staging_dir.mounted_path, basename, dialect
                )
                files_df = save_table(files_df, new_folder_path(self.spark, "files"))
            else:
                options = dialect.write_options | {
                    "mapreduce.output.basename": basename
                }
                sorted_df.write.options(**options).partitionBy("folder", "job").csv(
                    str(staging_dir)
                )
                files_df = self._file_times(staging_dir, start_time)
            timings_df = save_table(
                files_df.groupBy("job_id").agg(*time_aggs),
                new_folder_path(self.spark, "times"),
            )
            export.confirm()
            self._format_file(export.id).write_text(csv_format.to_json())
            run_concurrently(
                self.spark, partial(self._place, export), staging_dir.glob("folder=*")
            )
        finally:
            staging_dir.discard()
        return timings_df

    def _file_times(self, staging_dir: HadoopPath, start_time: Column) -> DataFrame:
        """Infer each file's open and close times from modification times.

        A task writes its pages sequentially, so each file opens when the previous one closes.
        """
        files_df = self.spark.read.format("binaryFile").load(
            str(staging_dir), recursiveFileLookup=True
        )
        closed_at = to_utc_timestamp_ntz(F.col("modificationTime"))
        path = F.col("path")
        task_window = Window.partitionBy(F.substring_index(path, "/", -1)).orderBy(
            closed_at, path
        )
        opened_at = F.least(
            F.coalesce(F.lag(closed_at).over(task_window), start_time), closed_at
        )
        return files_df.select(extract_job_id(path), opened_at, closed_at).toDF(
            "job_id", "opened", "closed"
        )

    def _place(self, export: Export, source_dir: HadoopPath) -> None:
        """Move a staged directory to its target, or merge it page by page if the target exists."""
        target = self.root / escape_path(
            unquote(source_dir.name.removeprefix("folder="))
        )
        if not target.exists():
            source_dir.move_to(target)
            return
        page_dirs = source_dir.glob("job=*")
        replacement_keys = set(map(export.claim_of, page_dirs))
        for existing_dir in target.glob("job=*"):
            if export.claim_of(existing_dir) in replacement_keys:
                existing_dir.set_aside(self.root, export.id)
        for page_dir in page_dirs:
            page_dir.move_to(target / page_dir.name)

    def promised_records(self, path: Column) -> Column:
        """Return the expected record count for a landing path, as recorded at write time."""
        return extract_job_id_part(extract_job_id(path), "page_rows").cast("long")

    def read(self, files_df: DataFrame) -> list[Extract]:
        """Read the files in `files_df` (one row per `file_path`) and add its columns to each record.

        Each file is read with the schema it was written with, in one scan per table and schema.
        Paths without files produce no records.
        """
        return self._extracts(files_df, mode="PERMISSIVE")

    def read_damaged(self, files_df: DataFrame) -> DataFrame:
        """Return the listed files' records that don't match the schema they were written with."""
        invalid_dfs = [
            extract.records.filter("NOT is_sound") for extract in self.read(files_df)
        ]
        return union_by_name(
            conform_to_schema(df, QUARANTINE_SCHEMA, reason="malformed")
            for df in invalid_dfs or [files_df.limit(0)]
        )

    def read_tables(
        self, files_df: DataFrame, tables: Sequence[SourceTable]
    ) -> list[DataFrame]:
        """Return one DataFrame per table with the columns of `files_df` and the typed `row` struct.

        Malformed records raise an error.
        """
        extracts = self._extracts(files_df, mode="FAILFAST")

        def union_extracts(table: SourceTable) -> DataFrame:
            table_dfs = [
                extract.records for extract in extracts if extract.table == table.name
            ]
            empty_df = files_df.limit(0).withColumn(
                "row", F.lit(None).cast(table.schema.toNullable())
            )
            return union_by_name(
                df.select(*files_df.columns, "row") for df in table_dfs or [empty_df]
            )

        return [union_extracts(table) for table in tables]

    def _extracts(self, files_df: DataFrame, mode: str) -> list[Extract]:
        files_df = materialize_if_small(
            files_df.withColumn(_JOB_FIELD, extract_job_id(F.col("file_path")))
        )
        file_groups = self._locate(files_df)

        def read_group(group_key: tuple[str, str]) -> Extract:
            table, format_json = group_key
            records_df = self._scan(
                CsvFormat.from_json(format_json), file_groups[group_key], mode
            )
            return Extract(
                table, join_lookup(records_df, files_df, [_JOB_FIELD]).drop(_JOB_FIELD)
            )

        return run_concurrently(self.spark, read_group, sorted(file_groups))

    def _locate(self, files_df: DataFrame) -> dict[tuple[str, str], _PageFileGroup]:
        """Group the listed files' directories and export IDs by table and saved CSV format."""
        path = F.col("file_path")
        export_id_col = extract_job_id_part(F.col(_JOB_FIELD), "export_id")
        row_count = F.coalesce(self.promised_records(path), F.lit(_ROWS_PER_READ))
        # Collects only one row per source, start date and export, regardless of the page count.
        export_stats = (
            files_df.select(
                extract_table(path), parent_path(path, 2), export_id_col, row_count
            )
            .toDF("table", "folder", "export_id", "n_rows")
            .dropna()
            .groupBy("table", "folder", "export_id")
            .agg(F.count("*"), F.max("n_rows"))
            .collect()
        )
        formats = {
            export_id: self._format_file(export_id).read_text()
            for export_id in {row.export_id for row in export_stats}
        }
        file_groups = defaultdict(_PageFileGroup)
        for table, folder, export_id, page_count, max_rows in export_stats:
            location = self.root / escape_path(folder)
            if location.exists():
                group = file_groups[table, formats[export_id]]
                group.folders.add(str(location))
                group.export_ids.add(export_id)
                group.page_count += page_count
                group.most_rows = max(group.most_rows, max_rows)
        return file_groups

    def _scan(
        self, csv_format: CsvFormat, group: _PageFileGroup, mode: str
    ) -> DataFrame:
        records_df = self.spark.read.options(**csv_format.dialect.read_options).csv(
            sorted(group.folders),
            schema=csv_format.field_schema.add(_MALFORMED, StringType()),
            mode=mode,
            columnNameOfCorruptRecord=_MALFORMED,
            recursiveFileLookup=True,
            pathGlobFilter=f"*.{{{','.join(sorted(group.export_ids))}}}-*",
        )
        fields = F.struct(*[quoted(name) for name in csv_format.schema.names])
        row = F.struct(*csv_format.decode(fields))
        job_id = extract_job_id(F.col("_metadata.file_path"))
        validated_df = records_df.select(
            job_id.alias(_JOB_FIELD),
            F.lit(None).cast("long").alias("record_no"),
            # With column pruning, Spark only validates referenced fields. This references them all.
            F.coalesce(_MALFORMED, F.to_csv(fields)).alias("record_text"),
            row.alias("row"),
            F.isnull(_MALFORMED).alias("is_sound"),
        )
        # Spark's per-file open cost is megabytes, so it would launch a task for every few small pages.
        pages_per_task = _ROWS_PER_READ // (group.most_rows + _FILE_OPEN_COST_ROWS)
        if pages_per_task < 2:
            return validated_df
        num_partitions = max(
            group.page_count // pages_per_task, get_parallelism(self.spark)
        )
        return validated_df.coalesce(num_partitions)

    def _format_file(self, export_id: str) -> HadoopPath:
        return self.root / "_schemas" / f"{export_id}.json"
