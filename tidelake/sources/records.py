"""Parse and validate landed records in the database's native export format.

A *record table* has one row per CSV record: `file_path`, `record_no`, `record_text` and
`landed_at`. These functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.paths import relative_path, extract_table
from tidelake.functions.records import (
    NULL_FIELD,
    ends_inside_quotes,
    parse_field,
    has_valid_syntax,
    leading_fields,
    passes_fast_schema_check,
    records_in,
)
from tidelake.functions.times import to_utc_timestamp_ntz
from tidelake.model import SourceTable
from tidelake.operators.frames import evaluate_once, materialize_if_small, union_by_name
from tidelake.operators.joins import join_lookup
from tidelake.operators.windows import (
    last_before,
    rows_before,
    scan_in_order,
    sum_before,
)
from tidelake.reporting import report
from tidelake.sources.storage import ALL_FILES_OPTIONS, HadoopPath
from tidelake.workspace import new_folder_path, save_table

ORIGIN_COLUMNS = ["file_path", "record_no"]

# Numbered suffix that the database appends when it splits a page into several files.
_PART_SUFFIX = r"\.part_([0-9]{1,9})\z"


@dataclass(frozen=True)
class Extract:
    """Validation results for records that share a table and schema.

    Attributes:
        table: The source table name.
        records: Each record's origin, its `is_sound` validity flag and, if valid, its parsed
            values in the `row` struct.
    """

    table: str
    records: DataFrame

    @property
    def sound(self) -> DataFrame:
        return self.records.filter("is_sound")


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root`, of any size, into a record table with paths relative to `root`.

    Record numbers start at 1 within a page, with gaps after multiline records. In part n of a
    page, they start at n * 2**32 + 1.
    """
    return _merge_page_parts(scan_records(spark, root), HadoopPath(spark, root))


def read_typed_rows(
    spark: SparkSession, root: str, table: SourceTable, quarantine_dir: str
) -> DataFrame:
    """Read a table's valid rows from the files under `root` and quarantine all other records."""
    records_df = save_table(
        read_export_files(spark, root), new_folder_path(spark, "records")
    )
    report(find_invalid_records(records_df, [table]), "damaged records", quarantine_dir)
    return validate_records(records_df, table).sound.select("row.*")


def stream_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Streaming version of `read_export_files`. Each file must fit in a single task's memory."""
    files_df = spark.readStream.options(**ALL_FILES_OPTIONS).text(root, wholetext=True)
    text_df = files_df.select(
        *_file_metadata_columns(), F.lit(0).alias("line_no"), "value"
    )
    return _merge_page_parts(_split_into_records(text_df), HadoopPath(spark, root))


def scan_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each record's `uri`, `landed_at`, `record_no` and `record_text` from files or directories.

    Files are read line by line to keep them splittable. A line can only continue the previous
    record if the last line that can't be entirely inside a quoted field may have opened one. Only
    these few multiline candidates are concatenated and parsed together.
    """
    lines_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).select(
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        ends_inside_quotes(F.col("value")).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), "value")).alias("continues"),
    )
    opens_quote = F.col("opens")
    continues_quote = F.col("continues")
    scanned_df = scan_in_order(
        lines_df,
        ["uri"],
        ["block", "place"],
        line_no=rows_before(),
        stretch=sum_before((~opens_quote & ~continues_quote).cast("long")),
        follows_opening=last_before(F.when(~continues_quote, opens_quote)),
    )
    maybe_multiline = opens_quote | F.col("follows_opening").eqNullSafe(True)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    multiline_df = (
        scanned_df.filter(maybe_multiline)
        .groupBy("uri", "landed_at", "stretch")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("value"),
        )
        .withColumn("value", F.concat("value", F.lit("\n")))
    )
    single_line_df = scanned_df.filter(~maybe_multiline).selectExpr(
        "uri", "landed_at", "line_no + 1", "value"
    )
    return _split_into_records(multiline_df).union(single_line_df)


def _file_metadata_columns() -> list[Column]:
    landed_at = to_utc_timestamp_ntz(F.col("_metadata.file_modification_time"))
    return [F.col("_metadata.file_path").alias("uri"), landed_at.alias("landed_at")]


def _split_into_records(text_df: DataFrame) -> DataFrame:
    records_df = text_df.select(
        "*", F.posexplode(records_in(F.col("value"))).alias("n", "record_text")
    )
    return records_df.selectExpr(
        "uri", "landed_at", "line_no + n + 1 AS record_no", "record_text"
    )


def _merge_page_parts(records_df: DataFrame, root: HadoopPath) -> DataFrame:
    path = relative_path(F.col("uri"), root.depth)
    part_no = F.zeroifnull(F.regexp_extract(path, _PART_SUFFIX, 1).try_cast("long"))
    return records_df.select(
        F.regexp_replace(path, _PART_SUFFIX, "").alias("file_path"),
        (F.shiftleft(part_no, 32) + F.col("record_no")).alias("record_no"),
        "record_text",
        "landed_at",
    )


def filter_table_records(records_df: DataFrame, table: SourceTable) -> DataFrame:
    """Filter records to `table` by path. The `contains` predicate lets the scan skip other tables."""
    path = F.col("file_path")
    return records_df.filter(
        path.contains(f"/{table.name}") & (extract_table(path) == table.name)
    )


def split_record_fields(records_df: DataFrame) -> DataFrame:
    """Add each record's raw `fields`, still quoted, and a `valid_syntax` flag."""
    text = F.col("record_text")
    split_df = evaluate_once(records_df, fields=leading_fields(text))
    return split_df.withColumn("valid_syntax", has_valid_syntax(text, F.col("fields")))


def validate_records(records_df: DataFrame, table: SourceTable) -> Extract:
    """Parse the records whose path matches `table` and validate each one independently.

    Records written before the table's trailing columns were added get nulls for those columns.
    `field_count` indicates which schema version a record uses.
    """
    split_df = split_record_fields(filter_table_records(records_df, table))
    typed_df = evaluate_once(
        split_df, row=F.struct(*_values(table)), field_count=F.size("fields")
    )
    error = _first_validation_error(
        table, [F.col("row")[name] for name in table.columns]
    )
    validated_df = typed_df.withColumn("is_sound", error.isNull())
    return Extract(table.name, validated_df.drop("fields", "valid_syntax"))


def find_invalid_records(
    records_df: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Return all invalid records with their origin and raw text, using a single scan.

    `reason` is the first failed check: `unknown_table`, `syntax`, `field_count` or `value`.
    For `value` errors, `bad_column` is the first column with an invalid value.
    """
    table_name = extract_table(F.col("file_path"))
    text = F.col("record_text")
    passes_precheck = F.lit(False)
    error = _error_struct("unknown_table")
    for table in tables:
        passes_precheck = F.when(
            table_name == table.name, passes_fast_schema_check(text, table.schema)
        ).otherwise(passes_precheck)
        error = F.when(
            table_name == table.name, _first_validation_error(table, _values(table))
        ).otherwise(error)
    validated_df = evaluate_once(
        split_record_fields(records_df.filter(~passes_precheck)), fault=error
    )
    return validated_df.filter("fault IS NOT NULL").select(
        *ORIGIN_COLUMNS, "record_text", "fault.*"
    )


def _field(position: int) -> Column:
    return F.expr(f"get(fields, {position})")


def _values(table: SourceTable) -> list[Column]:
    return [
        parse_field(_field(position), column.dataType).alias(column.name)
        for position, column in enumerate(table.schema)
    ]


def _error_struct(reason: str, column: str | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("bad_column")
    )


def _first_validation_error(table: SourceTable, values: Sequence[Column]) -> Column:
    """Return a split record's first validation error given its parsed `values`, or null if valid."""
    column_count = len(table.schema)
    error = F.when(~F.col("valid_syntax"), _error_struct("syntax")).when(
        ~F.size("fields").between(column_count - table.added_columns, column_count),
        _error_struct("field_count"),
    )
    for position, column in enumerate(table.schema):
        is_invalid = values[position].isNull()
        if column.nullable:
            is_invalid &= _field(position) != NULL_FIELD
        error = error.when(is_invalid, _error_struct("value", column.name))
    return error


def with_row_id(records_df: DataFrame, table: SourceTable) -> DataFrame:
    """Add a `row_id` column: the key for valid records of `table`, and null for all others."""
    matches_table = extract_table(F.col("file_path")).eqNullSafe(table.name)
    values = _values(table)
    key = F.when(
        _first_validation_error(table, values).isNull(),
        values[table.columns.index(table.key)],
    )
    table_df = evaluate_once(
        split_record_fields(records_df.filter(matches_table)), row_id=key
    )
    return union_by_name(
        [
            table_df.select(*records_df.columns, "row_id"),
            records_df.filter(~matches_table),
        ]
    )


def extract_row_versions(
    records_df: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Return `source_table`, `row_id` and `cursor_time` for valid records with a non-null cursor."""
    return union_by_name(
        validate_records(records_df, table).sound.select(
            "file_path",
            F.lit(table.name).alias("source_table"),
            F.col("row")[table.key].alias("row_id"),
            F.col("row")[table.cursor].alias("cursor_time"),
        )
        for table in tables
    ).filter("cursor_time IS NOT NULL")


@dataclass(frozen=True)
class RecordLanding:
    """A landing area backed by a record table."""

    records: DataFrame
    tables: Sequence[SourceTable]

    def read(self, files_df: DataFrame) -> list[Extract]:
        """Read the files in `files_df` (one row per `file_path`) and add its columns to each record."""
        files_df = materialize_if_small(files_df)
        return [
            validate_records(
                join_lookup(
                    filter_table_records(self.records, table), files_df, ["file_path"]
                ),
                table,
            )
            for table in self.tables
        ]

    def read_damaged(self, files_df: DataFrame) -> DataFrame:
        matched_df = join_lookup(
            self.records, files_df.select("file_path"), ["file_path"], "semi"
        )
        return find_invalid_records(matched_df, self.tables)

    def promised_records(self, path: Column) -> Column:
        """Return null, because record counts reported by external exporters may be inaccurate."""
        return F.lit(None).cast("long")
