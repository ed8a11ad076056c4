"""Infer dataset schemas from a listing of Parquet file footers.

The listing has `file_path`, `dataset_path`, `file_bytes`, `written_at`, `removed_at` and
`file_columns`, an array of (`col_name`, `col_type`) structs that is null for unreadable footers.
Column names are compared case-insensitively; types must match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.windows import last_before, scan_in_order

_VALID_COLUMNS_SQL = """
    transform(
        filter(file_columns, c -> c.col_name IS NOT NULL AND c.col_type IS NOT NULL),
        c -> named_struct('col_name', lower(c.col_name), 'col_type', c.col_type))"""


def live_files(listing: DataFrame) -> DataFrame:
    """Return files that still exist and have a readable footer."""
    return listing.filter("removed_at IS NULL AND file_columns IS NOT NULL")


def unreadable_files(listing: DataFrame) -> DataFrame:
    return listing.filter("removed_at IS NULL AND file_columns IS NULL").select(
        "file_path"
    )


def merge_schemas(files: DataFrame) -> DataFrame:
    """Return one row per dataset column, listing its types and file counts with and without it.

    Most files share a few schemas, so files are grouped by schema before exploding the columns.
    """
    schema_counts = files.groupBy("dataset_path", "file_columns").agg(
        F.count("*").alias("files"), F.min("written_at").alias("first_seen")
    )
    file_counts = files.groupBy("dataset_path").agg(F.count("*").alias("all_files"))
    column_stats = (
        schema_counts.withColumn("named", F.expr(_VALID_COLUMNS_SQL))
        .selectExpr("*", "posexplode(named) AS (position, c)")
        .selectExpr(
            "dataset_path",
            "c.*",
            "first_seen",
            "if(array_position(named.col_name, c.col_name) = position + 1, files, 0) AS files",
        )
        .groupBy("dataset_path", "col_name")
        .agg(
            F.sort_array(F.collect_set("col_type")).alias("types"),
            F.sum("files").alias("files_with"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    return column_stats.join(file_counts, "dataset_path").selectExpr(
        "dataset_path",
        "col_name",
        "array_join(types, '|') AS col_types",
        "size(types) > 1 AS has_conflict",
        "files_with",
        "all_files - files_with AS files_without",
        "first_seen",
    )


def schema_changes(listing: DataFrame) -> DataFrame:
    """Return columns `added`, `dropped` or `retyped` in each file relative to the previous file."""
    files = listing.filter("file_columns IS NOT NULL").selectExpr(
        "dataset_path", "file_path", "written_at", f"{_VALID_COLUMNS_SQL} AS new"
    )
    schema_pairs = scan_in_order(
        files,
        ["dataset_path"],
        ["written_at", "file_path"],
        old=last_before(F.col("new")),
    )
    type_lookup_sql = (
        "get({0}.col_type, int(array_position({0}.col_name, col_name)) - 1) AS {0}_type"
    )
    return (
        schema_pairs.filter("old <> new")
        .selectExpr("*", "explode(array_union(old.col_name, new.col_name)) AS col_name")
        .selectExpr("*", type_lookup_sql.format("old"), type_lookup_sql.format("new"))
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            "dataset_path",
            "file_path",
            "written_at",
            "col_name",
            """CASE WHEN old_type IS NULL THEN 'added'
                    WHEN new_type IS NULL THEN 'dropped'
                    ELSE 'retyped' END AS change""",
            "old_type",
            "new_type",
        )
    )
