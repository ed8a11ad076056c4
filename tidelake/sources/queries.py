"""CSV round-trip queries for the wiki farm. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.sources.csv_files import export_key_range, read_csv, write_csv
from tidelake.wiki import PAGE, load
from tidelake.workspace import new_folder_path, save_table


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all revisions through headerless CSV, including comments that need escaping."""
    output_dir = new_folder_path(spark, "revisions-csv")
    write_csv(load(spark, data_dir, "wiki_revision"), output_dir)
    return read_csv(spark, output_dir)


def csv_export_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the log's array, struct, binary and decimal columns through CSV into Parquet."""
    output_dir = new_folder_path(spark, "log")
    write_csv(load(spark, data_dir, "wiki_log"), f"{output_dir}/csv")
    return save_table(read_csv(spark, f"{output_dir}/csv"), f"{output_dir}/parquet")


def range_extract(
    spark: SparkSession, data_dir: str, first_id: int = 1, last_id: int = 100
) -> DataFrame:
    """Export the wiki pages in an inclusive ID range and read them back."""
    output_dir = new_folder_path(spark, "page-range")
    export_key_range(
        load(spark, data_dir, "wiki_page"), PAGE.key, first_id, last_id, output_dir
    )
    return read_csv(spark, output_dir)
