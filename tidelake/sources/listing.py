"""Crawler that maintains a listing of the lake's data files and their schemas."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidelake.functions.paths import relative_path, percent_decode
from tidelake.functions.times import now, to_utc_timestamp_ntz
from tidelake.model import LISTING_SCHEMA, SOURCE_TYPE
from tidelake.operators.frames import conform_to_schema
from tidelake.sources.lake import Lake
from tidelake.sources.storage import ALL_FILES_OPTIONS
from tidelake.sources.store import VersionedStore

LISTING = "lake_files"


def crawl(store: VersionedStore, lake: Lake) -> DataFrame:
    """Sync the stored file listing with the lake and return it.

    Parquet footers are read on the executors, and only for new files. Deleted files stay in the
    listing with `removed_at` set. Files with a corrupt footer have null `file_columns`.
    """
    previous_df = store.read(LISTING, if_missing=LISTING_SCHEMA)
    current_df = _list_data_files(lake)
    new_df = (
        current_df.join(previous_df, "file_path", "anti")
        .repartition(store.spark.sparkContext.defaultParallelism, "file_path")
        .withColumn("file_columns", _footer_columns(F.col("uri")))
    )
    removed_at = F.when(F.isnull("uri"), F.coalesce("removed_at", now()))
    tracked_df = previous_df.join(
        current_df.select("file_path", "uri"), "file_path", "left"
    )
    listing_df = conform_to_schema(tracked_df, LISTING_SCHEMA, removed_at=removed_at)
    store.commit({LISTING: listing_df.union(conform_to_schema(new_df, LISTING_SCHEMA))})
    return store.read(LISTING)


def _list_data_files(lake: Lake) -> DataFrame:
    """List the data files of all datasets. Only metadata is selected, so no files are opened."""
    reader = lake.spark.read.format("binaryFile").options(
        **ALL_FILES_OPTIONS, pathGlobFilter="*.parquet"
    )
    uri = F.col("_metadata.file_path")
    path = relative_path(uri, lake.root.depth)
    files_df = reader.load(str(lake.root)).select(
        uri.alias("uri"),
        path.alias("file_path"),
        percent_decode(F.substring_index(path, "/", 4)).alias("dataset_path"),
        F.col("length").alias("file_bytes"),
        to_utc_timestamp_ntz(F.col("modificationTime")).alias("written_at"),
    )
    return files_df.where(F.col("file_path").startswith(f"{SOURCE_TYPE}/"))


def _footer_columns(uri: Column) -> Column:
    # A nested function is serialized with the task, so executors don't need this package installed.
    def read_footer(file_uri: str) -> list[tuple[str, str]] | None:
        fs, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", file_uri))
        try:
            arrow_schema = pq.read_schema(path, filesystem=fs)
        except pa.ArrowInvalid:
            return None
        if schema_json := (arrow_schema.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata"
        ):
            schema = StructType.fromJson(json.loads(schema_json))
        else:
            schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
        return [(field.name, field.dataType.simpleString()) for field in schema]

    return F.udf(read_footer, LISTING_SCHEMA["file_columns"].dataType, useArrow=True)(
        uri
    )
