"""Table definitions and loaders for the wiki farm dataset used by the built-in queries.

The data directory contains one `NAME.parquet` per table:

- The source tables, each with the rows of all wikis: `wiki_revision` (one row per edit),
  `wiki_page` (updated in place) and `wiki_log` (append-only).
- The configuration `table_specs`, the four state tables of `tidelake.model`, and `status_changes`,
  a log of requested updates to the manifest. `repair_ranges` lists pages to re-export.
- `landing_records` and `lake_files`, which list the landing area and the lake, and `lake_page`,
  which holds every version of a page that was ever loaded.
- `events` and `lineitem`, which serve as examples of tables without a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StructType,
)

from tidelake.model import (
    LISTING_SCHEMA,
    LONG,
    RECORD_SCHEMA,
    SPEC_SCHEMA,
    STATE_SCHEMAS,
    TEXT,
    TIME,
    SourceTable,
    build_schema,
)
from tidelake.sources.feeds import FrameFeed

REVISION = SourceTable(
    name="revision",
    key="rev_id",
    cursor="rev_timestamp",
    schema=build_schema(
        rev_id=LONG,
        db_name=TEXT,
        page_id=LONG,
        parent_id=LONG,
        user_id=LONG,
        rev_timestamp=TIME,
        is_minor=BooleanType(),
        rev_len=IntegerType(),
        rev_comment=TEXT,
        inserted_at=TIME,
        required=("rev_id", "db_name", "page_id", "inserted_at"),
    ),
)

PAGE = SourceTable(
    name="page",
    key="id",
    cursor="page_touched",
    schema=build_schema(
        id=LONG,
        db_name=TEXT,
        page_namespace=IntegerType(),
        page_title=TEXT,
        is_redirect=BooleanType(),
        page_len=IntegerType(),
        page_touched=TIME,
        content_model=TEXT,
        required=("id", "db_name", "page_namespace", "page_title", "is_redirect"),
    ),
    added_columns=1,
)

LOGGING = SourceTable(
    name="logging",
    key="log_id",
    cursor="log_id",
    schema=build_schema(
        log_id=LONG,
        db_name=TEXT,
        log_type=TEXT,
        log_date=DateType(),
        page_id=LONG,
        log_score=DoubleType(),
        log_credit=DecimalType(18, 4),
        log_tags=ArrayType(TEXT),
        log_params=build_schema(
            target_title=TEXT, expires_at=TIME, flag_bits=IntegerType()
        ),
        log_token=BinaryType(),
        required=("log_id", "db_name", "log_type"),
    ),
)

TABLES = (REVISION, PAGE, LOGGING)

# Tables with a timestamp cursor, whose exports land in date-partitioned directories.
DATED_TABLES = (REVISION, PAGE)

# Ordering columns that determine the latest version of a wiki page in the lake.
PAGE_RECENCY_COLUMNS = ("page_touched", "process_id")

_SCHEMAS = {
    "wiki_revision": REVISION.schema,
    "wiki_page": PAGE.schema,
    "wiki_log": LOGGING.schema,
    "lake_page": StructType([*PAGE.schema, *build_schema(process_id=LONG)]),
    "landing_records": RECORD_SCHEMA,
    "lake_files": LISTING_SCHEMA,
    "table_specs": SPEC_SCHEMA,
    **STATE_SCHEMAS,
}
_FILE_NAME_BY_TABLE = {
    REVISION.name: "wiki_revision",
    PAGE.name: "wiki_page",
    LOGGING.name: "wiki_log",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one to avoid a schema inference job."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def load_feed(spark: SparkSession, data_dir: str, table: SourceTable) -> FrameFeed:
    return FrameFeed(table, load(spark, data_dir, _FILE_NAME_BY_TABLE[table.name]))


def feeds(
    spark: SparkSession, data_dir: str, tables: Sequence[SourceTable] = TABLES
) -> list[FrameFeed]:
    return [load_feed(spark, data_dir, table) for table in tables]
