"""Open the configured source tables from Parquet files or a database.

`source` is a path or JDBC URL whose `{table}` and `{db}` placeholders are filled in from each spec:

    /data/{db}/{table}          one directory per database and table
    /data/{table}.parquet       one directory per table, with a `db_name` column
    jdbc:mysql://host/{db}      one database per `db_name`
    jdbc:mysql://host/farm      one database whose tables have a `db_name` column
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.cursors import CURSOR_TYPES, is_temporal_cursor
from tidelake.model import SourceTable
from tidelake.reporting import log
from tidelake.sources.config import ConfigError, Spec
from tidelake.sources.feeds import CombinedFeed, Feed, FrameFeed
from tidelake.sources.jdbc import Connection, JdbcFeed
from tidelake.sources.lake import RESERVED_COLUMNS
from tidelake.sources.storage import HadoopPath


def open_feeds(
    spark: SparkSession,
    source: str,
    specs: Sequence[Spec],
    jdbc_options: Mapping[str, str] | None = None,
    until: str | None = None,
) -> list[Feed]:
    """Create one feed per configured table, cursor and key, using the current source schema.

    Specs that are incompatible with their table are logged and skipped. Database errors propagate.
    If `until` is set, tables with a temporal cursor defer rows after it to a later run.
    """
    feeds_by_layout: dict[tuple[str, str, str], dict[str | None, Feed]] = defaultdict(
        dict
    )
    layout_by_table: dict[tuple[str, str], tuple[str, str, str]] = {}
    read_source = cache(partial(_read, spark, jdbc_options or {}))
    for spec in specs:
        if (spec.db_name, spec.table_name) in layout_by_table:
            continue
        db_name = spec.db_name if "{db}" in source else None
        address = source.replace("{db}", spec.db_name).replace(
            "{table}", spec.table_name
        )
        try:
            feed = _open_feed(*read_source(address, spec.table_name), spec, db_name)
        except ConfigError as error:
            log.warning("spec %d is left out: %s", spec.spec_id, error)
        else:
            layout = spec.table_name, feed.table.cursor, feed.table.key
            layout_by_table[spec.db_name, spec.table_name] = layout
            upper_bound = until if is_temporal_cursor(feed.table.cursor_type) else None
            feeds_by_layout[layout][db_name] = replace(feed, until=upper_bound)

    feeds = []
    keys_per_cursor = Counter(layout[:2] for layout in feeds_by_layout)
    for layout, feeds_by_db in feeds_by_layout.items():
        db_names = tuple(
            db_name
            for (db_name, _), table_layout in layout_by_table.items()
            if table_layout == layout
        )
        overrides = {"db_names": db_names} if keys_per_cursor[layout[:2]] > 1 else {}
        db_feeds = [
            replace(feed, table=replace(feed.table, **overrides))
            for feed in feeds_by_db.values()
        ]
        feeds.append(CombinedFeed(db_feeds))
    if not feeds:
        raise ConfigError("the source has none of the configured tables")
    return feeds


def _read(
    spark: SparkSession, options: Mapping[str, str], address: str, table_name: str
) -> tuple[DataFrame, Connection | None]:
    if address.startswith("jdbc:"):
        connection = Connection(address, options)
        return connection.read(spark, connection.quote(spark, table_name)), connection
    if not HadoopPath(spark, address).exists():
        raise ConfigError(f"{address} doesn't exist")
    return spark.read.parquet(address, mergeSchema=True), None


def _open_feed(
    df: DataFrame, connection: Connection | None, spec: Spec, db_name: str | None
) -> FrameFeed | JdbcFeed:
    spark = df.sparkSession
    reserved_columns = (
        RESERVED_COLUMNS if db_name is None else {*RESERVED_COLUMNS, "db_name"}
    )
    if conflicts := reserved_columns & {name.lower() for name in df.columns}:
        raise ConfigError(
            f"its table has columns that loading would add: {sorted(conflicts)}"
        )
    if db_name is not None:
        df = df.withColumn("db_name", F.lit(db_name))
    table = _build_source_table(spec, df)
    if connection:
        return JdbcFeed(
            spark, table, connection, connection.quote(spark, table.name), db_name
        )
    return FrameFeed(table, df)


def _build_source_table(spec: Spec, df: DataFrame) -> SourceTable:
    key = spec.key_column or df.columns[0]
    cursor = spec.column_name
    for name in (key, cursor, "db_name"):
        if name not in df.columns:
            raise ConfigError(f"its table has no column {name}")
    if not isinstance(df.schema[cursor].dataType, CURSOR_TYPES):
        raise ConfigError(f"its cursor {cursor} is no time, date or integer")
    return SourceTable(spec.table_name, key, cursor, df.schema)
