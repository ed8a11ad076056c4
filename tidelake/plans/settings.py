"""Resolve each source's start cursor and page size from its marker, falling back to its spec."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import cursor_literal, parse_cursor
from tidelake.functions.rows import stable_id
from tidelake.model import SOURCE_KEY, SourceTable
from tidelake.operators.frames import materialize_if_small, union_by_name
from tidelake.operators.joins import broadcast_if_small
from tidelake.operators.versions import get_first_rows
from tidelake.reporting import report
from tidelake.sources.feeds import Feed

SKIPPED_SOURCES = "skipped_sources"


def resolve_sources(
    specs: DataFrame, markers: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Return one row of settings per source, from its marker or, failing that, its first spec.

    Precedence is applied per source, so a table that is configured later still gets loaded. Columns:
    `db_name`, `source_table`, `start_from`, `source_column`, `starting_value`, `batch_size`,
    `batch_id` and `skip_reason`, which is null if the source can be exported.
    """
    marker_settings = markers.selectExpr(
        *SOURCE_KEY,
        "'marker' AS start_from",
        "source_column",
        "column_end AS starting_value",
        "data_size AS batch_size",
        "batch_id",
        "named_struct('is_spec', false, 'spec_id', 0L) AS precedence",
    )
    spec_settings = _rename_spec_columns(specs).select(
        *SOURCE_KEY,
        F.lit("spec").alias("start_from"),
        "source_column",
        "starting_value",
        "batch_size",
        stable_id(*map(F.col, SOURCE_KEY)).alias("batch_id"),
        F.expr("named_struct('is_spec', true, 'spec_id', spec_id) AS precedence"),
    )
    resolved = get_first_rows(
        marker_settings.union(spec_settings), SOURCE_KEY, by="precedence"
    ).drop("precedence")
    return materialize_if_small(
        resolved.withColumn("skip_reason", _first_validation_error(tables))
    )


def matches_table(table: SourceTable) -> Column:
    """Check whether a source's `source_table`, `source_column` and `db_name` match `table`."""
    is_match = (F.col("source_table") == table.name) & (
        F.col("source_column") == table.cursor
    )
    return (
        is_match
        if table.db_names is None
        else is_match & F.col("db_name").isin(*table.db_names)
    )


def get_source_starts(sources: DataFrame, table: SourceTable) -> DataFrame:
    """Return a table's exportable resolved sources with their typed `start` cursor."""
    start = parse_cursor(F.col("starting_value"), table.cursor_type)
    valid_sources = sources.filter(matches_table(table) & F.isnull("skip_reason"))
    return valid_sources.withColumn("start", start)


def get_marker_starts(markers: DataFrame, table: SourceTable) -> DataFrame:
    """Return a table's markers with `column_end` parsed as `start`, which is null if invalid."""
    table_markers = markers.filter(F.col("source_table") == table.name)
    return table_markers.withColumn(
        "start", parse_cursor(F.col("column_end"), table.cursor_type)
    )


def read_above_markers(
    feed: Feed, markers: DataFrame, default_start: str, report_dir: str
) -> DataFrame:
    """Read the feed's rows after each database's marker, or after `default_start` if it has none.

    Databases whose marker cannot be parsed are skipped and reported in `report_dir`.
    """
    table = feed.table
    marker_starts = get_marker_starts(markers, table).select(
        "db_name", "column_end", "start"
    )
    report(
        marker_starts.filter("start IS NULL").drop("start"),
        "unreadable markers",
        report_dir,
    )
    dbs_without_marker = feed.databases().join(marker_starts, "db_name", "anti")
    defaults = dbs_without_marker.withColumn(
        "start", cursor_literal(default_start, table.cursor_type)
    )
    return feed.increment(
        materialize_if_small(marker_starts.drop("column_end").union(defaults))
    )


def skipped_sources(sources: DataFrame, discovered: Iterable[DataFrame]) -> DataFrame:
    """Return the sources skipped for invalid or missing configuration, with their `skip_reason`.

    The DataFrames in `discovered` list the sources that actually exist.
    """
    invalid = sources.filter("skip_reason IS NOT NULL").select(
        *SOURCE_KEY, "skip_reason"
    )
    existing = union_by_name(
        df.select(*SOURCE_KEY) for df in [sources.limit(0), *discovered]
    )
    unconfigured = existing.distinct().join(sources, SOURCE_KEY, "anti")
    return invalid.union(
        unconfigured.withColumn("skip_reason", F.lit("not_configured"))
    )


def validate_specs(specs: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate every spec and count the rows that each valid spec would and would not export."""
    settings = _rename_spec_columns(specs)
    first_spec_ids = settings.groupBy(*SOURCE_KEY).agg(
        F.min("spec_id").alias("first_spec")
    )
    validated_specs = materialize_if_small(
        settings.join(first_spec_ids, SOURCE_KEY)
        .withColumn("fault", _first_validation_error([feed.table for feed in feeds]))
        .withColumn(
            "skip_reason",
            F.expr(
                "if(spec_id = first_spec OR fault <=> 'unknown_table', fault, 'repeated')"
            ),
        )
    )
    counts = union_by_name(
        _count_rows_around_start(feed, validated_specs) for feed in feeds
    )
    return validated_specs.join(counts, "spec_id", "left").selectExpr(
        "spec_id",
        "coalesce(skip_reason, if(rows_above IS NULL, 'empty_source', 'ok')) AS verdict",
        "rows_above",
        "rows_not_above",
        "null_cursor_rows",
    )


def _count_rows_around_start(feed: Feed, validated_specs: DataFrame) -> DataFrame:
    starts = get_source_starts(validated_specs, feed.table).select(
        "db_name", "spec_id", "start"
    )
    return (
        feed.rows.select("db_name", F.col(feed.table.cursor).alias("cursor"))
        .join(broadcast_if_small(starts), "db_name")
        .groupBy("spec_id")
        .agg(
            F.expr("count_if(cursor > start) AS rows_above"),
            F.expr("count_if(cursor <= start) AS rows_not_above"),
            F.expr("count_if(cursor IS NULL) AS null_cursor_rows"),
        )
    )


def _rename_spec_columns(specs: DataFrame) -> DataFrame:
    return specs.withColumnsRenamed(
        {"table_name": "source_table", "column_name": "source_column"}
    )


def _first_validation_error(tables: Sequence[SourceTable]) -> Column:
    is_known = F.col("source_table").isin([table.name for table in tables])
    error = F.when(is_known, "wrong_column").otherwise("unknown_table")
    for table in tables:
        start = parse_cursor(F.col("starting_value"), table.cursor_type)
        table_error = F.when(F.expr("coalesce(batch_size, 0) < 1"), "bad_size")
        table_error = table_error.when(start.isNull(), "bad_start")
        error = F.when(matches_table(table), table_error).otherwise(error)
    return error
