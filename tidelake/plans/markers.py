"""Measure increments above the high-water marks (markers), and update the markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import format_cursor
from tidelake.functions.numbers import ceil_div
from tidelake.functions.rows import stable_id
from tidelake.model import (
    DATA_SOURCE,
    MARKERS,
    SOURCE_KEY,
    SOURCE_TYPE,
    STATE_SCHEMAS,
    Author,
    SourceTable,
    Status,
)
from tidelake.operators.frames import (
    materialize_if_small,
    union_by_name,
    conform_to_schema,
)
from tidelake.operators.increments import measure_increment
from tidelake.operators.joins import broadcast_if_small, update_matching
from tidelake.plans.pages import PagedIncrement
from tidelake.plans.settings import (
    SKIPPED_SOURCES,
    get_marker_starts,
    resolve_sources,
    skipped_sources,
    get_source_starts,
)
from tidelake.plans.state import State
from tidelake.reporting import log_findings
from tidelake.sources.feeds import Feed
from tidelake.workspace import run_concurrently

# The `process_id` of a manually set marker.
_NO_RUN = 0


def measure_increments(sources: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each increment's `row_count`, `page_count` and cursor bounds to the resolved sources.

    The counts are 0 for an empty increment and null for a skipped source.
    """

    def measure_feed(feed: Feed) -> DataFrame:
        increment = feed.increment(get_source_starts(sources, feed.table))
        feed_stats = measure_increment(increment, feed.table.cursor, by=["db_name"])
        return feed_stats.withColumn("source_table", F.lit(feed.table.name))

    increment_stats = union_by_name(
        run_concurrently(sources.sparkSession, measure_feed, feeds)
    )
    row_count = F.when(F.isnull("skip_reason"), F.zeroifnull("row_count"))
    page_count = F.when(
        F.isnull("skip_reason"), ceil_div(row_count, F.col("batch_size"))
    )
    return sources.join(increment_stats, SOURCE_KEY, "left").withColumns(
        {"row_count": row_count, "page_count": page_count}
    )


def upsert_markers(
    markers: DataFrame, increments: DataFrame, run_id: Column | int
) -> DataFrame:
    """Upsert non-empty increments into the markers, adding the change type as `change`.

    `increments` has one row per source, with `source_column`, `batch_id`, `batch_size`,
    `page_count`, `column_start` and `column_end`. For an existing marker, only the bounds and page
    size are updated; the other columns keep their values from the source's first run.
    """
    incoming_markers = conform_to_schema(
        increments,
        STATE_SCHEMAS[MARKERS],
        process_id=run_id,
        source_type=SOURCE_TYPE,
        data_source=DATA_SOURCE,
        status=Status.PENDING,
        jobs_count=F.col("page_count"),
        data_size=F.col("batch_size"),
        created_by=Author.MARKER,
        updated_by=Author.MARKER,
    )
    old = markers.select(*SOURCE_KEY, F.struct("*").alias("old"))
    new = incoming_markers.select(*SOURCE_KEY, F.struct("*").alias("new"))
    update_columns = ("column_start", "column_end", "data_size")
    return old.join(new, SOURCE_KEY, "full").selectExpr(
        *[
            f"if({'new IS NOT NULL' if name in update_columns else 'old IS NULL'}, new.{name}, old.{name})"
            f" AS {name}"
            for name in incoming_markers.columns
        ],
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'unchanged' ELSE 'updated' END"
        " AS change",
    )


def advance(state: State, feeds: Sequence[Feed], specs: DataFrame) -> DataFrame:
    """Advance every marker to its source's maximum cursor without exporting any rows.

    Returns the saved markers with a `change` column.
    """
    with state.lease("marker update"):
        run_id = state.next_run_id()
        sources = resolve_sources(specs, state[MARKERS], [feed.table for feed in feeds])
        paged_increments = run_concurrently(
            state.spark, lambda feed: PagedIncrement(feed, sources), feeds
        )
        increments = union_by_name(
            increment.sources.drop("start") for increment in paged_increments
        )
        markers = materialize_if_small(
            upsert_markers(state[MARKERS], increments, run_id)
        )
        skipped = skipped_sources(
            sources, [increment.found for increment in paged_increments]
        )
        state.commit(
            {MARKERS: markers.drop("change"), SKIPPED_SOURCES: skipped},
            notes={"last_run": run_id},
        )
    log_findings(state[SKIPPED_SOURCES], "skipped sources")
    return markers


def reset_markers(
    state: State, table: SourceTable, ends: DataFrame, end_column: str
) -> None:
    """Manually set one table's markers, e.g. after a rollback. The next export starts from them.

    `ends` has one row per `db_name`, with the new cursor value in `end_column`. Nulls are ignored.
    """
    changes = ends.filter(F.isnotnull(end_column)).select(
        "db_name",
        F.lit(table.name).alias("source_table"),
        format_cursor(F.col(end_column), table.cursor_type).alias("end"),
    )
    with state.lease("marker reset"):
        updated_markers = update_matching(
            state[MARKERS], changes, SOURCE_KEY, column_end=F.col("change.end")
        )
        state.commit({MARKERS: updated_markers})


def set_marker_positions(
    state: State, table: SourceTable, ends: DataFrame, page_size: int
) -> DataFrame:
    """Return the markers, with each `db_name` in `ends` set to its `end` on `table`'s cursor.

    A null `end` keeps the saved value. `page_size` applies to new markers and those without a
    valid size.
    """
    changes = ends.select(
        "db_name",
        F.lit(table.name).alias("source_table"),
        format_cursor(F.col("end"), table.cursor_type).alias("column_end"),
    )
    null_columns = dict.fromkeys(["page_count", "batch_size"], F.lit(None))
    missing = changes.dropna().join(state[MARKERS], SOURCE_KEY, "anti")
    missing = missing.withColumns(
        {"batch_id": stable_id(*map(F.col, SOURCE_KEY)), **null_columns}
    )
    return update_matching(
        upsert_markers(state[MARKERS], missing, _NO_RUN).drop("change"),
        changes,
        SOURCE_KEY,
        source_column=table.cursor,
        column_end=F.coalesce("change.column_end", "column_end"),
        data_size=F.when(F.col("data_size") >= 1, F.col("data_size")).otherwise(
            page_size
        ),
    )


def rewind_markers(
    state: State, table: SourceTable, ends: DataFrame, page_size: int
) -> None:
    """Rewind the markers so the next export starts no later than each `db_name`'s `end`."""
    with state.lease("marker reset"):
        saved_starts = get_marker_starts(state[MARKERS], table).select(
            "db_name", "start"
        )
        rewound_ends = ends.join(saved_starts, "db_name", "left").withColumn(
            "end", F.least("end", "start")
        )
        state.commit(
            {
                MARKERS: set_marker_positions(
                    state, table, materialize_if_small(rewound_ends), page_size
                )
            }
        )


def compare_markers_with_lake(
    markers: DataFrame, lake_rows: DataFrame, source_rows: DataFrame, table: SourceTable
) -> DataFrame:
    """Compare each database's saved marker with the maximum cursor in the lake.

    `rows_between` counts the source rows between the two, which a reset would affect.
    """
    saved_ends = get_marker_starts(markers, table).selectExpr(
        "db_name", "start AS saved_end", "true AS has_marker"
    )
    lake_ends = lake_rows.groupBy("db_name").agg(
        F.max(table.cursor).alias("rebuilt_end")
    )
    ends = materialize_if_small(lake_ends.join(saved_ends, "db_name", "full"))
    gap_counts = (
        source_rows.select("db_name", F.col(table.cursor).alias("cursor"))
        .join(broadcast_if_small(ends), "db_name")
        .filter("cursor > least(rebuilt_end, saved_end)")
        .filter("cursor <= greatest(rebuilt_end, saved_end)")
        .groupBy("db_name")
        .agg(F.count("*").alias("found"))
    )
    return ends.join(gap_counts, "db_name", "left").selectExpr(
        "db_name",
        "rebuilt_end",
        "saved_end",
        """CASE WHEN has_marker IS NULL THEN 'no_marker'
                WHEN saved_end IS NULL THEN 'unreadable'
                WHEN rebuilt_end IS NULL THEN 'no_data'
                WHEN saved_end > rebuilt_end THEN 'ahead'
                WHEN saved_end < rebuilt_end THEN 'behind'
                ELSE 'equal' END AS verdict""",
        "if(rebuilt_end IS NULL OR saved_end IS NULL, NULL, coalesce(found, 0)) AS rows_between",
    )
