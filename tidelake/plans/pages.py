"""Paginate one table's increments across all its databases, ordered by cursor and key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import format_cursor
from tidelake.functions.numbers import ceil_div, sum_or_zero
from tidelake.functions.paths import batch_folder
from tidelake.functions.rows import quoted
from tidelake.model import LONG, TEXT, TIME, build_schema
from tidelake.operators.frames import create_local_df, materialize_if_small
from tidelake.operators.increments import select_increment
from tidelake.operators.joins import broadcast_if_small
from tidelake.operators.windows import SlicedWindow, rows_before
from tidelake.plans.settings import get_source_starts
from tidelake.sources.feeds import Feed
from tidelake.sources.landing import (
    Export,
    LandingArea,
    extract_job_id,
    load_id,
    page_key,
)

# Page-level columns, followed by source-level and increment-level columns.
LANDED_PAGE_SCHEMA = build_schema(
    file_path=TEXT,
    batch_offset=LONG,
    job_records_count=LONG,
    start_time=TIME,
    end_time=TIME,
    db_name=TEXT,
    source_table=TEXT,
    source_column=TEXT,
    starting_value=TEXT,
    batch_id=TEXT,
    batch_size=LONG,
    load_id=TEXT,
    page_count=LONG,
    column_start=TEXT,
    column_end=TEXT,
)

_PAGES_PER_TASK = 100_000


class PagedIncrement:
    """Computes increment statistics once, and reuses them to plan or write the pages.

    Attributes:
        found: All databases that contain the table, whether configured or not.
        sources: Sources with new rows, including their counts and cursor bounds.
        row_count: Total number of new rows across these sources.
        page_count: Total number of pages across these sources.
    """

    def __init__(self, feed: Feed, sources: DataFrame) -> None:
        self.table = table = feed.table
        starts = get_source_starts(sources, table)
        increment, increment_stats = feed.take_stock(starts)
        self.found = materialize_if_small(
            increment_stats.join(starts, "db_name", "left")
        )
        self.found = self.found.withColumn("source_table", F.lit(table.name))
        db_name = F.col("db_name")
        batch_id = F.col("batch_id")
        start = F.col("start")
        export_columns = {
            "page_count": ceil_div(F.col("row_count"), F.col("batch_size")),
            "folder": batch_folder(
                db_name, table.name, start, table.cursor_type, batch_id
            ),
            "load_id": load_id(batch_id, table.name, start, table.cursor_type),
        }
        self.sources = materialize_if_small(
            self.found.filter("row_count > 0").withColumns(export_columns)
        )
        self.row_count, self.page_count, min_start = self.sources.agg(
            sum_or_zero("row_count"),
            sum_or_zero("page_count"),
            format_cursor(F.min(start), table.cursor_type),
        ).first()
        # Tighten the lower bound so an idle source's old marker can't force rescans of old files.
        self._rows = (
            select_increment(increment, table.cursor, min_start)
            if min_start
            else increment.limit(0)
        )

    def plan(self) -> DataFrame:
        """Return one row per page with its source settings, offset, row count and cursor bounds."""
        cursor_type = self.table.cursor_type
        pages = (
            self._paged_rows()
            .groupBy("db_name", "batch_offset")
            .agg(
                F.count("*").alias("job_records_count"),
                format_cursor(F.min("cursor"), cursor_type).alias("column_start"),
                format_cursor(F.max("cursor"), cursor_type).alias("column_end"),
            )
        )
        settings = broadcast_if_small(self.sources).drop(
            "start", "column_start", "column_end"
        )
        return pages.join(settings, "db_name")

    def land(
        self, landing: LandingArea, confirm: Callable[[], None] = lambda: None
    ) -> DataFrame:
        """Write the pages, shuffling the rows only once, and return one row per page."""
        if not self.row_count:
            return create_local_df(landing.spark, [], LANDED_PAGE_SCHEMA)
        export = Export(self.table.name, confirm=confirm, page_count=self.page_count)
        page_columns = {
            "page_key": page_key(
                F.col("load_id"), F.col("batch_offset"), F.col("batch_size")
            ),
            "page_rows": F.expr("least(batch_size, row_count - batch_offset)"),
        }
        write_times = landing.write(
            export, self._paged_rows().withColumns(page_columns)
        )
        return (
            self._pages()
            .withColumns(page_columns)
            .withColumns(
                {"file_path": export.file_path, "job_records_count": F.col("page_rows")}
            )
            .join(
                write_times,
                extract_job_id(F.col("file_path")) == F.col("job_id"),
                "left",
            )
            .select(*LANDED_PAGE_SCHEMA.names)
        )

    def _paged_rows(self) -> DataFrame:
        window = SlicedWindow.fit(
            self._rows, ["db_name"], self.table.order, self.row_count
        )
        # Add the metadata columns after the sort to keep them out of the shuffle.
        return (
            window.scan(self._rows, _row_offset=rows_before())
            .select(
                "db_name",
                F.col(self.table.cursor).alias("cursor"),
                F.col("_row_offset").alias("row_offset"),
                F.struct(*map(quoted, self._rows.columns)).alias("row"),
            )
            .join(broadcast_if_small(self.sources), "db_name")
            .withColumn("batch_offset", F.expr("row_offset - row_offset % batch_size"))
        )

    def _pages(self) -> DataFrame:
        """Derive page offsets and sizes from the counts, without scanning the rows."""
        page_chunks = self.sources.selectExpr(
            "*",
            f"explode(sequence(0, page_count - 1, {_PAGES_PER_TASK})) AS first_page",
        )
        if self.page_count > _PAGES_PER_TASK:
            page_chunks = page_chunks.repartition(
                self.page_count // _PAGES_PER_TASK + 1
            )
        last_page = f"least(first_page + {_PAGES_PER_TASK}, page_count) - 1"
        pages = page_chunks.selectExpr(
            "*", f"explode(sequence(first_page, {last_page})) AS page_no"
        )
        return pages.selectExpr("*", "page_no * batch_size AS batch_offset")
