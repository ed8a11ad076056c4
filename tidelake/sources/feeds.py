"""Source feeds that supply rows to exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.cursors import cursor_literal
from tidelake.model import SourceTable
from tidelake.operators.frames import union_by_name
from tidelake.operators.increments import filter_above_starts, measure_increment
from tidelake.operators.joins import join_lookup


class Feed(Protocol):
    """A source of rows for one table across any number of databases, identified by `db_name`."""

    @property
    def table(self) -> SourceTable:
        """The table's name, key, cursor and schema."""

    @property
    def rows(self) -> DataFrame:
        """All rows, with no cursor filter applied."""

    def databases(self) -> DataFrame:
        """Return the distinct `db_name` values."""

    def increment(self, starts_df: DataFrame) -> DataFrame:
        """Return the rows whose cursor exceeds their database's `start`. Reads are repeatable."""

    def take_stock(self, starts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the increment along with its row count and cursor bounds per database.

        The statistics cover every database, including those without a `start`.
        """


@dataclass(frozen=True)
class FrameFeed:
    """A feed backed by a DataFrame that doesn't change during a run, such as a file scan.

    If set, `until` is an inclusive upper bound on the cursor for every increment.
    """

    table: SourceTable
    rows: DataFrame
    until: str | None = None

    def databases(self) -> DataFrame:
        return self.rows.select("db_name").distinct()

    def increment(self, starts_df: DataFrame) -> DataFrame:
        bounds_df = starts_df.select("db_name", "start")
        if self.until is not None:
            bounds_df = bounds_df.withColumn(
                "stop", cursor_literal(self.until, self.table.cursor_type)
            )
        return filter_above_starts(self.rows, self.table.cursor, bounds_df)

    def take_stock(self, starts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the increment, plus statistics for every database from one two-column scan."""
        is_new = F.col("cursor") > F.col("start")
        if self.until is not None:
            is_new &= F.col("cursor") <= cursor_literal(
                self.until, self.table.cursor_type
            )
        cursors_df = (
            self.rows.select("db_name", F.col(self.table.cursor).alias("cursor"))
            .transform(
                join_lookup, starts_df.select("db_name", "start"), ["db_name"], "left"
            )
            .withColumn("cursor", F.when(is_new, F.col("cursor")))
        )
        return self.increment(starts_df), measure_increment(
            cursors_df, "cursor", ["db_name"]
        )


@dataclass(frozen=True)
class CombinedFeed:
    """A union of feeds from different databases that share the same table, cursor and key.

    The feeds are read sequentially.
    """

    feeds: Sequence[Feed]

    @property
    def table(self) -> SourceTable:
        return self.feeds[0].table

    @property
    def rows(self) -> DataFrame:
        return union_by_name(feed.rows for feed in self.feeds)

    def databases(self) -> DataFrame:
        return union_by_name(feed.databases() for feed in self.feeds)

    def increment(self, starts_df: DataFrame) -> DataFrame:
        return union_by_name(feed.increment(starts_df) for feed in self.feeds)

    def take_stock(self, starts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        increment_dfs, stats_dfs = zip(
            *(feed.take_stock(starts_df) for feed in self.feeds)
        )
        return union_by_name(increment_dfs), union_by_name(stats_dfs)
