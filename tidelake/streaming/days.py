"""Tables partitioned by day, so that a batch reads only the partitions it affects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.sources.store import TableContent, VersionedStore, Table
from tidelake.workspace import get_parallelism, unique_name


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date").cast("string")


def days_between(start: Column, end: Column) -> Column:
    """Return an array of date strings from `start` to `end`, inclusive."""
    return F.sequence(start.cast("date"), end.cast("date")).cast("array<string>")


def collect_distinct_days(df: DataFrame, day_col: Column) -> set[str]:
    return {value for (value,) in df.select(day_col).distinct().collect()}


@dataclass(frozen=True)
class DayPartitionedTable:
    """A day-partitioned table in a store. The partition value can be any string, not just a date."""

    store: VersionedStore
    name: str
    schema: StructType

    def read(self, days: set[str]) -> DataFrame:
        return self.store.scan(self._stored.split(days)[0])

    def added(self, df: DataFrame, day_col: Column) -> TableContent:
        """Return a callable that stages `df` as new parts for a commit to append."""
        keyed_df = df.withColumns({"_day": day_col, "_part": F.lit(unique_name())})
        # Rebalance to write each small partition as one file and split large ones across tasks.
        rebalanced_df = keyed_df.hint(
            "rebalance", get_parallelism(self.store.spark), "_day"
        )
        output_df = rebalanced_df.withColumn(
            "part", F.concat_ws("/", "_day", "_part")
        ).drop("_day", "_part")
        return lambda: self.store.stage_parts(self.name, output_df, "part")

    def replaced(self, days: set[str], df: DataFrame, day_col: Column) -> TableContent:
        """Return a callable that stages the table with its `days` partitions overwritten by `df`."""
        return lambda: self._stored.split(days)[1].plus(self.added(df, day_col)())

    @property
    def _stored(self) -> Table:
        return self.store.tables.get(self.name, Table(self.schema.toNullable(), {}))
