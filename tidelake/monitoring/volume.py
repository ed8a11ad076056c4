"""Source row volume metrics and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.numbers import sum_or_zero
from tidelake.model import SOURCE_KEY, Stage, Status
from tidelake.operators.joins import broadcast_if_small
from tidelake.plans.manifest import is_at_stage
from tidelake.workspace import materialize


def roll_up_exports(
    statistics: DataFrame, runs: DataFrame, markers: DataFrame
) -> DataFrame:
    """Roll up page, row and run counts of completed exports by database, table and day.

    `level` is the number of dimensions that an output row is grouped by.
    """
    export_totals = (
        statistics.filter(is_at_stage(Stage.EXPORT, Status.COMPLETED))
        .groupBy("process_id", "batch_id")
        .agg(
            F.count("*").alias("pages"), sum_or_zero("job_records_count").alias("rows")
        )
    )
    dimensions = [*SOURCE_KEY, "day"]
    return (
        export_totals.join(
            runs.selectExpr("id AS process_id", "date(start_time) AS day"), "process_id"
        )
        .join(broadcast_if_small(markers.select("batch_id", *SOURCE_KEY)), "batch_id")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("pages").alias("page_count"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("process_id").alias("run_count"),
        )
        .select("level", *dimensions, "page_count", "row_count", "run_count")
    )


def count_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Return the `row_count` per database and `day`, materialized so `df` is scanned only once."""
    grouped = df.groupBy("db_name", F.col(time_col).cast("date").alias("day"))
    return materialize(grouped.agg(F.count("*").alias("row_count")))


def fill_missing_days(
    counts: DataFrame, databases: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return one row per database and day from `start` to `end`, filling missing counts with 0."""
    calendar = databases.withColumn("day", F.explode(F.sequence(start, end)))
    return calendar.join(counts, ["db_name", "day"], "left").fillna(0, "row_count")


def detect_volume_anomalies(counts: DataFrame) -> DataFrame:
    """Compare each daily count with the median for that weekday over the previous three weeks."""
    start, end = (counts.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max))
    databases = (
        counts.select("db_name")
        .distinct()
        .select("*", start.alias("a"), end.alias("z"))
    )
    daily_counts = fill_missing_days(counts, databases, F.col("a"), F.col("z"))
    window = Window.partitionBy("db_name").orderBy("day")
    prior_counts = F.array(
        *[F.lag("row_count", 7 * weeks).over(window) for weeks in (1, 2, 3)]
    )
    return (
        daily_counts.withColumn("earlier", prior_counts)
        .filter("earlier[2] IS NOT NULL")
        .selectExpr(
            "db_name",
            "day",
            "row_count",
            "sort_array(earlier)[1] AS baseline",
            """CASE WHEN row_count = 0 AND baseline > 0 THEN 'silent'
                    WHEN row_count * 2 < baseline THEN 'low'
                    WHEN row_count > baseline * 2 THEN 'high'
                    ELSE 'normal' END AS verdict""",
        )
    )
