"""Export duration, concurrency and freshness metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.cursors import parse_timestamp
from tidelake.functions.numbers import sum_or_zero
from tidelake.functions.times import seconds_between, whole_seconds_between
from tidelake.model import SOURCE_KEY, Stage, Status
from tidelake.operators.frames import union_by_name
from tidelake.operators.windows import next_value, scan_in_order, sum_before
from tidelake.plans.manifest import first_export_entries, is_at_stage
from tidelake.sources.feeds import Feed
from tidelake.workspace import materialize


def compute_duration_percentiles(manifest: DataFrame) -> DataFrame:
    """Compute exact export duration percentiles and straggler counts per source.

    A straggler takes more than twice the median. Ranks come from a histogram with one-second
    buckets, whose size depends on the range of durations rather than the number of exports.
    """
    duration = whole_seconds_between(F.col("start_time"), F.col("end_time"))
    histogram = (
        first_export_entries(manifest, "batch_id", "start_time", "end_time")
        .groupBy("batch_id", F.when(duration >= 0, duration).alias("seconds"))
        .agg(F.count("*").alias("exports"))
    )
    window = Window.partitionBy("batch_id")
    duration = F.col("seconds")
    is_valid = F.isnotnull("seconds")
    valid_count = F.sum(F.when(is_valid, F.col("exports")))
    ranked = histogram.withColumns(
        {
            "rank": valid_count.over(window.orderBy(duration)),
            "size": valid_count.over(window),
        }
    )
    percentiles = {
        f"p{percent}_seconds": F.expr(
            f"min(if(rank * 100 >= size * {percent}, seconds, NULL))"
        )
        for percent in (50, 95, 99)
    }
    return (
        ranked.withColumn("median", percentiles["p50_seconds"].over(window))
        .groupBy("batch_id")
        .agg(
            sum_or_zero("exports", is_valid).alias("valid_count"),
            sum_or_zero("exports", ~is_valid).alias("invalid_count"),
            *[percentile.alias(name) for name, percentile in percentiles.items()],
            F.max(duration).alias("max_seconds"),
            (F.sum(duration * F.col("exports")) / valid_count).alias("mean_seconds"),
            sum_or_zero("exports", duration > 2 * F.col("median")).alias("stragglers"),
        )
    )


def compute_concurrency(manifest: DataFrame, limit: int) -> DataFrame:
    """Compute each run's peak export concurrency, busy time and time spent above `limit`.

    Uses a sweep line over start and end events to avoid a pairwise comparison of exports.
    """
    exports = first_export_entries(manifest, "process_id", "start_time", "end_time")
    events = materialize(
        exports.filter("end_time > start_time")
        .selectExpr(
            "process_id", "stack(2, start_time, 1, end_time, -1) AS (time, step)"
        )
        .groupBy("process_id", "time")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) AS started"))
    )
    time, delta = F.col("time"), F.col("change")
    timeline = scan_in_order(
        events,
        ["process_id"],
        ["time"],
        before=sum_before(delta),
        until=next_value(time),
    )
    concurrency = F.col("before") + F.col("change")
    duration = seconds_between(time, F.col("until"))
    return timeline.groupBy("process_id").agg(
        F.sum("started").alias("export_count"),
        F.max(concurrency).alias("peak"),
        F.min_by(time, F.struct(-concurrency, time)).alias("peak_at"),
        sum_or_zero(duration, concurrency > 0).cast("double").alias("busy_seconds"),
        sum_or_zero(duration, concurrency > limit)
        .cast("double")
        .alias("over_limit_seconds"),
    )


def compute_freshness(
    feeds: Sequence[Feed], markers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Compute the marker lag and conversion backlog of each source with a timestamp cursor."""
    max_cursors = union_by_name(
        feed.rows.groupBy("db_name").agg(
            F.lit(feed.table.name).alias("source_table"),
            F.max(feed.table.cursor).alias("source_max"),
        )
        for feed in feeds
    )
    marker_ends = markers.withColumn("marker_end", parse_timestamp(F.col("column_end")))
    backlog = (
        manifest.filter(is_at_stage(Stage.EXPORT, Status.PENDING))
        .groupBy("batch_id")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.min("start_time").alias("oldest"),
        )
    )
    return (
        max_cursors.join(marker_ends, SOURCE_KEY, "left")
        .join(backlog, "batch_id", "left")
        .withColumn(
            "lag", whole_seconds_between(F.col("marker_end"), F.col("source_max"))
        )
        .selectExpr(
            *SOURCE_KEY,
            "source_max",
            "marker_end",
            "if(lag < 0, 0, lag) AS export_lag_seconds",
            "coalesce(files, 0) AS pending_files",
            "oldest AS oldest_pending",
        )
    )
