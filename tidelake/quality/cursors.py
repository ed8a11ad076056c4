"""Evaluate incremental cursor columns against arrival time, when each row became visible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.cursors import is_temporal_cursor
from tidelake.functions.numbers import sum_or_zero
from tidelake.functions.times import epoch_micros
from tidelake.operators.joins import join_lookup
from tidelake.operators.windows import max_before, scan_in_order

_MICROS_PER_HOUR = 3_600_000_000


def find_missed_late_rows(
    df: DataFrame, key: str, cursor: str, arrival: str
) -> DataFrame:
    """Return the rows that a daily midnight export would miss, and their lag behind the watermark.

    The watermark (`marker`) is the maximum cursor among the database's rows that arrived on
    earlier days. A row at or below it is `late`. A row with a `null_cursor` is always missed.
    """
    arrivals_df = df.select(
        key,
        "db_name",
        F.col(cursor).alias("cursor"),
        F.col(arrival).cast("date").alias("day"),
    )
    prior_days_window = (
        Window.partitionBy("db_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        arrivals_df.groupBy("db_name", "day")
        .agg(F.max("cursor").alias("highest"))
        .select(
            "db_name", "day", F.max("highest").over(prior_days_window).alias("marker")
        )
    )
    return (
        join_lookup(arrivals_df, watermarks_df, ["db_name", "day"])
        .filter("cursor IS NULL OR cursor <= marker")
        .select(
            key,
            "db_name",
            F.expr("if(cursor IS NULL, 'null_cursor', 'late') AS reason"),
            "marker",
            (epoch_micros(F.col("marker")) - epoch_micros(F.col("cursor"))).alias(
                "behind_micros"
            ),
        )
    )


def evaluate_lookbacks(
    missed_df: DataFrame, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the late rows that each lookback window would have recovered, per database."""
    recovered_counts = [
        F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count_if(F.col("behind_micros") < hours * _MICROS_PER_HOUR).alias(
                "caught_rows"
            ),
        )
        for hours in lookback_hours
    ]
    return (
        missed_df.filter("reason = 'late'")
        .groupBy("db_name")
        .agg(
            F.count("*").alias("late_rows"), F.array(*recovered_counts).alias("caught")
        )
        .select("db_name", F.inline("caught"), "late_rows")
    )


def profile_cursor_candidates(
    df: DataFrame, key: str, candidates: Sequence[str], arrival: str
) -> DataFrame:
    """Compute exact null, tie and out-of-order counts per database and candidate column."""
    group_keys = ["db_name", "candidate"]
    stack_args = [
        arg for name in candidates for arg in (F.lit(name), _cast_to_long(df, name))
    ]
    unpivoted_df = df.select(
        "db_name",
        F.col(key).alias("key"),
        F.col(arrival).alias("arrival"),
        F.stack(F.lit(len(candidates)), *stack_args).alias("candidate", "value"),
    )
    is_not_null = F.isnotnull("value")
    frequency = F.col("sharing")
    value_stats_df = (
        unpivoted_df.groupBy(*group_keys, "value")
        .agg(F.count("*").alias("sharing"))
        .groupBy(*group_keys)
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(frequency, ~is_not_null).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            sum_or_zero(frequency, is_not_null & (frequency > 1)).alias("tied_rows"),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("largest_tie"),
        )
    )
    # Arrival ties are sorted by value, so only an earlier arrival can make a row out of order.
    out_of_order_df = (
        scan_in_order(
            unpivoted_df.filter(is_not_null & (F.col("candidate") != arrival)),
            group_keys,
            ["arrival", "value", "key"],
            highest=max_before(F.col("value")),
        )
        .groupBy(*group_keys)
        .agg(F.expr("count_if(value < highest) AS disordered_rows"))
    )
    return value_stats_df.join(out_of_order_df, group_keys, "left").fillna(
        0, "disordered_rows"
    )


def _cast_to_long(df: DataFrame, column_name: str) -> Column:
    if is_temporal_cursor(df.schema[column_name].dataType):
        return epoch_micros(F.col(column_name).cast("timestamp_ntz"))
    return F.col(column_name).cast("long")
