"""Forecast each database's daily volume as its recent level times the global weekly seasonality.

Both components are medians, so outliers such as bulk imports or outages don't skew the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.monitoring.volume import fill_missing_days
from tidelake.operators.joins import broadcast_if_small

_SEASONALITY_WINDOW_DAYS = 56
_LEVEL_WINDOW_DAYS = 14


def forecast_daily_volume(
    counts: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return daily `forecast_rows` per database with history, for `horizon_days` from `start_date`.

    `counts` has the `row_count` per `db_name` and `day`. Only days before `start_date` are used.
    """

    def date_at(offset: int) -> date:
        return start_date + timedelta(days=offset)

    history = counts.filter(F.col("day") < start_date)
    databases = history.groupBy("db_name").agg(F.min("day").alias("opened"))
    weekday = F.dayofweek("day").alias("weekday")
    recent_counts = fill_missing_days(
        history,
        databases,
        F.greatest("opened", F.lit(date_at(-_SEASONALITY_WINDOW_DAYS))),
        F.lit(date_at(-1)),
    ).select("*", weekday)

    seasonality = broadcast_if_small(
        recent_counts.groupBy("day", "weekday")
        .agg(F.sum("row_count").alias("farm_rows"))
        .groupBy("weekday")
        .agg(F.median("farm_rows").alias("usual_rows"))
    )
    levels = (
        recent_counts.filter(F.col("day") >= date_at(-_LEVEL_WINDOW_DAYS))
        .join(seasonality, "weekday")
        .groupBy("db_name")
        .agg(
            F.median(F.try_divide("row_count", "usual_rows")).alias("share"),
            F.median("row_count").alias("typical_rows"),
        )
    )
    return (
        levels.withColumn(
            "day",
            F.explode(F.sequence(F.lit(date_at(0)), F.lit(date_at(horizon_days - 1)))),
        )
        .select("*", weekday)
        .join(seasonality, "weekday", "left")
        .selectExpr(
            "db_name",
            "day",
            "coalesce(share * usual_rows, typical_rows) AS forecast_rows",
        )
    )
