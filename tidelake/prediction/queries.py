"""Backtest the models on the wiki farm dataset using a time-based train/test split.

Each query takes a Spark session and an input directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.times import time_literal
from tidelake.model import MANIFEST, RUNS, STATISTICS
from tidelake.monitoring.volume import count_by_day
from tidelake.prediction import duration, failure
from tidelake.prediction.forecast import forecast_daily_volume
from tidelake.wiki import load, load_all
from tidelake.workspace import materialize, new_folder_path

SCORE_PAGES_FROM = "2024-02-15 00:00:00"
SCORE_EXPORTS_FROM = "2024-02-22 00:00:00"
FORECAST_FROM = date(2024, 3, 18)
FORECAST_DAYS = 14


def _split_by_time(examples: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_before_cutoff = F.col("start_time") < time_literal(cutoff)
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def page_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the page failure model on earlier runs and score the pages of later runs."""
    pages = failure.finished_pages(*load_all(spark, data_dir, STATISTICS, RUNS))
    train_df, test_df = _split_by_time(pages, SCORE_PAGES_FROM)
    model_path = new_folder_path(spark, "failure-model")
    failure.train(train_df, model_path)
    return failure.score(test_df, model_path).select("id", "failed", "risk")


def export_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit duration by record count and table on earlier exports and score the later exports."""
    exports = duration.timed_exports(
        *load_all(spark, data_dir, MANIFEST, "landing_records")
    )
    train_df, test_df = _split_by_time(exports, SCORE_EXPORTS_FROM)
    model_path = new_folder_path(spark, "duration-model")
    duration.train(train_df, model_path)
    return duration.score(test_df, model_path).select(
        "id", "record_count", "actual_seconds", "predicted_seconds"
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of each database's daily revision count alongside the actuals."""
    counts = count_by_day(load(spark, data_dir, "wiki_revision"), "inserted_at")
    return (
        forecast_daily_volume(counts, FORECAST_FROM, FORECAST_DAYS)
        .join(counts, ["db_name", "day"], "left")
        .selectExpr(
            "db_name", "day", "coalesce(row_count, 0) AS actual_rows", "forecast_rows"
        )
    )
