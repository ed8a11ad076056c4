"""Predict export duration as a startup time plus a time per record, both fitted per table.

The model is a small table of coefficients, from which page sizes and timeouts can be derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import seconds_between
from tidelake.operators.joins import broadcast_if_small
from tidelake.plans.manifest import first_export_entries


def timed_exports(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Return the exports whose `record_count` and `actual_seconds` are both known."""
    record_counts = records.groupBy("file_path").agg(F.count("*").alias("record_count"))
    seconds = seconds_between(F.col("start_time"), F.col("end_time")).cast("double")
    return (
        first_export_entries(manifest, "source_table", "start_time", "end_time")
        .filter("end_time >= start_time")
        .join(record_counts, "file_path")
        .select(
            "id",
            "source_table",
            "start_time",
            "record_count",
            seconds.alias("actual_seconds"),
        )
    )


def train(exports: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression per table, plus a global one with a null `source_table`."""
    (
        exports.rollup("source_table")
        .agg(
            F.expr(
                "coalesce(regr_slope(actual_seconds, record_count), 0) AS seconds_per_record"
            ),
            F.expr(
                "coalesce(regr_intercept(actual_seconds, record_count), avg(actual_seconds))"
                " AS startup_seconds"
            ),
        )
        .write.parquet(model_path)
    )


def score(exports: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_seconds` using the saved model. Unseen tables use the global coefficients."""
    coefficients = exports.sparkSession.read.parquet(model_path).selectExpr(
        "source_table", "struct(startup_seconds, seconds_per_record) AS line"
    )
    global_coefficients = (
        coefficients.filter("source_table IS NULL").select("line").scalar()
    )
    prediction_sql = "line.startup_seconds + line.seconds_per_record * record_count"
    return (
        exports.join(broadcast_if_small(coefficients), "source_table", "left")
        .withColumn("line", F.coalesce("line", global_coefficients))
        .selectExpr(
            *exports.columns,
            f"round(greatest({prediction_sql}, 0), 6) AS predicted_seconds",
        )
    )
