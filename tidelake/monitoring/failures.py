"""Export failure analysis: error signatures and consecutive failures."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.numbers import sum_or_zero
from tidelake.model import Stage, Status
from tidelake.operators.windows import scan_in_order, sum_before
from tidelake.plans.manifest import is_at_stage
from tidelake.workspace import materialize


def error_signature(error: Column) -> Column:
    """Normalize an error's first line: lowercase it, mask numbers as `#`, collapse whitespace."""
    first_line = F.substring_index(F.coalesce(error, F.lit("")), "\n", 1)
    lowercased = F.translate(first_line, ascii_uppercase, ascii_lowercase)
    masked = F.regexp_replace(lowercased, "[0-9]+", "#")
    normalized = F.trim(F.regexp_replace(masked, "[ \t\r]+", " "))
    return F.when(normalized == "", "(blank)").otherwise(normalized)


def group_errors(statistics: DataFrame) -> DataFrame:
    """Count failed pages by error signature."""
    return (
        statistics.filter(F.col("status") == Status.FAILED)
        .groupBy(error_signature(F.col("error")).alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("process_id").alias("run_count"),
            F.count_distinct("batch_id").alias("source_count"),
            sum_or_zero("job_records_count").alias("rows_affected"),
            F.min("id").alias("example_id"),
        )
    )


def find_failure_streaks(
    statistics: DataFrame, runs: DataFrame, min_attempts: int = 2
) -> DataFrame:
    """Find each source's streaks of consecutive failed attempts, and when each ended.

    Attempts are grouped by their count of prior successes (gaps and islands), which is the same for
    all failures in a streak and the success that ends it.
    """
    attempts = materialize(
        statistics.filter(is_at_stage(Stage.EXPORT))
        .groupBy("batch_id", "process_id")
        .agg(F.count_if(F.col("status") == Status.FAILED).alias("failed_pages"))
        .join(runs.selectExpr("id AS process_id", "start_time"), "process_id")
    )
    order = ["start_time", "process_id"]
    failed = F.col("failed_pages") > 0
    start_time = F.col("start_time")
    return (
        scan_in_order(
            attempts, ["batch_id"], order, successes=sum_before((~failed).cast("int"))
        )
        .groupBy("batch_id", "successes")
        .agg(
            F.min_by("process_id", F.struct(*order)).alias("first_process_id"),
            F.min(start_time).alias("first_start"),
            F.max(F.when(failed, start_time)).alias("last_start"),
            F.count_if(failed).alias("attempts"),
            F.sum("failed_pages").alias("failed_pages"),
            F.max(F.when(~failed, start_time)).alias("recovered_at"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .drop("successes")
    )
