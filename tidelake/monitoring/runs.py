"""Run status, row count reconciliation, page coverage and file lineage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.numbers import saturating_add, sum_or_zero
from tidelake.model import Stage, Status
from tidelake.operators.frames import evaluate_once
from tidelake.operators.windows import SlicedWindow, max_before, next_value
from tidelake.plans.manifest import export_entries, is_at_stage
from tidelake.plans.statistics import load_inputs, plan_rows


def summarize_runs(
    runs: DataFrame, statistics: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Derive each run's `outcome` from its pages and flag runs whose saved status `disagrees`."""
    is_completed = F.col("status") == Status.COMPLETED
    page_stats = (
        plan_rows(statistics)
        .groupBy("process_id")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(is_completed).alias("completed_pages"),
            F.count_if(F.col("status") == Status.FAILED).alias("failed_pages"),
            sum_or_zero("job_records_count", is_completed).alias("exported_rows"),
        )
    )
    file_stats = (
        export_entries(manifest)
        .groupBy("process_id")
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.max("end_time").alias("last_end"),
        )
    )
    outcome_expr = """CASE WHEN page_count = 0 THEN 'empty'
                      WHEN failed_pages > 0 THEN 'failed'
                      WHEN completed_pages = page_count THEN 'completed'
                      ELSE 'open' END"""
    status_mismatch_expr = "outcome <> 'empty' AND (outcome = 'completed') <> (lower(saved_status) = 'completed')"
    return (
        runs.selectExpr("id AS process_id", "status AS saved_status")
        .join(page_stats, "process_id", "left")
        .join(file_stats, "process_id", "left")
        .fillna(0)
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumn("disagrees", F.expr(status_mismatch_expr))
    )


def reconcile_counts(
    statistics: DataFrame, manifest: DataFrame, lake: DataFrame, table_name: str
) -> DataFrame:
    """Compare a table's planned row count with the count loaded into the lake, per run."""
    table_filter = F.col("source_table") == table_name
    planned_counts = (
        plan_rows(statistics.filter(table_filter))
        .groupBy("process_id", "batch_id", "batch_offset")
        .agg(F.min_by("job_records_count", "id").alias("page_rows"))
        .groupBy("process_id")
        .agg(sum_or_zero("page_rows").alias("planned"))
    )
    loaded_counts = lake.groupBy("process_id").agg(F.count("*").alias("loaded"))
    pending_runs = (
        manifest.filter(table_filter & is_at_stage(Stage.EXPORT, Status.PENDING))
        .selectExpr("process_id", "true AS waiting")
        .distinct()
    )
    return (
        planned_counts.join(loaded_counts, "process_id", "full")
        .join(pending_runs, "process_id", "left")
        .selectExpr(
            "process_id",
            "coalesce(planned, 0) AS planned_rows",
            "coalesce(loaded, 0) AS lake_rows",
            "lake_rows - planned_rows AS difference",
            """CASE WHEN planned IS NULL THEN 'unplanned'
                    WHEN difference = 0 THEN 'match'
                    WHEN difference > 0 THEN 'surplus'
                    WHEN waiting THEN 'waiting'
                    ELSE 'short' END AS verdict""",
        )
    )


def find_coverage_gaps(statistics: DataFrame) -> DataFrame:
    """Return the offset ranges of each planned increment that no completed page covers.

    A single scan in offset order tracks the running maximum end offset of completed pages and of
    all pages. A gap ends at the start of the next completed page, or at the last planned offset.
    """
    increment_key = ["process_id", "batch_id"]
    pages = plan_rows(statistics).filter("batch_offset >= 0 AND batch_limit >= 1")
    end_offset = saturating_add(F.col("batch_offset"), F.col("batch_limit"))
    offsets = pages.groupBy(*increment_key, "batch_offset").agg(
        F.max(end_offset).alias("planned_end"),
        F.max(F.when(F.col("status") == Status.COMPLETED, end_offset)).alias(
            "covered_end"
        ),
    )
    coverage = SlicedWindow.fit(pages, increment_key, ["batch_offset"]).scan(
        offsets,
        covered=max_before(F.col("covered_end")),
        planned_to=max_before(F.col("planned_end")),
        next_offset=next_value(F.col("batch_offset")),
    )
    gap_before = """named_struct(
        'gap_start', coalesce(covered, 0),
        'gap_end', if(covered_end IS NOT NULL, batch_offset, NULL),
        'planned', coalesce(planned_to, 0) > coalesce(covered, 0))"""
    gap_after_last = """named_struct(
        'gap_start', greatest(covered, covered_end, 0),
        'gap_end', if(next_offset IS NULL, greatest(planned_to, planned_end), NULL),
        'planned', true)"""
    gaps = coverage.selectExpr(
        *increment_key, f"inline(array({gap_before}, {gap_after_last}))"
    )
    return gaps.filter("gap_start < gap_end")


def parse_loads(statistics: DataFrame) -> DataFrame:
    """Return each load's `load_id` and distinct input `paths` (null if they can't be parsed)."""
    loads = statistics.filter(is_at_stage(Stage.LOAD))
    return evaluate_once(loads, inputs=load_inputs(F.col("rerun_params"))).selectExpr(
        "id AS load_id",
        "if(forall(inputs, i -> i IS NOT NULL), array_distinct(inputs.file_path), NULL) AS paths",
    )


def trace_file_lineage(manifest: DataFrame, loads: DataFrame) -> DataFrame:
    """Join each exported file to the parsed loads that consumed it and derive its `state`."""
    loads_per_file = (
        loads.select("load_id", F.explode("paths").alias("file_path"))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("loads"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
        )
    )
    exported_files = (
        export_entries(manifest)
        .groupBy("file_path")
        .agg(
            F.min_by("process_id", "id").alias("process_id"),
            F.some(F.col("status") == Status.COMPLETED).alias("closed"),
        )
    )
    return exported_files.join(loads_per_file, "file_path", "left").selectExpr(
        "file_path",
        "process_id",
        "coalesce(loads, 0) AS load_count",
        "first_load_id",
        "last_load_id",
        """CASE WHEN loads > 1 THEN 'loaded_twice'
                WHEN loads = 1 THEN 'loaded'
                WHEN closed THEN 'untraced'
                ELSE 'waiting' END AS state""",
    )
