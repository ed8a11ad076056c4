"""Tests for sketches and samples against exact counts, and for models against held-out data."""

from __future__ import annotations

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import query_duckdb, create_df, collect_rows
from tidelake.model import MANIFEST
from tidelake.monitoring.volume import count_by_day
from tidelake.prediction import queries as prediction
from tidelake.prediction.duration import timed_exports
from tidelake.prediction.forecast import forecast_daily_volume
from tidelake.quality import queries as quality
from tidelake.quality.comparison import compare_ranges
from tidelake.quality.profile import find_hot_keys
from tidelake.wiki import load, load_all
from tidelake.workspace import run_concurrently


@pytest.fixture(scope="module")
def large_farm(sample_data):
    return str(sample_data / "sf0.1")


def assert_no_violations(spark, query, data_dirs, violations_sql):
    """Assert that `violations_sql` returns no rows. It reads the query output as `result`."""
    for data_dir in data_dirs:
        result = query(spark, data_dir).toArrow()
        assert query_duckdb(data_dir, violations_sql, result=result).to_pylist() == []


def test_approx_distinct_counts_are_within_five_percent(spark, farms, large_farm):
    violations_sql = """
        SELECT *
        FROM (SELECT db_name, month, count(*) AS n, count(DISTINCT page_id) AS pages
              FROM (SELECT *, unnest([strftime(inserted_at, '%Y-%m'), 'all']) AS month
                    FROM wiki_revision)
              GROUP BY ALL)
        FULL JOIN result USING (db_name, month)
        WHERE (row_count = n AND abs(page_estimate - pages) <= greatest(2, 0.05 * pages))
              IS NOT TRUE"""
    assert_no_violations(
        spark, quality.approx_distinct_keys, [*farms, large_farm], violations_sql
    )


def test_sampled_audit_approximates_exact_coverage(spark, farms, large_farm):
    violations_sql = """
        WITH covered AS (SELECT * FROM wiki_page
                         INTERSECT SELECT * EXCLUDE (process_id) FROM lake_page)
        SELECT *
        FROM (SELECT db_name, count(*) AS n,
                     count(*) FILTER (id IN (SELECT id FROM covered)) / n AS share
              FROM wiki_page GROUP BY db_name)
        FULL JOIN result USING (db_name)
        WHERE (row_count = n AND sample_rows = least(n, 500)
               AND abs(covered_share - share) <= if(n > 500, 0.1, 0)) IS NOT TRUE"""
    assert_no_violations(
        spark, quality.sampled_lake_audit, [*farms, large_farm], violations_sql
    )


def test_hot_keys_are_detected_by_sampling_and_counted_exactly(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(500_000).selectExpr(f"{key_expr} AS key")
    assert collect_rows(find_hot_keys(df, ["key"], 0.01)) == [("key", -1, 5_000)]


def test_checksums_detect_differences_and_ignore_row_order(spark):
    source_rows = [
        (0, "a"),
        (1, None),
        (10, "a"),
        (11, "b"),
        (20, None),
        (30, "a"),
        (40, "a"),
    ]
    target_rows = [
        (1, None),
        (0, "a"),
        (10, "b"),
        (11, "a"),
        (20, ""),
        *[(30, "a")] * 3,
    ]
    dfs = [
        create_df(spark, "id long, text string", rows)
        for rows in (source_rows, target_rows)
    ]
    comparison_df = compare_ranges(*dfs, "id", range_size=10)
    assert [
        is_match for _, is_match in collect_rows(comparison_df, "range_no", "same")
    ] == [True, *[False] * 4]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.7)])
def test_page_failure_model_meets_minimum_auc(spark, sample_data, scale, least_area):
    scored_rows = prediction.page_failure_model(
        spark, str(sample_data / scale)
    ).collect()
    failed_risks = [row.risk for row in scored_rows if row.failed]
    completed_risks = [row.risk for row in scored_rows if not row.failed]
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_risks
        for neg in completed_risks
    )
    assert auc >= least_area


def test_duration_model_beats_historical_mean_baseline(spark, large_farm):
    exports_df = timed_exports(
        *load_all(spark, large_farm, MANIFEST, "landing_records")
    )
    history_df = exports_df.filter(
        f"start_time < TIMESTAMP_NTZ '{prediction.SCORE_EXPORTS_FROM}'"
    )
    (mean_seconds,) = history_df.agg(F.avg("actual_seconds")).first()
    scored_rows = prediction.export_duration_model(spark, large_farm).collect()
    mae = fmean(abs(row.predicted_seconds - row.actual_seconds) for row in scored_rows)
    assert mae <= 0.6 * fmean(
        abs(mean_seconds - row.actual_seconds) for row in scored_rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_four_week_mean_baseline(spark, sample_data, scale):
    violations_sql = """
        SELECT sum(abs(forecast_rows - actual_rows)) / sum(abs(mean - actual_rows)) AS ratio
        FROM result
        JOIN (SELECT db_name,
                     count(*) FILTER (inserted_at::DATE BETWEEN '2024-02-19' AND '2024-03-17') / 28
                         AS mean
              FROM wiki_revision GROUP BY ALL) USING (db_name)
        HAVING (ratio <= 0.85) IS NOT TRUE"""
    assert_no_violations(
        spark,
        prediction.daily_volume_forecast,
        [str(sample_data / scale)],
        violations_sql,
    )


def test_forecast_does_not_use_future_data(spark, farms):
    counts_df = count_by_day(load(spark, farms[0], "wiki_revision"), "inserted_at")
    history_df = counts_df.filter(F.col("day") < prediction.FORECAST_FROM)
    forecasts = [
        forecast_daily_volume(df, prediction.FORECAST_FROM, 7)
        for df in (counts_df, history_df)
    ]
    assert collect_rows(forecasts[0]) == collect_rows(forecasts[1])


@pytest.mark.parametrize(
    "query",
    [
        prediction.page_failure_model,
        prediction.export_duration_model,
        prediction.daily_volume_forecast,
    ],
)
def test_predictions_are_finite_and_deterministic(spark, farms, query):
    results = run_concurrently(
        spark, lambda data_dir: collect_rows(query(spark, data_dir)), [*farms, farms[0]]
    )
    assert results[0] == results[-1]
    assert all(0 <= row[-1] < float("inf") for result in results for row in result)
