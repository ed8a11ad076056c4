"""Tests for the stored output of the maintenance and catch-up jobs, including reruns."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.support import (
    ITEM,
    SimulatedFailure,
    query_duckdb,
    collect_column,
    create_df,
    jan,
    collect_rows,
)
from tidelake.lake import repair
from tidelake.lake.compaction import TASK_BYTES, compact
from tidelake.lake.queries import lake_compaction_plan
from tidelake.lake.upsert import create_keyed_copy, merge_source
from tidelake.plans.catchup import drain_backlog, reload_with_lookback
from tidelake.sources.feeds import FrameFeed
from tidelake.sources.store import ROWS_TABLE, VersionedStore

LAKE_SCHEMA = (
    "id long, db_name string, changed timestamp_ntz, note string, process_id long"
)


@pytest.fixture
def dataset(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path))


def items(spark, *rows):
    return create_df(spark, ITEM.schema, [(key, "shop", *rest) for key, *rest in rows])


def test_deduplication_rerun_preserves_duplicate_counts(spark, dataset):
    rows = [
        (1, "shop", jan(1), note, process_id)
        for note, process_id in [(None, 5), (None, 4), ("", 6)]
    ]
    dataset.commit({ROWS_TABLE: create_df(spark, LAKE_SCHEMA, rows)})
    for _ in range(2):
        repair.remove_repeats(dataset, ITEM.columns, run="process_id")
    assert collect_rows(dataset.read(ROWS_TABLE), "note", "process_id", "copies") == [
        (None, 4, 2),
        ("", 6, 1),
    ]


def test_rewrite_with_row_count_mismatch_is_not_committed(spark, dataset, monkeypatch):
    dataset.commit({ROWS_TABLE: items(spark, (1, jan(1)), (2, jan(2)))})
    stage = dataset.stage
    monkeypatch.setattr(
        dataset, "stage_parts", lambda name, df, *_: stage(name, df.limit(1))
    )
    with pytest.raises(repair.RowCountMismatch):
        compact(dataset, ITEM)
    assert VersionedStore(spark, str(dataset.root)).version == 1


def test_compaction_splits_large_partition_and_preserves_rows(spark, dataset, tmp_path):
    df = items(spark, *[(1, jan(1))] * 90, (2, None))
    dataset.commit({ROWS_TABLE: df.repartition(9)})
    compact(dataset, ITEM, rows_per_file=40)
    assert collect_rows(dataset.read(ROWS_TABLE), *ITEM.columns) == collect_rows(df)
    assert (
        2
        <= len(list(tmp_path.rglob("source_db=shop/cursor_month=2024-01/*.parquet")))
        <= 3
    )
    assert len(list(tmp_path.rglob("source_db=shop/cursor_month=none/*.parquet"))) == 1


def test_compaction_plan_groups_by_layout_and_bounds_task_size_and_count(spark, farms):
    small_files_sql = """
        SELECT file_path, file_bytes, to_json((dataset_path, file_columns))::VARCHAR AS layout
        FROM lake_files
        WHERE removed_at IS NULL AND file_columns IS NOT NULL AND file_bytes BETWEEN 1 AND 67108863
        QUALIFY count(*) OVER (PARTITION BY layout) > 1"""
    for farm in farms:
        files = query_duckdb(farm, small_files_sql).to_pylist()
        assignments = collect_rows(
            lake_compaction_plan(spark, farm), "file_path", "task_id"
        )
        assert [path for path, _ in assignments] == sorted(
            file["file_path"] for file in files
        )
        task_by_path = dict(assignments)
        task_bytes_by_layout = defaultdict(lambda: defaultdict(int))
        for file in files:
            task_bytes_by_layout[file["layout"]][
                task_by_path[file["file_path"]]
            ] += file["file_bytes"]
        assert sum(map(len, task_bytes_by_layout.values())) == len(
            set(task_by_path.values())
        )
        for task_bytes in task_bytes_by_layout.values():
            assert max(task_bytes.values()) <= TASK_BYTES
            assert len(task_bytes) <= 2 * -(-sum(task_bytes.values()) // TASK_BYTES)


def test_rolled_back_rows_are_archived(spark, dataset):
    rows = [(key, "shop", jan(key), "x", key) for key in (1, 2, 3)]
    dataset.commit({ROWS_TABLE: create_df(spark, LAKE_SCHEMA, rows)})
    runs_df = create_df(
        spark, "id long, status string", [(1, "Completed"), (2, "Pending")]
    )
    report_df = repair.rollback_unfinished(dataset, ITEM, "process_id", runs_df)
    assert collect_rows(report_df) == [
        ("shop", 1, 2, 2, 2, jan(1, 23, 59, 59, 999_999))
    ]
    assert collect_rows(dataset.read(ROWS_TABLE)) == rows[:1]
    assert collect_column(dataset.read(repair.REMOVED), "id") == [2, 3]


def test_backfill_overwrites_only_partitions_in_date_range(spark, dataset):
    repair.write_daily_partitions(
        dataset, items(spark, *[(day, jan(day)) for day in range(1, 5)]), "changed"
    )
    original_parts = dataset.tables[ROWS_TABLE].parts
    source_df = items(spark, (2, jan(2)), (5, jan(2, 23, 59, 59)), (6, jan(4)))
    for _ in range(2):
        repair.backfill_days(
            dataset, source_df, "changed", date(2024, 1, 2), date(2024, 1, 4)
        )
    assert collect_column(dataset.read(ROWS_TABLE), "id") == [1, 2, 4, 5]
    unchanged_parts = original_parts.items() & dataset.tables[ROWS_TABLE].parts.items()
    assert sorted(day for day, _ in unchanged_parts) == ["2024-01-01", "2024-01-04"]


def test_append_and_backfill_succeed_after_any_rewrite(spark, dataset, tmp_path):
    df = create_df(
        spark, LAKE_SCHEMA, [(day, "my shop", jan(day), "", 1) for day in range(1, 5)]
    )
    df.coalesce(1).write.parquet(f"{tmp_path}/foreign")
    (external_file,) = tmp_path.glob("foreign/*.parquet")
    rewrites = [
        lambda: dataset.commit(
            {ROWS_TABLE: dataset.link(str(external_file), df.schema)}
        ),
        lambda: compact(dataset, ITEM),
        lambda: repair.remove_repeats(dataset, ITEM.columns, run="process_id"),
    ]
    repair.write_daily_partitions(dataset, df, "changed")
    for rewrite in rewrites:
        rewrite()
        dataset.commit(append={ROWS_TABLE: df.filter("id = 2")})
        repair.backfill_days(dataset, df, "changed", date(2024, 1, 2), date(2024, 1, 4))
        assert collect_column(dataset.read(ROWS_TABLE), "id") == [1, 2, 3, 4]


def test_rows_that_fail_casting_are_quarantined(spark, dataset):
    # Synthetic test data: the last row is the second half of a split record.
    raw_rows = [
        ("1", "shop", "2024-01-02"),
        ("2", "shop", "\\N"),
        ('half"', None, None),
    ]
    dataset.commit(
        {ROWS_TABLE: create_df(spark, "_c0 string, _c1 string, _c2 string", raw_rows)}
    )
    repair.restore_types(dataset, ITEM)
    assert collect_rows(dataset.read(ROWS_TABLE)) == collect_rows(
        items(spark, (1, jan(2)), (2, None))
    )
    assert collect_rows(dataset.read(repair.UNTYPED)) == raw_rows[2:]


def test_merge_is_idempotent(spark, dataset):
    lake_df = create_df(
        spark, LAKE_SCHEMA, [(key, "shop", jan(1), "old", 1) for key in (1, 2, 3)]
    )
    source_df = items(
        spark, (1, jan(1), "silent"), (2, jan(2), None), (4, jan(2), "new"), (5, None)
    )
    create_keyed_copy(dataset, lake_df, ITEM, ["changed", "process_id"])
    merge_source(dataset, source_df, ITEM)
    merged_df = dataset.read(ROWS_TABLE)
    assert collect_rows(merged_df, "id", "note", "action") == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, "old", "deleted"),
        (4, "new", "inserted"),
    ]
    merge_source(dataset, source_df, ITEM)
    assert collect_rows(dataset.read(ROWS_TABLE)) == collect_rows(merged_df)


def test_lookback_on_integer_cursor_recovers_late_keys(spark, dataset):
    for keys in ([2, 9], [2, 3, 7, 9, 10]):
        feed = FrameFeed(replace(ITEM, cursor="id"), items(spark, *zip(keys)))
        reload_with_lookback(dataset, feed, first_marker="1", lookback=5)
    stored_rows = collect_rows(dataset.read(ROWS_TABLE), "id", "run_no", "recovered")
    assert stored_rows == [(2, 1, False), (7, 2, True), (9, 1, False), (10, 2, False)]


def test_lookback_does_not_deduplicate_keys_across_databases(spark, dataset):
    for db_name in ("east", "west"):
        feed = FrameFeed(ITEM, create_df(spark, ITEM.schema, [(1, db_name, jan(2))]))
        reload_with_lookback(dataset, feed, "2024-01-01", timedelta(days=1))
    assert collect_column(dataset.read(ROWS_TABLE), "db_name") == ["east", "west"]


def test_interrupted_backlog_drain_resumes_from_watermarks(spark, dataset, monkeypatch):
    feed = FrameFeed(ITEM, items(spark, *enumerate(map(jan, [1, 2, 2, 2, 2, 3, 4]))))
    starts_df = create_df(
        spark, "db_name string, start timestamp_ntz", [("shop", jan(1))]
    )
    original_commit = dataset.commit

    def commit_then_fail(**kwargs):
        original_commit(**kwargs)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(dataset, "commit", commit_then_fail)
        drain_backlog(dataset, feed, starts_df, parts=2)
    resumed_store = VersionedStore(spark, str(dataset.root))
    log_df = drain_backlog(resumed_store, feed, starts_df, parts=2)
    assert collect_rows(log_df, "marker_after", "row_count") == [
        (jan(2), 4),
        (jan(3), 1),
        (jan(4), 1),
    ]
    assert collect_column(resumed_store.read(ROWS_TABLE), "id") == [1, 2, 3, 4, 5, 6]
