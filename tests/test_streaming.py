"""Streaming tests with manually supplied input: late data, duplicates and replayed micro-batches."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import ITEM, collect_column, create_df, jan, collect_rows
from tidelake.model import RECORD_SCHEMA, Stage
from tidelake.sources.records import stream_export_files
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.streaming import loading, watching
from tidelake.streaming.runner import read_file_stream
from tidelake.workspace import unique_name

ENTRY_SCHEMA = (
    "id long, stage string, batch_id string, process_id long, file_path string"
)
ENTRY_SCHEMA += ", end_time timestamp_ntz"
TEN_MINUTES = timedelta(minutes=10)


class StreamInput:
    def __init__(self, spark, parent_dir, schema):
        self.empty = create_df(spark, schema, [])
        self.folder = parent_dir / unique_name()
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), self.empty.schema)

    def deliver(self, *rows):
        batch_df = create_df(self.empty.sparkSession, self.empty.schema, rows)
        batch_df.coalesce(1).write.parquet(str(self.folder / unique_name()))
        return self.stream


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def remove_batch_commit(target, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash right after the batch is written."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(target, "_checkpoint", "commits", name).unlink()


def make_entry(entry_id, end_minute, path="a"):
    return (
        entry_id,
        Stage.EXPORT,
        "batch",
        entry_id % 2,
        path,
        jan(1) + timedelta(minutes=end_minute),
    )


@contextmanager
def unreadable(target, day):
    """Temporarily corrupt one day's Parquet files so that the test fails if they are read."""
    contents = {
        path: path.read_bytes() for path in Path(target).glob(f"*/*/*{day}*/*.parquet")
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_exported_files_are_converted_once_as_they_arrive(spark, tmp_path, target):
    export_dir = tmp_path / "landing/Structured/shop/item"
    export_dir.mkdir(parents=True)
    # Synthetic test data: the second record is truncated.
    for name, text in [
        ("a", '1,shop,\\N,"x\ny"\n2,"cut\n'),
        ("b", "1,shop,\\N,again\n"),
    ]:
        (export_dir / name).write_text(text)
        stream = stream_export_files(spark, f"{tmp_path}/landing")
        stored_df = loading.convert_records(stream, ITEM, target)
    assert collect_rows(stored_df, "id", "note") == [(1, "again"), (1, "x\ny")]
    assert collect_column(
        spark.read.parquet(f"{target}/quarantine"), "record_text"
    ) == ['2,"cut']


def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path, target):
    source = StreamInput(spark, tmp_path, ITEM.schema)
    loading.upsert_latest_rows(
        source.deliver((1, "shop", jan(2), None)), "id", ["changed"], target
    )
    remove_batch_commit(target, 0)
    late_stream = source.deliver((1, "shop", jan(1), "older"))
    latest_df = loading.upsert_latest_rows(late_stream, "id", ["changed"], target)
    assert collect_rows(latest_df) == [(1, "shop", jan(2), None, 2)]
    assert collect_rows(VersionedStore(spark, target).read(ROWS_TABLE)) == collect_rows(
        latest_df
    )


def test_small_batch_does_not_rewrite_large_table(spark, tmp_path, target):
    source = StreamInput(spark, tmp_path, ITEM.schema)
    large_batch = [(key, "shop", jan(1), unique_name()) for key in range(3_000)]
    for rows in (large_batch, [(7, "shop", jan(2), "new")]):
        latest_df = loading.upsert_latest_rows(
            source.deliver(*rows), "id", ["changed"], target
        )
    assert len(VersionedStore(spark, target).tables[ROWS_TABLE].parts) == 2
    assert collect_rows(latest_df.filter("id = 7"), "note", "seen_rows") == [("new", 2)]


def test_window_aggregation_is_idempotent_on_batch_replay(spark, tmp_path, target):
    source = StreamInput(spark, tmp_path, RECORD_SCHEMA)
    day = timedelta(days=1)
    watching.aggregate_throughput(
        source.deliver(("stray", 1, "é", jan(9))), day, day, target
    )
    remove_batch_commit(target, 0)
    late_stream = source.deliver(
        ("stray", 2, "", jan(9, 5)), ("Structured/shop", 1, "", jan(1))
    )
    assert collect_rows(
        watching.aggregate_throughput(late_stream, day, day, target)
    ) == [
        ("shop", jan(1), jan(2), 1, 1, 1),
        ("unknown", jan(9), jan(10), 2, 4, 1),
    ]


def test_late_rows_are_written_to_side_table(spark, tmp_path, target):
    source = StreamInput(spark, tmp_path, ITEM.schema)
    for cursor_by_key in ({1: jan(5), 2: jan(3)}, {3: jan(5), 4: None}):
        stream = source.deliver(
            *[(key, "shop", day) for key, day in cursor_by_key.items()]
        )
        watermarks_df = loading.track_high_water_marks(
            stream, "changed", "2024-01-01", target
        )
    assert collect_rows(watermarks_df) == [("shop", jan(5), 2, 1, 1, 1)]
    assert collect_column(
        VersionedStore(spark, target).read(loading.LATE_ROWS_TABLE), "id"
    ) == [3]


def test_late_entry_merges_two_sessions(spark, tmp_path, target):
    source = StreamInput(spark, tmp_path, ENTRY_SCHEMA)
    initial_df = watching.find_sessions(
        source.deliver(make_entry(1, 5), make_entry(2, 25)), TEN_MINUTES, target
    )
    assert initial_df.count() == 2
    merged_df = watching.find_sessions(
        source.deliver(make_entry(3, 15)), TEN_MINUTES, target
    )
    assert collect_rows(merged_df) == [("batch", jan(1, 0, 5), jan(1, 0, 25), 3, 2)]


def test_alert_is_cleared_when_matching_entry_arrives(spark, tmp_path, target):
    files = StreamInput(spark, tmp_path, RECORD_SCHEMA)
    entries = StreamInput(spark, tmp_path, ENTRY_SCHEMA)

    def collect_matches():
        streams = files.stream, entries.stream
        matched_df = watching.match_files_with_entries(*streams, TEN_MINUTES, target)
        return collect_rows(matched_df, "file_path", "entry_id", "registered")

    files.deliver(("a", 1, "", jan(1)), ("b", 1, "", jan(1)), ("c", 1, "", jan(9)))
    assert collect_matches() == [
        ("a", None, False),
        ("b", None, False),
        ("c", None, False),
    ]
    entries.deliver(make_entry(1, 10, "a"), make_entry(2, 11, "b"))
    with unreadable(target, "2024-01-09"):
        watching.match_files_with_entries(
            files.stream, entries.stream, TEN_MINUTES, target
        )
    assert collect_matches() == [("a", 1, True), ("b", None, False), ("c", None, False)]


def test_batch_extends_multi_day_session_without_reading_unrelated_partitions(
    spark, tmp_path, target
):
    source = StreamInput(spark, tmp_path, ENTRY_SCHEMA)
    gap = timedelta(hours=20)
    initial_entries = [
        make_entry(key, hour * 60) for key, hour in enumerate([0, 20, 40, 60, 80, 200])
    ]
    watching.find_sessions(source.deliver(*initial_entries), gap, target)
    with unreadable(target, "2024-01-09"):
        sessions_df = watching.find_sessions(
            source.deliver(make_entry(6, 100 * 60)), gap, target
        )
    assert collect_rows(sessions_df, "last_end", "entry_count") == [
        (jan(5, 4), 6),
        (jan(9, 8), 1),
    ]


def test_version_deduplication_reads_only_affected_date_partitions(
    spark, tmp_path, target
):
    source = StreamInput(spark, tmp_path, RECORD_SCHEMA)

    def ingest_days(*days):
        records = [
            ("Structured/shop/item", 1, f"1,shop,2024-01-0{day},x") for day in days
        ]
        return loading.deduplicate_versions(source.deliver(*records), [ITEM], target)

    ingest_days(1, 9)
    with unreadable(target, "2024-01-09"):
        versions_df = ingest_days(1, 2)
    assert collect_column(versions_df, "cursor_time") == [jan(1), jan(2), jan(9)]
