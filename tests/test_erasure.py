"""Tests that erasure removes only the deleted rows and retains only their IDs."""

from __future__ import annotations

import pytest

from tests.support import collect_column, create_df, collect_rows
from tidelake.lake.erasure import ERASED_IDS, RECORDS, erase_deleted
from tidelake.lake.repair import RowCountMismatch
from tidelake.sources.store import ROWS_TABLE, VersionedStore
from tidelake.wiki import PAGE

PAGES = "Structured/a/page/1"
OTHER = "Structured/a/other/1"
# Synthetic records for page 2: two ID formats, a truncated record, and one in another table's file.
FIELDS = ',"a",0,"Title",0,5,"2024-01-01 00:00:00"'
ERASED_RECORDS = [(PAGES, f"2{FIELDS}"), (PAGES, f'"002"{FIELDS},"wikitext"')]
KEPT_RECORDS = [(OTHER, f"2{FIELDS}"), (PAGES, f"1{FIELDS}"), (PAGES, '2,"a",0')]


@pytest.fixture
def copies(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    lake_df = create_df(
        spark, "id long, db_name string", [(1, "a"), (2, "a"), (2, "a"), (3, "b")]
    )
    records_df = create_df(
        spark, "file_path string, record_text string", ERASED_RECORDS + KEPT_RECORDS
    )
    store.commit({ROWS_TABLE: lake_df, RECORDS: records_df})
    return store


def test_erasure_removes_all_copies_and_is_idempotent(spark, copies):
    previous_paths = [
        path for table in copies.tables.values() for path in table.parts.values()
    ]

    report_df = erase_deleted(copies, PAGE, spark.range(2))

    expected_lake_rows = [("lake", "a", 2, 1, 1), ("lake", "b", 1, 1, 0)]
    assert collect_rows(report_df) == [*expected_lake_rows, ("landing", PAGES, 2, 1, 2)]
    assert collect_rows(copies.read(ROWS_TABLE)) == [(1, "a")]
    assert collect_rows(copies.read(RECORDS)) == KEPT_RECORDS
    assert collect_rows(copies.read(ERASED_IDS)) == [(2,), (3,)]
    assert sorted(copies.unused_folders()) == sorted(previous_paths)
    assert erase_deleted(copies, PAGE, spark.range(2)).isEmpty() and copies.version == 2


def test_rewrite_is_not_committed_on_row_count_mismatch(spark, copies, monkeypatch):
    original_stage = copies.stage
    monkeypatch.setattr(
        copies, "stage", lambda name, df: original_stage(name, df.limit(1))
    )
    with pytest.raises(RowCountMismatch):
        erase_deleted(copies, PAGE, spark.range(2))
    assert collect_column(copies.read(ROWS_TABLE), "id") == [1, 2, 2, 3]
