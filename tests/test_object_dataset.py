"""Tests that loads become visible to readers atomically, without directory renames."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.support import collect_column, collect_rows
from tidelake.sources.catalog import get_catalog
from tidelake.sources.lake import Lake
from tidelake.sources.object_dataset import ObjectDataset
from tidelake.sources.storage import HadoopPath
from tidelake.sources.store import CommitConflictError, VersionedStore
from tidelake.workspace import unique_name


@pytest.fixture(autouse=True)
def no_folder_moves(monkeypatch):
    original_move = HadoopPath.move_to

    def move_file(source: HadoopPath, target: HadoopPath) -> None:
        assert Path(str(source).removeprefix("file:")).is_file()
        original_move(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", move_file)


@pytest.fixture
def reopen(spark, tmp_path):
    lake = Lake(spark, (tmp_path / "lake").as_uri())
    catalog = get_catalog(lake, f"test_{unique_name()}")
    return lambda: ObjectDataset(lake, "items", (tmp_path / "state").as_uri(), catalog)


def stop_after_first_file(number: int) -> None:
    if number:
        raise InterruptedError


def test_interrupted_load_is_invisible_and_recovers_without_source(
    spark, tmp_path, reopen
):
    table_name = reopen().table_name
    reopen().append(spark.range(5), 1)
    with pytest.raises(InterruptedError):
        reopen().append(spark.range(5, 20, numPartitions=3), 2, stop_after_first_file)
    load_dir = tmp_path / "lake/items/load_no=2"
    assert len([*load_dir.glob("part-*")]) == 1
    spark.catalog.refreshTable(table_name)
    assert collect_column(spark.table(table_name), "id") == [*range(5)]

    staged_file = next(tmp_path.glob("lake/items/_staging/*/part-*"))
    shutil.copy(staged_file, load_dir)
    reopen().recover()
    assert collect_column(spark.table(table_name), "id") == [*range(20)]

    reopen().append(spark.range(5, 20), 2)
    assert collect_column(spark.table(table_name), "id") == [*range(20)]
    assert collect_column(spark.read.parquet(str(load_dir.parent)), "id") == [
        *range(20)
    ]


def test_append_allows_empty_loads_and_new_columns_but_rejects_type_changes(
    spark, reopen
):
    dataset = reopen()
    dataset.recover()
    dataset.append(spark.range(0), 1)
    assert spark.table(dataset.table_name).count() == 0
    dataset.append(spark.range(1), 2)
    with pytest.raises(TypeError):
        dataset.append(spark.range(1).selectExpr("string(id) AS id"), 3)
    dataset.append(spark.range(1, 2).selectExpr("id", "'new' AS note"), 3)
    assert collect_rows(spark.table(dataset.table_name), "id", "note") == [
        (0, None),
        (1, "new"),
    ]


def test_second_concurrent_writer_gets_commit_conflict(spark, tmp_path):
    first, second = (
        VersionedStore(spark, str(tmp_path), renames_folders=False) for _ in range(2)
    )
    first.commit(notes={"writer": 1})
    with pytest.raises(CommitConflictError):
        second.commit(notes={"writer": 2})
    assert VersionedStore(spark, str(tmp_path)).notes == {"writer": 1}
