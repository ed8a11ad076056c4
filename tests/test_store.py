from __future__ import annotations

import time
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_column, get_file_mtimes, create_df, collect_rows
from tidelake.model import MANIFEST, STATE_SCHEMAS
from tidelake.operators.frames import conform_to_schema
from tidelake.plans.state import RunInProgress, State
from tidelake.sources.lake import append_load
from tidelake.sources.store import ROWS_TABLE, CommitConflictError, VersionedStore
from tidelake.workspace import get_shared_root


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def test_every_version_stays_readable(spark, root):
    for row_count in range(1, 6):
        VersionedStore(spark, root).commit({ROWS_TABLE: spark.range(row_count)})
    assert VersionedStore(spark, root).version == 5
    assert [
        VersionedStore(spark, root, version).read(ROWS_TABLE).count()
        for version in (1, 4, None)
    ] == [1, 4, 5]
    assert len(VersionedStore(spark, root).unused_folders()) == 4


def test_multi_table_commit_is_atomic(spark, root):
    store = VersionedStore(spark, root)
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        store.commit(
            {"a": spark.range(5), "b": spark.range(5).selectExpr("1 DIV id AS id")}
        )
    assert collect_column(VersionedStore(spark, root).read("a"), "id") == [0]


def test_second_concurrent_writer_gets_commit_conflict(spark, root):
    first = VersionedStore(spark, root)
    second = VersionedStore(spark, root)
    first.commit(notes={"writer": 1})
    with pytest.raises(CommitConflictError):
        second.commit(notes={"writer": 2})
    assert VersionedStore(spark, root).notes == {"writer": 1}


def test_retried_load_overwrites_only_its_own_partition(spark, root, tmp_path):
    append_load(create_df(spark, "n int", [(1,), (1,)]), root, 1)
    original_mtimes = get_file_mtimes(tmp_path, "*.parquet")
    for _ in range(2):
        append_load(create_df(spark, "n int, added string", [(1, "x")]), root, 2)
    stored_df = spark.read.parquet(root, mergeSchema=True)
    assert collect_rows(stored_df) == [(1, None, 1), (1, None, 1), (1, "x", 2)]
    assert original_mtimes.items() <= get_file_mtimes(tmp_path, "*.parquet").items()


def test_append_rejects_column_type_change(spark, root):
    store = VersionedStore(spark, root)
    store.commit({ROWS_TABLE: create_df(spark, "n int", [(1,)])})
    with pytest.raises(TypeError, match="column n"):
        store.commit(append={ROWS_TABLE: create_df(spark, "n string", [("one",)])})


def test_compaction_merges_small_parts_and_skips_large_part(spark, root):
    store = VersionedStore(spark, root)
    df = spark.range(60_000).selectExpr(
        "md5(string(id)) AS text", "least(id, 40) AS part"
    )
    store.commit({ROWS_TABLE: store.stage_parts(ROWS_TABLE, df, "part")})
    large_part = store.tables[ROWS_TABLE].parts["40"]
    store.tidy()
    parts = VersionedStore(spark, root).tables[ROWS_TABLE].parts
    assert len(parts) == 2 and parts["40"] == large_part
    assert store.read(ROWS_TABLE).count() == 60_000


def test_closed_manifest_entries_are_not_rewritten(spark, root):
    state = State(spark, root)
    entries_df = create_df(
        spark, "id long, status string", [(1, "completed"), (2, "pending")]
    )
    state.commit({MANIFEST: conform_to_schema(entries_df, STATE_SCHEMAS[MANIFEST])})
    state.commit({MANIFEST: state.manifest_with(state.open_entries())})
    assert collect_column(state.open_entries(), "id") == [2]
    state.commit({MANIFEST: state.manifest_with(state.open_entries().limit(0))})
    assert collect_column(state[MANIFEST], "id") == [1]


def test_lease_blocks_other_runs_until_released_or_expired(spark, root):
    with State(spark, root).lease("export"):
        with pytest.raises(RunInProgress, match="export"), State(spark, root).lease(
            "conversion"
        ):
            pass
    with State(spark, root).lease("stalled", timedelta(0)) as stalled_state:
        with State(spark, root).lease("successor"), pytest.raises(CommitConflictError):
            stalled_state.commit(notes={"stalled": True})
    assert State(spark, root).notes == {"lease": None}


def test_lease_is_renewed_while_job_is_running(spark, root):
    with State(spark, root).lease("export", timedelta(seconds=2)) as state:
        time.sleep(2.5)
        with pytest.raises(RunInProgress), State(spark, root).lease("rival"):
            pass
        state.commit(notes={"finished": True})


def test_shared_root_does_not_fall_back_to_local_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
