"""Write file streams to versioned tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidelake.sources.storage import ALL_FILES_OPTIONS
from tidelake.sources.store import ROWS_TABLE, TableContent, VersionedStore

_LAST_BATCH = "last_batch"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files under `input_dir` recursively as a stream."""
    reader = spark.readStream.schema(schema).options(**ALL_FILES_OPTIONS)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until each has processed the currently available files."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class BatchChanges:
    """The table replacements and appends to commit for one micro-batch."""

    replace: Mapping[str, TableContent] | None = None
    append: Mapping[str, TableContent] | None = None


def run_into_store(
    stream_df: DataFrame,
    root: str,
    compute_changes: Callable[[DataFrame, VersionedStore], BatchChanges],
) -> VersionedStore:
    """Apply each available batch of a stateless stream to the store at `root`; return the store.

    Writes are idempotent because the batch ID is committed with the changes. If the query stops
    between that commit and its own checkpoint, the redelivered batch is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = VersionedStore(batch_df.sparkSession, root)
        if batch_id > store.notes.get(_LAST_BATCH, -1):
            store.tidy()
            changes = compute_changes(batch_df, store)
            store.commit(changes.replace, changes.append, notes={_LAST_BATCH: batch_id})

    writer = stream_df.writeStream.foreachBatch(process_batch)
    run_available_now(writer.option("checkpointLocation", f"{root}/_checkpoint"))
    return VersionedStore(stream_df.sparkSession, root)


def merge_into_store(
    stream_df: DataFrame, root: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge each available batch into the aggregate stored at `root`, and return the full result.

    `merge_fn` must preserve its input schema and be commutative and associative. Each batch is
    compacted with stored parts of comparable size. Much larger parts aren't rewritten and are
    merged on read instead.
    """

    def compute_changes(batch_df: DataFrame, store: VersionedStore) -> BatchChanges:
        table = store.stage(ROWS_TABLE, merge_fn(batch_df))
        if ROWS_TABLE in store.tables:
            table = store.merge_parts(
                ROWS_TABLE, store.tables[ROWS_TABLE].plus(table), merge_fn
            )
        return BatchChanges(replace={ROWS_TABLE: table})

    store = run_into_store(stream_df, root, compute_changes)
    df = store.read(ROWS_TABLE, if_missing=stream_df.schema)
    return (
        merge_fn(df)
        if ROWS_TABLE in store.tables and len(store.tables[ROWS_TABLE].parts) > 1
        else df
    )
