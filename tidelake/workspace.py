"""Scratch storage and concurrency helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tidelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def unique_name() -> str:
    return uuid.uuid4().hex[:12]


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{get_shared_root(spark)}/tidelake/{prefix}-{unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it is computed once and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Save tables concurrently, each to a subdirectory of `folder` named after the table."""
    spark = next(iter(tables.values())).sparkSession
    saved_dfs = run_concurrently(
        spark, lambda name: save_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, saved_dfs))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so short actions don't leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately so that it gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
