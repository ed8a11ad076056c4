"""Data lake storage: one append-only Parquet dataset per source, partitioned by `load_no`.

Each load is written to a staging directory and then moved into its dataset with a single directory
rename, so it becomes visible to any Parquet reader atomically.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelake.model import (
    LONG,
    QUARANTINE_SCHEMA,
    SOURCE_TYPE,
    TEXT,
    SourceTable,
    build_schema,
)
from tidelake.operators.frames import create_local_df
from tidelake.sources.storage import HadoopPath, escape_path
from tidelake.workspace import unique_name

LOAD_NO = "load_no"
QUARANTINE = "Quarantine"
STAGING = "_staging"

# Lineage columns added to each row: its landing location and the run that exported it.
# `landing_record_no` is only set for records that come from a record table.
LINEAGE_SCHEMA = build_schema(
    landing_path=TEXT, landing_record_no=LONG, export_run_id=LONG
)

# Column names that source tables must not use.
RESERVED_COLUMNS = {*LINEAGE_SCHEMA.names, LOAD_NO, "dataset_path"}


class Lake:
    """Manages the datasets under a root directory, including the quarantine for invalid records."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)

    def location(self, dataset_path: str) -> HadoopPath:
        return self.root / escape_path(dataset_path)

    def stage(self, dfs: Iterable[DataFrame]) -> HadoopPath:
        """Write DataFrames to staging, partitioned by `dataset_path`. Each keeps its own schema."""
        staging_dir = self.root / STAGING / unique_name()
        for df in dfs:
            df.write.mode("append").partitionBy("dataset_path").parquet(
                str(staging_dir)
            )
        return staging_dir

    def add_load(self, staging_dir: HadoopPath, load_no: int) -> None:
        """Move staged data into each dataset's `load_no` partition, which must not exist yet."""
        for dataset_path, source_dir in staged_datasets(staging_dir).items():
            target = self.location(dataset_path) / f"{LOAD_NO}={load_no}"
            if target.exists():
                raise FileExistsError(
                    f"{target} exists; a lake must be loaded from one state"
                )
            source_dir.move_to(target)

    def staged_origins(self, staging_dirs: Sequence[HadoopPath]) -> DataFrame:
        """Return the landing `file_path` of every valid staged row."""
        patterns = [
            f"{STAGING}/{path.name}/dataset_path={SOURCE_TYPE}*"
            for path in staging_dirs
        ]
        return self._read(patterns, build_schema(landing_path=TEXT)).toDF("file_path")

    def loaded_origins(self, load_nos: Sequence[int]) -> DataFrame:
        """Return the landing `file_path` of every row that the given loads added to any dataset."""
        patterns = [f"{SOURCE_TYPE}/*/*/*/{LOAD_NO}={load_no}" for load_no in load_nos]
        return self._read(patterns, build_schema(landing_path=TEXT)).toDF("file_path")

    def quarantine(self, load_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the quarantined records of the given loads, or of all loads by default."""
        if load_nos is None:
            return self._read([QUARANTINE], QUARANTINE_SCHEMA)
        patterns = [f"{QUARANTINE}/{LOAD_NO}={load_no}" for load_no in load_nos]
        return self._read(patterns, QUARANTINE_SCHEMA)

    def read_table(self, table: SourceTable) -> DataFrame:
        """Read a table's datasets across all databases, including the lineage columns."""
        return self._read(
            [_dataset_glob(table.name)], StructType([*table.schema, *LINEAGE_SCHEMA])
        )

    def datasets(self, table_name: str) -> list[HadoopPath]:
        """List a table's dataset directories, one per database."""
        return self.root.glob(_dataset_glob(table_name))

    def _read(self, patterns: Sequence[str], schema: StructType) -> DataFrame:
        paths = [str(path) for pattern in patterns for path in self.root.glob(pattern)]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def staged_datasets(staging_dir: HadoopPath) -> dict[str, HadoopPath]:
    """Return the partition directories written by `Lake.stage`, keyed by dataset path."""
    partition_dirs = staging_dir.glob("dataset_path=*")
    return {unquote(path.name.partition("=")[2]): path for path in partition_dirs}


def append_load(df: DataFrame, dataset_dir: str, load_no: int) -> None:
    """Append a load to a keyless dataset, keeping duplicates. A retry replaces its partition."""
    dataset = HadoopPath(df.sparkSession, dataset_dir)
    attempt_id = unique_name()
    staging_dir = dataset / STAGING / attempt_id
    target = dataset / f"{LOAD_NO}={load_no}"
    df.write.parquet(str(staging_dir))
    if target.exists():
        target.set_aside(dataset, attempt_id)
    staging_dir.move_to(target)


def _dataset_glob(table_name: str) -> str:
    return f"{SOURCE_TYPE}/*/{escape_path(table_name)}/{escape_path(table_name)}"
