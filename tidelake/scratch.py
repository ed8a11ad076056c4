"""Intermediate tables in shared storage, with size metrics collected on write."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tidelake.functions.rows import quoted
from tidelake.sources.storage import HadoopPath
from tidelake.workspace import new_folder_path, save_table, unique_name

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables are coalesced to at most one partition per this many bytes, regardless of file count.
# Operations on a single-partition table then need no shuffle and write one file.
_MIN_TASK_BYTES = 2 * 2**20
_FIELD_BYTES = 8
_HEADER_BYTES = 24


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and in-memory size."""

    rows: DataFrame
    count: int
    n_bytes: int
    totals: Mapping[str, object] = field(default_factory=dict)

    def reduced_to(self, rows: DataFrame) -> SizedFrame:
        """Reuse these bounds for a DataFrame that is no larger, such as a subset or aggregate."""
        return SizedFrame(rows, self.count, self.n_bytes)


def save_with_metrics(rows: DataFrame, path: str, **aggregates: Column) -> SizedFrame:
    """Write `rows` as a new table, computing its size and `aggregates` in the same pass."""
    column_sizes = (
        _estimate_bytes(F.col(quoted(column.name)), column.dataType)
        for column in rows.schema
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("count"),
        F.sum(F.lit(sum(column_sizes, _HEADER_BYTES))).alias("n_bytes"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    with _eager_shuffle_cleanup(rows.sparkSession):
        saved_df = save_table(observed_df, path)
    metrics = observation.get
    count = metrics.pop("count")
    n_bytes = metrics.pop("n_bytes") or 0
    return SizedFrame(
        saved_df.coalesce(n_bytes // _MIN_TASK_BYTES + 1), count, n_bytes, metrics
    )


class Scratch:
    """Manage a job's intermediate tables in a new shared directory that is deleted on exit.

    Saving a table truncates its lineage and lets it survive executor loss.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._folder = HadoopPath(spark, new_folder_path(spark, label))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def save(self, rows: DataFrame, **aggregates: Column) -> SizedFrame:
        return save_with_metrics(rows, str(self._folder / unique_name()), **aggregates)

    def keep(self, rows: DataFrame, **aggregates: Column) -> SizedFrame:
        """Save a table that survives cleanup, because the job's result DataFrame reads from it."""
        return save_with_metrics(
            rows, new_folder_path(self._spark, self._label), **aggregates
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # With concurrent writes, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes within a Spark row. Fixed-width types return an int."""
    if isinstance(data_type, StringType | BinaryType):
        return (
            F.coalesce(F.octet_length(value).cast("long"), F.lit(0)) + 2 * _FIELD_BYTES
        )
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[f.name], f.dataType) for f in data_type),
            2 * _FIELD_BYTES,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _estimate_bytes(value[0], data_type.elementType)
        zero = F.lit(0).cast("long")
        if isinstance(element_bytes, int):
            payload_bytes = F.array_size(value).cast("long") * element_bytes
        else:
            payload_bytes = F.aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        return F.coalesce(payload_bytes, zero) + _HEADER_BYTES
    return _FIELD_BYTES
