"""Row comparison and hashing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def changed_columns(old: Column, new: Column, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of struct fields that differ, using null-safe equality."""
    return F.concat_ws(
        ",", *[F.when(~old[name].eqNullSafe(new[name]), name) for name in columns]
    )


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit row hash, including null flags because Spark's hash functions skip nulls."""
    return F.xxhash64(F.lit(seed), *[F.isnull(name) for name in columns], *columns)


def row_position_hash() -> Column:
    """Hash a Parquet row's file path and index to distinguish duplicates. Stable across retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def stable_id(*parts: Column, length: int = 32) -> Column:
    """Derive a deterministic hex ID from `parts`, so retries produce the same ID."""
    fields = [part.alias(str(position)) for position, part in enumerate(parts)]
    return F.substring(F.sha2(F.to_json(F.struct(*fields)), 256), 1, length)
