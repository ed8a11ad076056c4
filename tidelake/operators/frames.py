"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelake.functions.rows import quoted

MAX_COLLECT_ROWS = 10_000
_MAX_COLLECT_BYTES = 8 * 2**20


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a local relation from a few rows. Reading it doesn't require a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def materialize_if_small(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local relation; return a larger one unchanged.

    Intended for per-source settings and totals that many steps reuse. The size check collects at
    most `MAX_COLLECT_ROWS + 1` rows.
    """
    if df.isLocal():
        return df
    collected = df.limit(MAX_COLLECT_ROWS + 1).toArrow()
    if collected.num_rows > MAX_COLLECT_ROWS or collected.nbytes > _MAX_COLLECT_BYTES:
        return df
    return df.sparkSession.createDataFrame(collected, df.schema)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. A generator blocks that pushdown; the one used here emits one row per input row.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline_outer(F.array(F.struct(*fields))))


def conform_to_schema(
    rows: DataFrame, schema: StructType, **values: Column | str | int
) -> DataFrame:
    """Project and cast `rows` to `schema`. `values` take precedence; missing columns are null."""
    quoted_cols = {name: quoted(name) for name in [*rows.columns, *values]}
    cast_exprs = [
        f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in schema
    ]
    with_overrides = rows.withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    return with_overrides.selectExpr(*cast_exprs).toDF(*schema.names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by position, using the first one's column names and keeping duplicates."""
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) != 1:
        raise ValueError(
            f"expected extracts with one column count, got the counts {column_counts}"
        )
    return reduce(DataFrame.union, dfs)


def update_where(
    rows: DataFrame, condition: Column, **values: Column | str
) -> DataFrame:
    """Set columns in the rows that meet `condition`, like an SQL `UPDATE`."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
