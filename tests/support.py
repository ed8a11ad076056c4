"""Test helpers for building small DataFrames and comparing actual and expected results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelake.model import LONG, TEXT, TIME, SourceTable, build_schema
from tidelake.operators.frames import create_local_df
from tidelake.workspace import run_concurrently

Query = Callable[[SparkSession, str], DataFrame]

ITEM = SourceTable(
    name="item",
    key="id",
    cursor="changed",
    schema=build_schema(
        id=LONG, db_name=TEXT, changed=TIME, note=TEXT, required=("id", "db_name")
    ),
    added_columns=1,
)


class SimulatedFailure(Exception):
    """Injected error that simulates an interrupted run."""


def fail_after(last_step: str) -> Callable[[str], None]:
    def on_step(step: str) -> None:
        if step == last_step:
            raise SimulatedFailure(step)

    return on_step


def jan(day: int, *clock: int) -> datetime:
    """Return a datetime in January 2024."""
    return datetime(2024, 1, day, *clock)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.selectExpr(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: Path, pattern: str) -> dict[Path, int]:
    """Map each matching file to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob(pattern)}


def query_duckdb(data_dir: str | Path, sql: str, **arrow_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and the given Arrow tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        for name, table in arrow_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    spark: SparkSession, query: Query, reference_sql: str, data_dirs: Sequence[str]
) -> None:
    """Assert that the query and the reference SQL return the same rows, in any order, on each dataset."""

    def check_dataset(data_dir: str) -> None:
        actual = query(spark, data_dir).toArrow()
        expected = query_duckdb(data_dir, reference_sql)
        assert actual.column_names == expected.column_names
        actual_rows = Counter(map(_to_comparable, actual.to_pylist()))
        expected_rows = Counter(map(_to_comparable, expected.to_pylist()))
        extra = list(actual_rows - expected_rows)
        missing = list(expected_rows - actual_rows)
        assert not (
            extra or missing
        ), f"{data_dir}\nhas {extra[:3]}\nlacks {missing[:3]}"

    run_concurrently(spark, check_dataset, data_dirs)


def _to_comparable(value: object) -> object:
    """Convert a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_comparable, value))
    return "NaN" if isinstance(value, float | Decimal) and value != value else value
