"""Tests that each built-in query with a plain SQL equivalent returns the same result as that SQL."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

import tidelake
from tests.support import assert_matches_sql
from tidelake.plain_sql import plain_sql


def _queries_with_sql():
    for sql_path in sorted(Path(tidelake.__file__).parent.glob("*/sql/*.sql")):
        queries_module = importlib.import_module(
            f"tidelake.{sql_path.parts[-3]}.queries"
        )
        if hasattr(queries_module, sql_path.stem):
            yield getattr(queries_module, sql_path.stem)


@pytest.mark.parametrize("query", list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, farms, query):
    assert_matches_sql(spark, query, plain_sql(query.__name__), farms)
