"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_query_plan
from tidelake.lake import queries as lake
from tidelake.landing import queries as landing
from tidelake.operators import queries as operators
from tidelake.plans import queries as plans
from tidelake.quality import queries as quality


@pytest.fixture(scope="module")
def explain(spark, farms):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield lambda query: get_query_plan(query(spark, farms[0]))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_incremental_read_uses_column_pruning_and_predicate_pushdown(explain):
    plan = explain(plans.backlog_count)
    assert re.search(r"PushedFilters: .*GreaterThan\(rev_timestamp,", plan)
    assert "ReadSchema: struct<db_name:string,rev_timestamp:timestamp_ntz>" in plan


def test_incremental_filter_does_not_shuffle(explain):
    plan = explain(operators.incremental_filter)
    assert re.search(r"PushedFilters: .*GreaterThan\(ts,.*LessThanOrEqual\(ts,", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        lake.lake_as_of_join,
        landing.duplicate_exports,
        quality.missing_key_ranges,
        quality.cursor_column_fitness,
    ],
)
def test_plan_avoids_single_partition_nested_loop_joins_and_python_udfs(explain, query):
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", explain(query))
