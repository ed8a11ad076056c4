"""Tests that scratch tables track their size and are cleaned up unless a result depends on them."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_query_plan, collect_rows
from tidelake.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from tidelake.scratch import SizedFrame, Scratch


def get_table_dir(table: SizedFrame) -> Path:
    return Path(urlparse(table.rows.inputFiles()[0]).path).parent


def test_size_includes_nested_values_and_only_retained_tables_survive_cleanup(spark):
    schema = "id long, note string, parts array<struct<name: string>>, tags map<string, array<int>>"
    df = create_df(
        spark, schema, [(1, "x" * 1000, [("y" * 2000,)], [("z", [7] * 500)]), (2,)]
    )
    with pytest.raises(InterruptedError), Scratch(spark, "test") as scratch:
        temporary = scratch.save(df, top=F.max("id"))
        retained = scratch.keep(df.limit(0))
        table_dirs = get_table_dir(temporary), get_table_dir(retained)
        raise InterruptedError
    assert (temporary.count, temporary.totals) == (
        2,
        {"top": 2},
    ) and 7000 < temporary.n_bytes < 7500
    assert (retained.count, retained.n_bytes) == (0, 0)
    assert [table_dir.exists() for table_dir in table_dirs] == [False, True]


def test_join_broadcasts_within_limit_and_salts_only_hot_keys_above_it(spark):
    df = spark.range(9000, numPartitions=8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with Scratch(spark, "test") as scratch:
        lookup = scratch.save(
            spark.range(9000).selectExpr("id AS key", "id + 1 AS value")
        )
        joined_dfs = []
        for limit in (lookup.n_bytes, lookup.n_bytes - 1):
            spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
            joined_dfs.append(join_lookup(df, lookup, ["key"]))
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
        broadcast_df, salted_df = joined_dfs
        assert "_salt" not in get_query_plan(
            broadcast_df
        ) and "values: [3]" in get_query_plan(salted_df)
        assert (
            collect_rows(salted_df)
            == collect_rows(broadcast_df)
            == collect_rows(df, "key", "key + 1")
        )
