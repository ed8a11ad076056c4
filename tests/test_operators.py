"""Tests that compare the distributed operators with brute-force results on skewed data."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, create_df, jan, get_query_plan, collect_rows
from tidelake.operators import windows
from tidelake.operators.chains import resolve_parent_chains
from tidelake.operators.frames import MAX_COLLECT_ROWS, union_by_position
from tidelake.operators.increments import (
    MAX_INLINE_STARTS,
    filter_above_starts,
    filter_by_key_ranges,
    select_increment,
)
from tidelake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_lookup,
)
from tidelake.operators.windows import SlicedWindow


def nulls_first(values):
    return [(value is not None, value) for value in values]


@pytest.fixture(scope="module")
def skewed():
    """Return sorted (`db_name`, `cursor`, `id`, `value`) rows with a skewed distribution."""
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot"] * 6 + ["", "é", None]),
            choice([5] * 6 + [None, *range(9)]),
            key,
        )
        for key in range(400)
    ]
    return [
        (*row, choice([None] * 9 + [-3, 1, 8])) for row in sorted(rows, key=nulls_first)
    ]


@pytest.fixture(scope="module")
def shuffled(spark, skewed):
    rows = random.Random(2).sample(skewed, len(skewed))
    return create_df(spark, "db_name string, cursor long, id long, value long", rows)


@pytest.mark.parametrize("slices", [windows.MIN_SLICES, 70])
def test_scan_in_order_matches_sequential_scan_per_group(
    skewed, shuffled, monkeypatch, slices
):
    monkeypatch.setattr(windows, "MIN_SLICES", slices)
    expected = []
    for _, group in groupby(skewed, key=lambda row: row[0]):
        group_rows = list(group)
        for index, row in enumerate(group_rows):
            preceding = [
                other[3] for other in group_rows[:index] if other[3] is not None
            ]
            next_id = group_rows[index + 1][2] if index + 1 < len(group_rows) else None
            max_value, last_value = (
                (max(preceding), preceding[-1]) if preceding else (None, None)
            )
            expected.append(
                (*row, index, sum(preceding), max_value, last_value, next_id)
            )
    value_col = F.col("value")
    result_df = windows.scan_in_order(
        shuffled,
        ["db_name"],
        ["cursor", "id"],
        place=windows.rows_before(),
        total=windows.sum_before(value_col),
        highest=windows.max_before(value_col),
        last=windows.last_before(value_col),
        following=windows.next_value(F.col("id")),
    )
    assert collect_rows(result_df) == expected


def test_scan_is_correct_with_unrepresentative_slice_boundaries(shuffled):
    window = SlicedWindow.fit(shuffled.filter("id < 3"), [], ["id"])
    assert collect_rows(
        window.scan(shuffled, place=windows.rows_before()), "id", "place"
    ) == [(key, key) for key in range(400)]


def test_adjacent_increments_do_not_overlap(spark):
    timestamps = [jan(1), jan(1, 0, 0, 0, 1), jan(2), jan(2), jan(2, 0, 0, 0, 1), None]
    source_df = create_df(spark, "changed timestamp_ntz", zip(timestamps))
    first_df = select_increment(source_df, "changed", "2024-01-01", "2024-01-02")
    second_df = select_increment(source_df, "changed", "2024-01-02")
    assert [collect_column(df, "changed") for df in (first_df, second_df)] == [
        timestamps[1:4],
        timestamps[4:5],
    ]


@pytest.mark.parametrize("databases", [0, 3, MAX_INLINE_STARTS + 5])
def test_cursor_bounds_are_applied_per_database(spark, databases):
    rows = [
        (f"db{index}", cursor) for index in range(80) for cursor in (None, *range(9))
    ]
    bounds = {f"db{index}": (index % 5, index % 5 + 2) for index in range(databases)}
    starts = [("db79", None, 9), *[(name, *pair) for name, pair in bounds.items()]]
    result_df = filter_above_starts(
        create_df(spark, "db_name string, cursor int", rows),
        "cursor",
        create_df(spark, "db_name string, start long, stop long", starts),
    )
    expected = [
        (name, start + offset)
        for name, (start, _) in bounds.items()
        for offset in (1, 2)
    ]
    assert collect_rows(result_df) == sorted(expected)


def test_overlapping_key_ranges_select_each_row_once(spark, shuffled):
    ranges = [
        (-9, 0),
        (10, 300),
        (10, 12),
        (20, 30),
        (301, 301),
        (350, 340),
        (None, 399),
    ]
    result_df = filter_by_key_ranges(
        shuffled, "id", create_df(spark, "first_id long, last_id long", ranges)
    )
    assert result_df.columns == shuffled.columns
    assert collect_column(result_df, "id") == [0, *range(10, 302)]


def walk_to_root(parents, node):
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return "complete" if parents[node] is None else "broken", node, depth
        node = parents[node]
    return "cycle", None, None


@pytest.mark.parametrize("hint", [[], ["good"], ["useless"]])
def test_parent_chains_resolve_regardless_of_locality_hint(spark, hint):
    rng = random.Random(3)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: rng.choice([None, *range(140)]) for node in range(70, 130)}
    parents |= {200: 200, 201: 200, 210: 212, 211: 210, 212: 211, 220: None, 221: 220}
    rows = [(node, parent, node // 70, node % 2) for node, parent in parents.items()]
    edges_df = create_df(spark, "id long, parent long, good int, useless int", rows)
    assert collect_rows(
        resolve_parent_chains(edges_df, "id", "parent", mostly_within=hint)
    ) == [(node, *walk_to_root(parents, node)) for node in sorted(parents)]


def test_union_is_positional_and_requires_equal_column_counts(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2)])
    second_df = create_df(spark, "b int, a int", [(1, 2)])
    assert (
        collect_rows(
            union_by_position([first_df, second_df, first_df.limit(0)]), "a", "b"
        )
        == [(1, 2)] * 2
    )
    with pytest.raises(ValueError, match="column count"):
        union_by_position([first_df, first_df.select("a")])


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def test_broadcast_hint_is_applied_only_within_size_limit(spark, settings):
    def is_broadcast(text_length):
        lookup_df = spark.range(2 * MAX_COLLECT_ROWS).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        return "Broadcast" in get_query_plan(
            spark.range(10**12).join(broadcast_if_small(lookup_df), "id")
        )

    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(BROADCAST_LIMIT_SETTING, 200 * MAX_COLLECT_ROWS)
    assert is_broadcast(text_length=10) and not is_broadcast(text_length=100)


@pytest.fixture
def hot_and_large(spark, settings):
    """Return a skewed DataFrame (half its rows are identical) and a lookup too large to broadcast."""
    settings(BROADCAST_LIMIT_SETTING, 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    key_expr = "CASE WHEN id % 2 = 0 THEN 6 WHEN id % 99 > 0 THEN int(id) END AS key"
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(key_expr)
    return skewed_df, spark.range(MAX_COLLECT_ROWS + 1).selectExpr(
        "id * 3 AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(hot_and_large, how):
    skewed_df, lookup_df = hot_and_large
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert collect_rows(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_rows(expected_df)


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(hot_and_large):
    joined_df = join_lookup(*hot_and_large, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.filter("key = 6").select("task").distinct().count() > 1
