"""Test that candidate clustering misses no links, regardless of LSH bucket size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import brute_force_components
from tests.support import create_df, collect_rows
from tidelake.llm.linking import Similarity, cluster_candidates, find_candidates
from tidelake.operators.joins import BROADCAST_LIMIT_SETTING
from tidelake.scratch import Scratch


@pytest.mark.parametrize("percent", [70, 80])
def test_large_cluster_with_outliers_in_one_bucket_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def make_variant(base: set, change_limit: int) -> set:
        removed = rng.sample(sorted(base), rng.randrange(change_limit))
        return base - {*removed} | {
            *rng.sample(range(100, 400), rng.randrange(change_limit))
        }

    original = set(range(100))
    outliers = [make_variant(original, 30) for _ in range(100)]
    near_duplicates = [make_variant(original, 6) for _ in range(200)]
    sets = [
        original,
        *near_duplicates,
        *outliers,
        *(make_variant(outlier, 18) for outlier in outliers),
    ]
    items_df = create_df(
        spark, "id long, content array<long>", list(enumerate(map(sorted, sets)))
    )
    items_df = items_df.withColumn("size", F.size("content").cast("long"))
    signatures_df = items_df.selectExpr(
        "*", "if(id = 0, 2, 1) AS copies", "array(7L) AS bands"
    )

    with Scratch(spark, "test") as scratch:
        components = cluster_candidates(
            find_candidates(signatures_df, scratch),
            items_df,
            Similarity(percent),
            scratch,
        )
        actual = collect_rows(components.rows)

    expected = [
        (i, root)
        for i, root in enumerate(brute_force_components(sets, percent))
        if i != root
    ]
    assert actual == expected and len({root for _, root in expected}) > 5


def test_candidates_are_independent_of_pass_count(spark):
    bands_expr = (
        "transform(sequence(1, 7), band -> xxhash64(band, id % (10 * band))) AS bands"
    )
    signatures_df = spark.range(80).selectExpr("id", "id % 3 + 1 AS copies", bands_expr)
    with Scratch(spark, "test") as scratch:
        single_pass_rows, multi_pass_rows = (
            collect_rows(find_candidates(signatures_df, scratch, n).rows)
            for n in (1, 3)
        )
    assert single_pass_rows == multi_pass_rows and len(single_pass_rows) == 440


def test_deduplicates_pairs_that_share_many_bands(spark, monkeypatch):
    items_df = spark.range(400).selectExpr(
        "id",
        "1 AS copies",
        "transform(sequence(1, 24), band -> xxhash64(band, id div 2)) AS bands",
        "sequence(id div 2 * 100 + id % 2, id div 2 * 100 + id % 2 + 19) AS content",
        "20L AS size",
    )
    row_counts, original_save = [], Scratch.save

    def counting_save(scratch, df, **metrics):
        saved = original_save(scratch, df, **metrics)
        row_counts.append(saved.count)
        return saved

    # The broadcast limit fits one row per pair, but not one per member.
    spark.conf.set(BROADCAST_LIMIT_SETTING, "20000")
    try:
        with Scratch(spark, "test") as scratch:
            candidates = find_candidates(items_df, scratch)
            monkeypatch.setattr(Scratch, "save", counting_save)
            actual = collect_rows(
                cluster_candidates(candidates, items_df, Similarity(80), scratch).rows
            )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)

    assert actual == [(i + 1, i) for i in range(0, 400, 2)]
    assert (candidates.count, max(row_counts)) == (9600, 400)


def test_rebucketed_sets_are_not_compared_in_other_buckets(spark, monkeypatch):
    # Forty sets share only a passage. They all land in oversized bucket 7 and in buckets of five.
    sets = {
        i: [*range(10), *range(100 * (i + 1), 100 * (i + 1) + 20)] for i in range(40)
    }
    sets[6], sets[-1] = sets[5][:-1], sets[0][:-1]
    rows = [
        (i, content, [7, 10 + i // 5] if i >= 0 else [10])
        for i, content in sets.items()
    ]
    items_df = create_df(spark, "id long, content array<long>, bands array<long>", rows)
    items_df = items_df.selectExpr("*", "1 AS copies", "bigint(size(content)) AS size")
    comparison_counts = []
    original_save = Scratch.save

    def counting_save(scratch, df, **metrics):
        saved = original_save(scratch, df, **metrics)
        if "linked" in df.columns:
            comparison_counts.append(saved.count)
        return saved

    monkeypatch.setattr(Scratch, "save", counting_save)
    with Scratch(spark, "test") as scratch:
        components = cluster_candidates(
            find_candidates(items_df, scratch), items_df, Similarity(80), scratch
        )
        actual = set(collect_rows(components.rows))

    assert actual == {(0, -1), (6, 5)}
    # Comparisons: every set with the pivot set, 6 with 5, and -1 with the other four in its bucket.
    assert comparison_counts == [40, 1, 4]
