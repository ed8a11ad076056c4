"""Tests for top-k search against brute-force scoring and sorting of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import create_df, get_query_plan, collect_rows
from tidelake.llm import top_k
from tidelake.llm.top_k import nra_top_k, quantize, top_k_search

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string, block string"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "k"), [(2, 20), (50, 1), (10**5, 7), (3 * 10**8, 600)]
)
def test_top_k_search_matches_brute_force(spark, largest, k):
    vectors = np.random.default_rng(k).integers(-largest, largest, (500, 6)).tolist()
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    valid_rows = [
        *enumerate(vectors),
        (520, [0] * 6),
        (540, [1, -1]),
        (560, []),
        (7, [1] * 6),
    ]
    ignored_rows = [valid_rows[5], (None, [1] * 6), (580, None), (600, [1, None])]
    vectors_df = create_df(spark, VECTOR_SCHEMA, valid_rows + ignored_rows)

    result_df = top_k_search(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, shard_components=6 * 25
    )

    assert "Join" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)
    queries = [row for row in valid_rows if row[0] % 20 == 0]
    assert collect_rows(result_df) == brute_force_top_k(queries, valid_rows, k)


def test_nra_stops_early_once_top_k_is_determined(monkeypatch):
    vectors = np.random.default_rng(1).integers(10, size=(1600, 4))
    vectors[[5, 50, 500]] += 100
    reads, original_read_lists = [], top_k._read_lists
    monkeypatch.setattr(
        top_k,
        "_read_lists",
        lambda values: (reads.append(1) or d for d in original_read_lists(values)),
    )
    results = nra_top_k(
        np.array([[1, 2, 3, 4]]), np.array([-1]), vectors, np.arange(1600), 3
    )
    assert [top_ids.tolist() for _, top_ids in results] == [[5, 50, 500]] and len(
        reads
    ) == 1


def test_nra_raises_when_scores_could_overflow():
    large_vectors = np.array([[2**40]])
    with pytest.raises(OverflowError):
        next(nra_top_k(large_vectors, np.array([0]), large_vectors, np.array([1]), 1))


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.01, 0.01],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = create_df(spark, "embedding array<float>", zip(embeddings))
    actual = [vector for (vector,) in df.select(quantize("embedding", 64)).collect()]
    assert actual == [[32, -1, 0], [], None, None, None, None]
