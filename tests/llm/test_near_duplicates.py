"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    apply_random_edits,
    generate_text,
    min_by_group,
    without_broadcasts,
)
from tests.support import create_df, collect_rows
from tidelake.llm.near_duplicates import (
    drop_near_duplicates,
    fast_sketches,
    near_duplicate_groups,
)
from tidelake.llm.union_find import find_connected_components
from tidelake.scratch import Scratch


def get_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def make_edge_case_corpus() -> list[tuple]:
    """Build near-threshold variants, an edit chain, shared passages and exact-threshold cases."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 70)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    unique_words = [f"w{i}" for i in range(104)]
    long_text = generate_text(rng, 40_000)
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(5)) for _ in range(300)),
        *(f"{passage} {generate_text(rng, rng.randrange(4, 40))}" for _ in range(150)),
        *edit_chain,
        *(" ".join(unique_words[:n]) for n in (104, 84, 67)),
        *(generate_text(rng, 30) for _ in range(50)),
        *(long_text, apply_random_edits(rng, long_text, 200)),
        *("ONE", "Ünï", "ünï", original, "a text without an id"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, "alone and nameless")]


def test_groups_match_brute_force(spark):
    rows = make_edge_case_corpus()
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = brute_force_components(shingle_sets, 80)
    ids = [doc_id for doc_id, _ in rows]
    min_ids = min_by_group(groups, ids, lambda doc_id: (doc_id is None, doc_id or 0))
    expected = [
        (i, len(s), min_ids[g], i == min_ids[g])
        for i, s, g in zip(ids, shingle_sets, groups)
    ]

    with without_broadcasts(spark):
        actual = near_duplicate_groups(documents(spark, rows)).collect()

    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 100)
    docs = documents(
        spark, [(3, text), (2, text + " more"), (4, text), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        (doc_id, text, "extra")
        for doc_id, text in [(2, text + " more"), *EDGE_CASE_ROWS]
    }
    assert Counter(collect_rows(deduped_df, "doc_id", "text", "is_first")) == Counter(
        expected
    )


@pytest.mark.parametrize("n_elements", [5, 50, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(n_elements):
    hashes = np.random.default_rng(3).integers(
        2**63, size=(200, n_elements), dtype=np.uint64
    )
    full_sketches = fast_sketches(list(hashes), 160)
    subset_sketches = fast_sketches(list(hashes[:, : n_elements * 4 // 5]), 160)
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / 160) ** 0.5


def test_connected_components_converge_in_few_passes_on_long_chains(spark, monkeypatch):
    shuffled_ids = random.Random(4).sample(range(1000, 1200), 200)
    edges = [*zip(range(1, 200), range(199)), *zip(shuffled_ids, shuffled_ids[1:])]
    with Scratch(spark, "test") as scratch:
        saved_edges = scratch.save(
            create_df(
                spark, "id long, root long", [(max(edge), min(edge)) for edge in edges]
            )
        )
        save_calls, original_save = [], scratch.save
        monkeypatch.setattr(
            scratch,
            "save",
            lambda *args, **kwargs: save_calls.append(1)
            or original_save(*args, **kwargs),
        )
        components = collect_rows(find_connected_components(saved_edges, scratch).rows)
    assert components == [
        (i, i // 1000 * 1000) for i in [*range(1, 200), *range(1001, 1200)]
    ]
    assert len(save_calls) <= 16
