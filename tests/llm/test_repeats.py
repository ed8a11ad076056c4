"""Tests for substring deduplication against a brute-force count of all byte windows."""

from __future__ import annotations

import random
import re
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    without_broadcasts,
)
from tidelake.llm.repeats import remove_repeats
from tidelake.llm.suffix_sort import sort_suffixes


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 21]), max_size=25
    ),
    st.integers(17, 45),
    st.integers(1, 3),
)
def test_sorts_suffixes_and_flags_repeats(parts, depth, n_buckets):
    text = b"".join(parts)
    starts = np.arange(max(0, len(text) - depth + 1))
    content = np.frombuffer(text, np.uint8)
    order, is_repeat = sort_suffixes(content, starts, starts % n_buckets, depth)
    keys = [(start % n_buckets, text[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert is_repeat.tolist() == [keys.index(keys[start]) < start for start in order]


def brute_force_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[start : start + length] for t in texts for start in range(len(t) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            spans,
            bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
        ] += 1
    return results


@pytest.mark.parametrize(("length", "piece_runs"), [(200, 1024), (25, 4)])
def test_remove_repeats_matches_brute_force(spark, length, piece_runs):
    rng = random.Random(length)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 45)
    self_repeat = generate_text(rng, 60)
    exact, short = (
        generate_text(rng, 200, "abcdefgh")[:n] for n in (length, length - 1)
    )
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(3)) for _ in range(40)),
        *(
            f"{generate_text(rng, rng.randrange(25))}{passage}{generate_text(rng, 20)}"
            for _ in range(60)
        ),
        *(generate_text(rng, rng.randrange(90)) for _ in range(40)),
        *(
            f"<{exact}>",
            f"[{exact}]",
            f"<{short}>",
            f"[{short}]",
            self_repeat[:150],
            self_repeat[150:300],
        ),
        *("x" * length, "y" * (length + 1), "abc" * 1000, "é" * 5000 + "è" + "é" * 20),
        f"{self_repeat} {generate_text(rng, 45_000)} {self_repeat}",
    ]
    rng.shuffle(texts)
    null_id_text = generate_text(rng, 50)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, null_id_text)] * 2,
        (0, generate_text(rng, 50)),
    ]

    with without_broadcasts(spark) if piece_runs > 4 else nullcontext():
        result_rows = remove_repeats(
            documents(spark, rows), length, piece_runs
        ).collect()

    assert {row["count"] for row in result_rows} == {"extra"}
    actual = Counter(
        (row.doc_id, tuple(row.spans), bytes(row.kept)) for row in result_rows
    )
    assert actual == brute_force_repeats(rows, length)
