"""Test FM-index search and benchmark decontamination against a brute-force scan."""

from __future__ import annotations

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, VOCABULARY, documents, generate_text
from tests.support import create_df, get_query_plan, collect_rows
from tidelake.llm.decontamination import find_contamination
from tidelake.llm.fm_index import FMIndex
from tidelake.llm.spans import remove_spans

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    index = FMIndex(np.array(text, np.int64))
    (start,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def scan(text: str | None, benchmark_items: list[tuple]) -> tuple:
    ids_by_ngram = {}
    for item_id, item_text in benchmark_items:
        words = WORD_PATTERN.findall((item_text or "").encode().lower())
        for pos in range(max(1, len(words) - 9) if words else 0):
            ids_by_ngram.setdefault(tuple(words[pos : pos + 10]), set()).add(item_id)
    matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
    words, hit_positions, matched_ids = [match[0] for match in matches], set(), set()
    for length in set(map(len, ids_by_ngram)):
        for pos in range(len(words) - length + 1):
            if item_ids := ids_by_ngram.get(tuple(words[pos : pos + length])):
                hit_positions.update(range(pos, pos + length))
                matched_ids |= item_ids
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
    return len(words), len(hit_positions), spans, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_contamination_matches_brute_force_scan(spark, block_bytes):
    rng = random.Random(1)
    items = [(i, generate_text(rng, rng.randrange(2, 25))) for i in range(25)]
    items += [
        (100, items[9][1]),
        (9, "ONE"),
        (None, "stored, twice"),
        (101, None),
        (102, "?!"),
    ]
    items += [(103, "la " * 12), (104, VOCABULARY[0])]
    texts = [
        generate_text(rng, 60_000) + " " + items[3][1],
        "la " * 3000,
        "la " * 9,
        "la " * 9,
    ]
    for _, item_text in items[:25] * 4:
        words = item_text.split()
        excerpt = rng.choice([" ", ",\n", " - "]).join(words[rng.randrange(3) :][:14])
        texts.append(f"{generate_text(rng, rng.randrange(3))} {excerpt.capitalize()}")
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, block_bytes=block_bytes
    )

    assert "Exchange" not in get_query_plan(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows) and sum(row.n_hit > 0 for row in actual) > 40
    for row in actual:
        assert (row.n_words, row.n_hit, row.spans, row.item_ids) == scan(
            row.text, items
        )


def test_removes_contaminated_spans(spark):
    docs = documents(spark, [(1, "Où est Paris? En France."), (2, None)])
    result_df = find_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, "est paris")])
    )
    assert collect_rows(remove_spans(result_df), "doc_id", "string(kept)") == [
        (1, "Où ? En France."),
        (2, ""),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(result_df, "n_hit", "item_ids") == [(0, [])] * len(
        EDGE_CASE_ROWS
    )
