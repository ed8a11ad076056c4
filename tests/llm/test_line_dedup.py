"""Test line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    apply_random_edits,
    generate_text,
    min_by_group,
)
from tests.support import get_query_plan
from tidelake.llm.line_dedup import deduplicate_lines


def shingles_of(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def brute_force_removed_lines(rows: list[tuple]) -> set[tuple]:
    line_records = [
        (doc_id, text, line_no, line)
        for doc_id, text in set(rows)
        for line_no, line in enumerate((text or "").split("\n"))
        if line.encode().strip()
    ]
    groups = brute_force_components(
        [shingles_of(line) for *_, line in line_records], 80
    )
    first_by_group = min_by_group(
        groups,
        line_records,
        lambda record: (record[0] is None, record[0] or 0, record[2]),
    )
    return {
        record[:3]
        for record, group in zip(line_records, groups)
        if record != first_by_group[group]
    }


@pytest.mark.parametrize(
    "banding", [{}, {"bands": 16, "band_rows": 2}], ids=["default", "loose"]
)
def test_keeps_one_line_per_component(spark, banding):
    rng = random.Random(1)
    original = generate_text(rng, 40)
    passage = generate_text(rng, 25)
    long_line = generate_text(rng, 20_000)
    lines = [
        *(apply_random_edits(rng, original, rng.randrange(4)) for _ in range(200)),
        *(f"{passage} {generate_text(rng, rng.randrange(1, 12))}" for _ in range(100)),
        *(generate_text(rng, rng.randrange(1, 30)) for _ in range(200)),
        *(f"{word} " * n for word in ("spam", "漢字🙂", "eggs") for n in (200, 300)),
        *["Home", "", " \r", "Accept all cookies", "🙂🙂🙂", "a text without an id"]
        * 20,
        *(long_line, apply_random_edits(rng, long_line, 50)),
    ]
    rng.shuffle(lines)
    rows = [
        *((i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)),
        *EDGE_CASE_ROWS,
    ]
    expected_removed = brute_force_removed_lines(rows)

    result_df = deduplicate_lines(documents(spark, rows), **banding)

    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    actual = result_df.collect()
    assert len(actual) == len(rows) and {row.line for row in actual} == {"extra"}
    for row in actual:
        doc_lines = [] if row.text is None else row.text.split("\n")
        removed_indices = [
            line_no
            for line_no in range(len(doc_lines))
            if (row.doc_id, row.text, line_no) in expected_removed
        ]
        expected_text = "\n".join(
            line
            for line_no, line in enumerate(doc_lines)
            if line_no not in removed_indices
        )
        assert (row.n_lines, row.removed_lines) == (len(doc_lines), removed_indices)
        assert row.kept_text == (None if row.text is None else expected_text)


def test_default_bands_find_pairs_at_similarity_threshold(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, rng.choice([4, 10, 40, 150])) for _ in range(1000)]
    n_shingles = [len(line) - 7 for line in lines]
    rows = [
        (i, f"{line}\n{line[n // 5 :]}")
        for i, (line, n) in enumerate(zip(lines, n_shingles))
    ]
    expected_ids = {
        i
        for i, text in rows
        if brute_force_components([*map(shingles_of, text.split("\n"))], 80)[1] == 0
    }

    result_df = deduplicate_lines(documents(spark, rows)).where(
        "size(removed_lines) > 0"
    )

    actual_ids = {row.doc_id for row in result_df.collect()}
    assert len(expected_ids) > 900 and actual_ids == expected_ids


def test_deduplicates_short_lines_at_similarity_threshold(spark):
    rng = random.Random(5)
    lines = [
        generate_text(rng, 12)[:length]
        for length in (12, 17, 22, 27, 37)
        for _ in range(100)
    ]
    rows = [
        (i, f"{line}\n{line[(len(line) - 7) // 5 :]}") for i, line in enumerate(lines)
    ]
    expected_removed = brute_force_removed_lines(rows)

    result_rows = deduplicate_lines(documents(spark, rows)).collect()

    actual_removed = {
        (row.doc_id, row.text, line_no)
        for row in result_rows
        for line_no in row.removed_lines
    }
    assert len(expected_removed) > 480 and actual_removed == expected_removed


def test_keeps_first_of_many_identical_lines(spark):
    (row,) = deduplicate_lines(documents(spark, [(1, "again\n" * 500_000)])).collect()
    assert (row.n_lines, len(row.removed_lines), row.kept_text) == (
        500_001,
        499_999,
        "again\n",
    )


def test_deduplicates_repeated_phrase_lines_regardless_of_offset_and_length(spark):
    rng = random.Random(3)
    phrases = [f"{generate_text(rng, 3)} " for _ in range(50)]
    texts = [
        "\n".join([phrase * 300, (phrase * 80)[5:], phrase * 3]) for phrase in phrases
    ]
    result_df = deduplicate_lines(documents(spark, enumerate(texts)))
    assert [row.removed_lines for row in result_df.collect()] == [[1, 2]] * len(texts)


def test_single_band_matches_identical_shingle_sets_regardless_of_line_length(spark):
    rng = random.Random(4)
    lines = [generate_text(rng, rng.choice([20, 100, 400])) for _ in range(100)]
    pairs = [(line + "-" * 8, line + "-" * (len(line) * 2 // 5)) for line in lines]
    assert all(shingles_of(left) == shingles_of(right) for left, right in pairs)

    result_df = deduplicate_lines(
        documents(spark, enumerate(map("\n".join, pairs))), bands=1
    )

    assert [row.removed_lines for row in result_df.collect()] == [[1]] * len(pairs)
