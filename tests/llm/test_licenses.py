"""Test that license detection locates exact and edited licenses without false positives."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidelake.llm.license_templates import Template, standard_templates
from tidelake.llm.licenses import align, scan_licenses, winnow

WORD_ID_LISTS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def scan_texts(spark, texts: list[str | None], **options) -> list[list[tuple]]:
    """Return the (license, coverage, matched text) tuples for each text."""
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (m.license, m.coverage, row.text.encode()[m.start : m.end].decode())
            for m in row.licenses
        ]
        for row in rows
    ]


def get_template_text(template: Template) -> str:
    return re.sub("[{}]", "", template.wording).strip("\n ./")


@settings(deadline=None)
@given(WORD_ID_LISTS, WORD_ID_LISTS)
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal = scores[i, j] + (2 if template[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    padded = np.pad(text, len(template))
    band = sliding_window_view(padded, len(text) + len(template) + 1)

    score, template_indices, text_indices = align(band == np.array(template)[:, None])

    assert score == scores.max()
    assert [template[i] for i in template_indices] == padded[text_indices].tolist()


def test_every_window_has_a_fingerprint():
    positions = winnow(np.random.default_rng(1).integers(2**60, size=900), 8)
    assert np.diff([-1, *positions, 900]).max() <= 8 and len(positions) < 900 / 3


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 30)}\n{get_template_text(template)}.\n{generate_text(rng, 9)}"
        for template in templates
    ]
    assert scan_texts(spark, texts) == [
        [(template.license, 1, get_template_text(template))] for template in templates
    ]


def test_edits_reduce_coverage_and_missing_keywords_prevent_match(spark):
    words = get_template_text(standard_templates()[0]).split()
    n_words = len(re.findall(r"\w+", " ".join(words)))
    # License text with synthetic edits: two words replaced, five inserted and three deleted.
    edited_words = [
        *words[:6],
        "foo",
        "bar",
        *words[8:60],
        *"12345",
        *words[60:100],
        *words[103:],
    ]
    commented_text = "\n# ".join(edited_words).lower()
    notice = "All rights reserved"
    texts = [
        commented_text,
        " ".join(words[:80]),
        "Released under the Imaginary License. Some rights reserved.",
        f"{generate_text(random.Random(3), 100_000)} {notice}. {notice}. licensed under CC BY-NC 4.0",
        "All rights",
        "reserved",
    ]
    notice_match = ("LicenseRef-All-Rights-Reserved", 1, notice)
    assert scan_texts(spark, [*texts, *(text for _, text in EDGE_CASE_ROWS)]) == [
        [("MIT", (n_words - 5) / n_words, commented_text.rstrip("."))],
        [],
        [],
        [
            notice_match,
            notice_match,
            ("CC-BY-NC-4.0", 1, "licensed under CC BY-NC 4.0"),
        ],
        *[[]] * (2 + len(EDGE_CASE_ROWS)),
    ]


def test_supports_custom_templates(spark):
    custom_templates = [Template("House", "for use in this house only")]
    assert scan_texts(
        spark, ["For use in THIS house, only!"], templates=custom_templates
    )[0][0][:2] == ("House", 1)
    assert scan_texts(spark, ["All rights reserved"], templates=[]) == [[]]
    with pytest.raises(ValueError, match="under 3 words"):
        scan_texts(spark, [], templates=[Template("Short", "too short")])
