"""Tests for toxicity classifier accuracy on unseen text. The insults are synthetic test data."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import create_df, collect_rows
from tidelake.llm.toxicity import (
    DECISION_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["oaf", "Grumbler", "snarkface", "blögg"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(rng: random.Random, toxic: bool) -> str:
    words = generate_text(rng, rng.randrange(10, 300)).split()
    for _ in range(toxic * (1 + len(words) // 100)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(" ,!"))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train on slightly noisy labels. A third of the examples are near-duplicates of one toxic text."""
    rng = random.Random(1)
    true_labels = enumerate([True, False, False, False, False] * 180)
    examples = [
        (i, text_of(rng, toxic), int(toxic != (i % 97 == 0)))
        for i, toxic in true_labels
    ]
    duplicated_text = text_of(rng, True)
    examples += [
        (i, apply_random_edits(rng, duplicated_text, 2), 1) for i in range(1000, 1450)
    ]
    labels = [(i, toxic) for i, _, toxic in examples]
    labels += [
        (None, 1),
        (1, None),
        (5, 0),
        (9001, 0),
        (9002, 1),
        (9006, 0),
        (777_777, 1),
    ]
    docs_df = documents(
        spark, [*(example[:2] for example in examples), *EDGE_CASE_ROWS]
    )
    return train_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))


def test_classifies_unseen_text_accurately(spark, model):
    rng = random.Random(2)
    docs_df = documents(spark, [(i, text_of(rng, i % 2 == 1)) for i in range(400)])
    scores = collect_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert sum(
        (score >= DECISION_THRESHOLD) == i % 2 for i, score in scores
    ) >= 0.98 * len(scores)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(3), 100_000)
    docs_df = documents(
        spark, [(1, clean_text), (2, clean_text + " oaf and grumbler" * 800)]
    )
    (_, clean_score), (_, toxic_score) = collect_rows(
        score_toxicity(docs_df, model), "doc_id", "score"
    )
    assert clean_score < DECISION_THRESHOLD <= toxic_score


def test_edge_case_rows_score_zero(spark, model):
    scored_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert collect_rows(scored_df, "score", "toxic") == [(0, "extra")] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "labels", [[(9004, 1)], [(9004, 1), (9005, 0)], [(9001, 1), (9002, 0)]]
)
def test_insufficient_training_data_returns_default_model(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert (
        train_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))
        == ToxicityModel()
    )
