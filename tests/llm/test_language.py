"""Test n-gram language profiles and distances against a pure-Python reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_rows
from tidelake.llm.language import identify_language, learn_profiles

TEST_PROFILE_SIZE = 40
LANGUAGES = {
    "aa": "the thing then with other Rather that".split(),
    "bb": "über schön Nicht ich durch größer".split(),
    "cc": "это тот Когда 𐐀𐐁 漢字 हिन्दी".split(),
}


def build_ngram_profile(text: str) -> list[str]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:TEST_PROFILE_SIZE]


def find_nearest_language(
    text: str | None, profiles: dict[str, list[str]]
) -> tuple[str, float]:
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0
    text_profile = build_ngram_profile(text)
    distance, lang = min(
        (
            sum(
                abs(rank - profile.index(g)) if g in profile else TEST_PROFILE_SIZE
                for rank, g in enumerate(text_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (len(text_profile) * TEST_PROFILE_SIZE)


def test_profiles_and_predictions_match_reference(spark):
    rng = random.Random(1)
    examples = [
        (lang, generate_text(rng, 50, words))
        for lang, words in 20 * list(LANGUAGES.items())
    ]
    invalid_examples = [(None, "no language"), ("dd", None), ("ee", "123")]
    profiles = learn_profiles(
        create_df(spark, "lang string, text string", examples + invalid_examples),
        TEST_PROFILE_SIZE,
    )
    assert profiles == {
        lang: build_ngram_profile(
            " ".join(text for label, text in examples if label == lang)
        )
        for lang in LANGUAGES
    }

    mixed_language_text = generate_text(rng, 30_000, LANGUAGES["aa"]) + generate_text(
        rng, 90_000, LANGUAGES["bb"]
    )
    texts = [
        mixed_language_text,
        "42 + 1",
        "́",
        "qqq",
        *(text[:20] for _, text in examples),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = identify_language(
        documents(spark, rows), profiles, TEST_PROFILE_SIZE
    ).collect()
    assert len(actual) == len(rows) and actual[0].lang_pred == "bb"
    assert [(r.lang_pred, r.score) for r in actual] == [
        find_nearest_language(r.text, profiles) for r in actual
    ]


def test_language_is_undetermined_without_training_data(spark):
    profiles = learn_profiles(create_df(spark, "lang string, text string", []))
    result_df = identify_language(documents(spark, [(1, "words")]), profiles)
    assert collect_rows(result_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_languages(spark):
    examples_df = create_df(spark, "lang string, text string", zip("abc", "xyz"))
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(examples_df, max_languages=2)
