"""Detect license texts and notices in documents, in one pass without a shuffle.

The templates' word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted
index. Each fingerprint hit in a document gives a candidate template and start offset. Only these
candidates are aligned with the text, using banded Smith-Waterman.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tidelake.llm.arrays import concat_ranges
from tidelake.llm.documents import annotate
from tidelake.llm.license_templates import Template, standard_templates
from tidelake.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words

MAX_TEMPLATE_CHARACTERS = 16 * 2**20

_NGRAM_WORDS = 3
_MAX_WINNOW_WINDOW = 8
_NARROWEST_BAND, _WIDEST_BAND = 2, 64
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add `licenses`: each match's `license`, `coverage`, and `start` and `end` UTF-8 byte offsets.

    Coverage is the fraction of template words matched in the alignment, ignoring ASCII case and
    punctuation. Matches are ordered by position. When matches overlap, only the highest-scoring
    alignment is kept; ties are broken by higher coverage, then by template order.
    The list is empty if the text is null, empty or contains no license.

    Templates are sent to every task. Raises `ValueError` if they exceed 16 million characters in
    total, or if any template has fewer than three words.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(template.wording) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("the templates are too large to be sent to every task")
    return annotate(
        docs, ["text"], _LicenseScanner(templates, min_coverage), _MATCHES_SCHEMA
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(is_match: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the best banded local alignment's score and its matched template and text positions.

    `is_match[i, j]` is true if word `i` of the template equals word `i + j` of the text.
    """
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    n_words, width = match_scores.shape
    scores = np.zeros((n_words + 1, width + 1), np.int64)
    gap_penalties = _GAP * np.arange(width)
    for prev_row, match_row, row in zip(scores, match_scores, scores[1:]):
        partial_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(partial_scores - gap_penalties) + gap_penalties

    i, j = divmod(int(scores.argmax()), width + 1)
    score, matched_pairs = int(scores[i, j]), []
    while scores[i, j]:
        if scores[i, j] == scores[i - 1, j] + match_scores[i - 1, j]:
            i -= 1
            if is_match[i, j]:
                matched_pairs.append((i, i + j))
        elif scores[i, j] == scores[i - 1, j + 1] + _GAP:
            i, j = i - 1, j + 1
        else:
            j -= 1
    template_pos, text_pos = np.array(matched_pairs[::-1], np.int64).reshape(-1, 2).T
    return score, template_pos, text_pos


class _LicenseMatch(NamedTuple):
    score: int
    coverage: float
    template: int
    first_word: int
    last_word: int


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._licenses = [name for name, _ in templates]
        self._min_coverage = min_coverage
        self._words, self._required, postings = [], [], []
        for template_id, template in enumerate(templates):
            encoded = template.wording.encode()
            words = split_words(pa.array([encoded]), NON_ALPHANUMERIC)
            ngrams = words.phrase_hashes(_NGRAM_WORDS)[: 1 - _NGRAM_WORDS]
            if not len(ngrams):
                raise ValueError(
                    f"a template of {template.license} has under {_NGRAM_WORDS} words"
                )
            # Index every trigram of a short notice, since one changed word alters most of them.
            window = min(
                _MAX_WINNOW_WINDOW, len(ngrams) // (2 * _MAX_WINNOW_WINDOW) + 1
            )
            postings += [
                (ngrams[pos], template_id, pos) for pos in winnow(ngrams, window)
            ]
            content = np.frombuffer(encoded, np.uint8)
            in_braces = np.cumsum(content == ord("{")) > np.cumsum(content == ord("}"))
            self._words.append(words.hashes())
            self._required.append(in_braces[words.starts])
        posting_dtype = [
            ("fingerprint", np.uint64),
            ("template", np.int64),
            ("position", np.int64),
        ]
        self._index = np.sort(np.array(postings, posting_dtype))

    def __call__(self, texts: pa.Array) -> list[list]:
        words = split_words(texts, NON_ALPHANUMERIC)
        is_covered = np.zeros(len(words.codes), bool)
        selected = []
        for match in sorted(
            self._matches(words), key=lambda m: (-m.score, -m.coverage, m)
        ):
            if not is_covered[match.first_word : match.last_word + 1].any():
                is_covered[match.first_word : match.last_word + 1] = True
                selected.append(match)

        results = [[] for _ in range(len(texts))]
        for _, coverage, template_id, first, last in sorted(
            selected, key=lambda m: m.first_word
        ):
            span = int(words.starts[first]), int(words.ends[last])
            results[words.text_of[first]].append(
                (self._licenses[template_id], coverage, *span)
            )
        return [results]

    def _candidates(self, words: TokenizedTexts) -> list[list[int]]:
        """Return the distinct (text index, template index, start word) candidates to align."""
        ngrams = words.phrase_hashes(_NGRAM_WORDS)
        fingerprints = self._index["fingerprint"].copy()
        starts = np.searchsorted(fingerprints, ngrams)
        hits = np.flatnonzero(np.append(fingerprints, np.uint64(0))[starts] == ngrams)
        n_postings = np.searchsorted(fingerprints, ngrams[hits], "right") - starts[hits]
        postings = self._index[concat_ranges(starts[hits], n_postings)]
        hits = np.repeat(hits, n_postings)
        triples = [
            words.text_of[hits],
            postings["template"],
            hits - postings["position"],
        ]
        return np.unique(np.column_stack(triples), axis=0).tolist()

    def _matches(self, words: TokenizedTexts) -> Iterator[_LicenseMatch]:
        hashes = words.hashes()
        for text_id, template_id, start in self._candidates(words):
            expected = self._words[template_id]
            required = self._required[template_id]
            band = min(_WIDEST_BAND, max(_NARROWEST_BAND, len(expected) // 4))
            region = np.arange(start - band, start + len(expected) + band)
            in_bounds = (region >= words.offsets[text_id]) & (
                region < words.offsets[text_id + 1]
            )
            region_hashes = hashes.take(region, mode="clip") * in_bounds
            is_match = (
                sliding_window_view(region_hashes, 2 * band + 1) == expected[:, None]
            )
            is_present = is_match.any(axis=1)
            if not is_present[required].all() or is_present.mean() < self._min_coverage:
                continue
            score, template_pos, text_pos = align(is_match)
            coverage = len(template_pos) / len(expected)
            if (
                coverage >= self._min_coverage
                and required[template_pos].sum() == required.sum()
            ):
                yield _LicenseMatch(
                    score,
                    coverage,
                    template_id,
                    region[text_pos[0]],
                    region[text_pos[-1]],
                )
