"""Detect benchmark contamination in training documents, using an FM-index per shard.

The corpus is never shuffled. Each task indexes the words of its documents, one shard at a time, and
searches the index for every benchmark n-gram.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import (
    distinct,
    flatten_spans,
    merge_spans,
    segment_ids,
    concat_ranges,
    unflatten_spans,
)
from tidelake.llm.documents import SPANS_TYPE, annotate
from tidelake.llm.fm_index import FMIndex
from tidelake.llm.spans import place
from tidelake.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from tidelake.scratch import Scratch

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

_ITEM_OVERHEAD_BYTES = 32
_END_OF_TEXT, _FIRST_WORD = 1, 2
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with a benchmark.

    Adds `n_words`, `n_hit` (the matched word count), `spans` (byte ranges of consecutive matched
    words) and `item_ids` (the sorted ids of the matching benchmark items).

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. An n-gram is a
    window of `window_words` consecutive words in a benchmark item's `text`, or the whole text if it
    is shorter. A word matches if it is part of an occurrence of any n-gram. Null texts have no
    words. Item ids are deduplicated; an item with a null id still matches words but is not listed.

    Each task holds about `block_bytes` of the benchmark, so a larger one takes one pass per block.
    """
    if window_words < 1:
        raise ValueError(f"expected windows of at least one word, got {window_words}")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1

    def match_block(df: DataFrame, block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        matcher = _ContaminationMatcher(block_items.distinct().toArrow(), window_words)
        return annotate(
            df,
            ["text", "spans", "item_ids"],
            matcher,
            _CONTAMINATION_SCHEMA,
            SHARD_BYTES,
        )

    empty_annotations = {
        "spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    annotated_df = match_block(docs.withColumns(empty_annotations), 0)
    if n_blocks == 1:
        return annotated_df
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        for block_id in range(1, n_blocks):
            annotated_df = match_block(scratch.save(annotated_df).rows, block_id)
        return scratch.keep(annotated_df).rows


class _ContaminationMatcher:
    """Matches one benchmark block against a shard and merges in the matches of earlier blocks."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._texts = items["text"].combine_chunks()
        self._ids = items["item_id"].to_pylist()
        self._window_words = window_words

    @cached_property
    def _words(self) -> TokenizedTexts:
        return split_words(self._texts, NON_ALPHANUMERIC)

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The starting word index and length of each benchmark n-gram."""
        words = self._words
        remaining = self._words.remaining()
        is_item_start = words.offsets[words.text_of] == np.arange(len(remaining))
        starts = np.flatnonzero(is_item_start | (remaining >= self._window_words))
        return starts, np.minimum(remaining[starts], self._window_words)

    def __call__(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> list:
        words = split_words(texts, NON_ALPHANUMERIC)
        matched_ids = list(map(set, item_ids.to_pylist()))
        starts, ends = self._search(words, matched_ids)

        doc_indices, span_starts, span_ends = flatten_spans(spans)
        word_positions = place(words.text_of, words.starts)
        starts = np.append(
            starts, np.searchsorted(word_positions, place(doc_indices, span_starts))
        )
        ends = np.append(
            ends, np.searchsorted(word_positions, place(doc_indices, span_ends))
        )
        # Insert a gap between documents so that spans don't merge across document boundaries.
        doc_indices = words.text_of[starts]
        starts, ends = merge_spans(starts + doc_indices, ends + doc_indices)
        doc_indices = _positions_to_text_indices(words, starts)
        starts = starts - doc_indices
        ends = ends - doc_indices
        return [
            np.diff(words.offsets),
            np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
            unflatten_spans(
                doc_indices, words.starts[starts], words.ends[ends - 1], len(texts)
            ),
            [sorted(ids - {None}) for ids in matched_ids],
        ]

    def _search(
        self, words: TokenizedTexts, matched_ids: list[set]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of n-gram matches, adding their item ids to `matched_ids`."""
        index = FMIndex(
            np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
        )
        shard_codes = pc.index_in(self._words.vocabulary, words.vocabulary).fill_null(
            -_FIRST_WORD
        )
        symbols = shard_codes.to_numpy()[self._words.codes] + _FIRST_WORD
        starts, lengths = self._windows
        first_rows, n_rows = index.search(symbols, starts, lengths)

        # Deduplicate n-grams, including across items, so that each is located only once.
        has_match = n_rows > 0
        matches = np.stack([first_rows, n_rows, lengths])[:, has_match]
        (first_rows, n_rows, lengths), inverse_indices = np.unique(
            matches, axis=1, return_inverse=True
        )
        ids_by_ngram = [set() for _ in first_rows]
        for ngram_index, item_index in zip(
            inverse_indices, self._words.text_of[starts[has_match]]
        ):
            ids_by_ngram[ngram_index].add(self._ids[item_index])

        positions = index.locate(concat_ranges(first_rows, n_rows))
        ngram_indices = segment_ids(n_rows)
        doc_indices = _positions_to_text_indices(words, positions)
        for pair_key in distinct(
            doc_indices * len(ids_by_ngram) + ngram_indices
        ).tolist():
            matched_ids[pair_key // len(ids_by_ngram)] |= ids_by_ngram[
                pair_key % len(ids_by_ngram)
            ]
        return positions - doc_indices, positions - doc_indices + lengths[ngram_indices]


def _positions_to_text_indices(
    words: TokenizedTexts, positions: np.ndarray
) -> np.ndarray:
    """Map positions in the indexed sequence to text indices. A separator follows each text."""
    return (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
