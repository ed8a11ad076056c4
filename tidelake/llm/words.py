"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tidelake.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    splitmix64_mix,
    sizes_to_offsets,
    segment_ids,
)

# Sets of separator bytes. All other characters, in any script, are treated as word characters.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts as flat arrays, with ASCII letters lowercased.

    Text `t` has the words `offsets[t]` to `offsets[t + 1]`. Word `w` is `vocabulary[codes[w]]`, and
    spans the bytes `starts[w]` to `ends[w]` of text `text_of[w]`.
    """

    offsets: np.ndarray
    text_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike `codes`, hashes are stable across tasks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.offsets[self.text_of + 1] - np.arange(len(self.codes))

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Hash the `length`-word shingle starting at each word, truncated at its text's end."""
        hashes = self.hashes()
        remaining = self.remaining()
        shingles = splitmix64_mix(hashes)
        for shift in range(1, length):
            shingles = np.where(
                remaining > shift,
                splitmix64_mix(shingles + np.roll(hashes, -shift)),
                shingles,
            )
        return shingles


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into maximal runs of bytes not in `separators`. A null text has no words."""
    content, text_offsets = flatten_bytes(texts)
    content = content.tobytes()
    word_mask = content.translate(bytes(byte not in separators for byte in range(256)))
    before = np.frombuffer(b"\0" + word_mask, bool)
    after = np.frombuffer(word_mask + b"\0", bool)
    is_boundary = before != after
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)

    word_bytes = content.translate(bytes(range(256)).lower(), separators)
    encoded = unflatten_bytes(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    text_idx = segment_ids(np.diff(offsets))
    base = text_offsets[text_idx]
    codes = encoded.indices.to_numpy()
    return TokenizedTexts(
        offsets, text_idx, starts - base, ends - base, codes, encoded.dictionary
    )
