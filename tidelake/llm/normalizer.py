"""SentencePiece text normalization with byte-level alignment to the source text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidelake.llm.arrays import concat_ranges

SPACE = ord(" ")
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()


class CharacterMap:
    """Precompiled replacement rules: a byte-level double-array trie followed by the replacements."""

    def __init__(self, precompiled_charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._to_children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(
            precompiled_charsmap, np.uint8, offset=4 + trie_bytes
        )
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rewrite `source` from left to right, applying the longest matching rule at each position.

        Returns the output bytes, the source offset of each output byte, and the source offsets of
        matches whose replacement is empty.
        """
        match_lengths, replacement_offsets = self._longest_rules(source)
        starts = np.flatnonzero(match_lengths)
        # Discard matches that start inside an earlier multi-character match.
        for start in starts[:-1][match_lengths[starts[:-1]] > np.diff(starts)]:
            match_lengths[start + 1 : start + match_lengths[start]] = 0
        starts = np.flatnonzero(match_lengths)
        replacement_offsets = replacement_offsets[starts]

        read_offsets = np.arange(len(source))
        n_written = np.ones(len(source), np.int64)
        n_written[concat_ranges(starts, match_lengths[starts])] = 0
        terminators = self._terminators[
            np.searchsorted(self._terminators, replacement_offsets)
        ]
        read_offsets[starts], n_written[starts] = (
            len(source) + replacement_offsets,
            terminators - replacement_offsets,
        )
        output = np.concatenate([source, self._replacements])[
            concat_ranges(read_offsets, n_written)
        ]
        deleted_offsets = starts[n_written[starts] == 0]
        return output, np.repeat(_character_starts(source), n_written), deleted_offsets

    def _longest_rules(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest match length and replacement offset, by vectorized trie search."""
        match_lengths, replacement_offsets = np.zeros((2, len(source)), np.int64)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._to_children[0])
        depth = 0
        while len(starts):
            byte = source[starts + depth]
            nodes = nodes ^ byte
            has_child = self._label[nodes] == byte
            starts = starts[has_child]
            nodes = nodes[has_child]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._to_children[nodes]
            match_lengths[starts[is_terminal]] = depth
            replacement_offsets[starts[is_terminal]] = self._value[nodes[is_terminal]]
            has_more = starts + depth < len(source)
            starts, nodes = starts[has_more], nodes[has_more]
        return match_lengths, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    character_map: CharacterMap | None
    add_leading_space: bool
    squeeze_spaces: bool

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalize valid UTF-8 text and return the resulting bytes and their alignment.

        The alignment holds each normalized byte's offset in `text`, followed by the end offset.
        Spaces are not escaped, and the SentencePiece space symbol is converted to a plain space.
        """
        source = np.frombuffer(text, np.uint8)
        if self.character_map:
            content, alignment, deleted_offsets = self.character_map.apply(source)
        else:
            content = source
            alignment = _character_starts(source)
            deleted_offsets = []
        alignment = np.append(alignment, len(source))

        if self.squeeze_spaces:
            is_space = content == SPACE
            extra_spaces = np.flatnonzero(is_space & np.append(True, is_space[:-1]))
            content = np.delete(content, extra_spaces)
            alignment = np.delete(alignment, extra_spaces)
        content, alignment = _replace_space_symbols(content, alignment)
        if self.add_leading_space and text:
            content = np.append(np.uint8(SPACE), content)
            alignment = np.append(min([alignment[0], *deleted_offsets[:1]]), alignment)
        if self.squeeze_spaces:
            end = len(content.tobytes().rstrip(b" "))
            content = content[:end]
            alignment = alignment[: end + 1]
        return content, alignment


def _character_starts(source: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character that each byte belongs to."""
    starts = np.arange(len(source))
    continuations = np.flatnonzero(source & 0xC0 == 0x80)
    while len(continuations):
        starts[continuations] -= 1
        continuations = continuations[source[starts[continuations]] & 0xC0 == 0x80]
    return starts


def _replace_space_symbols(
    content: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    parts = content.tobytes().split(SPACE_SYMBOL)
    if len(parts) == 1:
        return content, alignment
    ends = np.cumsum([len(part) + len(SPACE_SYMBOL) for part in parts[:-1]])
    return np.frombuffer(b" ".join(parts), np.uint8), np.delete(
        alignment, np.r_[ends - 2, ends - 1]
    )
