"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch queries."""

from __future__ import annotations

import numpy as np

from tidelake.llm.arrays import run_start_mask

SAMPLE_DISTANCE = 16


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with each level's nodes concatenated.

    Levels partition the symbols by bit, least significant first, so the leaves end up sorted.
    Descending from a position therefore gives the count of all smaller symbols plus the symbol's
    rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) > 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level by `symbols`, defaulting to the symbols stored there."""
        for bit, (bit_vector, n_left) in enumerate(self._levels):
            goes_right = (
                bit_vector.get(positions) if symbols is None else symbols >> bit & 1
            )
            n_right = bit_vector.rank(positions)
            positions = np.where(goes_right, n_left + n_right, positions - n_right)
        return positions


class FMIndex:
    """An FM-index over a sequence of positive integers. Rows are indices into the suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._n_rows = len(text)
        self._largest = text.max()
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_DISTANCE == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count of each pattern, by backward search.

        Pattern `i` is `symbols[starts[i] : starts[i] + lengths[i]]`.
        """
        bounds = np.tile([[0], [self._n_rows]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            bounds[:, active] = (
                self._preceding.descend(bounds[:, active], symbol) * in_alphabet
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a suffix array sample."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for n_steps in range(SAMPLE_DISTANCE):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            active = active[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique zero sentinel."""
    n = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_len = min(n, 63 // bits_per_symbol)
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: n - offset] |= text[offset:]

    order = np.arange(n)
    ranks = np.empty(n, np.int64)
    active_rows = np.arange(n)
    while len(active_rows):
        sort_indices = np.argsort(keys)
        order[active_rows] = suffixes = order[active_rows][sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(active_rows * is_run_start)
        active_rows = active_rows[~(is_run_start & np.roll(is_run_start, -1))]
        keys = ranks[order[active_rows]] * n + ranks[order[active_rows] + prefix_len]
        prefix_len *= 2
    return order
