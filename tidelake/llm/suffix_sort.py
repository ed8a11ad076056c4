"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders each bucket by its first few bytes, which resolves most suffixes. The
remaining ties tend to share long prefixes, so they are sorted with blind tries, which skip each
group's common prefix.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidelake.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, runs

# Number of bytes that quicksort compares as a single key.
KEY_BYTES = 8
SHALLOW_BYTES = 16

_COMPARED_BYTES = 2**19


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket, then by their first `depth` bytes. Each must be at least that long.

    Returns the stable sort order as indexes into `starts`, and a mask in sorted order marking the
    suffixes that equal their predecessor.
    """
    if depth <= SHALLOW_BYTES:
        raise ValueError(
            f"expected a depth of more than {SHALLOW_BYTES} bytes, got {depth}"
        )
    sorter = _SuffixSorter(text, starts, np.argsort(buckets, stable=True))
    group_starts, sizes = runs(buckets[sorter.order])
    if (sizes > 1).any():
        sorter.grow_tries(
            *sorter.quicksort(group_starts[sizes > 1], sizes[sizes > 1]), depth
        )
    return sorter.order, sorter.is_repeat


class _SuffixSorter:
    """Refines `order` in place. A group is a contiguous slice of it, given by its start and size."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> None:
        self._text, self._starts = text, starts
        self.order = order
        self.is_repeat = np.zeros(len(order), bool)

    def quicksort(
        self, group_starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run three-way quicksort on each group and return those still tied at `SHALLOW_BYTES`."""
        keys_by_offset = np.ndarray(
            len(self._text) - KEY_BYTES + 1, ">u8", self._text, strides=1
        )
        rng = np.random.default_rng(0)
        depths = np.zeros(len(group_starts), np.int64)
        deep_groups = []
        while len(group_starts):
            positions = concat_ranges(group_starts, sizes)
            group_ids = segment_ids(sizes)
            suffix_ids = self.order[positions]
            keys = keys_by_offset[self._starts[suffix_ids] + depths[group_ids]].astype(
                np.uint64
            )
            pivot_offsets = (rng.random(len(sizes)) * sizes).astype(np.int64)
            pivots = keys[sizes_to_offsets(sizes)[:-1] + pivot_offsets][group_ids]
            partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
            sort_order = np.argsort(partition_ids, stable=True)
            self.order[positions], partition_ids = (
                suffix_ids[sort_order],
                partition_ids[sort_order],
            )

            group_starts, sizes = runs(partition_ids)
            group_starts, partition_ids = (
                positions[group_starts],
                partition_ids[group_starts],
            )
            depths = depths[partition_ids // 3] + KEY_BYTES * (partition_ids % 3 == 1)
            is_deep = (sizes > 1) & (depths == SHALLOW_BYTES)
            deep_groups.append(np.stack([group_starts[is_deep], sizes[is_deep]]))
            is_active = (sizes > 1) & ~is_deep
            group_starts = group_starts[is_active]
            sizes = sizes[is_active]
            depths = depths[is_active]
        return tuple(np.hstack(deep_groups))

    def grow_tries(
        self, group_starts: np.ndarray, sizes: np.ndarray, depth: int
    ) -> None:
        """Sort each group into the leaf order of its blind trie, built one full path at a time.

        A node stores only a depth and one byte per branch. A single comparison with the path's leaf
        gives the node and branch at which a suffix diverges. Branches with multiple suffixes become
        the subtries for the next pass.
        """
        tails = sliding_window_view(self._text[SHALLOW_BYTES:], depth - SHALLOW_BYTES)
        while len(group_starts):
            positions = concat_ranges(group_starts, sizes)
            group_ids = segment_ids(sizes)
            suffix_ids = self.order[positions]
            suffixes = self._starts[suffix_ids]
            leaves = self._starts[self.order[group_starts]][group_ids]
            nodes = _find_first_mismatches(tails, suffixes, leaves)
            branches = tails[suffixes, nodes].astype(np.int64) - tails[leaves, nodes]
            # Shallower nodes sort first to the left of the path, and last to the right of it.
            branch_keys = np.sign(branches) * (depth - nodes) * 256 + branches
            subtries = group_ids * 512 * (depth + 1) + branch_keys
            sort_order = np.argsort(subtries, stable=True)
            self.order[positions] = suffix_ids[sort_order]
            self.is_repeat[positions] = ((branches == 0) & (suffixes != leaves))[
                sort_order
            ]

            group_starts, sizes = runs(subtries[sort_order])
            is_active = (sizes > 1) & (branches[sort_order[group_starts]] != 0)
            group_starts = positions[group_starts[is_active]]
            sizes = sizes[is_active]


def _find_first_mismatches(
    tails: np.ndarray, suffixes: np.ndarray, other_suffixes: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch between each pair's tails, or 0 if they are equal."""
    mismatches = np.zeros(len(suffixes), np.int64)
    to_compare = np.flatnonzero(suffixes != other_suffixes)
    for batch in np.array_split(
        to_compare, len(to_compare) * tails.shape[1] // _COMPARED_BYTES + 1
    ):
        mismatches[batch] = (
            tails[suffixes[batch]] != tails[other_suffixes[batch]]
        ).argmax(axis=1)
    return mismatches
