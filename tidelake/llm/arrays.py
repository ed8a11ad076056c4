"""NumPy and Arrow helpers for vectorized text processing within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a column of span lists."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return segment_ids(spans.value_lengths().fill_null(0).to_numpy()), starts, ends


def unflatten_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Group flat spans into one list per row. Inverse of `flatten_spans`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return unflatten_lists(spans, np.searchsorted(row_indices, np.arange(n_rows + 1)))
