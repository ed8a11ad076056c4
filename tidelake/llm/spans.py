"""Utilities for removing byte spans from texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelake.llm.arrays import as_bytes, flatten_spans, merge_spans, unflatten_spans
from tidelake.llm.documents import SPANS_TYPE, annotate

# Exceeds the length of any text, so a row index and byte offset can be packed into one integer.
_ROW_STRIDE = 2**32


def remove_spans(docs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` and add `kept`, the UTF-8 bytes of `text` outside them.

    A null span list is treated as empty. `kept` is binary because a span may end mid-character.
    """
    return annotate(
        docs, ["text", "spans"], _remove_spans_batch, f"spans {SPANS_TYPE}, kept binary"
    )


def place(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each row index and byte offset into one integer that sorts by row, then by offset."""
    return rows * _ROW_STRIDE + offsets


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list:
    rows, starts, ends = flatten_spans(spans)
    starts, ends = merge_spans(place(rows, starts), place(rows, ends))
    rows = starts // _ROW_STRIDE
    starts = starts % _ROW_STRIDE
    ends = ends % _ROW_STRIDE
    merged = unflatten_spans(rows, starts, ends, len(texts))
    kept_texts = []
    row_bounds = pairwise(merged.offsets.to_numpy())
    for text, (lo, hi) in zip(as_bytes(texts).to_pylist(), row_bounds):
        gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
        kept_texts.append(b"".join(text[start:end] for start, end in gaps))
    return [merged, kept_texts]
