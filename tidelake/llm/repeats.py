"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A window is the first `length` bytes of a suffix. Sorting makes equal windows adjacent, but
shuffling all windows would move `length` times the corpus size, so they are bucketed first:

1. A window's anchor is its minimizer: the half-length substring with the smallest hash. Equal
   windows have the same anchor at the same offset. Consecutive windows usually share an anchor and
   form a run.
2. An anchor that occurs only once can't be part of a duplicate. Runs with other anchors are
   extracted from their documents, shuffled by anchor, and sorted. Hashes are only used for
   bucketing; equality is checked on the bytes.
3. An anchor with too many runs is salted into pieces that are sorted separately. Each piece emits
   one copy of each distinct window, in shorter runs. These have longer anchors, which reduces skew
   in the next pass.

The first pass pre-deduplicates runs that are frequent in its own input on the map side, so few runs
from widely copied or highly repetitive texts ever reach a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import flatten_bytes, segment_ids, concat_ranges, runs
from tidelake.llm.documents import join_annotations, iter_chunks, map_batches, row_key
from tidelake.llm.spans import remove_spans
from tidelake.llm.suffix_sort import KEY_BYTES, SHALLOW_BYTES, sort_suffixes
from tidelake.operators.frames import union_by_name
from tidelake.operators.joins import join_salted
from tidelake.scratch import SizedFrame, Scratch
from tidelake.workspace import get_parallelism

RUNS_PER_PIECE = 1024

_SLAB_BYTES = 2**18
_SLAB_FREQUENCY_THRESHOLD = 4
_WIDTH_REDUCTION_FACTOR = 10
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# Each pass outputs runs of windows. A null anchor marks a confirmed duplicate; other runs are
# pending a sort. A window's slot increases along its run and encodes the anchor's offset in it.
_RUN_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, start long, n_windows long,"
    " anchor long, slot long, excerpt binary"
)


def remove_repeats(
    docs: DataFrame, length: int = 200, runs_per_piece: int = RUNS_PER_PIECE
) -> DataFrame:
    """Add `spans`, the maximal ranges of removed UTF-8 bytes, and `kept`, the remaining bytes.

    A byte is removed if it is part of a `length`-byte substring that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, so duplicate
    rows that are long enough lose all their text. Substrings never cross documents, and null text
    is treated as empty. `runs_per_piece` roughly limits how many runs of one anchor a task sorts
    together; it does not affect the result.
    """
    if length <= SHALLOW_BYTES or runs_per_piece < 2:
        raise ValueError(
            f"expected a length above {SHALLOW_BYTES} and pieces of several runs"
        )
    texts = docs.select(row_key(), "text")
    width = length // 2
    is_pending = F.isnotnull("anchor")
    with Scratch(docs.sparkSession, "repeats") as scratch:
        pass_result = scratch.save(
            map_batches(
                texts,
                partial(_build_anchored_runs, _WindowConfig(length, width)),
                _RUN_SCHEMA,
            )
        )
        pass_dfs = [pass_result.rows]
        excerpts = _fetch_excerpts(
            texts, _filter_shared_anchors(pass_result, scratch), length, scratch
        )
        while True:
            shape, width = _WindowConfig(length, width), max(
                1, width // _WIDTH_REDUCTION_FACTOR
            )
            runs_df = map_batches(
                _partition_by_piece(excerpts, runs_per_piece),
                partial(_sort_windows, shape, width),
                _RUN_SCHEMA,
            )
            pass_result = scratch.save(runs_df, n_open=F.count_if(is_pending))
            pass_dfs.append(pass_result.rows)
            if not pass_result.totals["n_open"]:
                break
            excerpts = _filter_shared_anchors(pass_result, scratch)

        span = F.struct(
            "start", (F.col("start") + F.col("n_windows") + length - 1).alias("end")
        )
        duplicate_runs = union_by_name(pass_dfs).filter(~is_pending)
        spans = scratch.keep(
            duplicate_runs.groupBy("row_key").agg(F.collect_set(span).alias("spans"))
        )
    return remove_spans(join_annotations(docs, spans.rows))


def _filter_shared_anchors(pass_result: SizedFrame, scratch: Scratch) -> DataFrame:
    """Return pending runs whose anchor occurs more than once, with the run `count` per anchor."""
    pending_runs = pass_result.rows.filter(F.isnotnull("anchor"))
    shared_anchors = scratch.save(
        pending_runs.groupBy("anchor").count().filter("count > 1")
    )
    return join_salted(pending_runs, shared_anchors.rows, ["anchor"])


def _fetch_excerpts(
    texts: DataFrame, candidate_runs: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Populate each candidate run's `excerpt` from its source text."""
    run = F.struct("start", "n_windows", "anchor", "slot", "count")
    runs_by_doc = scratch.save(
        candidate_runs.groupBy("row_key").agg(F.collect_set(run).alias("runs"))
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text"):
            content, offsets = flatten_bytes(chunk["text"])
            rows = segment_ids(chunk["runs"].value_lengths().to_numpy())
            fields = chunk["runs"].flatten().flatten()
            starts, sizes, anchors, slots, counts = map(np.asarray, fields)
            excerpts = _extract_excerpts(
                content, offsets[rows] + starts, sizes + length - 1
            )
            yield [
                chunk["row_key"].take(rows),
                starts,
                sizes,
                anchors,
                slots,
                excerpts,
                counts,
            ]

    return map_batches(
        join_salted(texts, runs_by_doc.rows, ["row_key"]),
        slice_texts,
        f"{_RUN_SCHEMA}, count long",
    )


def _partition_by_piece(excerpts: DataFrame, runs_per_piece: int) -> DataFrame:
    """Repartition and sort runs by `piece`: the anchor, salted if it has too many runs."""
    n_pieces = F.ceil(F.col("count") / runs_per_piece)
    salt = F.pmod(F.xxhash64("row_key", "start", F.spark_partition_id()), n_pieces)
    return (
        excerpts.withColumns(
            {"piece": F.col("anchor").bitwiseXOR(salt), "is_split": n_pieces > 1}
        )
        .drop("anchor", "count")
        .repartition(get_parallelism(excerpts.sparkSession), "piece")
        .sortWithinPartitions("piece")
    )


@dataclass(frozen=True)
class _WindowConfig:
    """Window size in bytes (`length`) and maximum number of windows per run (`width`).

    The anchor is the substring common to all windows of a full run.
    """

    length: int
    width: int

    @property
    def anchor_bytes(self) -> int:
        return self.length - self.width + 1


@dataclass(frozen=True)
class _TextBuffer:
    """Concatenated texts or excerpts, with their buffer offsets, row keys and document offsets."""

    content: np.ndarray
    offsets: np.ndarray
    keys: pa.Array
    origins: np.ndarray

    def runs(self, starts: np.ndarray, sizes: np.ndarray, *optional_cols) -> list:
        """Build the `_RUN_SCHEMA` columns for runs in `content`. Omitted optional columns are null."""
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        required_cols = [
            self.keys.take(rows),
            starts - self.offsets[rows] + self.origins[rows],
            sizes,
        ]
        return [
            *required_cols,
            *optional_cols,
            *[pa.nulls(len(rows))] * (3 - len(optional_cols)),
        ]

    def sort(
        self, windows: np.ndarray, buckets: np.ndarray, length: int
    ) -> tuple[list, np.ndarray]:
        """Return runs of duplicate windows and a first-occurrence mask. `windows` must be ascending."""
        order, is_repeat = sort_suffixes(self.content, windows, buckets, length)
        has_duplicate, is_first = np.empty((2, len(order)), bool)
        has_duplicate[order], is_first[order] = (
            is_repeat | np.roll(is_repeat, -1),
            ~is_repeat,
        )
        duplicates = windows[has_duplicate]
        run_starts, sizes = runs(duplicates - np.arange(len(duplicates)))
        return self.runs(duplicates[run_starts], sizes), is_first


def _build_anchored_runs(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Group all windows into runs, and pre-deduplicate runs whose anchor is frequent in their slab."""
    for chunk in iter_chunks(batches, "text"):
        content, offsets = flatten_bytes(chunk["text"])
        buffer = _TextBuffer(
            content, offsets, chunk["row_key"], np.zeros(len(chunk), np.int64)
        )
        for slab_start in range(0, len(content) - shape.length + 1, _SLAB_BYTES):
            starts, sizes, anchors, slots = _find_slab_runs(buffer, slab_start, shape)
            _, anchor_ids, counts = np.unique(
                anchors, return_inverse=True, return_counts=True
            )
            is_pending = counts[anchor_ids] < _SLAB_FREQUENCY_THRESHOLD
            if len(frequent := np.flatnonzero(~is_pending)):
                windows = concat_ranges(starts[frequent], sizes[frequent])
                buckets = concat_ranges(
                    (anchor_ids * shape.width + slots)[frequent], sizes[frequent]
                )
                duplicate_runs, is_first = buffer.sort(windows, buckets, shape.length)
                is_pending[frequent[segment_ids(sizes[frequent])[is_first]]] = True
                yield duplicate_runs
            yield buffer.runs(
                starts[is_pending],
                sizes[is_pending],
                anchors[is_pending],
                slots[is_pending],
            )


def _find_slab_runs(
    buffer: _TextBuffer, slab_start: int, shape: _WindowConfig
) -> np.ndarray:
    """Return the start, size, anchor and first slot of each run of windows starting in one slab."""
    hashes = _hash_anchor_candidates(
        buffer.content[slab_start:][: _SLAB_BYTES + shape.length - 1], shape
    )
    # Pack the position into the low 32 bits so that a window's minimum hash also gives its argmin.
    minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, shape.width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    # Split runs at document boundaries and drop the windows that cross them.
    boundaries = (
        np.concatenate([buffer.offsets, buffer.offsets - shape.length + 1]) - slab_start
    )
    starts = np.union1d(
        runs(minimizers)[0],
        boundaries[(boundaries > 0) & (boundaries < len(minimizers))],
    )
    sizes = np.diff(starts, append=len(minimizers))
    anchor_offsets = (minimizers[starts] & _LOW_32_BITS_MASK).view(np.int64)
    anchors = hashes[anchor_offsets].view(np.int64)
    slots = starts - anchor_offsets + shape.width - 1
    starts += slab_start
    text_ends = buffer.offsets[np.searchsorted(buffer.offsets, starts, "right")]
    return np.stack([starts, sizes, anchors, slots])[
        :, starts + shape.length <= text_ends
    ]


def _hash_anchor_candidates(content: np.ndarray, shape: _WindowConfig) -> np.ndarray:
    """Hash every anchor-length substring by repeatedly combining the hashes of its halves."""
    hashes = (
        np.ndarray(len(content) - KEY_BYTES + 1, "<u8", content, strides=1)
        * _HASH_MULTIPLIER
    )
    for step in _doubling_steps(KEY_BYTES, shape.anchor_bytes):
        head, tail = hashes[:-step], hashes[step:]
        hashes = head >> 29
        hashes ^= head
        hashes += tail
        hashes *= _HASH_MULTIPLIER
    return hashes


def _doubling_steps(size: int, target_size: int) -> Iterator[int]:
    """Yield the increments that grow `size` to `target_size`, at most doubling it each time."""
    while size < target_size:
        yield min(size, target_size - size)
        size *= 2


def _sort_windows(
    shape: _WindowConfig, next_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Sort each piece's windows to find duplicates. Forward salted anchors' distinct windows."""
    next_shape = _WindowConfig(shape.length, next_width)
    for chunk in _chunk_at_piece_boundaries(batches):
        content, offsets = flatten_bytes(chunk["excerpt"])
        starts, sizes, slots, pieces, is_split = (
            np.asarray(chunk[name])
            for name in ("start", "n_windows", "slot", "piece", "is_split")
        )
        buffer = _TextBuffer(content, offsets, chunk["row_key"], starts)
        windows = concat_ranges(offsets[:-1], sizes)
        rows = segment_ids(sizes)
        buckets = concat_ranges(
            segment_ids(runs(pieces)[1]) * shape.width + slots, sizes
        )
        duplicate_runs, is_first = buffer.sort(windows, buckets, shape.length)
        yield duplicate_runs

        if len(pending := np.flatnonzero(is_first & is_split[rows])):
            windows = windows[pending]
            slots = buckets[pending] % shape.width
            run_starts, counts = runs(rows[pending] * shape.width + slots // next_width)
            starts = windows[run_starts]
            slots = slots[run_starts] % next_width
            sizes = windows[run_starts + counts - 1] - starts + 1
            anchor_texts = _extract_excerpts(
                content, starts - slots + next_width - 1, next_shape.anchor_bytes
            )
            anchors = np.fromiter(
                map(xxhash.xxh3_64_intdigest, anchor_texts), np.uint64
            ).view(np.int64)
            excerpts = _extract_excerpts(content, starts, sizes + shape.length - 1)
            yield buffer.runs(starts, sizes, anchors, slots, excerpts)


def _chunk_at_piece_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch runs sorted by `piece` so that no piece is split across chunks."""
    buffered = []
    for chunk in iter_chunks(batches, "excerpt", _SLAB_BYTES):
        pieces = chunk["piece"].to_numpy()
        last_piece_start = np.searchsorted(pieces, pieces[-1])
        if last_piece_start or (
            buffered and buffered[-1]["piece"][0].as_py() != pieces[0]
        ):
            yield pa.concat_batches([*buffered, chunk[:last_piece_start]])
            buffered = []
        buffered.append(chunk[last_piece_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _extract_excerpts(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> list[bytes]:
    data = content.tobytes()
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
