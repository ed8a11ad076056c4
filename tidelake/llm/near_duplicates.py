"""Near-duplicate detection with fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

The texts are scanned twice: once to sketch every document, and once to fetch the candidates' full
shingle sets. Documents with identical sets are collapsed into a single item up front.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rows import quoted
from tidelake.llm.arrays import (
    unflatten_lists,
    distinct,
    splitmix64_mix,
    sizes_to_offsets,
    segment_ids,
)
from tidelake.llm.documents import join_annotations, iter_chunks, map_batches, row_key
from tidelake.llm.linking import Similarity, cluster_candidates, find_candidates
from tidelake.llm.union_find import with_root
from tidelake.llm.words import WHITESPACE, split_words
from tidelake.operators.joins import join_lookup
from tidelake.scratch import SizedFrame, Scratch

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection.

    A document is represented by its distinct n-grams of `shingle_words` words; a shorter document
    forms a single shingle. Words are split on ASCII whitespace, and only A-Z is lowercased. Two
    sets match if their Jaccard similarity is at least `percent` / 100. With the default bands, the
    false negative rate is about 3 per million at exactly 80% similarity, and far lower above that.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5


def near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, or null if all its ids are
    null. `kept` is true when that equals `doc_id`, so rows sharing a kept id are all kept. Null
    texts and texts without words never match another document.
    """
    sketches, groups = _find_groups(docs, config)
    doc_id = F.col("row_key.doc_id")
    component_id = F.coalesce("first.doc_id", doc_id)
    return join_lookup(sketches, groups, ["digest"], "left").select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id in each group, plus all rows without words."""
    sketches, groups = _find_groups(docs, config)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        duplicates = scratch.keep(
            join_lookup(sketches, groups, ["digest"])
            .groupBy("row_key", (F.col("row_key") == F.col("first")).alias("is_first"))
            .count()
            .filter("count > 1 OR NOT is_first")
            .drop("count"),
            repeated=F.count_if("is_first"),
        )
    row_struct = F.struct(*map(quoted, docs.columns)).alias("whole")
    flagged = join_annotations(docs.select("doc_id", "text", row_struct), duplicates)
    deduplicated = flagged.filter(F.isnull("is_first"))
    if duplicates.totals["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("is_first").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("whole.*")


def _find_groups(
    docs: DataFrame, config: NearDuplicateConfig
) -> tuple[DataFrame, SizedFrame]:
    """Return per-row sketches and a lookup from shingle set `digest` to the group's `first` row key.

    The lookup only covers groups with more than one row.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text"):
            sets = shingle_sets(chunk["text"], config.shingle_words)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield [
                chunk["row_key"],
                digests,
                list(map(len, sets)),
                _compute_band_hashes(sets, config),
            ]

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text"):
            sets = shingle_sets(chunk["text"], config.shingle_words)
            offsets = sizes_to_offsets(list(map(len, sets)))
            yield [
                chunk["id"],
                unflatten_lists(np.concatenate(sets).view(np.int64), offsets),
            ]

    similarity = Similarity(config.percent)
    texts = docs.select(row_key(), "text")
    key_type = texts.schema["row_key"].dataType.simpleString()
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        schema = f"row_key {key_type}, digest binary, size long, bands array<long>"
        sketches = scratch.keep(map_batches(texts, compute_sketches, schema)).rows
        sort_key = F.struct(F.isnull("row_key.doc_id").alias("has_no_id"), "row_key")
        items = scratch.save(
            sketches.filter("size > 0")
            .groupBy("digest", "size", "bands")
            .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
            .withColumn("id", F.monotonically_increasing_id())
        ).rows

        candidates = find_candidates(items, scratch)
        candidate_ids = candidates.reduced_to(candidates.rows.select("id").distinct())
        candidate_keys = scratch.save(
            join_lookup(items, candidate_ids, ["id"], "semi").select(
                "id", "first.row_key"
            )
        )
        candidate_texts = join_lookup(
            texts, candidate_keys, ["row_key"], keys_like=sketches
        )
        candidate_texts = candidate_texts.select("id", "text").distinct()
        candidate_shingles = map_batches(
            candidate_texts, compute_shingles, "id long, content array<long>"
        )
        candidate_shingles = scratch.save(
            candidate_shingles.withColumn("size", F.size("content").cast("long"))
        )
        forest = cluster_candidates(
            candidates, candidate_shingles.rows, similarity, scratch
        )

        clustered = with_root(items.select("id", "digest", "copies", "first"), forest)
        representatives = scratch.save(
            clustered.groupBy("root")
            .agg(
                F.min("first")["row_key"].alias("first"),
                F.sum("copies").alias("n_rows"),
            )
            .filter("n_rows > 1")
        )
        groups = join_lookup(clustered.drop("first"), representatives, ["root"])
        return sketches, scratch.keep(groups.select("digest", "first"))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, WHITESPACE)
    ngram_hashes = words.phrase_hashes(shingle_words)
    return [
        distinct(ngram_hashes[start:end][: max(1, end - start - shingle_words + 1)])
        for start, end in pairwise(words.offsets)
    ]


def fast_sketches(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Sketch each set into `n_bins` values. The fraction of equal bins estimates Jaccard similarity.

    Each of the first `n_bins` rounds hashes every element to a bin and a value. A bin keeps the
    minimum value from the earliest round that hits it. Each later round assigns all elements to one
    fixed bin, so no bin stays empty. A set stops once its bins are full, usually after one round.
    """
    sketches = np.full((len(sets), n_bins), _EMPTY_BIN, np.uint64)
    elements = np.concatenate(sets)
    rows = segment_ids(list(map(len, sets)))
    has_empty_bins = np.ones(len(sets), bool)
    for round_idx, seed in enumerate(
        splitmix64_mix(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = splitmix64_mix(elements ^ seed)
        bins = (
            ((hashes >> 32) * n_bins >> 32).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = hashes & (2**_VALUE_BITS - 1) | round_idx << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), rows * n_bins + bins, values)
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == _EMPTY_BIN
        )
        is_active = has_empty_bins[rows]
        elements = elements[is_active]
        rows = rows[is_active]
    return sketches


def _compute_band_hashes(
    sets: Sequence[np.ndarray], config: NearDuplicateConfig
) -> pa.Array:
    sketches = fast_sketches(sets, config.bands * config.band_rows)
    band_hashes = splitmix64_mix(np.arange(config.bands, dtype=np.uint64))
    for values in np.hsplit(sketches, config.band_rows):
        band_hashes = splitmix64_mix(band_hashes + values)
    return unflatten_lists(
        band_hashes.reshape(-1).view(np.int64), np.arange(len(sets) + 1) * config.bands
    )
