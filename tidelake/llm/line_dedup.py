"""Remove exact and near-duplicate lines across a corpus, without running Python on executors.

The texts are scanned three times: to compute line signatures, to fetch potential duplicates, and to
rewrite the documents. Lines are keyed by a 64-bit hash, so exact duplicates share one id.
"""

from __future__ import annotations

import math
import string
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.documents import join_annotations, bind_once, row_key
from tidelake.llm.linking import Similarity, cluster_candidates, find_candidates
from tidelake.llm.union_find import with_root
from tidelake.operators.frames import evaluate_once
from tidelake.operators.joins import join_lookup
from tidelake.scratch import SizedFrame, Scratch

# UTF-32 allows constant-time character access, whereas Spark scans a string from its start.
_CHARACTER_BYTES = 4

# Number of other bins to probe for an empty bin. Probing is far cheaper than rehashing the set.
_DENSIFICATION_PROBES = 4

# Shuffling all of a line's bands at once would take twice the space of its text.
_BANDS_PER_PASS = 8


def deduplicate_lines(
    docs: DataFrame,
    shingle_chars: int = 8,
    threshold_pct: int = 80,
    bands: int = 24,
    band_rows: int = 4,
) -> DataFrame:
    """Deduplicate lines, adding `n_lines`, `removed_lines` (zero-based indices) and `kept_text`.

    Texts are split on line feeds. Each line becomes a set of `shingle_chars`-character shingles, or
    a single shingle if it is shorter. Lines match at a Jaccard similarity of at least
    `threshold_pct` percent. Each connected component keeps only its first line in the document with
    the smallest id (nulls last). With the default bands, the false negative rate is a few per
    million at exactly 80 percent, far lower for more similar lines, and zero for exact duplicates.

    Blank lines are always kept to preserve formatting. A null text has no lines and stays null.
    Rows with the same id and text are treated as one document and get the same result.
    """
    similarity = Similarity(
        threshold_pct, lambda line: _hash_shingles(line, shingle_chars)
    )
    lines = _explode_lines(docs)
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        signatures = scratch.save(
            _compute_minhash_signatures(lines, similarity, bands, band_rows)
        ).rows
        candidates = find_candidates(
            signatures, scratch, math.ceil(bands / _BANDS_PER_PASS)
        )
        potential_duplicates = scratch.save(
            candidates.rows.select("id", F.lit(True).alias("is_candidate"))
            .union(signatures.filter("copies > 1").select("id", F.lit(False)))
            .groupBy("id")
            .agg(F.bool_or("is_candidate").alias("is_candidate"))
        )
        occurrences = scratch.save(
            join_lookup(lines, potential_duplicates, ["id"]).selectExpr(
                "id", "row_key", "line_no", "if(is_candidate, line, NULL) AS content"
            )
        ).rows
        contents = occurrences.select("id", "content").dropna().distinct()
        set_size = F.size(similarity.set_of("content")).cast("long")
        contents = scratch.save(contents.withColumn("size", set_size))
        forest = cluster_candidates(candidates, contents.rows, similarity, scratch)
        removals = _find_lines_to_remove(
            with_root(occurrences.drop("content"), forest), scratch
        )
    return _remove_lines(join_annotations(docs, removals))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. `evaluate_once` avoids rehashing for each exploded row."""
    return (
        evaluate_once(docs.select("doc_id", "text"), row_key=row_key())
        .select("row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.ltrim("line", F.lit(string.whitespace)) != "")
        .transform(evaluate_once, id=F.xxhash64("line"))
    )


def _shingle_starts(encoded: Column, shingle_chars: int) -> Column:
    last_start = F.greatest(
        F.lit(1), F.length(encoded) - _CHARACTER_BYTES * shingle_chars + 1
    )
    return F.sequence(F.lit(1), last_start, F.lit(_CHARACTER_BYTES))


def _hash_shingles(line: Column, shingle_chars: int) -> Column:
    """Return the 64-bit hash of every shingle in a line."""
    return bind_once(
        F.encode(line, "UTF-32"),
        lambda encoded: F.transform(
            _shingle_starts(encoded, shingle_chars),
            lambda start: F.xxhash64(
                F.substring(encoded, start, _CHARACTER_BYTES * shingle_chars)
            ),
        ),
    )


def _compute_minhash_signatures(
    lines: DataFrame, similarity: Similarity, bands: int, band_rows: int
) -> DataFrame:
    """Compute each distinct line's banded MinHash signature, which depends only on its shingle set.

    Uses one-permutation hashing: hashes are binned and each bin keeps its minimum, the first in
    sorted order. Duplicates don't affect minima, so they are dropped only if a set needs rehashing.
    """
    n_bins = bands * band_rows
    bin_minima = [
        F.expr(f"get(shingles, int(array_position(bins, {i}L)) - 1) AS bin_{i}")
        for i in range(n_bins)
    ]
    bin_exprs = [_densified_bin_sql(bin_index, n_bins) for bin_index in range(n_bins)]
    has_empty_bin = F.expr(
        f"array_contains(array({', '.join(f'isnull({e})' for e in bin_exprs)}), true)"
    )
    filled = [
        _fill_empty_bin(bin_index, bin_expr)
        for bin_index, bin_expr in enumerate(bin_exprs)
    ]
    keys = [
        F.xxhash64(F.lit(i), *filled[i : i + band_rows])
        for i in range(0, n_bins, band_rows)
    ]
    # Without this identity lambda, codegen for the bins exceeds the JVM's method size limit.
    passthrough = bind_once(F.col("shingles"), lambda shingles: shingles)
    sorted_shingles = F.sort_array(similarity.shingles(F.col("line")))
    return (
        lines.groupBy("id", "line")
        .agg(F.count("*").alias("copies"))
        .select("id", "copies", sorted_shingles.alias("shingles"))
        .withColumn(
            "bins", F.transform("shingles", lambda shingle: F.pmod(shingle, n_bins))
        )
        .select("id", "copies", passthrough.alias("shingles"), *bin_minima)
        .withColumn("shingles", F.when(has_empty_bin, F.array_distinct(passthrough)))
        .select("id", "copies", F.array(*keys).alias("bands"))
    )


def _densified_bin_sql(bin_index: int, n_bins: int) -> str:
    """Build SQL for a bin's value, falling back to other bins if it is empty.

    Each bin has its own probe sequence. A shared one would correlate band misses on short lines.
    """
    other_bins = (other for other in range(n_bins) if other != bin_index)
    probes = sorted(
        other_bins, key=lambda other: sha256(f"{bin_index} {other}".encode()).digest()
    )
    bin_columns = ", ".join(
        f"bin_{i}" for i in [bin_index, *probes[:_DENSIFICATION_PROBES]]
    )
    return f"coalesce({bin_columns})"


def _fill_empty_bin(bin_index: int, bin_expr: str) -> Column:
    """Return `bin_expr`, falling back to the set's minimum under a bin-specific hash if null."""
    rehashed = f"transform(shingles, shingle -> xxhash64({bin_index}, shingle))"
    return F.expr(f"coalesce({bin_expr}, array_min({rehashed}))")


def _find_lines_to_remove(occurrences: DataFrame, scratch: Scratch) -> SizedFrame:
    """Return `removed_lines` for each document that has at least one line to remove."""
    sort_key = F.struct(
        F.isnull("row_key.doc_id").alias("has_no_id"), "row_key", "line_no"
    )
    first_seen = scratch.save(
        occurrences.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return scratch.keep(
        join_lookup(occurrences, first_seen, ["root"])
        .filter(sort_key != F.col("first"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )


def _remove_lines(docs: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    lines = F.split("text", "\n")
    is_unchanged = F.isnull("removed_lines")
    return docs.withColumns(
        {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "kept_text": F.when(is_unchanged, F.col("text")).otherwise(
                bind_once(lines, rebuild_text)
            ),
        }
    )
