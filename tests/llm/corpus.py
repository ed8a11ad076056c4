"""Synthetic text, edge-case rows and shared helpers for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tidelake.operators.joins import BROADCAST_LIMIT_SETTING

SYLLABLES = "ba ke li mo nu ra se ti vo zu pé ñi".split()
VOCABULARY = ["".join(parts) for n in (2, 3) for parts in product(SYLLABLES, repeat=n)]

# Null and duplicate ids, duplicate rows, and null, empty, blank or non-ASCII texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "one"),
    (9005, "Ünï cödé 漢字 🙂 \x00 ▁   é"),
    (9006, "a row that is stored twice"),
    (9006, "a row that is stored twice"),
    (9006, "another text under a repeated id"),
    (None, "a text without an id"),
    (None, None),
    (-1, "a text with a negative id"),
]

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "root",
        "row",
        "row_key",
        "document",
        "whole",
        "count",
        "size",
        "_salt",
        "a.b",
    ),
    *(
        "column_0",
        "score",
        "spans",
        "kept",
        "ids",
        "line",
        "removed_lines",
        "is_first",
        "toxic",
    ),
)


def generate_text(
    rng: random.Random, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(rng.choices(vocabulary, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_deleted] = rng.choices(VOCABULARY, k=n_inserted)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs and add the conflicting columns."""
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(sets: Sequence[set], threshold_percent: int) -> list[int]:
    """Return the lowest index in each set's component, using all-pairs Jaccard similarity."""
    roots = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
            and roots[i] != roots[j]
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def min_by_group(groups: Iterable[Hashable], values: Iterable, key: Callable) -> dict:
    """Return the minimum value in each group, ordered by `key`."""
    return dict(
        sorted(zip(groups, values), key=lambda pair: key(pair[1]), reverse=True)
    )


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    config_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, -1)
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)
