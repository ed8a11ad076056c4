"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each document is split
into windows, which are compressed with both. The bytes saved by the toxic dictionary form the raw
score, which is compared with a threshold calibrated on held-out examples.

Toxic text is mostly ordinary words, whose chance matches in two unrelated dictionaries would mask
the signal from a few insults. Each dictionary therefore holds only its class's discriminative
words. Words are compressed as fixed-width hashes, so short and long words have equal weight and
partial words never match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import run_start_mask, unflatten_bytes, segment_ids, runs
from tidelake.llm.documents import annotate, iter_chunks, map_batches
from tidelake.llm.words import NON_ALPHANUMERIC, split_words
from tidelake.operators.joins import join_lookup
from tidelake.scratch import Scratch

DECISION_THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 10_000
DICTIONARY_WORDS = 8192
WINDOW_WORDS = 32

_NUM_FOLDS = 4
_NEAR_DUPLICATE_WORDS = 16
# A dictionary grows while its words are this many times more likely in held-out texts of its class.
_SELECTIVITY = 10
# It stays empty unless that ratio would hold with this many extra occurrences in the other class.
_ERROR_TOLERANCE = 3
_MIN_CONTEXTS = 3
_CANDIDATE_WORDS = 8 * DICTIONARY_WORDS

# Calibration grid: the minimum bytes saved per window, and the length normalization exponent.
_MARGINS = (1, 2, 4, 8)
_LENGTH_POWERS = (0, 0.25, 0.5, 0.75, 1)

# Zstandard stores a block raw unless it compresses enough, and skips matching in its last bytes.
_PADDING = bytes(32)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 4,
}


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two zstandard dictionaries."""

    ordinary: bytes = b""
    toxic: bytes = b""


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the calibrated parameters that convert savings to a score.

    A window counts if it saves at least `margin` bytes. A text's raw score is the sum of these
    savings, divided by its window count raised to `length_power`. A raw score equal to `threshold`
    maps to a final score of `DECISION_THRESHOLD`.
    """

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    margin: int = 1
    length_power: float = 0
    threshold: float = 1


def train_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `examples_per_class` labels per class are sampled by a hash of the id. Null labels are
    ignored, conflicting labels resolve to toxic, and near-duplicates count as one example. If
    either class has no examples, the model scores every text as 0.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sampled_labels = scratch.save(_sample_labels(labels, examples_per_class))
        labelled_docs = join_lookup(
            docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
        )
        examples = scratch.save(
            _deduplicate_examples(labelled_docs), n_toxic=F.count_if("toxic")
        )
        n_toxic = examples.totals["n_toxic"]
        if not 0 < n_toxic < examples.count:
            return ToxicityModel()

        words, context_counts, totals = _select_discriminative_words(
            examples.rows, scratch
        )
        dictionaries, *fold_dictionaries = _train_dictionaries(
            words, context_counts, totals
        )
        return _calibrate(
            dictionaries, _cross_validate(examples.rows, fold_dictionaries)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, from 0 to 1, in one pass without a shuffle. A text without words scores 0."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, NON_ALPHANUMERIC)
        comparator = _CompressionComparator(model.dictionaries)
        hashes = words.hashes()
        savings = (
            comparator.savings(hashes[a:b].tobytes())
            for a, b in pairwise(words.offsets)
        )
        raw_scores = np.array(
            [_compute_raw_score(x, model.margin, model.length_power) for x in savings]
        )
        return [
            raw_scores / (raw_scores + model.threshold * (1 / DECISION_THRESHOLD - 1))
        ]

    return annotate(docs, ["text"], score_batch, "score double")


class _CompressionComparator:
    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self._ordinary, self._toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    _PADDING + content + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=zstandard.ZstdCompressionParameters(
                    **_COMPRESSION_PARAMS
                ),
            ).compress
            for content in (dictionaries.ordinary, dictionaries.toxic)
        )

    def savings(self, hashes: bytes) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one."""
        size = WINDOW_WORDS * np.uint64().itemsize
        windows = (
            _PADDING + hashes[i : i + size] + _PADDING
            for i in range(0, len(hashes), size)
        )
        return np.array(
            [
                len(self._ordinary(window)) - len(self._toxic(window))
                for window in windows
            ]
        )


def _compute_raw_score(savings: np.ndarray, margin: int, length_power: float) -> float:
    return savings[savings >= margin].sum() / max(1, len(savings)) ** length_power


def _sample_labels(labels: DataFrame, examples_per_class: int) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or("toxic").alias("toxic")
    )
    toxic, ordinary = (
        resolved_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    return toxic.union(ordinary)


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Keep one example per class and MinHash value, with its word hashes (`codes`) and `fold`."""

    def hash_texts(texts: pa.Array) -> list:
        words = split_words(texts, NON_ALPHANUMERIC)
        shingles = words.phrase_hashes(_NEAR_DUPLICATE_WORDS).view(np.int64)
        min_hashes = [
            shingles[start:end][: max(1, end - start - _NEAR_DUPLICATE_WORDS + 1)].min(
                initial=2**63 - 1
            )
            for start, end in pairwise(words.offsets)
        ]
        return [
            unflatten_bytes(words.hashes(), words.offsets * shingles.itemsize),
            min_hashes,
        ]

    return (
        annotate(labelled_docs, ["text"], hash_texts, "codes binary, family long")
        .groupBy("family", "toxic")
        .agg(F.min("codes").alias("codes"))
        .select(
            "toxic",
            "codes",
            F.pmod(F.xxhash64("family"), F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )


def _select_discriminative_words(
    examples: DataFrame, scratch: Scratch
) -> tuple[np.ndarray, ...]:
    """Return the most discriminative words, their counts by class and fold, and the class totals.

    A word counts at most once per text and once per distinct context (the preceding word), so a
    passage shared by many examples contributes to its words' counts only once.
    """

    def extract_first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "codes"):
            occurrences = []
            for hashes in chunk["codes"].to_pylist():
                hashes = np.frombuffer(hashes, np.uint64)
                words, first_idx = np.unique(hashes, return_index=True)
                occurrences.append(
                    np.stack([words, hashes[first_idx - 1]]).view(np.int64)
                )
            row_idx = segment_ids([pairs.shape[1] for pairs in occurrences])
            yield [
                chunk["toxic"].take(row_idx),
                chunk["fold"].take(row_idx),
                *np.hstack(occurrences),
            ]

    def count_by_fold(condition: str) -> Column:
        return F.array(
            *[
                F.expr(f"count_if({condition} AND fold = {k})")
                for k in range(_NUM_FOLDS)
            ]
        )

    word_counts = scratch.save(
        map_batches(
            examples,
            extract_first_occurrences,
            "toxic boolean, fold long, word long, context long",
        )
        .groupBy("word", "context", "toxic")
        .agg(F.min_by("fold", F.xxhash64("context", "fold")).alias("fold"))
        .groupBy("word")
        .agg(
            F.array(count_by_fold("NOT toxic"), count_by_fold("toxic")).alias(
                "contexts"
            ),
            F.count_if(~F.col("toxic")).alias("ordinary"),
            F.count_if("toxic").alias("toxic"),
        )
        .filter(F.col("ordinary") + F.col("toxic") >= _MIN_CONTEXTS),
        ordinary=F.sum("ordinary"),
        toxic=F.sum("toxic"),
    )
    totals = {name: word_counts.totals[name] or 1 for name in ("ordinary", "toxic")}
    # The square root stabilizes the variance of the rates across common and rare words.
    ordinary_rate, toxic_rate = (
        F.sqrt(F.col(name) / total) for name, total in totals.items()
    )
    rate_diff = toxic_rate - ordinary_rate
    top_toxic = (
        word_counts.rows.filter(rate_diff > 0)
        .orderBy(-rate_diff, "word")
        .limit(_CANDIDATE_WORDS)
    )
    top_ordinary = (
        word_counts.rows.filter(rate_diff <= 0)
        .orderBy(rate_diff, "word")
        .limit(_CANDIDATE_WORDS)
    )
    candidates = (
        top_toxic.union(top_ordinary)
        .select("word", "contexts")
        .toArrow()
        .sort_by("word")
    )
    context_counts = (
        candidates["contexts"].combine_chunks().flatten(recursive=True).to_numpy()
    )
    return (
        candidates["word"].to_numpy(),
        context_counts.reshape(-1, 2, _NUM_FOLDS).transpose(1, 2, 0),
        np.array(list(totals.values())),
    )


def _train_dictionaries(
    words: np.ndarray, context_counts: np.ndarray, totals: np.ndarray
) -> list[CompressionDictionaries]:
    """Return the dictionary pair trained on all examples, then one pair per held-out fold."""
    ordinary = _contents(words, *context_counts, totals[0] / totals.sum())
    toxic = _contents(words, *context_counts[::-1], totals[1] / totals.sum())
    return list(map(CompressionDictionaries, ordinary, toxic))


def _contents(
    words: np.ndarray, class_counts: np.ndarray, other_counts: np.ndarray, prior: float
) -> list[bytes]:
    """Build one class's dictionary contents, for all examples and then for each held-out fold.

    Words are ranked by log-likelihood ratio (LLR), down to the cutoff that maximizes held-out gain.
    `class_counts` and `other_counts` hold the per-fold word counts for this class and the other,
    and `prior` is this class's fraction of all counts.
    """
    odds = prior / (1 - prior)
    train_class, train_other = (
        n.sum(axis=0) - np.pad(n, ((1, 0), (0, 0)))
        for n in (class_counts, other_counts)
    )
    train_total = np.maximum(train_class + train_other, 1)
    llr = train_class * np.log(np.maximum(train_class, 1) / (train_total * prior))
    llr += train_other * np.log(
        np.maximum(train_other, 1) / (train_total * (1 - prior))
    )
    llr[
        (train_class < _MIN_CONTEXTS)
        | (train_class < _SELECTIVITY * odds * train_other)
    ] = 0

    fold_llr = llr[1:].ravel()
    gain = (class_counts - _SELECTIVITY * odds * other_counts).ravel()
    order = np.argsort(-fold_llr)[: np.count_nonzero(fold_llr)]
    run_starts, run_lengths = runs(fold_llr[order])
    cutoffs = np.append(np.inf, fold_llr[order[run_starts]])
    min_gain = _ERROR_TOLERANCE * _SELECTIVITY * odds
    cutoff = cutoffs[
        np.append(
            min_gain, np.cumsum(gain[order])[run_starts + run_lengths - 1]
        ).argmax()
    ]
    return [
        words[
            np.argsort(-scores, stable=True)[: (scores >= cutoff).sum()][
                :DICTIONARY_WORDS
            ]
        ].tobytes()
        for scores in llr
    ]


def _cross_validate(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> pa.Table:
    """Compute each example's out-of-fold raw score for every parameter combination."""

    def score_batch(texts: pa.Array, folds: pa.Array) -> list[list]:
        comparators = list(map(_CompressionComparator, fold_dictionaries))
        savings = (
            comparators[k.as_py()].savings(text.as_py())
            for text, k in zip(texts, folds)
        )
        param_grid = list(product(_MARGINS, _LENGTH_POWERS))
        return [
            [[_compute_raw_score(x, *params) for params in param_grid] for x in savings]
        ]

    scored = annotate(
        examples, ["codes", "fold"], score_batch, "evidence array<double>"
    )
    return scored.select("toxic", "evidence").toArrow()


def _calibrate(
    dictionaries: CompressionDictionaries, cv_results: pa.Table
) -> ToxicityModel:
    """Return the model whose parameters and threshold misclassify the fewest examples."""
    gains = np.where(cv_results["toxic"].to_numpy(), 1, -1)
    scores_by_params = (
        cv_results["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(cv_results), -1)
        .T
    )
    best_gain, best_model = 0, ToxicityModel()
    for params, raw_scores in zip(product(_MARGINS, _LENGTH_POWERS), scores_by_params):
        order = np.argsort(-raw_scores)
        sorted_scores = np.append(raw_scores[order], 0)
        split_gains = np.cumsum(gains[order]) * run_start_mask(sorted_scores)[1:]
        if split_gains[split := split_gains.argmax()] > best_gain:
            threshold = float(sorted_scores[split : split + 2].mean())
            best_gain = split_gains[split]
            best_model = ToxicityModel(dictionaries, *params, threshold)
    return best_model
