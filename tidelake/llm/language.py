"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or language by descending frequency, with ties
broken alphabetically. N-grams are one to three characters long and come from lowercased,
space-padded words. Each text is assigned the language with the smallest out-of-place distance.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrays import as_bytes, runs
from tidelake.llm.documents import annotate, iter_chunks, map_batches

UNDETERMINED = "und"
PROFILE_SIZE = 300
MAX_LANGUAGES = 1000

# Each n-gram is packed into one integer as three code points, right-padded with zeros.
_CODE_POINT_BITS = 21
_SHIFTS = (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
_SPACE = ord(" ")
_SEGMENT_CHARACTERS = 2**17
_TRAINING_CHUNK_BYTES = 8 * 2**20


def learn_profiles(
    examples: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> dict[str, list[str]]:
    """Build an n-gram profile for each `lang`, ignoring rows with no language or no letters.

    Raises `ValueError` if there are more than `max_languages`, as profiles are sent to every task.
    """
    labeled_df = examples.select(F.col("lang").cast("string"), "text").dropna()
    counts = map_batches(
        labeled_df, _count_ngrams_by_language, "lang string, gram long, n long"
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"])
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"the examples are in more than {max_languages} languages")
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_language(
    docs: DataFrame, profiles: Mapping[str, Sequence[str]], size: int = PROFILE_SIZE
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, in one pass without a shuffle.

    The distance sums each n-gram's rank difference, or `size` if the language profile lacks it. The
    score is 1 - distance / maximum distance. Ties are broken alphabetically by language.
    If the text has no letters or `profiles` is empty, the result is `und` with a score of 0.
    """
    return annotate(
        docs,
        ["text"],
        _LanguageIdentifier(profiles, size),
        "lang_pred string, score double",
    )


def _pack_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr((packed >> shift) % 2**_CODE_POINT_BITS) for shift in _SHIFTS
    ).rstrip("\0")


class _NgramCounter:
    @cached_property
    def _folded(self) -> np.ndarray:
        """Lookup table that keeps letters and combining marks and maps all else to a space."""
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        for match in regex.finditer(r"[^\p{L}\p{M}]+", characters):
            code_points[match.start() : match.end()] = _SPACE
        return code_points

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of a text in ascending order, along with their counts."""
        padded = f" {text.lower()}  "
        ngrams, counts = self._count_segment(padded[: _SEGMENT_CHARACTERS + 2])
        for i in range(_SEGMENT_CHARACTERS, len(padded) - 2, _SEGMENT_CHARACTERS):
            new_ngrams, new_counts = self._count_segment(
                padded[i : i + _SEGMENT_CHARACTERS + 2]
            )
            ngrams, inverse = np.unique(
                np.append(ngrams, new_ngrams), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                np.int64
            )
        return ngrams, counts

    def _count_segment(self, segment: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that start before the last two characters."""
        codes = self._folded[np.frombuffer(segment.encode("utf-32-le"), "<u4")].astype(
            np.int64
        )
        in_word = codes != _SPACE
        first, second = in_word[:-2], in_word[1:-1]
        unigrams = codes[:-2] << _SHIFTS[0]
        bigrams = unigrams | codes[1:-1] << _SHIFTS[1]
        trigrams = bigrams | codes[2:]
        ngrams = np.sort(
            np.concatenate([unigrams[first], bigrams[first | second], trigrams[second]])
        )
        starts, counts = runs(ngrams)
        return ngrams[starts], counts


def _count_ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counter = _NgramCounter()
    for chunk in iter_chunks(batches, "text", _TRAINING_CHUNK_BYTES):
        texts_by_lang = defaultdict(list)
        for lang, text in zip(
            chunk["lang"].to_pylist(), as_bytes(chunk["text"]).to_pylist()
        ):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            ngrams, counts = counter.count(b" ".join(texts).decode(errors="replace"))
            yield [pa.repeat(lang, len(ngrams)), ngrams, counts]


class _LanguageIdentifier:
    def __init__(self, profiles: Mapping[str, Sequence[str]], size: int) -> None:
        self._languages = sorted(profiles)
        self._size = size
        self._counter = _NgramCounter()
        self._profiles = np.full((len(profiles), size), -1, np.int64)
        for row, lang in zip(self._profiles, self._languages):
            ngrams = [_pack_ngram(ngram) for ngram in profiles[lang][:size]]
            row[: len(ngrams)] = ngrams
        # Lookups are several times faster with n-grams sorted by value rather than by frequency.
        self._places = np.argsort(self._profiles)
        self._profiles.sort()

    def __call__(self, texts: pa.Array) -> list[tuple]:
        decoded = (
            text.decode(errors="replace") for text in as_bytes(texts).to_pylist()
        )
        return list(zip(*map(self._nearest, decoded)))

    def _nearest(self, text: str) -> tuple[str, float]:
        if not self._languages or not regex.search(r"\p{L}", text):
            return UNDETERMINED, 0.0
        ngrams, counts = self._counter.count(text)
        profile = ngrams[np.argsort(-counts, stable=True)[: self._size]]
        ranks = np.argsort(profile)
        text_ranks = ranks.take(
            np.searchsorted(profile[ranks], self._profiles), mode="clip"
        )
        is_shared = profile[text_ranks] == self._profiles
        max_distance = len(profile) * self._size
        distances = max_distance - (
            is_shared * (self._size - np.abs(text_ranks - self._places))
        ).sum(axis=1)
        nearest = distances.argmin()
        return self._languages[nearest], 1 - distances[nearest] / max_distance
