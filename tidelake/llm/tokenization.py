"""SentencePiece encoding with token offsets into the original text, and decoding.

Both run in a single pass without a shuffle. Normalization records the source offset of each output
byte, so a token's span in the normalized text maps back to a byte range in the original.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidelake.llm.arrays import (
    as_bytes,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from tidelake.llm.documents import annotate
from tidelake.llm.normalizer import SPACE
from tidelake.llm.piece_model import CONTROL, NORMAL, UNKNOWN, UNUSED, PieceModel

_CHUNK_BYTES = 2**19
_TOKENS_SCHEMA = "ids array<int>, offsets array<int>"

# Each task clears its cache of encoded words once the estimated size exceeds this limit.
_MAX_CACHE_BYTES = 48 * 2**20
_CACHE_ENTRY_BYTES = 120


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `text`, adding the columns `ids` (without BOS or EOS tokens) and `offsets`.

    Token `i` spans the UTF-8 bytes `offsets[i]` to `offsets[i + 1]` of the text. If one character
    yields several tokens, the last spans its bytes and the others have empty spans. Null or empty
    text yields no ids and one offset. Invalid UTF-8 is replaced with U+FFFD before encoding.
    """
    return annotate(docs, ["text"], _Encoder(model), _TOKENS_SCHEMA, _CHUNK_BYTES)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` column into a new text column, `decoded`.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are treated as the
    unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    return annotate(df, ["ids"], _Decoder(model), "decoded string", _CHUNK_BYTES)


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def round_trip(texts: pa.Array) -> list:
        ids, offsets = encoder(texts)
        return [ids, offsets, *decoder(ids)]

    return annotate(
        docs, ["text"], round_trip, f"{_TOKENS_SCHEMA}, decoded string", _CHUNK_BYTES
    )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._normalizer = model.normalizer
        self._merges = model.merges
        self._piece_bytes = np.array(
            [len(surface) for surface in model.surfaces], np.int16
        )
        self._pieces_span_words = any(
            kind in (NORMAL, UNUSED) and b" " in surface.lstrip(b" ")
            for kind, surface in zip(model.kinds, model.surfaces)
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def _merger(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._merges)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        sanitized = (
            text.decode(errors="replace").encode()
            for text in as_bytes(texts).to_pylist()
        )
        normalized, alignments = zip(*map(self._normalizer.normalize, sanitized))
        text_offsets = sizes_to_offsets([len(content) for content in normalized])
        ids = self._pieces(np.concatenate(normalized), text_offsets)

        token_offsets = sizes_to_offsets(self._piece_bytes[ids])
        first_tokens = np.searchsorted(token_offsets, text_offsets)
        n_boundaries = np.diff(first_tokens) + 1
        # Each alignment has one more entry than its text has bytes, so add one per preceding text.
        boundaries = token_offsets[
            concat_ranges(first_tokens[:-1], n_boundaries)
        ] + segment_ids(n_boundaries)
        source_offsets = np.concatenate(alignments)[boundaries]
        return [
            unflatten_lists(ids, first_tokens),
            unflatten_lists(source_offsets, sizes_to_offsets(n_boundaries)),
        ]

    def _pieces(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Encode normalized texts as token ids, caching per word if no token spans words."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (content[1:] == SPACE) & (content[:-1] != SPACE)
        is_boundary[text_offsets] = True
        words = unflatten_bytes(
            content, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)

        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        if cache_misses := [word for word in unique_words if word not in self._known]:
            for word, ids in zip(
                cache_misses, self._merger.encode(cache_misses, num_threads=1)
            ):
                self._known[word] = array("i", ids).tobytes()
                self._known_bytes += _CACHE_ENTRY_BYTES + len(word) + 4 * len(ids)
        packed_ids = pa.array(
            [self._known[word] for word in unique_words], pa.large_binary()
        )
        return flatten_bytes(packed_ids.take(words.indices))[0].view(np.int32)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._kinds = np.array(model.kinds)
        self._unknown = model.kinds.index(UNKNOWN)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._squeezed = model.normalizer.squeeze_spaces
        self._trims_start = self._squeezed or model.normalizer.add_leading_space

    def __call__(self, id_lists: pa.Array) -> list[list[str]]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        content, token_offsets = flatten_bytes(self._surfaces.take(ids))
        is_control = self._kinds[ids] == CONTROL
        texts = []
        for first, end in pairwise(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        ):
            start_byte = token_offsets[first] + self._added_spaces(ids[first:end])
            # Control tokens emit no text, but stop the bytes around them from forming a character.
            split_offsets = token_offsets[first:end][is_control[first:end]].clip(
                start_byte
            )
            spans = pairwise([start_byte, *split_offsets, token_offsets[end]])
            texts.append(
                "".join(_decode_utf8(content[a:b].tobytes()) for a, b in spans)
            )
        return [texts]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from normalization rather than the original text."""
        n_spaces = 0
        for token_id in ids if self._trims_start else ():
            kind = self._kinds[token_id]
            surface = self._surfaces[token_id].as_py()
            if kind == CONTROL:
                continue
            has_leading_space = kind in (NORMAL, UNUSED) and surface.startswith(b" ")
            n_spaces += has_leading_space
            if not (has_leading_space and self._squeezed and surface == b" "):
                break
        return n_spaces


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        # errors="replace" would emit one U+FFFD per truncated character instead of one per byte.
        escaped = content.decode(errors="surrogateescape")
        return re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", escaped)
