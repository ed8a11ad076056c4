"""Parser for SentencePiece model files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tidelake.llm.normalizer import SPACE_SYMBOL, CharacterMap, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from the model's protobuf schema, grouped by message.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _KIND = 1, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: the piece type and decoded bytes of each token id, plus the normalizer.

    `merges` is the serialized model with normalization disabled, for already normalized text.
    """

    kinds: list[int]
    surfaces: list[bytes]
    normalizer: Normalizer
    merges: bytes


def read_model(path: str | Path | None = None) -> PieceModel:
    """Read a BPE model with byte fallback, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Raises `ValueError` for other model types and for options that would change ids or offsets.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    fields = list(_iter_protobuf_fields(serialized))
    pieces = [
        dict(_iter_protobuf_fields(payload))
        for number, payload in fields
        if number == _PIECE
    ]
    trainer_spec, normalizer_spec, denormalizer_spec = (
        dict(
            _iter_protobuf_fields(
                b"".join(payload for number, payload in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
    unsupported_features = {
        "an algorithm other than BPE": trainer_spec.get(_ALGORITHM) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "spaces at the ends of pieces": trainer_spec.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normalizer_spec.get(_ESCAPE_SPACES, True),
        "user-defined symbols": USER_DEFINED in kinds,
        "denormalization rules": denormalizer_spec.get(_CHARACTER_MAP),
    }
    if violations := [
        feature for feature, present in unsupported_features.items() if present
    ]:
        raise ValueError(f"can't use a model with {' and '.join(violations)}")

    unknown_surface = trainer_spec.get(
        _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
    )
    surfaces = [
        _piece_to_bytes(piece[_SPELLING], kind, unknown_surface)
        for piece, kind in zip(pieces, kinds)
    ]
    precompiled_charsmap = normalizer_spec.get(_CHARACTER_MAP)
    normalizer = Normalizer(
        CharacterMap(precompiled_charsmap) if precompiled_charsmap else None,
        add_leading_space=bool(normalizer_spec.get(_LEADING_SPACE, True)),
        squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
    )
    return PieceModel(
        kinds, surfaces, normalizer, serialized + _identity_normalizer_spec()
    )


def _piece_to_bytes(piece: bytes, kind: int, unknown_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {UNKNOWN: unknown_surface, CONTROL: b""}.get(
        kind, piece.replace(SPACE_SYMBOL, b" ")
    )


def _identity_normalizer_spec() -> bytes:
    """Return a serialized spec that disables normalization when appended to a model.

    This relies on protobuf using the last value of a field that occurs more than once.
    """
    cleared_fields = [
        (_CHARACTER_MAP, _DELIMITED),
        (_LEADING_SPACE, _VARINT),
        (_SQUEEZE_SPACES, _VARINT),
    ]
    payload = b"".join(
        bytes([number << 3 | wire_type, 0]) for number, wire_type in cleared_fields
    )
    return bytes([_NORMALIZER << 3 | _DELIMITED, len(payload)]) + payload


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        elif wire_type == _DELIMITED:
            size, pos = _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        else:
            value = message[pos : pos + _FIXED_WIRE_TYPE_BYTES[wire_type]]
            pos = pos + _FIXED_WIRE_TYPE_BYTES[wire_type]
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
