"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# SentencePiece encodes spaces as this character.
SPACE_MARK = "▁"

# Protobuf field numbers used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_TRAINER_SPACE_AS_SUFFIX = 24
_NORMALIZER_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces``, ``scores`` and ``kinds`` are indexed by piece id. Pieces use literal spaces, not ``SPACE_MARK``.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE model."""
        pieces = []
        scores = []
        types = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(content):
            if field_number == _PIECES:
                entry = dict(_fields(value))
                pieces.append(entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " "))
                scores.append(struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0])
                types.append(entry.get(_PIECE_KIND, PieceType.NORMAL.value))
            elif field_number in settings:
                settings[field_number] = dict(_fields(value))
        trainer, normalizer = settings.values()
        model_type = trainer.get(_TRAINER_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_TRAINER_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models whose pieces begin with their space are supported"
            )
        if PieceType.USER_DEFINED in types or PieceType.UNUSED in types:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces,
            scores,
            types,
            model_type == _BPE,
            bool(normalizer.get(_NORMALIZER_DUMMY_PREFIX, True)),
        )

    @property
    def unknown_id(self) -> int:
        """The piece id used for out-of-vocabulary text."""
        return self.kinds.index(PieceType.UNKNOWN)

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
