"""The vocabulary and merge rules of a SentencePiece BPE model, parsed from its protobuf file."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache

# The marker that represents a space in a piece.
SPACE_MARK = "▁"

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class PieceModel:
    """A lossless BPE model with byte fallback and no normalisation, as used by LLMs. Other models raise ValueError.

    ``surfaces`` maps each id to its bytes, with spaces unescaped. ``ids`` maps the bytes of normal pieces to their ids.
    """

    def __init__(self, model_bytes: bytes):
        model_fields = dict(_fields(model_bytes))
        trainer, normaliser = (
            dict(_fields(model_fields.get(field, b"")))
            for field in (_TRAINER, _NORMALISER)
        )
        pieces = [
            dict(_fields(value))
            for field, value in _fields(model_bytes)
            if field == _PIECE
        ]
        self.kinds = [PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces]
        if (
            trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
            or not trainer.get(_BYTE_FALLBACK)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "only BPE models with byte fallback and leading spaces are supported"
            )
        preserves_spaces = normaliser.get(_ESCAPE_SPACES, 1) and not normaliser.get(
            _SQUEEZE_SPACES, 1
        )
        if normaliser.get(_CHARACTER_MAP) or not preserves_spaces:
            raise ValueError("models that normalise their input are not supported")
        if {PieceType.USER_DEFINED, PieceType.UNUSED} & set(self.kinds):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        self.adds_space = bool(normaliser.get(_DUMMY_PREFIX, 1))
        self.surfaces = [
            _surface_bytes(piece[_TEXT], piece_type)
            for piece, piece_type in zip(pieces, self.kinds)
        ]
        self.ids, self.byte_ids = (
            {self.surfaces[i]: i for i in self._of(piece_type)}
            for piece_type in (PieceType.NORMAL, PieceType.BYTE)
        )
        self._scores = {
            text: struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
            for text, i in self.ids.items()
        }
        if any(
            character.encode() not in self.ids
            for character in set(b"".join(self.ids).decode())
        ):
            raise ValueError(
                "the model has pieces with characters that it does not know"
            )
        self._history = lru_cache(maxsize=None)(self._merge_alone)

    def is_reachable(self, piece_id: int) -> bool:
        """Return whether running BPE on the piece's text yields that piece. If not, it never appears in an encoding."""
        return self._history(piece_id)[-1][0] == self.surfaces[piece_id]

    def can_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether running BPE on the concatenated text of two pieces yields exactly those two pieces.

        Replays the merges of both pieces in score order, breaking ties leftmost first. The pieces are compatible
        unless the two symbols at their boundary would merge before the next merge within either piece.
        """
        left_history = self._history(left_id)
        right_history = self._history(right_id)
        left_step = right_step = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_alone(self, piece_id: int) -> list[tuple[bytes, bytes, float]]:
        """Run BPE on one piece, recording (first symbol, last symbol, next score) before each merge and at the end."""
        symbols = [character.encode() for character in self.surfaces[piece_id].decode()]
        history = []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _of(self, target_type: PieceType) -> list[int]:
        return [
            piece_id
            for piece_id, piece_type in enumerate(self.kinds)
            if piece_type == target_type
        ]


def _surface_bytes(text: bytes, piece_type: PieceType) -> bytes:
    if piece_type == PieceType.BYTE:
        return bytes([int(text[1:-1], 16)])
    if piece_type == PieceType.NORMAL:
        return text.replace(SPACE_MARK.encode(), b" ")
    return " ⁇ ".encode() if piece_type == PieceType.UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Varints are ints and all other values are bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
