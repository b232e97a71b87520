"""Parse the vocabulary and settings from a SentencePiece `.model` file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The character SentencePiece uses to escape spaces.
SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, in that order.
PIECES = 1
TRAINER = 2
NORMALISER = 3
DENORMALISER = 5
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
BEGIN_PIECE = 46
END_PIECE = 47
CHARACTER_MAP = 2
LEADING_SPACE = 3
SQUEEZE_SPACES = 4
MARK_SPACES = 5
BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece byte-pair encoding (BPE) model. A piece's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    leading_space: bool
    squeezes_spaces: bool
    byte_fallback: bool
    unknown_id: int
    unknown_surface: bytes
    begin_id: int | None
    end_id: int | None

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised model, raising a `ValueError` listing any features this package cannot reproduce exactly."""
        fields = list(_fields(content))

        def parse_spec(field_number: int) -> dict:
            return dict(
                _fields(
                    b"".join(value for field, value in fields if field == field_number)
                )
            )

        trainer = parse_spec(TRAINER)
        normaliser = parse_spec(NORMALISER)
        pieces = tuple(
            _parse_piece(value) for field, value in fields if field == PIECES
        )
        unsupported = {
            "another algorithm than BPE": trainer.get(ALGORITHM) != BPE_MODEL_TYPE,
            "spaces at the ends of pieces": trainer.get(SPACE_AS_SUFFIX),
            "a character map": normaliser.get(CHARACTER_MAP)
            or parse_spec(DENORMALISER).get(CHARACTER_MAP),
            "unmarked spaces": not normaliser.get(MARK_SPACES, True),
            "spaces in user-defined pieces": any(
                p.kind is PieceType.USER_DEFINED and " " in p.text for p in pieces
            ),
            "unused pieces": any(piece.kind is PieceType.UNUSED for piece in pieces),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"This SentencePiece model is not supported: it has {', '.join(reasons)}."
            )
        control_ids = {
            piece.text.encode(): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind is PieceType.CONTROL
        }
        return cls(
            pieces,
            leading_space=bool(normaliser.get(LEADING_SPACE, True)),
            squeezes_spaces=bool(normaliser.get(SQUEEZE_SPACES, True)),
            byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
            unknown_id=[piece.kind for piece in pieces].index(PieceType.UNKNOWN),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            begin_id=control_ids.get(trainer.get(BEGIN_PIECE, b"<s>")),
            end_id=control_ids.get(trainer.get(END_PIECE, b"</s>")),
        )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(
        fields[TEXT].decode(), score, PieceType(fields.get(KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
