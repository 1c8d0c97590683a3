"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import Self

SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The integer value of a byte piece such as <0x0A>."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: BPE if `merges_pairs` is set, otherwise unigram. Piece ids are indices into `pieces`."""

    pieces: list[Piece]
    merges_pairs: bool
    dummy_prefix: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a lossless model with byte fallback. Raise ValueError for others, which would encode incorrectly."""
        fields = list(_parse_protobuf_fields(content))
        trainer, normalizer = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        entries = (
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        pieces = [
            Piece(
                entry[_TEXT].decode(),
                entry.get(_SCORE, 0.0),
                PieceType(entry.get(_KIND, 1)),
            )
            for entry in entries
        ]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        texts = {p.text for p in pieces if p.kind == PieceType.NORMAL}

        unsupported_conditions = {
            "is neither a BPE nor a unigram model": algorithm not in (_UNIGRAM, _BPE),
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
            "rewrites characters": normalizer.get(_CHARACTER_MAP),
            "drops spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "leaves spaces unmarked": not normalizer.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": any(
                p.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for p in pieces
            ),
            "has pieces with characters that are not pieces": not set("".join(texts))
            <= texts,
        }
        if reasons := [
            reason for reason, applies in unsupported_conditions.items() if applies
        ]:
            raise ValueError(
                f"unsupported SentencePiece model: it {' and '.join(reasons)}"
            )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return cls(
            pieces,
            algorithm == _BPE,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface,
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message with varint, float and length-delimited fields."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        match tag & 7:
            case 0:
                value, position = _read_varint(message, position)
            case 2:
                size, position = _read_varint(message, position)
                value = message[position : position + size]
                position = position + size
            case 5:
                value = struct.unpack_from("<f", message, position)[0]
                position = position + 4
            case _:
                raise ValueError("not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for position in range(start, len(message)):
        value |= (message[position] & 0x7F) << 7 * (position - start)
        if message[position] < 0x80:
            return value, position + 1
    raise ValueError("the SentencePiece model is cut off")
