"""Parse a SentencePiece model file into its pieces, their scores and the options that affect encoding."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# The symbol that represents a space in a piece.
SPACE_SYMBOL = "▁"

# Enum values for piece types and model types in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer and normalizer messages, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX, _TRIM_SPACES = 3, 4


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    `pieces`, `scores` and `kinds` are indexed by id. `serialized` is the raw file, which also holds the normalizer.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges_pairs: bool
    drops_leading_space: bool
    serialized: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> PieceModel:
        """Load a local model file from `folder`, defaulting to $TOKENIZER_DIR. Executors do not need the file."""
        return cls.parse(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Whitespace-as-suffix models and BPE models with unused pieces are rejected."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_KIND, UNIGRAM)
        piece_types = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        if (
            model_type not in (UNIGRAM, BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or (model_type == BPE and UNUSED in piece_types)
        ):
            raise ValueError("This kind of SentencePiece model is not supported.")
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=piece_types,
            merges_pairs=model_type == BPE,
            drops_leading_space=bool(
                normalizer.get(_DUMMY_PREFIX, 1) or normalizer.get(_TRIM_SPACES, 1)
            ),
            serialized=serialized,
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` pairs from a protobuf message, with varints as ints and other values as bytes."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        size_or_value = {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
        yield field_number, stream.read(size_or_value) if wire_type else size_or_value


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else (byte & 0x7F) | (_read_varint(stream) << 7)
