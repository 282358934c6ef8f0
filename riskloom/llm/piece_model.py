"""Parsing of SentencePiece model files: pieces, scores and normalisation rules."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Regex, normalizers

SPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Enum values for model types and piece types in the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# A trainer spec with only the model type set. When appended, protobuf merges it into the original.
_UNIGRAM_OVERRIDE = b"\x12\x02\x18\x01"


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``."""

    proto: bytes
    kind: int
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    piece_kinds: tuple[int, ...]
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_marker: bool
    squeezes_spaces: bool
    words_are_independent: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, or the default model in ``$TOKENIZER_DIR`` if no path is given.

        Only the submitting machine needs the file; the model is serialised with the tasks.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        return cls.parse(file.read_bytes())

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialised model, rejecting rare options that cannot be reproduced exactly."""
        entries, trainer, normaliser = [], {}, {}
        for field_number, value in _fields(proto):
            if field_number == 1:
                entry = dict(_fields(value))
                (score,) = struct.unpack("<f", entry.get(2, bytes(4)))
                entries.append((entry[1].decode(), score, entry.get(3, NORMAL)))
            elif field_number == 2:
                trainer.update(_fields(value))
            elif field_number == 3:
                normaliser.update(_fields(value))
        if not entries:
            raise ValueError("The model has no pieces.")
        pieces, scores, piece_kinds = zip(*entries, strict=True)

        kind = trainer.get(3, UNIGRAM)
        marker_is_suffix = trainer.get(24, False)
        character_map = normaliser.get(2, b"")
        escapes_whitespace = normaliser.get(5, True)
        adds_marker = bool(normaliser.get(3, True))
        squeezes_spaces = bool(normaliser.get(4, True))
        if kind not in (UNIGRAM, BPE) or marker_is_suffix or not escapes_whitespace:
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported."
            )
        if {USER_DEFINED, UNUSED} & set(piece_kinds):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        preserves_word_boundaries = squeezes_spaces or not character_map
        return cls(
            proto=proto,
            kind=kind,
            pieces=pieces,
            scores=scores,
            piece_kinds=piece_kinds,
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=character_map,
            adds_marker=adds_marker,
            squeezes_spaces=squeezes_spaces,
            words_are_independent=adds_marker
            and preserves_word_boundaries
            and not spans_words,
        )

    def as_unigram(self) -> "PieceModel":
        """Return a unigram copy, which segments by best total score instead of by merges."""
        return self.parse(self.proto + _UNIGRAM_OVERRIDE)

    def text_pieces(self) -> dict[str, float]:
        """Return the score of each piece that can match text, excluding special and byte pieces."""
        entries = zip(self.pieces, self.scores, self.piece_kinds, strict=True)
        return {piece: score for piece, score, kind in entries if kind == NORMAL}

    def normaliser(self) -> normalizers.Normalizer:
        """Build the normaliser: character map, whitespace rules, then spaces to markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.adds_marker:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("This is not a whole SentencePiece model.")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("This is not a whole SentencePiece model.")
