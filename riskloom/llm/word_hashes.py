"""Vectorised word tokenisation and substring hashing with numpy."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.llm.batches import lengths_to_offsets, chunk_by_size

_CHARACTERS_PER_STEP = 1 << 16
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]")

# Odd 64-bit multipliers: the rolling hash base, and a constant that mixes the high bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


class WordSpans:
    """Spans of lower-cased words (runs of letters) in text chunks concatenated into one array.

    ``starts`` and ``ends`` index into that array, where all non-letters map to the same value.
    ``texts`` holds each word's source text index, and ``offsets`` its start offset in that text.
    """

    def __init__(self, chunks: Sequence[tuple[int, int, str]]):
        text_indices, text_offsets, strings = zip(*chunks, strict=True)
        code_points = np.frombuffer(
            f" {' '.join(strings)} ".encode("utf-32-le"), np.int32
        )
        letters = _fold_case(code_points)
        boundaries = np.flatnonzero(np.diff(letters > 1)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]

        chunk_starts = (
            lengths_to_offsets(np.array([len(string) + 1 for string in strings]))[:-1]
            + 1
        )
        word_counts = np.diff(
            np.searchsorted(self.starts, chunk_starts), append=len(self.starts)
        )
        self.texts = np.repeat(text_indices, word_counts)
        self.offsets = self.starts + np.repeat(text_offsets - chunk_starts, word_counts)

        powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(letters * powers)]
        )

    def hashed(
        self, starts: np.ndarray, ends: np.ndarray, salt: int, bits: int
    ) -> np.ndarray:
        """Return a salted hash of each span's characters, ``bits`` bits wide."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        hashes = (hashes + np.uint64(salt << 32)) * np.uint64(_MIX_MULTIPLIER)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
        return (hashes >> np.uint64(64 - bits)).view(np.int64)

    def whole(self, salt: int, bits: int) -> np.ndarray:
        """Hash each full word."""
        return self.hashed(self.starts, self.ends, salt, bits)

    def prefixes(self, size: int, bits: int) -> np.ndarray:
        """Hash each word's prefix of up to ``size`` letters."""
        return self.hashed(
            self.starts, np.minimum(self.starts + size, self.ends), 100 + size, bits
        )

    def suffixes(self, size: int, bits: int) -> np.ndarray:
        """Hash each word's suffix of up to ``size`` letters."""
        return self.hashed(
            np.maximum(self.ends - size, self.starts), self.ends, 200 + size, bits
        )


def iter_word_spans(texts: Sequence[str]) -> Iterator[WordSpans]:
    """Yield the word spans of all texts in order, in size-bounded batches."""
    chunks = [
        (index, *chunk)
        for index, text in enumerate(texts)
        for chunk in _chunk_text(text)
    ]
    for batch in chunk_by_size(
        np.array([len(chunk[2]) + 1 for chunk in chunks]), _CHARACTERS_PER_STEP
    ):
        yield WordSpans(chunks[batch])


def _chunk_text(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    while delimiter := _NON_LETTER_PATTERN.search(text, start + _CHARACTERS_PER_STEP):
        yield start, text[start : delimiter.start()]
        start = delimiter.start()
    yield start, text[start:]


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    """Map letters to their lower-case code points, and all other characters to 1."""
    unique_codes = np.flatnonzero(np.bincount(code_points))
    lookup = np.empty(unique_codes[-1] + 1, np.uint64)
    lookup[unique_codes] = [
        ord(c.lower()[0]) if c.isalpha() else 1 for c in map(chr, unique_codes)
    ]
    return lookup[code_points]
