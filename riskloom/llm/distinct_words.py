"""Dictionary encoding of the words in texts, so each distinct word is tokenized only once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import iter_text_arrays
from riskloom.llm.piece_model import SPACE_MARKER, PieceModel

_BYTES_PER_SLICE = 1 << 20
_BYTES_PER_BATCH = 32 << 20
_WORD_BYTES_PER_CALL = 1 << 16


@dataclass(frozen=True)
class WordBatch:
    """Slices of texts encoded against a shared dictionary of distinct ``words``.

    Each slice holds its words' dictionary indices in order, and each text's offset into them.
    """

    words: pa.Array
    slices: list[tuple[np.ndarray, np.ndarray]]

    def word_lists(self) -> Iterator[list[str]]:
        """Yield the words in order, in lists sized for a single tokenizer call."""
        return (
            part.to_pylist()
            for part in iter_text_arrays([self.words], _WORD_BYTES_PER_CALL)
        )


def iter_word_batches(
    batches: Iterable[pa.Array], model: PieceModel
) -> Iterator[WordBatch]:
    """Yield all input texts in order, as word batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for texts in iter_text_arrays(batches, _BYTES_PER_SLICE):
        buffer.append(split_texts(texts, model))
        buffered_bytes += buffer[-1][0].nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield _flush_word_batch(buffer)
            buffered_bytes = 0
    if buffer:
        yield _flush_word_batch(buffer)


def split_texts(texts: pa.Array, model: PieceModel) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable parts, returning the parts and per-text offsets.

    Texts are split on the first space after each word; the next part's marker replaces that space.
    They are left unsplit if the model has pieces or normalisation rules that span a space.
    """
    if not model.words_are_independent:
        return texts, np.arange(len(texts) + 1)
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    is_space = data == ord(" ")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_space[1:] & ~is_space[:-1] & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    is_split[bounds] = is_split[bounds - 1] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, bounds)
    starts = np.insert(
        splits - np.arange(len(splits)), splits_before, bounds - splits_before
    )
    buffers = map(pa.py_buffer, (starts.astype(np.int32), data[~is_split[:-1]]))
    parts = pa.StringArray.from_buffers(len(starts) - 1, *buffers)
    return parts, splits_before + np.arange(len(bounds))


def _flush_word_batch(buffer: list[tuple[pa.Array, np.ndarray]]) -> WordBatch:
    """Drain ``buffer`` into a word batch, so only one copy of each word stays in memory."""
    encoded_chunks = (
        pa.chunked_array([parts for parts, _ in buffer]).dictionary_encode().chunks
    )
    slices = [(chunk.indices.to_numpy(), buffer.pop(0)[1]) for chunk in encoded_chunks]
    pa.default_memory_pool().release_unused()
    return WordBatch(encoded_chunks[-1].dictionary, slices)
