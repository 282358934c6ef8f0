"""Split and merge a task's Arrow batches to keep memory usage bounded."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, offset + limit, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_arrays(
    batches: Iterable[pa.Array], limit_bytes: int
) -> Iterator[pa.Array]:
    """Yield the texts in order, as Arrow arrays of about ``limit_bytes`` each."""
    for texts in batches:
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), limit_bytes):
            yield texts[chunk]


def iter_text_lists(
    batches: Iterable[pa.Array], limit_bytes: int
) -> Iterator[list[str]]:
    """Yield the chunks from `iter_text_arrays` as Python lists."""
    return (texts.to_pylist() for texts in iter_text_arrays(batches, limit_bytes))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows without splitting a group.

    The batches must be sorted by the integer columns in ``keys``.
    """
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            table = pa.Table.from_batches(buffer)
            if last_group_start := int(group_starts(table, keys)[-1]):
                yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
            row_count = 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal integer keys."""
    key_changed = np.any(
        [np.diff(table[name].to_numpy()) != 0 for name in keys], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
