"""Find 64-bit fingerprints within a small Hamming distance using an inverted index of their bytes.

Fingerprints that differ in at most d bits match in at least 8 - d byte positions. The index maps
(position, byte) to a posting list of fingerprints. Scanning those lists counts the matching bytes
of each pair, and only pairs with at least 8 - d matches are compared bit by bit.

Each posting list holds 1/256 of all fingerprints, far too many to compare pairwise, so the index
is sharded. A pair is only searched for in the shard keyed by its first few matching bytes, where
the remaining matches must come from later positions.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    expand_ranges,
    group_starts,
    lengths_to_offsets,
    chunk_by_size,
    rebatch_by_group,
)
from riskloom.llm.components import EDGE_SCHEMA, contract_to_stars, union_sets
from riskloom.operators.joins import join_lookup

FINGERPRINT_BYTES = 8
BLOCK_SIZE = 2048

_ROWS_PER_STEP = 1 << 16
_TALLIES_PER_STEP = 1 << 21
_TILE_KEYS = ("positions", "bytes", "low_block", "high_block")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint`` and should be materialised, as it is read
    repeatedly. Each task emits one edge per fingerprint instead of every pair, which gives the
    same connected components. Near duplicates skew shard sizes, so shards over ``block_size`` are
    split into blocks, and each pair of blocks is compared in its own tile. By default, shard keys
    use enough bytes to give about one block per shard. Neither setting changes the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BYTES - 1} bits."
        )
    if shard_bytes is None:
        shard_bytes = max(
            2, math.ceil(math.log(1 + 2 * fingerprints.count() / block_size, 256))
        )
    shard_bytes = min(shard_bytes, FINGERPRINT_BYTES - max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, _TILE_KEYS, _ROWS_PER_STEP):
            yield _find_tile_edges(tiles, max_distance)

    shard_keys = map(
        _shard_key, combinations(range(max_distance + shard_bytes), shard_bytes)
    )
    entries = fingerprints.select("fingerprint", F.inline(F.array(*shard_keys)))
    tiled = _assign_tiles(entries, block_size).repartition(*_TILE_KEYS)
    return tiled.sortWithinPartitions(*_TILE_KEYS, "block").mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _shard_key(positions: tuple[int, ...]) -> Column:
    mask = bytes(
        0xFF * (position in positions) for position in range(FINGERPRINT_BYTES)
    )
    key_bytes = F.col("fingerprint").bitwiseAND(
        int.from_bytes(mask, "little", signed=True)
    )
    position_bitmask = F.lit(sum(1 << position for position in positions))
    return F.struct(position_bitmask.alias("positions"), key_bytes.alias("bytes"))


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    shard_columns = ["positions", "bytes"]
    sizes = entries.groupBy(shard_columns).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_sizes = join_lookup(entries, sizes.filter("blocks > 1"), shard_columns, "left")
    num_blocks = F.coalesce("blocks", F.lit(1)).cast("int")
    block = F.pmod(F.hash("fingerprint"), num_blocks).alias("block")
    other_block = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other")
    return with_sizes.select("fingerprint", *shard_columns, block, other_block).select(
        "fingerprint",
        *shard_columns,
        "block",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
    )


def _find_tile_edges(tiles: pa.Table, max_distance: int) -> pa.RecordBatch:
    fingerprints = tiles["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    row_indices = np.arange(tiles.num_rows)
    roots = row_indices.copy()
    for left, right in _iter_candidate_pairs(tiles, FINGERPRINT_BYTES - max_distance):
        within_distance = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = union_sets(roots, left[within_distance], right[within_distance])
    has_parent = roots != row_indices
    return contract_to_stars(fingerprints[has_parent], fingerprints[roots[has_parent]])


def _iter_candidate_pairs(
    tiles: pa.Table, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs that have at least ``min_matches`` matching bytes."""
    first, end = _probe_ranges(tiles)
    posting_lists = [
        _build_posting_lists(tiles, position, first, end)
        for position in range(FINGERPRINT_BYTES)
    ]
    matches_needed = min_matches - tiles["positions"][0].as_py().bit_count()
    for probes in chunk_by_size(end - first, _TALLIES_PER_STEP):
        offsets = lengths_to_offsets((end - first)[probes])
        base_offsets = offsets[:-1] - first[probes]
        match_counts = np.zeros(offsets[-1], np.uint8)
        for postings, starts, lengths in posting_lists:
            matched_rows = postings[expand_ranges(starts[probes], lengths[probes])]
            match_counts[np.repeat(base_offsets, lengths[probes]) + matched_rows] += 1
        candidates = np.flatnonzero(match_counts >= matches_needed)
        probe_indices = np.searchsorted(offsets, candidates, "right") - 1
        yield probe_indices + probes.start, candidates - base_offsets[probe_indices]


def _probe_ranges(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's probe range: low-block rows probe later rows in their tile's high block."""
    starts = group_starts(tiles, _TILE_KEYS)
    sizes = np.diff(starts, append=tiles.num_rows)
    block, low, high = (
        tiles[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    end = np.repeat(starts + sizes, sizes)
    high_block_sizes = np.repeat(
        np.add.reduceat(block == high, starts, dtype=np.int64), sizes
    )
    first = np.maximum(np.arange(tiles.num_rows) + 1, end - high_block_sizes)
    return np.where(block == low, first, end), end


def _build_posting_lists(
    tiles: pa.Table, position: int, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices sorted by the byte at ``position``, and each probe's start and length."""
    num_rows = tiles.num_rows
    list_keys = ((tiles["fingerprint"].to_numpy() >> (8 * position)) & 0xFF) * num_rows
    index = np.sort(list_keys + np.arange(num_rows))
    starts = np.searchsorted(index, list_keys + first)
    is_after_key = tiles["positions"].to_numpy() < (1 << position)
    return (
        index % num_rows,
        starts,
        (np.searchsorted(index, list_keys + end) - starts) * is_after_key,
    )
