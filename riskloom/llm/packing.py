"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import expand_ranges
from riskloom.sources.storage import cut_lineage

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = (
    "doc_id bigint, document_tokens bigint, copy bigint, token_start bigint, n_tokens bigint, "
    "sequence_id bigint, sequence_offset bigint, sequence_length bigint, sequence_tokens bigint"
)
_COPIES_PER_ROW = 1024


def sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 256,
    model_width: int = 4096,
) -> dict[int, float]:
    """Estimate the training cost of one sequence of each length, in token equivalents.

    Each sequence has a fixed overhead, and attention adds a term that is quadratic in its length.
    """
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    chunks_per_task: int = 16_384,
) -> DataFrame:
    """Pack documents with ``doc_id`` and ``n_tokens`` into sequences, returning one row per chunk.

    The keys of ``costs`` are the allowed sequence lengths. Only documents that exceed the maximum
    are split, into full-length chunks and a remainder. A chunk covers ``n_tokens`` tokens from
    ``token_start`` in its document and is placed at ``sequence_offset`` in ``sequence_id``. That
    sequence has a capacity of ``sequence_length`` tokens, of which ``sequence_tokens`` are used.

    Chunks are hash-partitioned into shards of about ``chunks_per_task``, each of which wastes
    little more than its last sequence. The result is independent of the input partitioning.

    A document with a null, zero or negative count gets one row with 0 tokens and no sequence.
    Rows with duplicate ids, including null, are all packed; ``document_tokens`` and ``copy``
    distinguish them. Equal-sized chunks are placed in id order. Other columns are ignored.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("There must be a permitted length, and all must be positive.")
    max_length = max(costs)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs)

    total = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("total")
    sizes_df = documents.select(F.col("doc_id").cast("bigint"), total)
    copy_counts_df = sizes_df.groupBy("doc_id", "total").agg(
        F.count("*").alias("copies")
    )
    copy_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_ROW))
    token_starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    chunks_df = cut_lineage(
        copy_counts_df.withColumn("copy", F.explode(copy_starts))
        .withColumn(
            "copies", F.least(F.col("copies") - F.col("copy"), F.lit(_COPIES_PER_ROW))
        )
        .withColumn("token_start", F.explode(token_starts))
        .withColumn(
            "n_tokens",
            F.least(F.col("total") - F.col("token_start"), F.lit(max_length)),
        )
    )
    num_shards = math.ceil(
        (chunks_df.agg(F.sum("copies")).first()[0] or 1) / chunks_per_task
    )
    shard = F.pmod(
        F.xxhash64("doc_id", "total", "copy", "token_start"), F.lit(num_shards)
    )
    return (
        chunks_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack, _PLACEMENT_SCHEMA)
    )


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pack items into bins, returning (bin, offset) per item and (length, load) per bin.

    ``sizes`` must be in descending order. Each item goes into the bin with the tightest fit. If
    none fits, a new bin is opened at the length with the lowest cost per token, counting only the
    tokens that the remaining items could fill. Finally, each bin shrinks to the cheapest length
    that holds its load.
    """
    placements, loads = [], []
    free_capacities = []
    bins_by_capacity = defaultdict(list)
    remaining = sum(sizes)
    for size in sizes:
        if (index := bisect_left(free_capacities, size)) < len(free_capacities):
            capacity = free_capacities[index]
            bin_id = bins_by_capacity[capacity].pop()
            if not bins_by_capacity[capacity]:
                del free_capacities[index]
        else:
            _, capacity = min(
                (costs[n] / min(n, remaining), n) for n in costs if n >= size
            )
            bin_id = len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        remaining -= size
        if capacity := capacity - size:
            if not bins_by_capacity[capacity]:
                insort(free_capacities, capacity)
            bins_by_capacity[capacity].append(bin_id)
    return placements, [
        (min((costs[n], n) for n in costs if n >= load)[1], load) for load in loads
    ]


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "total", "copy", "token_start")
    ]
    sorted_shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    copies = sorted_shard["copies"].to_numpy()
    chunks = sorted_shard.take(np.repeat(np.arange(sorted_shard.num_rows), copies))
    placements, bins = best_fit_decreasing(
        [size for size in chunks["n_tokens"].to_pylist() if size], costs
    )
    first_sequence_id = shard["shard"][0].as_py() << 32

    def pad_with_nulls(values: list[int]) -> pa.Array:
        return pa.array(
            values + [None] * (chunks.num_rows - len(placements)), pa.int64()
        )

    return pa.table(
        {
            "doc_id": chunks["doc_id"],
            "document_tokens": chunks["total"],
            "copy": expand_ranges(sorted_shard["copy"].to_numpy(), copies),
            "token_start": chunks["token_start"],
            "n_tokens": chunks["n_tokens"],
            "sequence_id": pad_with_nulls(
                [first_sequence_id + bin_id for bin_id, _ in placements]
            ),
            "sequence_offset": pad_with_nulls([offset for _, offset in placements]),
            "sequence_length": pad_with_nulls(
                [bins[bin_id][0] for bin_id, _ in placements]
            ),
            "sequence_tokens": pad_with_nulls(
                [bins[bin_id][1] for bin_id, _ in placements]
            ),
        }
    )
