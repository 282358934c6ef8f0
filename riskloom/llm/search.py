"""Exact top-k search by inner product, with block-max pruning.

Candidates are split into blocks of consecutive ids, and each block stores the minimum and maximum
weight per dimension. These give an upper bound on the score of any row in the block, so a query
scans blocks in descending order of their bounds and terminates early.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.storage import cut_lineage

_HITS_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``weights``, computed as floor(scale * x) for each x in ``embedding``.

    Rows whose vector is null or contains a null, NaN or infinite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    valid = embeddings.filter(F.forall(values, lambda x: F.abs(x) < math.inf))
    weights = F.transform(values, lambda x: F.floor(x * scale))
    return valid.select("vec_id", weights.alias("weights"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_size: int = 16,
    candidates_per_task: int = 16_384,
    queries_per_task: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and integer ``weights``. A candidate with the query's own id is
    skipped, and ties go to the smaller id. Nothing is broadcast: each query group is cogrouped with
    each candidate shard in one task, which emits at most ``k`` rows per query.

    Rows with a null id, vector or weight are dropped, and other columns are ignored. Shorter
    vectors are zero-padded, and scores are clamped to the bigint range. Duplicate candidates each
    take a rank. Duplicate queries are deduplicated, and different query vectors that share an id
    are ranked separately.
    """

    def search_cogroup(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_batch, shard, k, block_size)

    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    num_groups = max(1, math.ceil(queries.count() / queries_per_task))
    num_shards = max(1, math.ceil(candidates.count() / candidates_per_task))
    keyed_queries = queries.select(
        "*",
        _shard_id(num_groups).alias("group"),
        _explode_shard_ids(num_shards).alias("shard"),
    )
    keyed_candidates = candidates.select(
        "*",
        _explode_shard_ids(num_groups).alias("group"),
        _shard_id(num_shards).alias("shard"),
    )
    # Task cost is queries times candidates, so don't let Spark size the partitions by bytes.
    num_partitions = min(
        num_groups * num_shards,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = [
        df.repartition(num_partitions, "group", "shard")
        for df in (keyed_queries, keyed_candidates)
    ]
    cogrouped = (
        partitioned[0]
        .groupBy("group", "shard")
        .cogroup(partitioned[1].groupBy("group", "shard"))
    )
    window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = cogrouped.applyInArrow(search_cogroup, _HITS_SCHEMA).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class BlockIndex:
    """Block-max index of a candidate shard, with a forward index and min/max weights per block."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        row_indices = np.argsort(ids, kind="stable")
        # Pad the last block with its final row so its min and max weights are unchanged.
        blocks = np.pad(
            row_indices, (0, -len(row_indices) % block_size), "edge"
        ).reshape(-1, block_size)
        self._is_real = np.arange(blocks.size).reshape(blocks.shape) < len(row_indices)
        self._ids = ids[blocks]
        self._forward = weights[blocks]
        self._highest, self._lowest = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, scanning blocks in batches that double in size."""
        bounds = self._highest @ np.maximum(query, 0) + self._lowest @ np.minimum(
            query, 0
        )
        pending = np.argsort(-bounds, kind="stable")
        ids, scores = self._ids[:0, 0], bounds[:0]
        kth_score, batch_size = -math.inf, 1
        # A block whose bound equals the kth score may still win the tie-break on id.
        while len(pending := pending[bounds[pending] >= kth_score]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_scores = self._forward[batch] @ query
            batch_ids = self._ids[batch]
            is_eligible = (
                self._is_real[batch]
                & (batch_ids != query_id)
                & (batch_scores >= kth_score)
            )
            ids = np.append(ids, batch_ids[is_eligible])
            scores = np.append(scores, batch_scores[is_eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            kth_score = scores[-1] if len(scores) == k else kth_score
            self.blocks_scored += len(batch)
            batch_size *= 2
        return ids, scores


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")
    )
    valid = typed.filter(F.col("vec_id").isNotNull() & F.forall("weights", F.isnotnull))
    deduplicated = valid.groupBy("vec_id", "weights").agg(F.count("*").alias("copies"))
    return cut_lineage(
        deduplicated.withColumn("variant", F.xxhash64("vec_id", "weights"))
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod("variant", F.lit(num_shards)).cast("int")


def _explode_shard_ids(num_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))


def _search_shard(
    query_batch: pa.Table, shard: pa.Table, k: int, block_size: int
) -> pa.Table:
    hits = {"query_id": [], "variant": [], "vec_id": [], "score": []}
    if query_batch.num_rows and shard.num_rows and k > 0:
        queries, weights = _build_exact_matrices(
            query_batch["weights"], shard["weights"]
        )
        row_indices = np.repeat(
            np.arange(shard.num_rows), np.minimum(shard["copies"].to_numpy(), k)
        )
        index = BlockIndex(
            shard["vec_id"].to_numpy()[row_indices], weights[row_indices], block_size
        )
        keys = zip(
            query_batch["vec_id"].to_pylist(),
            query_batch["variant"].to_pylist(),
            strict=True,
        )
        for query, (query_id, variant) in zip(queries, keys, strict=True):
            ids, scores = index.search(query, query_id, k)
            hits["query_id"] += [query_id] * len(ids)
            hits["variant"] += [variant] * len(ids)
            hits["vec_id"] += ids.tolist()
            hits["score"] += [
                min(max(int(score), -(2**63)), 2**63 - 1) for score in scores
            ]
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in hits.items()}
    )


def _build_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build query and candidate matrices over shared dimensions, in the fastest exact dtype."""
    num_dims = max(
        1, min(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    )
    padded = (
        pc.list_slice(column, 0, num_dims, return_fixed_size_list=True)
        for column in columns
    )
    matrices = [
        pc.list_flatten(column).fill_null(0).to_numpy().reshape(-1, num_dims)
        for column in padded
    ]
    query_max, candidate_max = (
        np.abs(matrix.astype(np.float64)).max(axis=0) + 1 for matrix in matrices
    )
    score_bound = query_max @ candidate_max
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
