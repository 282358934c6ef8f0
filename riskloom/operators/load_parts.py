"""Shuffle load test that repartitions the replicated scaling workloads into a few partitions.

Rows are serialised as compressed Arrow batches, which take a fraction of Spark's 36 bytes per row.
Every copy of a batch is shuffled, then deserialised and aggregated by the receiving task.
"""

import logging
import math
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.scaling import COPIES, replicate
from riskloom.session import temporary_settings
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df
from riskloom.workers import register_pickle_by_value

log = logging.getLogger(__name__)

ROWS_PER_BATCH = 1_000_000

# Approximate bytes per shuffle round. Shuffle files are cleaned up between rounds.
BYTES_PER_WAVE = 512 * 1024 * 1024

# Approximate upper bound on the shuffle read size per task.
BYTES_PER_TASK = 64 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NO_TARGET = -1

_TOTALS_SCHEMA = (
    "part_rows bigint, approved_rows bigint, rejected_rows bigint, income_sum double"
)
_PARTITION_STATS_SCHEMA = (
    "scaling_type string, resource_level int, part_no int, copies int, rows_processed bigint, "
    f"{_TOTALS_SCHEMA}, elapsed_seconds double"
)
_EMPTY_PARTITION_TOTALS = (0, 0, 0, 0.0)


def measure_partition_balance(facts: DataFrame, key: str) -> DataFrame:
    """Shuffle each workload in turn into ``resource_level`` partitions and return their totals.

    Empty partitions are included. ``elapsed_seconds`` covers the whole workload, including the
    shuffle.
    """
    spark = facts.sparkSession
    packed_df = cut_lineage(pack_rows(facts, key))
    packed_bytes = packed_df.agg(F.sum(F.octet_length("parcel"))).first()[0] or 1
    copies_per_round = max(1, BYTES_PER_WAVE // packed_bytes)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        packed_bytes * copies_per_round // BYTES_PER_TASK,
    )

    def run_shuffle(num_copies: int, level: int) -> list[tuple]:
        partition_subtotals = [[_EMPTY_PARTITION_TOTALS] for _ in range(level)]
        for offset in range(0, num_copies, copies_per_round):
            round_df = packed_df.withColumn("draw", F.col("draw") + offset)
            with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
                totals = compute_partition_totals(
                    round_df,
                    min(copies_per_round, num_copies - offset),
                    level,
                    num_tasks,
                )
                for partition_id, *metrics in totals.collect():
                    partition_subtotals[partition_id].append(metrics)
        return [
            tuple(map(sum, zip(*subtotals, strict=True)))
            for subtotals in partition_subtotals
        ]

    partition_stats = []
    for scaling_type, copies_by_level in COPIES.items():
        for level, num_copies in copies_by_level.items():
            start_time = time.perf_counter()
            partition_totals = run_shuffle(num_copies, level)
            elapsed_seconds = time.perf_counter() - start_time
            log.info(
                "%s load at level %d: elapsed_seconds=%.3f",
                scaling_type,
                level,
                elapsed_seconds,
            )
            rows_processed = sum(row_count for row_count, *_ in partition_totals)
            partition_stats += [
                (
                    scaling_type,
                    level,
                    partition_id,
                    num_copies,
                    rows_processed,
                    *metrics,
                    elapsed_seconds,
                )
                for partition_id, metrics in enumerate(partition_totals)
            ]
    return create_local_df(spark, partition_stats, _PARTITION_STATS_SCHEMA)


def pack_rows(facts: DataFrame, key: str) -> DataFrame:
    """Hash rows into buckets by key and serialise each bucket's labels and incomes with Arrow.

    ``draw`` is the bucket ID and ``parcel`` is the serialised batch. The bucket count is a
    multiple of every resource level, so buckets divide evenly among partitions.
    """
    levels_lcm = math.lcm(
        *(level for copies_by_level in COPIES.values() for level in copies_by_level)
    )
    num_buckets = levels_lcm * max(
        1, math.ceil(facts.count() / ROWS_PER_BATCH / levels_lcm)
    )
    projected_df = facts.select(
        F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int").alias("draw"),
        F.coalesce("target", F.lit(_NO_TARGET)).cast("tinyint").alias("target"),
        F.coalesce("a15", F.lit(0.0)).alias("income"),
    )
    by_bucket = projected_df.repartitionById(num_buckets, "draw").groupBy("draw")
    return by_bucket.applyInArrow(_serialize_batch, "draw int, parcel binary")


def compute_partition_totals(
    packed_df: DataFrame, num_copies: int, num_partitions: int, num_tasks: int
) -> DataFrame:
    """Replicate and shuffle the output of `pack_rows`, then aggregate per logical partition.

    A logical partition can span several tasks, so the partition count does not limit parallelism.
    Copies are assigned to tasks round-robin, starting from ``draw``, which keeps the assignment
    deterministic across task retries.
    """
    num_shuffle_partitions = num_partitions * math.ceil(num_tasks / num_partitions)
    shuffle_key = ((F.col("draw") + F.col("copy_no")) % num_shuffle_partitions).alias(
        "lane"
    )
    shuffled_df = (
        replicate(packed_df, num_copies)
        .select("parcel", shuffle_key)
        .repartitionById(num_shuffle_partitions, "lane")
    )
    task_totals = shuffled_df.mapInArrow(
        _aggregate_batches, f"lane bigint, {_TOTALS_SCHEMA}"
    )
    sums = (F.sum(name).alias(name) for name in task_totals.columns[1:])
    return task_totals.groupBy(
        (F.col("lane") % num_partitions).cast("int").alias("part_no")
    ).agg(*sums)


def _serialize_batch(rows: pa.Table) -> pa.Table:
    # Sort to improve compression.
    sorted_table = rows.drop_columns("draw").sort_by(
        [("target", "ascending"), ("income", "ascending")]
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, sorted_table.schema, options=options) as writer:
        writer.write_table(sorted_table)
    return pa.table(
        {"draw": rows["draw"][:1], "parcel": [sink.getvalue().to_pybytes()]}
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    totals = {"part_rows": 0, "approved_rows": 0, "rejected_rows": 0, "income_sum": 0.0}
    for batch in batches:
        for payload in batch["parcel"]:
            for decoded_batch in pa.ipc.open_stream(
                payload.as_buffer(), options=options
            ):
                target = decoded_batch["target"].to_numpy()
                totals["part_rows"] += len(target)
                totals["approved_rows"] += np.count_nonzero(target == 1)
                totals["rejected_rows"] += np.count_nonzero(target == 0)
                totals["income_sum"] += decoded_batch["income"].to_numpy().sum()
    yield pa.RecordBatch.from_pylist(
        [{"lane": TaskContext.get().partitionId(), **totals}]
    )


register_pickle_by_value(__name__)
