"""Parallelism helpers for repartitioning small inputs and running Spark jobs concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def spread(df: DataFrame, cores_per_split: int = 2) -> DataFrame:
    """Repartition a scan that has too few splits for expensive per-row processing downstream.

    An input with at least one split per ``cores_per_split`` cores is returned unchanged, so large
    tables never incur an extra shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = cores_per_split * df.rdd.getNumPartitions() >= num_cores
    return df if has_enough_partitions else df.repartition(num_cores)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item concurrently, running Spark jobs in the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    Executors then need numpy, pandas and pyarrow, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
