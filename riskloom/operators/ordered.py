"""Running totals and ranks within groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid this, rows are first
split into *slices*: contiguous ranges of the sort order with similar row counts. Windows then run
per group and slice, and only one subtotal per slice is combined across slices. Slicing affects
how the work is distributed, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.storage import cut_lineage

SLICE = "_slice"

# Using several slices per shuffle partition reduces skew from hash partitioning.
SLICES_PER_PARTITION = 4

SKETCHING_TASKS = 32


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices, proportional to the configured shuffle partition count."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return SLICES_PER_PARTITION * int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )


def approx_slice_bounds(df: DataFrame, value: Column, num_slices: int) -> list[float]:
    """Return ascending bounds that split the rows into similarly sized slices to balance work.

    Quantile sketches are merged in one task. Large inputs are therefore downsampled to about
    ``SKETCHING_TASKS`` partitions of data, which bounds the merge cost for any table size.
    """
    values = df.select(value.alias("value"))
    if (num_partitions := values.rdd.getNumPartitions()) > SKETCHING_TASKS:
        values = values.sample(SKETCHING_TASKS / num_partitions, seed=0).repartition(
            SKETCHING_TASKS
        )
    quantiles = [i / num_slices for i in range(1, num_slices)]
    return (
        values.approxQuantile("value", quantiles, min(0.5 / num_slices, 0.01))
        if quantiles
        else []
    )


@dataclass(frozen=True)
class ValueSlices:
    """Quantile-based slices of a numeric column. Dense value ranges get narrower slices."""

    edges: tuple[float, ...]

    @classmethod
    def learn(cls, df: DataFrame, column: str) -> "ValueSlices":
        """Fit slice bounds to a column of finite numbers in a single scan."""
        edges = approx_slice_bounds(df, F.col(column), slice_count(df.sparkSession))
        return cls(tuple(sorted(set(edges))) or (0.0,))

    def assign(self, df: DataFrame, column: str, output: str = SLICE) -> DataFrame:
        """Add the slice index of each value in ``column`` as ``output``."""
        splits = [-math.inf, *self.edges, math.inf]
        return Bucketizer(splits=splits, inputCol=column, outputCol=output).transform(
            df
        )


def slice_uniform(df: DataFrame, column: str) -> DataFrame:
    """Assign equal-width slices to a column uniformly distributed on [0, 1), without a scan."""
    return df.withColumn(SLICE, F.floor(F.col(column) * slice_count(df.sparkSession)))


def slice_sorted(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Assign slices by range partitioning. Checkpointing keeps the sampled bounds stable."""
    return cut_lineage(
        df.repartitionByRange(*order_cols).withColumn(SLICE, F.spark_partition_id())
    )


def running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive running sum and the total of each weight column within each group.

    The new columns are ``<weight>_before`` and ``<weight>_total``. An offset row with the sum of
    all preceding slices is prepended to each slice, so one window gives the result without a join.
    """
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    running_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced_df.groupBy(*group_cols, SLICE)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *group_cols,
            SLICE,
            F.lit(True).alias("_opening"),
            *(
                (F.sum(name).over(running_slice_window) - F.col(name)).alias(name)
                for name in weight_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weight_cols
            ),
        )
    )
    running_row_window = (
        Window.partitionBy(SLICE, *group_cols)
        .orderBy(F.asc_nulls_last("_opening"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {}
    for weight in weight_cols:
        sums[f"{weight}_before"] = F.sum(weight).over(running_row_window) - F.col(
            weight
        )
        sums[f"{weight}_total"] = F.first(f"{weight}_total").over(running_row_window)
    # toDF assigns new expression IDs, which lets Spark reuse the shuffle on both sides of the union.
    return (
        sliced_df.toDF(*sliced_df.columns)
        .unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns(sums)
        .filter(F.isnull("_opening"))
        .drop("_opening", SLICE)
    )


def with_position(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``order_cols``."""
    numbered_df = running_totals(
        sliced_df.withColumn("_row", F.lit(1)), group_cols, order_cols, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_before", name).drop("_row", "_row_total")
