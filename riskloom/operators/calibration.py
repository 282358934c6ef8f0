"""Reliability curves and isotonic calibration of predicted probabilities."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.decisions import probability_band
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordered import SLICE, ValueSlices
from riskloom.operators.ranking import score_counts
from riskloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_reliability_curve(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute mean probability, observed approval rate and Brier score in ten equal-width bands."""
    probability = F.col("probability")
    target = F.col("target")
    return scores_df.groupBy(*group_cols, probability_band().alias("band")).agg(
        F.count("*").alias("records"),
        F.avg(probability).alias("mean_probability"),
        F.avg(target).alias("observed_rate"),
        F.avg((probability - target) * (probability - target)).alias("brier_score"),
    )


def calibrate(
    scores_df: DataFrame, calibration_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_probability`` from a per-group isotonic regression on ``calibration_df``.

    The fit interpolates linearly between observed probabilities and is constant outside their
    range. Scores in groups without a fit are dropped. The group columns must not be null.
    """
    slices = ValueSlices.learn(calibration_df, "probability")
    segments_df = _interpolation_segments(
        fit_isotonic_blocks(calibration_df, group_cols, slices), group_cols
    )
    # Explode each segment over the slices that it overlaps to turn the range join into an equi-join.
    spans_df = slices.assign(
        slices.assign(segments_df, "start", "_first"), "end", "_last"
    )
    overlapping_slice = F.explode(
        F.sequence(F.col("_first").cast("int"), F.col("_last").cast("int"))
    )
    lookup_df = spans_df.select(*segments_df.columns, overlapping_slice.alias(SLICE))
    sliced_df = slices.assign(scores_df, "probability").withColumn(
        SLICE, F.col(SLICE).cast("int")
    )

    probability = F.col("probability")
    high = F.col("high")
    level = F.col("level")
    fraction = F.when(
        probability > high, (probability - high) / (F.col("end") - high)
    ).otherwise(0)
    calibrated = F.least(level + fraction * (F.col("next_level") - level), "next_level")
    return (
        join_lookup(sliced_df, lookup_df, [*group_cols, SLICE])
        .where((F.col("start") <= probability) & (probability < F.col("end")))
        .select(*scores_df.columns, calibrated.alias("calibrated_probability"))
    )


def fit_isotonic_blocks(
    scores_df: DataFrame, group_cols: Sequence[str], slices: ValueSlices
) -> DataFrame:
    """Fit an isotonic regression per group and return its score blocks from ``low`` to ``high``.

    A block's fitted value is ``positives / records`` and strictly increases from block to block.
    Adjacent violators can be pooled in any order, so each slice is pooled independently as it
    streams through a task. Only the few remaining blocks are shuffled and merged per group.
    """
    group_cols, slice_keys = list(group_cols), [*group_cols, SLICE]
    points_df = score_counts(scores_df, group_cols, slices=slices).select(
        *slice_keys,
        F.col("probability").alias("low"),
        F.col("probability").alias("high"),
        "positives",
        (F.col("positives") + F.col("negatives")).alias("records"),
    )

    def pool_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = []
        for batch in batches:
            blocks = _pool_adjacent_violators(
                pd.concat([*carryover, batch]), slice_keys
            )
            in_last_slice = (blocks[slice_keys] == blocks[slice_keys].iloc[-1]).all(
                axis=1
            )
            carryover = [blocks[in_last_slice]]
            yield blocks[~in_last_slice]
        yield from carryover

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        return _pool_adjacent_violators(blocks.sort_values("low"), group_cols)

    return (
        points_df.repartition(*slice_keys)
        .sortWithinPartitions(*slice_keys, "low")
        .mapInPandas(pool_slices, points_df.schema)
        .groupBy(*group_cols)
        .applyInPandas(pool_group, points_df.schema)
        .drop(SLICE)
    )


def _pool_adjacent_violators(blocks: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Pool adjacent violators (PAVA) in sorted blocks, separately for each group of ``keys``."""
    group_ids = blocks.groupby(keys, sort=False).ngroup().to_numpy()
    positives = blocks["positives"].to_numpy()
    records = blocks["records"].to_numpy()
    first_rows = np.arange(len(blocks))
    while True:
        is_boundary = (np.diff(positives / records) > 0) | (np.diff(group_ids) != 0)
        if is_boundary.all():
            break
        starts = np.flatnonzero(np.append(True, is_boundary))
        positives = np.add.reduceat(positives, starts)
        records = np.add.reduceat(records, starts)
        first_rows = first_rows[starts]
        group_ids = group_ids[starts]
    last_rows = np.append(first_rows[1:], len(blocks)) - 1
    upper_bounds = blocks["high"].to_numpy()[last_rows]
    return blocks.iloc[first_rows].assign(
        high=upper_bounds, positives=positives, records=records
    )


def _interpolation_segments(
    blocks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build contiguous interpolation segments that cover all possible scores.

    Each segment is constant up to its block's ``high``, then rises linearly to the next block.
    """
    window = Window.partitionBy(*group_cols).orderBy("low")
    level = F.col("positives") / F.col("records")
    return blocks_df.select(
        *group_cols,
        F.when(F.row_number().over(window) > 1, F.col("low"))
        .otherwise(-math.inf)
        .alias("start"),
        "high",
        F.lead("low", 1, math.inf).over(window).alias("end"),
        level.alias("level"),
        F.coalesce(F.lead(level).over(window), level).alias("next_level"),
    )
