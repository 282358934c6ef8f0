"""Reproducible splits, cross-validation folds and permutations.

All random values are derived from the row's key, so results do not depend on row order, file
layout, cluster size or task retries.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.fields import TEST, TRAIN, VALIDATION
from riskloom.functions.randomness import keyed_uniform
from riskloom.operators.ordered import SLICE, slice_uniform

SPLIT_SEED = 42
FOLD_SEED = 11
FOLDS = 3
ROWS_PER_RING = 10_000


def with_split(
    facts: DataFrame,
    key_col: str,
    seed: int = SPLIT_SEED,
    train_fraction: float = 0.7,
    validation_fraction: float = 0.15,
) -> DataFrame:
    """Add ``split``: train, validation or test for labelled rows and null for unlabelled rows.

    Split probabilities are the same for each label. The assignment ignores the label's value, so
    correcting a decision never moves an application from test to train. No shuffle is needed.
    """
    if (
        min(train_fraction, validation_fraction) < 0
        or train_fraction + validation_fraction > 1
    ):
        raise ValueError(
            "The train and validation shares must not be negative or exceed 1 in sum."
        )
    rand = keyed_uniform("split", seed, key_col)
    split = (
        F.when(F.isnull("target"), None)
        .when(rand < train_fraction, TRAIN)
        .when(rand < train_fraction + validation_fraction, VALIDATION)
        .otherwise(TEST)
    )
    return facts.withColumn("split", split)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that `with_split` assigned to any of the given splits."""
    return df.filter(F.col("split").isin(*splits))


def with_folds(
    labelled_df: DataFrame, key_col: str, num_folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add ``cv_fold``: stratified random folds whose sizes differ by at most one row per label.

    Each label's rows are ordered by their random value and divided into contiguous ranges, largest
    first, for folds 1, 2, ..., 0. Only the boundary rows need to be found. Every row is then
    assigned by comparing it with them, so the full table is neither sorted nor shuffled.
    """
    rand = keyed_uniform("fold", seed, key_col)
    sort_keys = labelled_df.select(
        "target", rand.alias("draw"), F.col(key_col).alias("key")
    )
    range_index = F.lit(0)
    for bound in _fold_boundary_rows(slice_uniform(sort_keys, "draw"), num_folds):
        is_at_or_after = (rand > bound.draw) | (
            (rand == bound.draw) & (F.col(key_col) >= bound.key)
        )
        range_index += ((F.col("target") == bound.target) & is_at_or_after).cast("int")
    return labelled_df.withColumn("cv_fold", (range_index + 1) % num_folds)


def with_donor(
    df: DataFrame, key_col: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add ``donor``, a struct of ``columns`` from a random row, using each row exactly once.

    Rows are assigned to random buckets of bounded size, and values are shifted cyclically by one
    row within each bucket. This permutes the whole table with one shuffle and no row numbering.
    """
    num_buckets = max(1, df.count() // ROWS_PER_RING)
    rand = keyed_uniform("donor", seed, key_col)
    window = Window.partitionBy("_ring").orderBy("_draw", key_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    donor = F.coalesce(
        F.lead("_own").over(window), F.first("_own").over(running_window)
    )
    bucketed_df = df.withColumns(
        {
            "_draw": rand,
            "_ring": F.floor(rand * num_buckets),
            "_own": F.struct(*columns),
        }
    )
    # Read the row's original values back from the struct to avoid shuffling them twice.
    original_cols = (f"_own.{name}" if name in columns else name for name in df.columns)
    return bucketed_df.select(*original_cols, donor.alias("donor"))


def _fold_boundary_rows(sliced_df: DataFrame, num_folds: int) -> list[Row]:
    """Collect the first row after each fold boundary per label, sorting only their slices."""
    slice_sizes = sorted(sliced_df.groupBy("target", SLICE).count().collect())
    in_boundary_slice = is_boundary = F.lit(False)
    for target, rows in groupby(slice_sizes, lambda row: row.target):
        _, slices, counts = zip(*rows, strict=True)
        *offsets, total = accumulate(counts, initial=0)
        bounds = (
            total // num_folds * i + min(total % num_folds, i)
            for i in range(1, num_folds)
        )
        for bound in bounds:
            index = bisect_right(offsets, bound) - 1
            in_slice = (F.col("target") == target) & (F.col(SLICE) == slices[index])
            in_boundary_slice |= in_slice
            is_boundary |= in_slice & (F.col("place") == bound - offsets[index])
    position = (
        F.row_number().over(Window.partitionBy("target", SLICE).orderBy("draw", "key"))
        - 1
    )
    return (
        sliced_df.filter(in_boundary_slice)
        .withColumn("place", position)
        .filter(is_boundary)
        .collect()
    )
