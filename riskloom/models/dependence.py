"""Partial dependence of tree ensembles: the mean prediction with one field fixed across all rows.

Rows are not duplicated per grid value. A row with one field replaced reaches a leaf if the grid
value satisfies that field's splits on the path and the row satisfies all the others, so a single
traversal of each tree covers every grid value of every field.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS, NUMERIC_FIELDS
from riskloom.functions.decisions import sigmoid
from riskloom.functions.reshaping import unpivot_fields
from riskloom.models.algorithms import BOOSTING, FOREST
from riskloom.models.tree_branches import iter_tree_batches
from riskloom.models.tree_tables import (
    FieldBatch,
    Tree,
    accumulate_array,
    matrix_to_list_array,
    iter_tree_chunks,
)
from riskloom.operators.quantiles import quantile, value_distribution
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df
from riskloom.workers import register_pickle_by_value, run_concurrently

register_pickle_by_value(__name__)

DECILES = 10

# Each row holds one boosted sum per grid value. Larger grids are split across multiple scans.
SETTINGS_PER_SCAN = 256

_MEANS_SCHEMA = "field string, set_number double, set_category string, forest_mean double, boosted_mean double"


class GridValue(NamedTuple):
    """A value to substitute for a field; setting neither number nor category means missing."""

    field: str
    number: float | None = None
    category: str | None = None


class _GridBatch(NamedTuple):
    """Grid values as a batch that trees can evaluate, with the indices belonging to each field."""

    values: FieldBatch
    own: dict[str, np.ndarray]


def compute_partial_dependence(facts_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Compute the exact ``forest_mean`` and ``boosted_mean`` over all facts for each grid value.

    The grid covers each numeric field's deciles, each category code used in a split, and a missing
    value for every field. A model without trees has null means, and empty facts produce no rows.
    """
    spark = facts_df.sparkSession
    inputs_df = facts_df.select(*INPUT_FIELDS)
    means = []
    settings = [] if inputs_df.isEmpty() else _settings(inputs_df, nodes_df)
    for start in range(0, len(settings), SETTINGS_PER_SCAN):
        means += _mean_predictions(
            inputs_df, nodes_df, settings[start : start + SETTINGS_PER_SCAN]
        )
    return create_local_df(spark, means, _MEANS_SCHEMA)


def _settings(inputs_df: DataFrame, nodes_df: DataFrame) -> list[GridValue]:
    distribution_df = value_distribution(
        inputs_df.select(unpivot_fields(NUMERIC_FIELDS, "value")), ["field"]
    )
    deciles_df = distribution_df.groupBy("field").agg(
        F.array(*(quantile(decile, DECILES) for decile in range(1, DECILES)))
    )
    splits_df = nodes_df.filter(F.col("feature").isin(*CATEGORICAL_FIELDS))
    codes_df = (
        splits_df.select("feature", F.explode("left_categories")).dropna().distinct()
    )
    deciles, codes = run_concurrently(
        inputs_df.sparkSession, deciles_df.collect, codes_df.collect
    )
    return [
        *(GridValue(field) for field in INPUT_FIELDS),
        *(
            GridValue(field, value + 0.0)
            for field, values in deciles
            for value in set(values)
        ),
        *(GridValue(field, category=code) for field, code in codes),
    ]


def _mean_predictions(
    inputs_df: DataFrame, nodes_df: DataFrame, settings: list[GridValue]
) -> list[tuple]:
    forest, boosted = run_concurrently(
        inputs_df.sparkSession,
        lambda: _forest_means(
            inputs_df, nodes_df.filter(F.col("model") == FOREST.name), settings
        ),
        lambda: _boosted_means(
            inputs_df, nodes_df.filter(F.col("model") == BOOSTING.name), settings
        ),
    )
    return [
        (*setting, forest.get(i), boosted.get(i)) for i, setting in enumerate(settings)
    ]


def _forest_means(
    inputs_df: DataFrame, nodes_df: DataFrame, settings: list[GridValue]
) -> dict[int, float]:
    """Return the mean forest prediction per grid value; averaging trees needs only leaf counts."""
    total, tree_count = np.zeros(len(settings)), 0
    for trees in iter_tree_chunks(nodes_df):
        sums_df = _sum_tree_predictions(inputs_df, trees, settings).select(
            "records", F.posexplode("sums")
        )
        for i, mean in (
            sums_df.groupBy("pos").agg(F.sum("col") / F.sum("records")).collect()
        ):
            total[i] += mean
        tree_count += len(trees)
    return dict(enumerate(total / tree_count)) if tree_count else {}


def _sum_tree_predictions(
    inputs_df: DataFrame, trees: list[Tree], settings: list[GridValue]
) -> DataFrame:
    """Sum the tree predictions per partition and grid value.

    Each task counts its rows by split outcome, then evaluates each grid value once.
    """
    set_values = _build_grid_batch(settings)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, row_count = np.zeros(len(settings)), 0

        def iter_and_count_rows() -> Iterator[pa.RecordBatch]:
            nonlocal row_count
            for batch in batches:
                row_count += len(batch)
                yield batch

        for counts in iter_tree_batches(iter_and_count_rows(), trees):
            sums += counts.total(counts.batch.walk(counts.tree))
            for grid_indices, row_mask, delta in _changes(
                counts.batch, [counts.tree], set_values
            ):
                sums[grid_indices] += delta * counts.count(row_mask)
        yield pa.record_batch({"records": [row_count], "sums": [sums]})

    return inputs_df.mapInArrow(sum_partition, "records bigint, sums array<double>")


def _boosted_means(
    df: DataFrame, nodes_df: DataFrame, settings: list[GridValue]
) -> dict[int, float]:
    """Return the mean boosted probability per grid value.

    The probability is not linear in the trees, so every row needs its own sum per grid value.
    """
    representatives = _find_equivalent_grid_values(nodes_df, settings)
    distinct_values = list(dict.fromkeys(representatives))
    for chunk_index, trees in enumerate(iter_tree_chunks(nodes_df)):
        df = cut_lineage(df) if chunk_index else df
        df = df.withColumn(
            "sums", accumulate_array(df, "sums", _row_sums(trees, distinct_values))
        )
    if "sums" not in df.columns:
        return {}
    by_grid_value = df.select(F.posexplode_outer("sums")).groupBy("pos")
    means = dict(by_grid_value.agg(F.avg(sigmoid(2 * F.col("col")))).collect())
    return {
        i: means[distinct_values.index(value)]
        for i, value in enumerate(representatives)
    }


def _find_equivalent_grid_values(
    nodes_df: DataFrame, settings: list[GridValue]
) -> list[GridValue]:
    """Map each grid value to the first one of its field with the same outcome at every split."""
    values, indices_by_field = _build_grid_batch(settings)
    representatives = [indices_by_field[setting.field][0] for setting in settings]
    for trees in iter_tree_chunks(nodes_df):
        for split in (node for tree in trees for node in tree.values() if node.feature):
            outcomes, first_seen = values.cases([split]), {}
            for i in indices_by_field[split.feature]:
                representatives[i] = first_seen.setdefault(
                    (representatives[i], outcomes[i]), i
                )
    return [settings[i] for i in representatives]


def _row_sums(trees: list[Tree], settings: list[GridValue]) -> Column:
    set_values = _build_grid_batch(settings)

    @F.arrow_udf("array<double>")
    def compute_row_sums(fields: pa.Array) -> pa.Array:
        batch = FieldBatch(fields)
        sums = np.tile(sum(batch.walk(tree) for tree in trees), (len(settings), 1))
        for grid_indices, row_mask, delta in _changes(batch, trees, set_values):
            row_deltas = delta * row_mask
            for i in grid_indices:
                sums[i] += row_deltas
        return matrix_to_list_array(sums)

    return compute_row_sums(F.struct(*INPUT_FIELDS))


def _build_grid_batch(settings: list[GridValue]) -> _GridBatch:
    grid_fields = np.array([setting.field for setting in settings])
    indices_by_field = {
        name: np.flatnonzero(grid_fields == name) for name in INPUT_FIELDS
    }
    numbers = pa.array([setting.number for setting in settings], pa.float64())
    categories = pa.array([setting.category for setting in settings], pa.string())
    values = [
        numbers if name in NUMERIC_FIELDS else categories for name in INPUT_FIELDS
    ]
    return _GridBatch(
        FieldBatch(pa.StructArray.from_arrays(values, INPUT_FIELDS)), indices_by_field
    )


def _changes(
    batch: FieldBatch, trees: list[Tree], set_values: _GridBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield ``(grid indices, row mask, prediction delta)`` for rows rerouted to or from a leaf."""
    values, indices_by_field = set_values
    for tree in trees:
        for leaf, grid_leaf in zip(
            batch.endings(tree), values.endings(tree), strict=True
        ):
            reaches_leaf = leaf.failed == 0
            for bit, name in enumerate(leaf.fields):
                fails_split = (
                    grid_leaf.failed[indices_by_field[name]] >> bit & 1
                ).astype(bool)
                yield indices_by_field[name][fails_split], reaches_leaf, -leaf.value
                yield indices_by_field[name][
                    ~fails_split
                ], leaf.failed == 1 << bit, leaf.value
