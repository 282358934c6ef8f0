"""Exact Shapley values of the input features for tree ensembles stored as a node table.

At a split on a feature outside the coalition, both children are weighted by the fraction of rows
that reach them. A terminal node's contribution to the expected score is then a product with one
factor per feature on its path: 0 or 1 if the feature is in the coalition, and the fraction of rows
that satisfy its splits otherwise. The Shapley values of a product are integrals of polynomials,
which Gauss-Legendre quadrature evaluates exactly, so the 32,768 coalitions are never enumerated.
Values are precomputed for each case (combination of split outcomes) of a tree's branches and then
looked up per row.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import INPUT_FIELDS
from riskloom.models.algorithms import FOREST
from riskloom.models.tree_branches import (
    ZERO_LEAF,
    Branch,
    Cases,
    split_into_branches,
    iter_tree_batches,
)
from riskloom.models.tree_tables import (
    ENSEMBLES,
    FieldBatch,
    Tree,
    accumulate_array,
    matrix_to_list_array,
    iter_tree_chunks,
)
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df
from riskloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Effects below this magnitude are treated as floating-point noise.
MIN_EFFECT = 1e-12

_EXPLANATION_SCHEMA = (
    "model string, base_value double, model_output double, effects array<double>"
)

# Each row's array holds the feature effects, followed by the base value and the model output.
_BASE = len(INPUT_FIELDS)
_OUTPUT = len(INPUT_FIELDS) + 1

# Quadrature points and weights on [-1, 1]. Entry n is exact for a path with n features.
_QUADRATURES = [
    np.polynomial.legendre.leggauss(max(1, (n + 1) // 2)) for n in range(_BASE + 1)
]


def compute_shapley_values(
    facts_df: DataFrame, nodes_df: DataFrame, key: str
) -> DataFrame:
    """Return one row per fact and non-empty ensemble: ``base_value + sum(effects) = model_output``.

    ``effects`` holds the Shapley values of ``a1`` to ``a15``. The model output is the probability
    for the forest and the sum of the trees for boosting. One scan counts the rows at each node and
    a second computes the values; the facts are never shuffled.
    """
    df, tree_counts = facts_df.select(key, *INPUT_FIELDS), Counter()
    for trees in iter_tree_chunks(nodes_df.filter(F.col("model").isin(*ENSEMBLES))):
        df = cut_lineage(df) if tree_counts else df
        df = df.withColumn(
            "_figures", _figures(trees, _count_rows_per_node(facts_df, trees))
        )
        sums = {
            model: accumulate_array(df, model, F.col("_figures")[model])
            for model in ENSEMBLES
        }
        df = df.withColumns(sums).drop("_figures")
        tree_counts.update(tree[1].model for tree in trees)
    if not tree_counts:
        schema = f"{facts_df.select(key).schema.toDDL()}, {_EXPLANATION_SCHEMA}"
        return create_local_df(facts_df.sparkSession, [], schema)

    def build_model_struct(model: str) -> Column:
        divisor = tree_counts[model] if model == FOREST.name else 1
        return F.expr(
            f"struct('{model}' AS model, {model} AS _sums, {divisor} AS _divisor)"
        )

    # Share one projection: one per model generates a method too large for the JVM to compile.
    by_model_df = df.select(
        key, F.inline(F.array(*map(build_model_struct, sorted(tree_counts))))
    )
    value_exprs = [f"_sums[{index}] / _divisor" for index in range(_OUTPUT + 1)]
    effects = (
        f"if(abs({value}) < {MIN_EFFECT}, 0, {value})" for value in value_exprs[:_BASE]
    )
    return by_model_df.select(
        key,
        "model",
        F.expr(value_exprs[_BASE]).alias("base_value"),
        F.expr(value_exprs[_OUTPUT]).alias("model_output"),
        F.array(*map(F.expr, effects)).alias("effects"),
    )


def _count_rows_per_node(facts_df: DataFrame, trees: list[Tree]) -> list[Counter]:
    """Count the rows that reach each node of each tree, keyed by node number."""

    def count_terminal_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for tree_batch in iter_tree_batches(batches, trees):
            for terminal in tree_batch.batch.endings(tree_batch.tree):
                if tree_batch.tree.get(terminal.node_no) != ZERO_LEAF:
                    counts[tree_batch.tree_at, terminal.node_no] += tree_batch.count(
                        terminal.failed == 0
                    )
        if counts:
            columns = [*zip(*counts, strict=True), list(counts.values())]
            yield pa.record_batch(columns, names=["tree_at", "node_no", "records"])

    partial_counts_df = facts_df.select(*INPUT_FIELDS).mapInArrow(
        count_terminal_rows, "tree_at bigint, node_no bigint, records bigint"
    )
    totals_df = partial_counts_df.groupBy("tree_at", "node_no").sum("records")
    counts_by_tree = [Counter() for _ in trees]
    for tree_index, node_no, row_count in totals_df.collect():
        for levels_up in range(node_no.bit_length()):
            counts_by_tree[tree_index][node_no >> levels_up] += row_count
    return counts_by_tree


def _figures(trees: list[Tree], counts_by_tree: list[Counter]) -> Column:
    """Return a struct of each ensemble's effects, base value and output, summed over its trees."""
    lookup_tables = [
        [
            (branch.tests, _contributions_by_case(branch, node_counts))
            for branch in branches
        ]
        for branches, node_counts in zip(
            split_into_branches(trees), counts_by_tree, strict=True
        )
    ]

    @F.arrow_udf(", ".join(f"{model} array<double>" for model in ENSEMBLES))
    def sum_contributions(features: pa.Array) -> pa.Array:
        batch = FieldBatch(features)
        totals = {model: np.zeros((_OUTPUT + 1, len(features))) for model in ENSEMBLES}
        for tree, node_counts, branch_tables in zip(
            trees, counts_by_tree, lookup_tables, strict=True
        ):
            model_totals = totals[tree[1].model]
            if not branch_tables:
                _add_tree_contributions(model_totals, batch, tree, node_counts)
            for splits, table in branch_tables:
                case_ids = batch.cases(splits)
                for index, case_values in table.items():
                    model_totals[index] += case_values.take(case_ids)
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(matrix) for matrix in totals.values()], ENSEMBLES
        )

    return sum_contributions(F.struct(*INPUT_FIELDS))


def _contributions_by_case(
    branch: Branch, node_counts: Counter
) -> dict[int, np.ndarray]:
    """Return a branch's per-case contributions by output index, omitting all-zero entries."""
    table = np.zeros((_OUTPUT + 1, branch.case_count))
    _add_tree_contributions(
        table, Cases(branch, np.arange(branch.case_count)), branch.tree, node_counts
    )
    return {
        index: case_values
        for index, case_values in enumerate(table)
        if case_values.any()
    }


def _add_tree_contributions(
    totals: np.ndarray, batch: FieldBatch, tree: Tree, node_counts: Counter
) -> None:
    base_value = 0.0
    for terminal in batch.endings(tree):
        path_probabilities = _path_probabilities(tree, node_counts, terminal.node_no)
        shares = np.array([path_probabilities[name] for name in terminal.fields])
        base_value += terminal.value * shares.prod()
        # Rows that fail splits on the same set of features have the same effects.
        failed_masks = terminal.failed.astype(np.intp)
        patterns = np.flatnonzero(np.bincount(failed_masks))
        effects = np.zeros((len(shares), 1 << len(shares)))
        effects[:, patterns] = terminal.value * _product_effects(shares, patterns)
        for name, effects_by_pattern in zip(terminal.fields, effects, strict=True):
            totals[INPUT_FIELDS.index(name)] += effects_by_pattern.take(failed_masks)
    totals[_BASE] += base_value
    totals[_OUTPUT] += batch.walk(tree)


def _path_probabilities(
    tree: Tree, node_counts: Counter, node_no: int
) -> dict[str, float]:
    """Return each feature's probability, when unknown, of satisfying its splits on a node's path."""
    probabilities = defaultdict(lambda: 1.0)
    while parent := node_no // 2:
        fraction = (
            node_counts[node_no] / node_counts[parent] if node_counts[parent] else 0.5
        )
        probabilities[tree[parent].feature] *= fraction
        node_no = parent
    return probabilities


def _product_effects(shares: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Return Shapley values by feature (rows) and bitmask of failed features (columns)."""
    points, weights = _QUADRATURES[len(shares)]
    deltas = 1 - (patterns >> np.arange(len(shares))[:, None] & 1) - shares[:, None]
    factors = shares[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    # A factor is 0 only where its feature's delta is 0, so dividing by 1 there is safe.
    other_factors_product = factors.prod(axis=0) / np.where(factors > 0, factors, 1.0)
    return deltas * (other_factors_product @ weights) / 2
