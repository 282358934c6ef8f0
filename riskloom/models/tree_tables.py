"""Scoring with tree ensembles stored as a node table.

Trees are shipped to the executors, so rows are scored within their partitions instead of being
joined to every tree at every level. Traversal is vectorised over Arrow batches: as a single SQL
expression, a thousand splits generate a method too large for the JVM to compile.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS, NUMERIC_FIELDS
from riskloom.functions.decisions import sigmoid
from riskloom.models.algorithms import BOOSTING, FOREST
from riskloom.sources.storage import cut_lineage
from riskloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

ENSEMBLES = (FOREST.name, BOOSTING.name)

# Limits the nodes and split categories sent to a task. Larger ensembles take several passes.
ENTRIES_PER_PASS = 200_000


class Node(NamedTuple):
    """A stored tree node. Leaves have no ``feature``."""

    model: str
    node_no: int
    node_value: float
    feature: str | None = None
    threshold: float | None = None
    left_categories: list[str | None] | None = None
    missing_left: bool | None = None


# A tree's nodes keyed by node number. The root is 1, and node n has children 2n and 2n + 1.
Tree = dict[int, Node]


class TerminalNode(NamedTuple):
    """A leaf or missing child where traversal ends with ``value``, and the ``fields`` on its path.

    ``failed`` is a bitmask per row with one bit per field, set if a split on that field routes the
    row off the path.
    """

    node_no: int
    value: float
    fields: tuple[str, ...]
    failed: np.ndarray


def score_ensembles(facts_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add ``forest_probability`` and ``boosted_probability``; null for a model without trees.

    The forest averages its trees. The boosted trees sum to half the log odds.
    """
    tree_counts = dict.fromkeys(ENSEMBLES, 0)
    scored_df = facts_df.withColumns(dict.fromkeys(ENSEMBLES, F.lit(0.0)))
    for pass_no, trees in enumerate(
        iter_tree_chunks(nodes_df.filter(F.col("model").isin(*ENSEMBLES)))
    ):
        if pass_no:
            scored_df = cut_lineage(scored_df)
        totals = {model: F.col(model) + F.col("_sums")[model] for model in ENSEMBLES}
        scored_df = scored_df.withColumn("_sums", _sums_by_model(trees)).withColumns(
            totals
        )
        for tree in trees:
            tree_counts[tree[1].model] += 1
    forest_prob = F.try_divide(FOREST.name, F.lit(tree_counts[FOREST.name]))
    boosted_prob = sigmoid(2 * F.col(BOOSTING.name))
    return scored_df.select(
        *facts_df.columns,
        forest_prob.alias("forest_probability"),
        F.when(F.lit(tree_counts[BOOSTING.name] > 0), boosted_prob).alias(
            "boosted_probability"
        ),
    )


def iter_tree_chunks(nodes_df: DataFrame) -> Iterator[list[Tree]]:
    """Stream trees to the driver in chunks of bounded size, skipping trees without a root."""
    sorted_df = nodes_df.repartition("model", "tree_no").sortWithinPartitions(
        "model", "tree_no", "node_id"
    )
    chunk, entry_count = [], 0
    for _, rows in groupby(
        sorted_df.toLocalIterator(), lambda node: (node.model, node.tree_no)
    ):
        tree = {
            row.node_no: Node(*(row[name] for name in Node._fields)) for row in rows
        }
        if unknown := {node.feature for node in tree.values()} - {None, *INPUT_FIELDS}:
            raise ValueError(
                f"A tree tests {', '.join(sorted(unknown))}: not an input field."
            )
        if 1 in tree:
            chunk.append(tree)
            entry_count += sum(
                1 + len(node.left_categories or ()) for node in tree.values()
            )
        if entry_count >= ENTRIES_PER_PASS:
            yield chunk
            chunk, entry_count = [], 0
    if chunk:
        yield chunk


def accumulate_array(df: DataFrame, column: str, values: Column) -> Column:
    """Add ``values`` element-wise to the running totals in ``column``, if that column exists."""
    return (
        F.zip_with(column, values, lambda a, b: a + b)
        if column in df.columns
        else values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix with one column per batch row to an Arrow array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _sums_by_model(trees: list[Tree]) -> Column:
    """Return a struct with the sum of each ensemble's tree predictions for the row."""

    @F.arrow_udf(", ".join(f"{model} double" for model in ENSEMBLES))
    def sum_predictions(features: pa.Array) -> pa.Array:
        batch = FieldBatch(features)
        totals = {model: np.zeros(len(features)) for model in ENSEMBLES}
        for tree in trees:
            totals[tree[1].model] += batch.walk(tree)
        return pa.StructArray.from_arrays(totals.values(), ENSEMBLES)

    return sum_predictions(F.struct(*INPUT_FIELDS))


class FieldBatch:
    """The input features of a batch of rows, held as NumPy arrays for fast tree traversal."""

    def __init__(self, features: pa.StructArray):
        self._size = len(features)
        self._values = {
            name: features.field(name).to_numpy(False) for name in NUMERIC_FIELDS
        }
        self._categories = {}
        for name in CATEGORICAL_FIELDS:
            encoded = features.field(name).dictionary_encode(null_encoding="encode")
            self._values[name] = encoded.indices.to_numpy().astype(np.intp)
            self._categories[name] = encoded.dictionary.to_pylist()

    def walk(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf value, or the parent's value if it reaches a missing child."""
        predictions = np.empty(self._size)
        stack = [(tree[1], np.arange(self._size))]
        while stack:
            node, row_indices = stack.pop()
            if node.feature is None or not len(row_indices):
                predictions[row_indices] = node.node_value
                continue
            goes_left = self._goes_left(node, row_indices)
            for child, mask in (
                (2 * node.node_no, goes_left),
                (2 * node.node_no + 1, ~goes_left),
            ):
                if child in tree:
                    stack.append((tree[child], row_indices.compress(mask)))
                else:
                    predictions[row_indices.compress(mask)] = node.node_value
        return predictions

    def endings(self, tree: Tree) -> Iterator[TerminalNode]:
        """Yield every terminal node of the tree, in an order that is independent of the data."""
        stack = [
            TerminalNode(1, tree[1].node_value, (), np.zeros(self._size, np.uint16))
        ]
        while stack:
            current = stack.pop()
            if (node := tree.get(current.node_no)) is None or node.feature is None:
                yield current
                continue
            path_features = tuple(dict.fromkeys((*current.fields, node.feature)))
            bit = np.uint16(1 << path_features.index(node.feature))
            goes_left = self._goes_left(node, slice(None))
            for child, off_path in (
                (2 * current.node_no, ~goes_left),
                (2 * current.node_no + 1, goes_left),
            ):
                value = tree.get(child, node).node_value
                stack.append(
                    TerminalNode(
                        child, value, path_features, current.failed | off_path * bit
                    )
                )

    def cases(self, splits: list[Node]) -> np.ndarray:
        """Encode each row's outcomes for a few splits as an integer with one bit per split."""
        case_ids = np.zeros(self._size, np.min_scalar_type(2 ** len(splits) - 1))
        for node in splits:
            case_ids = 2 * case_ids + self._goes_left(node, slice(None))
        return case_ids.astype(np.intp)

    def _goes_left(self, node: Node, row_indices: np.ndarray | slice) -> np.ndarray:
        values = self._values[node.feature][row_indices]
        if node.feature in NUMERIC_FIELDS:
            goes_left = values <= (np.nan if node.threshold is None else node.threshold)
            return goes_left | np.isnan(values) if node.missing_left else goes_left
        left_categories = set(node.left_categories or ()) - {None}
        if node.missing_left:
            left_categories.add(None)
        return np.array(
            [category in left_categories for category in self._categories[node.feature]]
        )[values]
