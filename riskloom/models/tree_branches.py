"""Decompose stored trees into branches so that rows with the same split outcomes share results.

A branch is a subtree plus the path from the root to it. Rows that leave the path score 0, so a tree
is the sum of its branches. A branch has few enough splits to enumerate its *cases*, the possible
combinations of split outcomes, so results are computed per case instead of per row.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.models.tree_tables import FieldBatch, Node, Tree
from riskloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Together these limit the cases a task holds in memory, regardless of ensemble size. Trees that are
# too deep, or that exceed the remaining branch budget, fall back to per-row traversal.
TESTS_PER_BRANCH = 8
BRANCHES_PER_PASS = 512

# Placeholder leaf for the subtrees off a branch's path.
ZERO_LEAF = Node(model="", node_no=0, node_value=0.0)


class Branch(NamedTuple):
    """A branch represented as a standalone tree, with its split nodes in ``tests``."""

    tree: Tree
    tests: list[Node]

    @property
    def case_count(self) -> int:
        return 2 ** len(self.tests)


class Cases(FieldBatch):
    """A batch of branch cases, encoded as in `FieldBatch.cases` and traversed in place of rows."""

    def __init__(self, branch: Branch, numbers: np.ndarray):
        self._size = len(numbers)
        self._left = {
            node.node_no: numbers >> bit & 1 == 1
            for bit, node in enumerate(reversed(branch.tests))
        }

    def _goes_left(self, node: Node, row_indices: np.ndarray | slice) -> np.ndarray:
        return self._left[node.node_no][row_indices]


class TreeBatch(NamedTuple):
    """A full tree with a batch of rows, or a branch with its cases and their row counts."""

    tree_at: int
    tree: Tree
    batch: FieldBatch
    records: np.ndarray | None = None

    def count(self, mask: np.ndarray) -> int:
        """Count the rows represented by the batch entries that ``mask`` selects."""
        return np.count_nonzero(mask) if self.records is None else self.records @ mask

    def total(self, values: np.ndarray) -> float:
        """Sum one value per batch entry, weighted by the number of rows that it represents."""
        return values.sum() if self.records is None else self.records @ values


def split_into_branches(trees: list[Tree]) -> list[list[Branch]]:
    """Return each tree's branches, or an empty list for a tree that needs per-row traversal."""
    branches_by_tree = []
    remaining_budget = BRANCHES_PER_PASS
    for tree in trees:
        is_shallow = all(
            node.node_no < 2**TESTS_PER_BRANCH for node in _iter_split_nodes(tree, 1)
        )
        branches = list(_split_subtree(tree, 1)) if is_shallow else []
        branches_by_tree.append(branches if len(branches) <= remaining_budget else [])
        remaining_budget -= len(branches_by_tree[-1])
    return branches_by_tree


def iter_tree_batches(
    batches: Iterable[pa.RecordBatch], trees: list[Tree]
) -> Iterator[TreeBatch]:
    """Yield batches covering each row once per tree, for aggregates that ignore row identity."""
    branches_by_tree = split_into_branches(trees)
    branch_histograms = [
        (tree_index, branch, np.zeros(branch.case_count, np.int64))
        for tree_index, branches in enumerate(branches_by_tree)
        for branch in branches
    ]
    for record_batch in batches:
        batch = FieldBatch(record_batch.to_struct_array())
        yield from (
            TreeBatch(i, tree, batch)
            for i, tree in enumerate(trees)
            if not branches_by_tree[i]
        )
        for _, branch, row_counts in branch_histograms:
            row_counts += np.bincount(
                batch.cases(branch.tests), minlength=len(row_counts)
            )
    for tree_index, branch, row_counts in branch_histograms:
        if len(case_ids := np.flatnonzero(row_counts)):
            yield TreeBatch(
                tree_index, branch.tree, Cases(branch, case_ids), row_counts[case_ids]
            )


def _split_subtree(tree: Tree, root_no: int) -> Iterator[Branch]:
    path = [root_no >> levels_up for levels_up in range(root_no.bit_length() - 1)]
    splits = [
        *(tree[node_no // 2] for node_no in path),
        *_iter_split_nodes(tree, root_no),
    ]
    if len(splits) > TESTS_PER_BRANCH:
        yield from _split_subtree(tree, 2 * root_no)
        yield from _split_subtree(tree, 2 * root_no + 1)
        return
    children = (2 * node.node_no + side for node in splits for side in (0, 1))
    branch_nodes = {
        node_no: tree[node_no] for node_no in (1, *children) if node_no in tree
    }
    siblings = (node_no ^ 1 for node_no in path)
    yield Branch(branch_nodes | dict.fromkeys(siblings, ZERO_LEAF), splits)


def _iter_split_nodes(tree: Tree, root_no: int) -> Iterator[Node]:
    if root_no in tree and tree[root_no].feature is not None:
        yield tree[root_no]
        yield from _iter_split_nodes(tree, 2 * root_no)
        yield from _iter_split_nodes(tree, 2 * root_no + 1)
