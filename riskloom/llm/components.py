"""Connected components of a graph stored as an edge table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import rebatch_by_group
from riskloom.operators.joins import join_lookup
from riskloom.sources.storage import cut_lineage

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_STEP = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must have two bigint columns. In each iteration, tasks contract bounded chunks of
    edges to stars, then pointer jumping moves each star to its centre's smallest known root. Each
    chunk emits one edge per node, so the hub of a huge component does not skew the next shuffle.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, ["node"], edges_per_step):
            yield contract_to_stars(table["node"].to_numpy(), table["root"].to_numpy())

    edges = edges.toDF("node", "root")
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = cut_lineage(by_node.mapInArrow(contract_partition, EDGE_SCHEMA))
        has_multiple_roots = (F.min("root") != F.max("root")).alias("is_torn")
        min_roots = cut_lineage(
            stars.groupBy("node").agg(F.min("root").alias("root"), has_multiple_roots)
        )
        if min_roots.filter("is_torn").isEmpty():
            return min_roots.drop("is_torn")
        root_updates = min_roots.filter("is_torn").selectExpr(
            "node AS root", "root AS lower"
        )
        joined = join_lookup(stars, root_updates, ["root"], "left")
        edges = joined.select("node", F.coalesce("lower", "root").alias("root"))


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one edge per distinct node, pointing to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = union_sets(
        np.arange(len(nodes)), indices[: len(left)], indices[len(left) :]
    )
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find) and return the smallest member of every item's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
