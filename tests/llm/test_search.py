"""Tests for top-k search against a brute-force reference."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.search import BlockIndex, quantise_embeddings, top_k_search
from riskloom.sources.tables import create_local_df
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import assert_same_result, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"


def brute_force_top_k(query_rows: list, candidates: list, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        others = (candidate for candidate in candidates if candidate[0] != query_id)
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in others
        ]
        hits += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("largest", [1, 5_000, 10**9])
def test_results_are_exact_with_ties_duplicates_and_mixed_dimensions(spark, largest):
    rng = random.Random(largest)
    values = range(-largest, largest + 1)
    rows = [(vec_id, rng.choices(values, k=rng.randint(3, 5))) for vec_id in range(300)]
    rows += (
        [(n, rows[0][1]) for n in range(300, 450)]
        + [rows[1]] * 12
        + [(-25, []), (500, [0, 0])]
    )
    query_rows = [row for row in rows if row[0] % 25 == 0] + [(0, rows[1][1])]
    invalid_rows = [(None, [1, 1]), (600, None), (625, [1, None])]
    queries_df = create_local_df(spark, query_rows * 2 + invalid_rows, VECTOR_SCHEMA)
    candidates_df = create_local_df(spark, rows + invalid_rows, VECTOR_SCHEMA)
    actual_df = top_k_search(
        queries_df,
        with_conflicting_columns(candidates_df, "score", "shard"),
        7,
        4,
        120,
        8,
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(query_rows, rows, 7)
    assert "Broadcast" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)


def test_prunes_blocks_that_cannot_reach_top_k():
    weights = np.kron(np.eye(20), np.ones((32, 1))) * 100 + np.arange(640)[:, None] % 7
    index = BlockIndex(np.arange(640), weights, block_size=8)
    ids, scores = index.search(weights[70], 70, 5)
    expected = brute_force_top_k([(70, weights[70])], list(enumerate(weights)), 5)
    assert list(zip(ids, scores, strict=True)) == [hit[2:] for hit in expected]
    assert index.blocks_scored <= 4


def test_quantisation_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
        [-1e30],
    ]
    df = create_local_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    vectors = quantise_embeddings(df)
    assert collect_sorted_rows(vectors) == [
        (0, [512, -1]),
        (5, [2**63 - 1]),
        (6, [-(2**63)]),
    ]
    hits = top_k_search(vectors.filter("vec_id = 0"), vectors)
    assert collect_sorted_rows(hits) == [(0, 1, 5, 2**63 - 1), (0, 2, 6, -(2**63))]


def test_nearest_vectors_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_tables}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL))
    assert_same_result(queries.nearest_vectors(spark, sample_tables), expected)
