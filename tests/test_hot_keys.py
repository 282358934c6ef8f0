"""Tests for large-data and skew-handling code paths, triggered by lowering their thresholds."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.models import tree_tables
from riskloom.operators import categories, joins, ordered
from riskloom.operators.ordered import (
    SLICE,
    ValueSlices,
    approx_slice_bounds,
    running_totals,
)
from riskloom.operators.ranking import score_counts
from riskloom.plans.catalog import JOBS
from riskloom.plans.definitions import sql_definitions
from tests.support import assert_same_result, make_facts, collect_sorted_rows, run_sql


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(tree_tables, "ENTRIES_PER_PASS", 10)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, nothing_is_small, how):
    df = spark.range(600).selectExpr(
        "id % 9 AS n", "if(id % 3 = 0, 1, nullif(id % 7, 0)) AS key"
    )
    lookup = spark.range(8).selectExpr(
        "nullif(id div 2, 0) AS key", "array(id) AS found"
    )
    expected = df.join(lookup, "key", how)
    assert collect_sorted_rows(
        joins.join_lookup(df, lookup, ["key"], how)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "name",
    [
        "scaling_cost_report",
        "predictions_export",
        "feature_drift",
        "saved_ensemble_scoring",
    ],
)
def test_jobs_match_sql_without_broadcast_joins(
    spark, odd_tables, nothing_is_small, name
):
    assert_same_result(
        JOBS[name](spark, odd_tables), run_sql(sql_definitions()[name], odd_tables)
    )


def test_nullifies_rare_categories(spark):
    facts = make_facts(
        spark, [{"a6": code} for code in ("common", "common", "rare", None)]
    )
    result = categories.nullify_rare_categories(facts, min_records=2)
    assert collect_sorted_rows(result.select("a6")) == [
        (None,),
        (None,),
        ("common",),
        ("common",),
    ]


def test_sliced_running_totals_match_single_window(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 4, 0) AS part", "sin(id) AS at", "id % 5 AS n"
    )
    sliced = ValueSlices.learn(df, "at").assign(df, "at")
    window = Window.partitionBy("part")
    expected = df.select(
        "*", F.sum("n").over(window.orderBy("at")) - F.col("n"), F.sum("n").over(window)
    )
    totals = running_totals(sliced, ["part"], ["at"], ["n"])
    assert collect_sorted_rows(
        totals.select(*df.columns, "n_before", "n_total")
    ) == collect_sorted_rows(expected)


def test_slices_stay_balanced_with_clustered_and_tied_scores(spark):
    scores = spark.range(30_000).selectExpr(
        "int(id % 2) AS target",
        "if(id % 3 = 0, 0.5D, 0.4999 + id * 1e-9) AS probability",
    )
    max_slice_size = (
        score_counts(scores, []).groupBy(SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 1.5 * 30_000 / ordered.slice_count(spark)


def test_slice_bounds_are_evenly_spaced_on_sampled_input(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SKETCHING_TASKS", 2)
    bounds = approx_slice_bounds(spark.range(100_000, numPartitions=20), F.col("id"), 4)
    assert bounds == pytest.approx([25_000, 50_000, 75_000], abs=3000)
