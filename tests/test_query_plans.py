"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from riskloom.operators.profiling import MAX_SKETCH_TASKS
from riskloom.plans.catalog import JOBS


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(name):
        JOBS[name](spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "stratified_split",
        "cv_fold_assignment",
        "median_mode_impute",
        "feature_vectors",
        "dummy_encode",
        "saved_logistic_scoring",
        "rejection_reasons",
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stratified_split", {"application_id", "a16"}),
        ("branch_label_balance", {"branch_id", "a15", "a16"}),
        ("roc_auc_exact", {"model", "holdout", "target", "probability"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "name", ["roc_curve", "score_decile_gains", "best_profit_threshold"]
)
def test_running_totals_scan_scores_once(spark, sample_tables, capsys, name):
    result = JOBS[name](spark, sample_tables)
    result.collect()
    result.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_score_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of("calibration_report")
    )
    assert "EqualTo(holdout,test)" in pushed_filters
    assert "LessThanOrEqual(probability,1.0)" in pushed_filters


@pytest.mark.parametrize("name", ["roc_auc_exact", "roc_curve", "column_profile"])
def test_windows_are_partitioned_or_ordered_by_slice(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows
    assert all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "name", ["model_swap_sets", "profit_by_threshold", "replicated_load_totals"]
)
def test_model_pairs_threshold_sweeps_and_replication_avoid_joins(plan_of, name):
    assert not re.search("Join|Cartesian", plan_of(name))


def test_replicated_loads_explode_rows(plan_of):
    assert (
        len(re.findall(r"Arguments: explode", plan_of("replicated_load_totals"))) == 5
    )


def test_sketch_parallelism_is_not_capped_by_initial_core_count(plan_of):
    partition_counts = re.findall(
        r"Coalesce\n.*\nArguments: (\d+)", plan_of("approx_numeric_percentiles")
    )
    assert partition_counts == [str(MAX_SKETCH_TASKS)]


def test_replicated_loads_aggregate_without_grouping_keys(plan_of):
    assert set(re.findall(r"Keys.*", plan_of("replicated_load_totals"))) == {"Keys: []"}
