"""Test Shapley values and partial dependence of saved trees against brute-force references."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest
from pyspark import TaskContext

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS, NUMERIC_FIELDS
from riskloom.models import dependence, shapley, tree_branches, tree_tables
from riskloom.plans.scoring.jobs import (
    ensemble_shapley_values,
    partial_dependence,
    saved_ensemble_scoring,
)
from riskloom.session import temporary_settings
from tests import made_up
from tests.support import make_facts, collect_sorted_rows, make_table, write_tables

FOREST, BOOSTED = tree_tables.ENSEMBLES
APPLICATIONS = made_up.make_applications(40, odd_share=0.25)

# One path splits on five fields, one of them twice. No application reaches the split at node 5.
DEEP_TREE = [
    (1, "a3", 300.0, None),
    (2, "a3", 350.0, None),
    (4, "a9", None, ["t"]),
    (5, "a8", 10.0, None),
    (8, "a2", 250.0, None),
    (16, "a15", 200.0, None),
    (33, "a1", None, ["f", None]),
    *((leaf, None, None, None) for leaf in (3, 9, 10, 11, 32, 66, 67)),
]
NODES = made_up.odd_tables()["model_nodes"] + [
    dict(zip(("node_no", "feature", "threshold", "left_categories"), node, strict=True))
    | {"node_id": 1000 * len(model) + node[0], "model": model, "tree_no": 9}
    | {"missing_left": True, "node_value": node[0] % 7 / 7}
    for model in (FOREST, BOOSTED)
    for node in DEEP_TREE
]


def get_trees(model):
    trees = defaultdict(dict)
    for node in NODES:
        if node["model"] == model:
            trees[node["tree_no"]][node["node_no"]] = node
    return [tree for tree in trees.values() if 1 in tree]


def next_node(node, row):
    value = row[node["feature"]]
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        goes_left = node["missing_left"]
    elif isinstance(value, float):
        goes_left = node["threshold"] is not None and value <= node["threshold"]
    else:
        goes_left = value in (node["left_categories"] or ())
    return 2 * node["node_no"] + (not goes_left)


def decision_path(tree, row):
    path = [1]
    while path[-1] in tree and tree[path[-1]]["feature"]:
        path.append(next_node(tree[path[-1]], row))
    return path


def coalition_value(tree, node_counts, row, coalition, node_no=1):
    if node_no not in tree or not tree[node_no]["feature"]:
        return (tree.get(node_no) or tree[node_no // 2])["node_value"]
    if tree[node_no]["feature"] in coalition:
        return coalition_value(
            tree, node_counts, row, coalition, next_node(tree[node_no], row)
        )
    left_fraction = (
        node_counts[2 * node_no] / node_counts[node_no] if node_counts[node_no] else 0.5
    )
    left, right = (
        coalition_value(tree, node_counts, row, coalition, child)
        for child in (2 * node_no, 2 * node_no + 1)
    )
    return left_fraction * left + (1 - left_fraction) * right


def brute_force_shap_values(model, row):
    trees = get_trees(model)
    totals = dict.fromkeys(("base", "output", *INPUT_FIELDS), 0.0)
    for tree in trees:
        node_counts = Counter(
            node_no
            for application in APPLICATIONS
            for node_no in decision_path(tree, application)
        )
        split_fields = {node["feature"] for node in tree.values()} - {None}
        totals["base"] += coalition_value(tree, node_counts, row, ())
        totals["output"] += coalition_value(tree, node_counts, row, split_fields)
        for field in split_fields:
            for size in range(len(split_fields)):
                for coalition in combinations(split_fields - {field}, size):
                    contribution = coalition_value(
                        tree, node_counts, row, (*coalition, field)
                    )
                    contribution -= coalition_value(tree, node_counts, row, coalition)
                    totals[field] += (
                        contribution
                        / len(split_fields)
                        / math.comb(len(split_fields) - 1, size)
                    )
    return [total / (len(trees) if model == FOREST else 1) for total in totals.values()]


def brute_force_partial_dependence(field, value, applications=APPLICATIONS):
    rows = [row | {field: value} for row in applications]
    forest_outputs, boosted_outputs = (
        [
            [
                coalition_value(tree, None, row, INPUT_FIELDS)
                for tree in get_trees(model)
            ]
            for row in rows
        ]
        for model in (FOREST, BOOSTED)
    )
    return fmean(map(fmean, forest_outputs)), fmean(
        1 / (1 + math.exp(-2 * sum(row))) for row in boosted_outputs
    )


@pytest.fixture(params=["one pass", "several passes", "some trees row by row"])
def tables(spark, tmp_path, monkeypatch, request):
    if request.param == "several passes":
        monkeypatch.setattr(tree_tables, "ENTRIES_PER_PASS", 24)
        monkeypatch.setattr(dependence, "SETTINGS_PER_SCAN", 50)
    if request.param == "some trees row by row":
        monkeypatch.setattr(tree_branches, "TESTS_PER_BRANCH", 5)
        monkeypatch.setattr(tree_branches, "BRANCHES_PER_PASS", 4)
    return write_tables(spark, tmp_path, applications=APPLICATIONS, model_nodes=NODES)


def test_shapley_values_match_brute_force(spark, tables):
    explanations = collect_sorted_rows(ensemble_shapley_values(spark, tables))
    actual = {
        (application_id, model): values
        for application_id, model, *values in explanations
    }
    assert len(actual) == 2 * len(APPLICATIONS)
    for row in APPLICATIONS:
        for model in (FOREST, BOOSTED):
            base_value, output, shap_values = actual[row["application_id"], model]
            expected = brute_force_shap_values(model, row)
            assert [base_value, output, *shap_values] == pytest.approx(
                expected, abs=1e-12
            )


def test_partial_dependence_matches_brute_force(spark, tables):
    expected_grid = {(field, None) for field in INPUT_FIELDS}
    for field in NUMERIC_FIELDS:
        non_null_values = (row[field] for row in APPLICATIONS if row[field] is not None)
        values = sorted(filter(math.isfinite, non_null_values))
        expected_grid |= {
            (field, values[math.ceil(j * len(values) / 10) - 1]) for j in range(1, 10)
        }
    for node in NODES:
        if node["feature"] in CATEGORICAL_FIELDS:
            expected_grid |= {
                (node["feature"], category)
                for category in node["left_categories"] or ()
            }
    actual = collect_sorted_rows(partial_dependence(spark, tables))
    assert len(actual) == len(expected_grid)
    for field, numeric_value, category, *means in actual:
        grid_value = field, numeric_value if category is None else category
        expected_grid.remove(grid_value)
        assert means == pytest.approx(
            brute_force_partial_dependence(*grid_value), abs=1e-12
        )


def test_forest_grid_is_evaluated_once_per_task_across_batches(spark, monkeypatch):
    original_changes = dependence._changes
    call_count = spark.sparkContext.accumulator(0)

    def changes_spy(*args):
        call_count.add(1)
        return original_changes(*args)

    monkeypatch.setattr(dependence, "_changes", changes_spy)
    facts = make_facts(spark, APPLICATIONS).coalesce(1)
    nodes = make_table(spark, "model_nodes", NODES).filter(
        f"model = '{FOREST}' AND tree_no = 9"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        dependence._forest_means(facts, nodes, [dependence.GridValue("a3", 310.0)])
    assert call_count.value == 1


def test_grid_values_with_same_boosted_split_outcomes_are_deduplicated(
    spark, monkeypatch
):
    original_row_sums = dependence._row_sums
    evaluated_values = []

    def row_sums_spy(trees, grid):
        evaluated_values.extend(grid_value.number for grid_value in grid)
        return original_row_sums(trees, grid)

    monkeypatch.setattr(dependence, "_row_sums", row_sums_spy)
    nodes = make_table(spark, "model_nodes", NODES).filter(
        f"model = '{BOOSTED}' AND tree_no = 9"
    )
    debts = (1.0, 300.0, None, 301.0, 350.0, 351.0)
    grid = [dependence.GridValue("a3", debt) for debt in debts]
    means = dependence._boosted_means(make_facts(spark, APPLICATIONS), nodes, grid)
    assert evaluated_values == [1.0, 301.0, 351.0]
    assert means[0] == means[1] == means[2] != means[3] == means[4]


def test_partial_dependence_includes_rows_with_duplicate_or_null_ids(spark):
    rows = [
        *APPLICATIONS,
        *APPLICATIONS[:9],
        *[APPLICATIONS[9] | {"application_id": None}] * 5,
    ]
    facts = make_facts(spark, rows).coalesce(2)
    nodes = make_table(spark, "model_nodes", NODES)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        curves_df = dependence.compute_partial_dependence(facts, nodes)
    for field, numeric_value, category, *means in collect_sorted_rows(curves_df):
        value = numeric_value if category is None else category
        assert means == pytest.approx(
            brute_force_partial_dependence(field, value, rows), abs=1e-12
        )


def test_base_and_shapley_values_sum_to_saved_forest_score(spark, sample_tables):
    shap_df = ensemble_shapley_values(spark, sample_tables).filter(
        f"model = '{FOREST}'"
    )
    rows = shap_df.join(
        saved_ensemble_scoring(spark, sample_tables), "application_id"
    ).collect()
    assert len(rows) == 2000
    for row in rows:
        assert row.base_value + sum(row.effects) == pytest.approx(
            row.forest_probability, abs=1e-10
        )


def test_shapley_values_are_precomputed_on_driver(spark, sample_tables, monkeypatch):
    original_product_effects = shapley._product_effects

    def driver_only_product_effects(fractions, patterns):
        if TaskContext.get():
            raise RuntimeError("A task worked out the effects of a leaf.")
        return original_product_effects(fractions, patterns)

    monkeypatch.setattr(shapley, "_product_effects", driver_only_product_effects)
    assert len(ensemble_shapley_values(spark, sample_tables).collect()) == 4000


def test_branches_sum_to_tree_output_and_respect_size_and_count_limits(spark):
    def make_tree(depth):
        nodes = {
            node_no: tree_tables.Node(
                FOREST,
                node_no,
                node_no / 7,
                NUMERIC_FIELDS[node_no % 6],
                node_no * 37.0 % 400,
            )
            for node_no in range(1, 2**depth)
        }
        # Omit every third leaf.
        leaves = (
            node_no for node_no in range(2**depth, 2 ** (depth + 1)) if node_no % 3
        )
        return nodes | {
            node_no: tree_tables.Node(FOREST, node_no, node_no / 7)
            for node_no in leaves
        }

    trees = [make_tree(depth) for depth in (0, 4, 9, 8, 8, 8, 8, 5)]
    branches_by_tree = tree_branches.split_into_branches(trees)
    assert list(map(len, branches_by_tree)) == [1, 2, 0, 128, 128, 128, 0, 8]
    arrow_table = make_facts(spark, APPLICATIONS).select(*INPUT_FIELDS).toArrow()
    batch = tree_tables.FieldBatch(arrow_table.to_struct_array().combine_chunks())
    for tree, branches in zip(trees, branches_by_tree, strict=True):
        branch_outputs = [
            tree_branches.Cases(branch, batch.cases(branch.tests)).walk(branch.tree)
            for branch in branches
        ]
        assert not branches or list(sum(branch_outputs)) == list(batch.walk(tree))


def test_shapley_values_preserve_rows_with_duplicate_or_null_ids(spark):
    nodes = make_table(spark, "model_nodes", NODES)
    null_id_rows = [row | {"application_id": None} for row in APPLICATIONS]
    baseline, actual = (
        collect_sorted_rows(
            shapley.compute_shapley_values(
                make_facts(spark, rows), nodes, "application_id"
            )
        )
        for rows in (APPLICATIONS, [*APPLICATIONS, *APPLICATIONS, *null_id_rows])
    )
    expected = [*baseline, *baseline, *((None, *values) for _, *values in baseline)]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def test_shapley_codegen_method_size_is_below_jit_limit(spark, sample_tables, capsys):
    jit_limit_bytes = 8000
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ensemble_shapley_values(spark, sample_tables).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < jit_limit_bytes


def test_single_leaf_has_zero_shapley_values_and_missing_model_has_no_results(
    spark, blank_tables
):
    explanations = collect_sorted_rows(ensemble_shapley_values(spark, blank_tables))
    assert explanations == [
        (application_id, FOREST, 0.5, 0.5, [0.0] * 15) for application_id in (1, 2)
    ]
    expected = [(field, None, None, 0.5, None) for field in sorted(INPUT_FIELDS)]
    assert collect_sorted_rows(partial_dependence(spark, blank_tables)) == expected


@pytest.mark.parametrize("job", [ensemble_shapley_values, partial_dependence])
def test_returns_empty_result_without_applications(spark, empty_tables, tmp_path, job):
    assert job(spark, empty_tables).isEmpty()
    assert job(spark, write_tables(spark, tmp_path, model_nodes=NODES)).isEmpty()
