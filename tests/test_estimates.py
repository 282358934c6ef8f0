"""Tests for AUC, sketches, bootstrap intervals and calibration against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from riskloom.fields import NUMERIC_FIELDS
from riskloom.operators import ranking
from riskloom.operators.comparison import MODEL_PAIR, pair_tuned_scores
from riskloom.operators.ordered import SLICE
from riskloom.operators.profiling import RANGE_QUANTILES
from riskloom.operators.selection import RUN_MODEL
from riskloom.plans.evaluation import jobs
from riskloom.plans.inputs import load_facts, load_scores, load_test_scores
from riskloom.plans.quality.jobs import approx_numeric_percentiles
from riskloom.session import temporary_settings
from riskloom.sources.tables import create_local_df
from tests import brute_force, made_up
from tests.support import collect_sorted_rows, make_table


def reference_auc_by_group(scores, group_cols):
    groups = scores.toPandas().groupby(group_cols)
    return {
        key: brute_force.auc(rows["target"], rows["probability"])
        for key, rows in groups
    }


def to_score_arrays(scores):
    return (pd.DataFrame(scores)[name].to_numpy() for name in ("target", "probability"))


def assert_close_to(actual, expected):
    assert list(actual) == pytest.approx(
        expected, abs=0.15 * (expected[2] - expected[0])
    )


def test_exact_auc_matches_brute_force(spark, odd_tables):
    scores = load_scores(spark, odd_tables)
    group_cols = [*RUN_MODEL, "holdout"]
    actual = {
        row[:3]: row.auc for row in ranking.exact_auc(scores, group_cols).collect()
    }
    assert actual == pytest.approx(
        reference_auc_by_group(scores, group_cols), abs=1e-12
    )


def test_auc_depends_only_on_score_ranking(spark):
    scores = make_table(spark, "score_log", made_up.scores(300))
    original_auc, cubed_auc, inverted_auc = (
        ranking.exact_auc(scores.selectExpr("target", f"{expr} AS probability"), [])
        .first()
        .auc
        for expr in ("probability", "pow(probability, 3)", "1 - probability")
    )
    assert cubed_auc == original_auc == pytest.approx(1 - inverted_auc)


def test_exact_auc_does_not_overflow_on_trillions_of_rows(spark):
    row_count = 10**12
    counts = [
        (0, 0.1, 0, row_count),
        (0, 0.2, row_count, row_count),
        (1, 0.9, row_count, 0),
    ]
    schema = f"{SLICE} int, probability double, positives bigint, negatives bigint"
    actual = ranking.auc_from_counts(create_local_df(spark, counts, schema), []).first()
    assert actual.auc == pytest.approx(0.875, abs=1e-15)


def test_histogram_auc_is_within_error_bound(spark, any_tables):
    expected = reference_auc_by_group(
        load_scores(spark, any_tables), [*RUN_MODEL, "holdout"]
    )
    actual = {row[:3]: row.auc for row in jobs.approx_auc(spark, any_tables).collect()}
    assert actual.keys() == expected.keys()
    for key, rows in (
        load_scores(spark, any_tables).toPandas().groupby([*RUN_MODEL, "holdout"])
    ):
        scores_by_class = (
            rows["probability"][rows["target"] == target].to_numpy()
            for target in (0, 1)
        )
        gaps = np.abs(np.subtract.outer(*scores_by_class))
        near_tie_fraction = ((gaps > 0) & (gaps < 0.001)).sum() / max(gaps.size, 1)
        assert actual[key] == pytest.approx(
            expected[key], abs=near_tie_fraction / 2 + 1e-12
        )


@pytest.mark.parametrize("width", [1.0, 1e-7])
def test_auc_meets_tolerance_even_if_all_scores_share_a_bin(spark, width):
    rows = made_up.scores(2000, decimals=9)
    rows = [row | {"probability": row["probability"] * width} for row in rows]
    actual = ranking.auc_within_tolerance(
        make_table(spark, "score_log", rows), ["model"], 0.0002
    ).first()
    assert actual.auc == pytest.approx(
        brute_force.auc(*to_score_arrays(rows)), abs=0.0002
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, any_tables):
    facts = load_facts(spark, any_tables).fillna({"target": -1}).toPandas()
    groups = (
        facts.melt("target", NUMERIC_FIELDS, "field")
        .dropna()
        .groupby(["field", "target"])
    )
    sketches = (
        approx_numeric_percentiles(spark, any_tables).fillna({"target": -1}).collect()
    )
    assert len(sketches) == groups.ngroups
    for sketch in sketches:
        values = groups.get_group((sketch.field, sketch.target))["value"]
        assert sketch.present_values == len(values)
        for name, quantile in RANGE_QUANTILES.items():
            assert (values < sketch[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= sketch[name]).sum() >= (quantile - 0.001) * len(
                values
            ) - 1


def test_bootstrap_auc_point_estimate_is_exact(spark, any_tables):
    actual = {
        row[:2]: row.auc
        for row in jobs.bootstrap_auc_interval(spark, any_tables).collect()
    }
    expected = reference_auc_by_group(
        load_test_scores(spark, any_tables), list(RUN_MODEL)
    )
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    "job",
    [
        jobs.bootstrap_auc_interval,
        jobs.bootstrap_auc_difference,
        jobs.bootstrap_profit_interval,
    ],
)
def test_bootstrap_intervals_are_ordered_and_deterministic(
    spark, odd_tables, empty_tables, job
):
    intervals = collect_sorted_rows(job(spark, odd_tables))
    for *_, low, median, high in intervals:
        assert low is median is high is None or low <= median <= high
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert collect_sorted_rows(job(spark, odd_tables)) == intervals != []
    assert job(spark, empty_tables).collect() == []


def test_calibration_matches_isotonic_regression_on_validation_set(spark, any_tables):
    expected = {}
    for key, rows in load_scores(spark, any_tables).toPandas().groupby(list(RUN_MODEL)):
        validation, test = (
            rows[rows["holdout"] == name] for name in ("validation", "test")
        )
        if len(validation):
            fit = brute_force.isotonic(validation["target"], validation["probability"])
            for case in test.itertuples():
                expected[*key, case.case_id] = np.interp(case.probability, *fit)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        calibrated = jobs.probability_calibration(spark, any_tables).collect()
    assert len(calibrated) == len(expected)
    assert {row[:3]: row.calibrated_probability for row in calibrated} == pytest.approx(
        expected
    )
