"""Test jobs on small inputs against hand-calculated results, independent of any reference SQL."""

from datetime import date, datetime
from math import exp, log, nan, sqrt

import pytest

from riskloom.plans.catalog import JOBS
from tests.support import collect_sorted_rows, write_tables

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)

# Odds of 1 to 4 without a credit history and of 4 to 1 with one: probabilities 0.2 and 0.8.
# The third term raises the probability for category "vip" from 0.2 to 3/7.
TERMS = [
    {"term": "intercept", "feature": "intercept", "weight": -log(4)},
    {"term": "history", "feature": "a9", "category": "t", "weight": log(16)},
    {"term": "vip", "feature": "a1", "category": "vip", "weight": log(3)},
]

# January applications are decided (1 of 4 has a credit history); February's are pending (2 of 3).
APPLICATIONS = [
    {"application_id": 1, "submitted_at": JANUARY, "a9": "t", "a16": "+"},
    {"application_id": 2, "submitted_at": JANUARY, "a9": "f", "a16": "+"},
    {"application_id": 3, "submitted_at": JANUARY, "a9": "f", "a16": "-"},
    {"application_id": 4, "submitted_at": JANUARY, "a9": "f", "a16": "-"},
    {"application_id": 5, "submitted_at": FEBRUARY, "a9": "t", "a14": 100.0, "a3": 5.0},
    {"application_id": 6, "submitted_at": FEBRUARY, "a9": "t", "a14": nan},
    {"application_id": 7, "submitted_at": FEBRUARY, "a9": "f", "a14": 50.0, "a3": 10.0},
]
FEBRUARY_PSI = (2 / 3 - 1 / 4) * log(8 / 3) + (1 / 3 - 3 / 4) * log(4 / 9)


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, condition="true", **tables):
        tables = {"applications": APPLICATIONS, "model_terms": TERMS} | tables
        result_df = JOBS[job_name](
            spark, write_tables(spark, tmp_path, **tables)
        ).filter(condition)
        return result_df.drop("run_id", "model", "branch_id", "sweep_id")

    return run_job


def assert_rows(df, *expected):
    def approx_if_numeric(value):
        return (
            pytest.approx(value, rel=1e-9) if isinstance(value, int | float) else value
        )

    assert collect_sorted_rows(df) == [
        tuple(map(approx_if_numeric, row)) for row in expected
    ]


def scores(holdout, *predictions):
    columns = ("run_id", "model", "holdout", "probability", "target")
    return [
        dict(zip(columns, ("run", "model", holdout, *prediction), strict=True))
        for prediction in predictions
    ]


def make_timings(*rows):
    measurement_columns = (
        "scaling_type",
        "resource_level",
        "rows_processed",
        "elapsed_seconds",
    )
    columns = ("timing_id", "sweep_id", *measurement_columns)
    return [
        dict(zip(columns, (timing_id, 1, *row), strict=True))
        for timing_id, row in enumerate(rows)
    ]


def test_feature_drift(result):
    result_df = result("feature_drift", "field = 'a9'")
    assert_rows(
        result_df,
        ("a9", JANUARY.date(), 4, 0),
        ("a9", FEBRUARY.date(), 3, FEBRUARY_PSI),
    )


def test_score_stability(result):
    january = (JANUARY.date(), 4, 0.35, 1 / 4, 0)
    february = (FEBRUARY.date(), 3, 0.6, 2 / 3)
    assert_rows(result("score_stability"), january, (*february, FEBRUARY_PSI))


def test_score_shift_by_feature(result):
    assert_rows(
        result("score_shift_by_feature", "mean_contribution != 0"),
        ("a9", JANUARY.date(), 4, log(16) / 4, 0),
        ("a9", FEBRUARY.date(), 3, log(16) * 2 / 3, log(16) * 5 / 12),
    )


def test_decision_overrides(result):
    assert_rows(
        result("decision_overrides"), (4, 1, 0, 0.25, 0.5 - 0.35, sqrt(4 * 0.16) / 4)
    )


def test_pending_approval_forecast(result):
    assert_rows(
        result("pending_approval_forecast"),
        (3, date(2024, 2, 1), 2, 1.8, 80 + 10, 4 + 2),
    )


def test_field_evidence_weights(result):
    # No applicant with a credit history was rejected, so that zero count is smoothed to 0.5.
    assert_rows(
        result("field_evidence_weights", "field = 'a9'"),
        ("a9", "f", None, 1, 2, log(0.5 / 1), (0.5 - 1) * log(0.5)),
        ("a9", "t", None, 1, 0, log(0.5 / 0.25), (0.5 - 0.25) * log(2)),
    )


def test_rejection_reasons(result):
    feature_rows = [{"a9": "t"}, {"a1": "vip"}, {}]
    applications = [{"application_id": i} | row for i, row in enumerate(feature_rows)]
    assert_rows(
        result("rejection_reasons", applications=applications),
        (1, 1, "a9", log(16) / 3),
        (2, 1, "a9", log(16) / 3),
        (2, 2, "a1", log(3) / 3),
    )


def test_saved_ensemble_scoring(result):
    tree = [
        {"node_no": 1, "feature": "a2", "threshold": 30.0, "missing_left": False},
        {"node_no": 2, "node_value": 0.1},
        {"node_no": 3, "feature": "a9", "left_categories": ["t"], "missing_left": True}
        | {"node_value": 0.7},
        {"node_no": 6, "node_value": 0.9},
    ]
    trees = [node | {"tree_no": 1} for node in tree]
    trees += [{"tree_no": 2, "node_no": 1, "node_value": 0.3}]
    models = ("random_forest", "gbt_classifier")
    nodes = [node | {"model": model} for model in models for node in trees]
    feature_rows = [{"a2": 30.0}, {"a2": nan}, {"a2": 31.0, "a9": "T"}]
    applications = [{"application_id": i} | row for i, row in enumerate(feature_rows)]
    assert_rows(
        result("saved_ensemble_scoring", applications=applications, model_nodes=nodes),
        (0, 0.2, 1 / (1 + exp(-0.8))),
        (1, 0.6, 1 / (1 + exp(-2.4))),
        (2, 0.5, 1 / (1 + exp(-2.0))),
    )


RANKED_SCORES = scores(
    "test", (0.9, 1), (0.7, 1), (0.7, 0), (0.4, 1), (0.1, 0), (nan, 1), (0.5, None)
)


def test_ranking_metrics(result):
    assert_rows(
        result("ranking_metrics", score_log=RANKED_SCORES),
        (3, 2, 0.5, (1 + 2 / 3 + 3 / 4) / 3),
    )


def test_score_decile_gains(result):
    assert_rows(
        result("score_decile_gains", score_log=RANKED_SCORES),
        (1, 1, 1, 0.9, 0.9, 5 / 3, 1 / 3),
        (3, 2, 1, 0.7, 0.7, 5 / 6, 2 / 3),
        (7, 1, 1, 0.4, 0.4, 5 / 3, 1),
        (9, 1, 0, 0.1, 0.1, 0, 1),
    )


def test_best_profit_threshold(result):
    # In descending threshold order, the profits are 0, -5000, -1000, 3000, 7000 and 2000.
    validation_scores = scores(
        "validation", (0.9, 1), (0.8, 0), (0.6, 1), (0.5, 1), (0.3, 1), (0.2, 0)
    )
    result_df = result(
        "best_profit_threshold", score_log=validation_scores + RANKED_SCORES
    )
    assert_rows(result_df, (0.3, 7000, 9000 - 5000, 6000 - 5000 - 1000))


def test_confusion_metrics(result):
    predictions = [(0.9, 1)] * 45 + [(0.5, 0)] * 7 + [(0.1, 0)] * 48 + [(0.4, 1)] * 2
    result_df = result("confusion_metrics", score_log=scores("test", *predictions))
    metrics_df = result_df.select(
        "accuracy", "precision", "recall", "f1", "expected_profit"
    )
    assert_rows(
        metrics_df, (0.9117647059, 0.8653846154, 0.9574468085, 0.9090909091, 98_000)
    )


def test_scaling_cost_report(result):
    timings = make_timings(
        ("strong", 2, 138_000, 0.3669393063),
        ("strong", 16, 138_000, 0.1644191742),
        ("weak", 4, 165_600, 0.1355500221),
    )
    result_df = result("scaling_cost_report", scaling_timings=timings)
    assert_rows(
        result_df.select(
            "throughput_or_speedup", "estimated_cost_usd", "cost_per_10k_rows_usd"
        ),
        (1, 4.077103403e-05, 2.954422756e-06),
        (2.231730624, 1.461503771e-04, 1.059060703e-05),
        (1221689.214, 3.012222714e-05, 1.818975069e-06),
    )


def test_scaling_level_summary(result):
    timings = make_timings(
        *(("weak", 4, 36_000, seconds) for seconds in (9.0, 36.0, 0.0, nan))
    )
    result_df = result("scaling_level_summary", scaling_timings=timings)
    assert_rows(
        result_df,
        ("weak", 4, 4, 2, (4000 + 1000) / 2, (0.002 + 0.008) / 2 / 3.6, 0.002 / 3.6),
    )


def test_strong_scaling_fit(result):
    timings = make_timings(
        ("strong", 2, 1, 11.0), ("strong", 4, 1, 7.0), ("strong", 16, 1, 4.0)
    )
    assert_rows(
        result("strong_scaling_fit", scaling_timings=timings), (3, 2, 16, 3, 16)
    )
