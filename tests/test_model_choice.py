"""Tests for model blending, model promotion, tree-depth curves and learning curves."""

import math

import numpy as np
import pytest

from riskloom.fields import TUNED_MODELS
from riskloom.plans.evaluation.jobs import stacked_model_blend
from riskloom.plans.scoring.jobs import saved_ensemble_scoring, saved_logistic_scoring
from tests import brute_force, made_up
from tests.support import write_tables


def test_blend_is_optimal_on_validation_set_and_evaluated_on_test_set(spark, tmp_path):
    logs = [
        made_up.scores(200, seed, model=model)
        for seed, model in enumerate(TUNED_MODELS)
    ]
    logs[2] = [row | {"probability": 0.1} for row in logs[2]]
    rows = [
        row | {"holdout": "validation" if row["case_id"] < 120 else "test"}
        for log in logs
        for row in log
    ]
    incomplete = [row | {"case_id": 999} for row in (rows[0], rows[200])]
    single_class = [row | {"run_id": "only rejections", "target": 0} for row in rows]
    data_dir = write_tables(
        spark, tmp_path, score_log=rows + rows[:50] + incomplete + single_class
    )
    (blend,) = stacked_model_blend(spark, data_dir).collect()
    assert (blend.validation_cases, blend.test_cases, blend.boosted_odds) == (
        120,
        80,
        1.0,
    )

    inputs = np.array([[row["probability"] for row in log] for log in logs[:2]]).T
    targets = [row["target"] for row in logs[0]]
    scaled = inputs / inputs[:120].std(0, ddof=1)
    weights = np.log([blend.base_odds, blend.logistic_odds, blend.forest_odds])
    gradient = brute_force.ridge_gradient(scaled[:120], targets[:120], weights, 0.1)
    assert gradient == pytest.approx(0, abs=1e-9)
    blend_auc = brute_force.auc(targets[120:], (scaled[120:] * weights[1:]).sum(1))
    best_single_auc = max(
        brute_force.auc(targets[120:], column) for column in inputs[120:].T
    )
    assert (blend.blend_auc, blend.best_single_auc) == pytest.approx(
        (blend_auc, best_single_auc)
    )
