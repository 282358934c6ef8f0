"""Tests for the training jobs' large-table code paths, run on a small synthetic dataset."""

from dataclasses import replace

import pytest

from riskloom.models import backtest, fitting
from riskloom.models.algorithms import FOREST
from riskloom.operators.facts import Run
from riskloom.plans.inputs import APPLICATION_KEY
from riskloom.plans.training.promotion import promote_best
from tests import brute_force, made_up
from tests.support import make_facts, make_table


@pytest.fixture
def facts(spark):
    return make_facts(spark, made_up.make_applications(400))


def test_forest_is_accurate_and_independent_of_partitioning(facts):
    def fit_and_score(train_df):
        model = fitting.fit_model(FOREST, train_df, APPLICATION_KEY)
        return fitting.score(model.pipeline, facts).toPandas()

    scored = fit_and_score(facts)
    assert scored.equals(fit_and_score(facts.repartition(3)))
    flag_auc = brute_force.auc(scored["target"], scored["a9"] == "t")
    assert brute_force.auc(scored["target"], scored["probability"]) > max(flag_auc, 0.7)


def test_backtest_materializes_each_quarter_separately(facts, monkeypatch):
    def arranged_spy(df, key, tasks):
        quarter_counts.append(df.select("quarter_start").distinct().count())
        return fitting.arranged(df, key, tasks)

    quarter_counts = []
    monkeypatch.setattr(backtest, "arranged", arranged_spy)
    results = backtest.backtest_by_quarter(facts, APPLICATION_KEY).collect()
    assert results and quarter_counts == [1] * (len(results) + 1)


@pytest.fixture
def stored_sizes(monkeypatch):
    def cut_lineage_spy(vectors):
        checkpointed = original_cut_lineage(vectors)
        partition_sizes.extend(
            checkpointed.select("label").rdd.glom().map(len).collect()
        )
        return checkpointed

    original_cut_lineage = fitting.cut_lineage
    partition_sizes = []
    monkeypatch.setattr(fitting, "MAX_ROWS_PER_LINEAR_TASK", 30)
    monkeypatch.setattr(fitting, "cut_lineage", cut_lineage_spy)
    return partition_sizes


def test_challenger_partitions_respect_row_limit(spark, facts, stored_sizes, tmp_path):
    model_tables = (
        make_table(spark, name, []) for name in ("model_terms", "model_nodes")
    )
    promote_best(
        facts.coalesce(4), APPLICATION_KEY, *model_tables, str(tmp_path), Run()
    )
    assert 0 < max(stored_sizes) <= 30
