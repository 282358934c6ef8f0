"""Tests for model preprocessing, convergence, holdout accuracy and save/load round trips."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS, NUMERIC_FIELDS, TRAIN
from riskloom.functions.features import NUMERIC_INPUTS
from riskloom.models.algorithms import FOREST, LOGISTIC, build_baseline_estimators
from riskloom.models.fitting import fit_model, load_model, score, checkpoint_vectors
from riskloom.models.preparation import (
    build_dummy_preprocessor,
    build_one_hot_preprocessor,
    compute_statistics,
)
from riskloom.operators.facts import filter_labelled, with_features
from riskloom.operators.sampling import filter_splits, with_split
from riskloom.plans.inputs import APPLICATION_KEY, load_facts
from riskloom.plans.preparation.jobs import feature_vectors
from riskloom.plans.scoring import jobs as scoring
from riskloom.sources.tables import load_table
from tests import brute_force, made_up
from tests.support import make_facts, write_tables


def collect_vectors(pipeline, df):
    vectors = (
        pipeline.transform(df).orderBy(APPLICATION_KEY).select("features").collect()
    )
    return np.array([vector.toArray() for (vector,) in vectors])


def collect_probabilities(scored):
    return dict(scored.select(APPLICATION_KEY, "probability").collect())


def test_one_hot_preprocessor_matches_spark_ml_pipeline(spark, sample_tables):
    features = with_features(load_facts(spark, sample_tables))
    imputed_cols = [f"{name}_imp" for name in NUMERIC_INPUTS]
    index_cols, one_hot_cols = (
        [f"{field}_{suffix}" for field in CATEGORICAL_FIELDS]
        for suffix in ("idx", "hot")
    )
    reference = Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC_INPUTS, outputCols=imputed_cols),
            StringIndexer(
                inputCols=CATEGORICAL_FIELDS,
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
            ),
            VectorAssembler(
                inputCols=imputed_cols + one_hot_cols, outputCol="features"
            ),
        ]
    ).fit(filter_labelled(features))
    pipeline = build_one_hot_preprocessor(
        compute_statistics(filter_labelled(features))
    ).stages
    np.testing.assert_allclose(
        collect_vectors(pipeline, features), collect_vectors(reference, features)
    )


def test_feature_vectors_table_matches_model_inputs(spark, odd_tables):
    facts = load_facts(spark, odd_tables)
    vectors = collect_vectors(
        build_one_hot_preprocessor(compute_statistics(filter_labelled(facts))).stages,
        facts,
    )
    rows = feature_vectors(spark, odd_tables).orderBy(APPLICATION_KEY).collect()
    for vector, row in zip(vectors, rows, strict=True):
        assert (len(vector), list(vector[:10])) == (
            row.vector_size,
            pytest.approx(row.numbers),
        )
        assert list(10 + np.flatnonzero(vector[10:])) == row.hot_positions


def test_baseline_features_are_imputed_and_aligned_to_training_categories(spark):
    train_values = [("x", 1.0), ("y", 2.0), ("y", 3.0), (None, 10.0)]
    train_df = make_facts(
        spark, [{"a1": code, "a2": value, "a16": "+"} for code, value in train_values]
    )
    preprocessor = build_dummy_preprocessor(train_df, compute_statistics(train_df))
    test_df = make_facts(
        spark, [{APPLICATION_KEY: 1}, {APPLICATION_KEY: 2, "a1": "new", "a2": 7.0}]
    )
    indices = [
        preprocessor.slots.index(slot)
        for slot in (("a2", None), ("a1", "x"), ("a1", "y"))
    ]
    assert collect_vectors(preprocessor.stages, test_df)[:, indices].tolist() == [
        [2.5, 0, 1],
        [7, 0, 0],
    ]


def test_model_round_trips_with_long_high_cardinality_categories(spark, tmp_path):
    def get_sql_statements(preprocessor):
        stages = preprocessor.stages.stages
        return [stage.getStatement() for stage in stages if stage.hasParam("statement")]

    rows = [
        {
            APPLICATION_KEY: number,
            "a6": f"{'ä note ' * 140}{number}",
            "a16": "-+"[number % 2],
        }
        for number in range(20_000)
    ]
    facts = make_facts(spark, rows)
    model = fit_model(replace(LOGISTIC, usual=(0.1, 0.0)), facts, APPLICATION_KEY)
    assert sum(name == "a6" for name, _ in model.preparation.slots) == len(rows) + 1
    small_preprocessor = build_one_hot_preprocessor(
        compute_statistics(make_facts(spark, rows[:2]))
    )
    assert get_sql_statements(model.preparation) == get_sql_statements(
        small_preprocessor
    )

    scored = score(load_model(model.save(str(tmp_path))), facts)
    assert scored.where("prediction = target").count() == len(rows)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*")) < 150 * len(rows)


def test_logistic_baseline_minimises_l2_regularised_loss(spark):
    train_df = make_facts(spark, made_up.make_applications(200))
    preprocessor = build_dummy_preprocessor(train_df, compute_statistics(train_df))
    model = build_baseline_estimators(200)["baseline_logistic"].fit(
        checkpoint_vectors(preprocessor, train_df)
    )
    inputs = collect_vectors(preprocessor.stages, train_df)
    targets = [row.target for row in train_df.collect()]
    weights = [model.intercept, *model.coefficients]
    gradient = brute_force.ridge_gradient(inputs, targets, weights, penalty=1 / 200)
    assert np.abs(gradient / np.append(1, inputs.max(axis=0))).max() < 1e-4


def test_reloaded_model_scores_match_original(spark, odd_tables, tmp_path):
    facts = load_facts(spark, odd_tables)
    model = fit_model(
        FOREST,
        filter_splits(with_split(facts, APPLICATION_KEY), TRAIN),
        APPLICATION_KEY,
    )
    loaded = load_model(model.save(str(tmp_path)))
    assert collect_probabilities(score(loaded, facts)) == collect_probabilities(
        score(model.pipeline, facts)
    )


def test_saved_model_scores_each_message_once(spark, sample_tables):
    feed = load_table(spark, sample_tables, "application_feed")
    flags = (
        feed.selectExpr("message_id", "trim(a9) <=> 't' AS flag").distinct().toPandas()
    )
    scored = scoring.model_reload_scoring(spark, sample_tables).toPandas()
    assert sorted(scored["message_id"]) == sorted(flags["message_id"])
    assert scored["probability"].between(0, 1).all()
    labelled = scored.merge(flags).dropna()
    flag_auc = brute_force.auc(labelled["target"], labelled["flag"])
    assert brute_force.auc(labelled["target"], labelled["probability"]) > flag_auc


def test_permutation_importance_matches_pandas_reference(spark, tmp_path):
    weights = {"a8": 0.012, "a15": 0.006}
    terms = [
        {"term": name, "feature": name, "weight": weight}
        for name, weight in weights.items()
    ]
    rows = made_up.make_applications(3000)
    data_dir = write_tables(spark, tmp_path, applications=rows, model_terms=terms)
    pdf = pd.DataFrame(rows)

    def compute_auc(features):
        return brute_force.auc(
            pdf["a16"] == "+", features[list(weights)] @ pd.Series(weights)
        )

    importances = {
        row.field: row
        for row in scoring.permutation_importance(spark, data_dir).collect()
    }
    assert tuple(importances) == INPUT_FIELDS
    for field, row in importances.items():
        assert row.base_auc == pytest.approx(compute_auc(pdf), abs=1e-4)
        if field in weights:
            permutations = (
                pdf[field].sample(frac=1, random_state=seed).to_numpy()
                for seed in range(10)
            )
            expected = np.mean(
                [compute_auc(pdf.assign(**{field: values})) for values in permutations]
            )
            assert row.shuffled_auc == pytest.approx(expected, abs=0.025)
        else:
            assert row.importance == pytest.approx(0, abs=0.0002)
    assert max(NUMERIC_FIELDS, key=lambda field: importances[field].importance) == "a8"
