"""Tests that bulk feature vectors match those from the pipeline stages saved with a model."""

import numpy as np
import pytest

from riskloom.models import fitting
from riskloom.models.preparation import (
    build_dummy_preprocessor,
    build_one_hot_preprocessor,
    compute_statistics,
)
from riskloom.operators.facts import filter_labelled
from riskloom.plans.inputs import APPLICATION_KEY
from tests import made_up
from tests.support import make_facts


@pytest.mark.parametrize("dummies", [False, True])
def test_bulk_vectorisation_matches_pipeline_without_udf(
    spark, monkeypatch, capsys, dummies
):
    rows = made_up.make_applications(200, odd_share=0.2)
    rows[0] |= {"a6": "ä long note " * 20, "a16": "+"}
    rows[-1] |= {"a6": "never seen in training"}
    train_df = filter_labelled(make_facts(spark, rows[:60]))
    facts = make_facts(spark, rows)
    stats = compute_statistics(train_df)
    preprocessor = (
        build_dummy_preprocessor(train_df, stats)
        if dummies
        else build_one_hot_preprocessor(stats)
    )
    expected = fitting.vectorise(preprocessor, facts, APPLICATION_KEY).collect()

    monkeypatch.setattr(fitting, "MIN_BULK_ROWS", 0)
    vectors = fitting.vectorise(preprocessor, facts, APPLICATION_KEY)
    vectors.explain()
    assert "UDF" not in capsys.readouterr().out
    for actual_row, expected_row in zip(vectors.collect(), expected, strict=True):
        np.testing.assert_array_equal(
            actual_row.features.toArray(), expected_row.features.toArray()
        )
        assert actual_row[1:] == expected_row[1:]
