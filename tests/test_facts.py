"""Tests for row-level rules: null markers, numeric parsing, labels, features and lineage."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.decisions import threshold_index
from riskloom.functions.features import DERIVED_FEATURES
from riskloom.functions.literals import sql_literal
from riskloom.operators.facts import facts_from_text, facts_from_typed, with_features
from riskloom.plans.quality.jobs import quality_summary
from riskloom.sources.tables import MissingColumnsError
from tests import made_up
from tests.support import make_facts, make_table


def parse(spark, field, texts, *columns):
    raw_df = make_table(spark, "application_feed", [{field: text} for text in texts])
    return [tuple(row) for row in facts_from_text(raw_df).select(*columns).collect()]


def test_only_finite_ascii_decimals_parse_as_numbers(spark):
    valid_numbers = {
        " 007 ": 7.0,
        "+1e2": 100.0,
        ".5": 0.5,
        "30.": 30.0,
        "-1": -1.0,
        "-0": 0.0,
    }
    texts = made_up.EDGE_CASE_NUMBER_STRINGS
    assert parse(spark, "a2", texts, "a2") == [
        (valid_numbers.get(text),) for text in texts
    ]


def test_null_markers_are_case_insensitive_and_other_text_preserves_case(spark):
    texts = [None, "", "  ", " ? ", "nA", "NaN", "NULL", " Core ", "n/a"]
    expected = [(None, 15)] * 7 + [("Core", 14), ("n/a", 14)]
    assert parse(spark, "a13", texts, "a13", "row_missing_fields") == expected


def test_missing_or_invalid_label_yields_null_target(spark):
    actual = parse(spark, "a16", [" + ", "-", "?", "yes"], "target", "invalid_record")
    assert actual == [(1, False), (0, False), (None, True), (None, True)]


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        (
            {"a2": 3.0, "a3": 2.0, "a15": math.e - 1, "a9": "t", "a14": 200.0},
            (0.5, 1.0, 1, 1),
        ),
        (
            {"a2": -1.0, "a3": 2.0, "a15": -1.0, "a9": "T", "a14": 199.9},
            (None, None, 0, 0),
        ),
        (dict.fromkeys(["a2", "a3", "a14", "a15"], math.nan), (None, 0.0, 0, 0)),
        (dict.fromkeys(["a2", "a3", "a14", "a15"], math.inf), (None, 0.0, 0, 0)),
    ],
)
def test_derived_features(spark, fields, expected):
    features = with_features(make_facts(spark, [fields])).select(*DERIVED_FEATURES)
    assert tuple(features.first()) == pytest.approx(expected)


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    incomplete_df = make_table(spark, "applications", [{}]).drop("a3", "a16")
    incomplete_df.write.parquet(str(tmp_path / "applications.parquet"))
    for transform in (
        facts_from_typed,
        facts_from_text,
        lambda _: quality_summary(spark, tmp_path),
    ):
        with pytest.raises(MissingColumnsError, match="a3, a16"):
            transform(incomplete_df)


def test_sql_literal_round_trips_edge_case_values(spark):
    values = [*made_up.EDGE_CASE_CATEGORIES[1:], -3, 0.1 + 0.2, -1e-300]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sql_literal, values))}").first())
        == values
    )


def test_threshold_index_is_exact_at_and_just_below_boundaries(spark):
    cases = [(step / 100, step) for step in range(101)]
    cases += [(math.nextafter(step / 100, 0), step - 1) for step in range(1, 101)]
    df = spark.createDataFrame(cases, "probability double, expected int")
    actual_index = threshold_index(F.col("probability"), 100)
    assert df.filter(actual_index != F.col("expected")).collect() == []
