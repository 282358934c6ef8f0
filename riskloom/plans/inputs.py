"""Loaders for the cleaned input tables used by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.fields import TEST
from riskloom.operators.facts import facts_from_typed
from riskloom.operators.selection import filter_holdout, filter_valid_scores
from riskloom.sources.tables import load_table

APPLICATION_KEY = "application_id"


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all applications with their target and data quality columns."""
    return facts_from_typed(load_table(spark, data_dir, "applications"))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid scores from the score log without deduplicating them."""
    return filter_valid_scores(load_table(spark, data_dir, "score_log"))


def load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `load_scores` filtered to the test holdout."""
    return filter_holdout(load_scores(spark, data_dir), TEST)
