"""Scoring, explainability and monitoring jobs for saved models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.algorithms import FOREST
from riskloom.models.dependence import compute_partial_dependence
from riskloom.models.fitting import fit_model, score_messages
from riskloom.models.scorecard import (
    CONTRIBUTION_COLUMNS,
    Scorecard,
    explain_rejections,
    compute_permutation_importance,
)
from riskloom.models.shapley import compute_shapley_values
from riskloom.models.tree_tables import score_ensembles
from riskloom.operators.drift import monthly_score_drift
from riskloom.operators.facts import filter_labelled
from riskloom.operators.monitoring import (
    branch_overrides,
    contribution_shift,
    pending_forecast,
)
from riskloom.plans.inputs import APPLICATION_KEY, load_facts
from riskloom.sources.storage import output_folder
from riskloom.sources.tables import load_table
from riskloom.workers import spread


def model_reload_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a random forest on all labelled rows, then reload it to score the feed."""
    forest = fit_model(
        FOREST, filter_labelled(load_facts(spark, data_dir)), APPLICATION_KEY
    )
    model_path = forest.save(f"{output_folder(spark, output_dir)}/models")
    return score_messages(model_path, load_table(spark, data_dir, "application_feed"))


def saved_logistic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all applications with the logistic model in the ``model_terms`` table."""
    return _scored_facts(spark, data_dir).select(
        APPLICATION_KEY, "probability", "prediction"
    )


def saved_ensemble_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all applications with the random forest and boosted trees in ``model_nodes``."""
    nodes = load_table(spark, data_dir, "model_nodes")
    scored = score_ensembles(load_facts(spark, data_dir), nodes)
    return scored.select(APPLICATION_KEY, "forest_probability", "boosted_probability")


def ensemble_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-field Shapley values for every score from the saved tree models."""
    nodes = load_table(spark, data_dir, "model_nodes")
    return compute_shapley_values(
        spread(load_facts(spark, data_dir)), nodes, APPLICATION_KEY
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the saved tree models' scores, one field at a time."""
    nodes = load_table(spark, data_dir, "model_nodes")
    return compute_partial_dependence(spread(load_facts(spark, data_dir)), nodes)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List up to three features with the most negative contributions per predicted rejection."""
    applications = load_facts(spark, data_dir)
    return explain_rejections(
        _scorecard(spark, data_dir), applications, APPLICATION_KEY
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fields by the drop in the saved logistic model's AUC when each is permuted."""
    labelled = filter_labelled(load_facts(spark, data_dir))
    return compute_permutation_importance(
        _scorecard(spark, data_dir), labelled, APPLICATION_KEY
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly drift in the saved logistic model's scores and approvals."""
    return monthly_score_drift(_scored_facts(spark, data_dir))


def score_shift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the monthly shift in the saved logistic model's scores to individual features."""
    contributions = _scorecard(spark, data_dir).explain(load_facts(spark, data_dir))
    return contribution_shift(contributions, CONTRIBUTION_COLUMNS)


def decision_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which branches override the saved logistic model and how lenient they are."""
    return branch_overrides(_scored_facts(spark, data_dir))


def pending_approval_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast approvals, limits and debt for each branch's pending applications."""
    return pending_forecast(_scored_facts(spark, data_dir))


def _scored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scorecard(spark, data_dir).score(load_facts(spark, data_dir))


def _scorecard(spark: SparkSession, data_dir: str) -> Scorecard:
    return Scorecard(load_table(spark, data_dir, "model_terms"))
