"""Jobs that evaluate models from the score log.

They use scores with a known target and a probability in [0, 1]. Scores are not deduplicated,
except where models are compared case by case.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.fields import TEST, VALIDATION
from riskloom.functions.decisions import CONFUSION_COUNTS
from riskloom.models.blending import blend_models
from riskloom.operators import (
    bootstrap,
    calibration,
    comparison,
    ranking,
    selection,
    thresholds,
)
from riskloom.operators.selection import RUN_MODEL, filter_holdout
from riskloom.plans.inputs import load_scores, load_test_scores


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and profit by model and holdout."""
    group_cols = [*RUN_MODEL, "holdout"]
    metric_cols = ("accuracy", "precision", "recall", "f1", "expected_profit")
    matrix = thresholds.confusion_matrix(load_scores(spark, data_dir), group_cols)
    return matrix.select(*group_cols, "records", *CONFUSION_COUNTS, *metric_cols)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model type and holdout, pooling all runs."""
    return ranking.exact_auc(load_scores(spark, data_dir), ["model", "holdout"])


def roc_auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact test AUC per branch, to find where it underperforms."""
    return ranking.exact_auc(load_test_scores(spark, data_dir), ["model", "branch_id"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from a one-pass histogram, with bounded error and no score sort."""
    group_cols = [*RUN_MODEL, "holdout"]
    histogram = ranking.score_histogram(load_scores(spark, data_dir), group_cols)
    return ranking.histogram_auc(histogram, group_cols)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's test ROC and precision-recall curves."""
    return ranking.curve_points(load_test_scores(spark, data_dir), RUN_MODEL)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's KS statistic and average precision on the test set."""
    return ranking.separation(load_test_scores(spark, data_dir), RUN_MODEL)


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table: approvals, lift and cumulative gain per test score decile."""
    return ranking.decile_gains(load_test_scores(spark, data_dir), RUN_MODEL)


def profit_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rate, errors and profit on the test set for thresholds from 0 to 1."""
    return thresholds.sweep_thresholds(load_test_scores(spark, data_dir), RUN_MODEL)


def best_profit_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises validation profit, and report its test profit."""
    return thresholds.most_profitable_threshold(load_scores(spark, data_dir), RUN_MODEL)


def segment_business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics by segment, including the debt of false positives."""
    return comparison.compute_segment_metrics(load_test_scores(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed approval rates in ten bins of test scores."""
    return calibration.compute_reliability_curve(
        load_test_scores(spark, data_dir), RUN_MODEL
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration per model on the validation set and apply it to the test set."""
    scores = load_scores(spark, data_dir)
    test_df = filter_holdout(scores, TEST).select(
        *RUN_MODEL, "case_id", "target", "probability"
    )
    return calibration.calibrate(
        test_df.distinct(), filter_holdout(scores, VALIDATION), RUN_MODEL
    )


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best tuned model on test data and compare it to the best on validation."""
    tuned_scores = load_scores(spark, data_dir).filter(selection.is_tuned())
    return selection.compare_best_models(selection.compute_model_metrics(tuned_scores))


def model_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute swap sets (cases only one of two models approves) and the profit from switching."""
    return comparison.compute_swap_sets(load_test_scores(spark, data_dir))


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's test AUC."""
    return bootstrap.auc_interval(load_test_scores(spark, data_dir), RUN_MODEL)


def bootstrap_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether tuned models differ significantly in test AUC, using a paired bootstrap."""
    pairs = comparison.pair_tuned_scores(load_test_scores(spark, data_dir))
    return bootstrap.auc_difference_interval(pairs, comparison.MODEL_PAIR)


def bootstrap_profit_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's expected test profit."""
    return bootstrap.profit_interval(load_test_scores(spark, data_dir), RUN_MODEL)


def stacked_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of each run's tuned models on validation data and test it against the best."""
    return blend_models(load_scores(spark, data_dir))
