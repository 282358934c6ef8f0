"""Model evaluation and selection for training runs.

The operators work on *scores* (``run_id``, ``model``, ``holdout``, ``target``, ``probability``)
and *fits* (``fit_id``, ``run_id``, ``model``, ``training_seconds``, ``model_path``), whether these
come from the log of earlier runs or from the current run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.fields import TEST, TUNED_MODELS, VALIDATION
from riskloom.functions.cleaning import finite_or_null
from riskloom.functions.decisions import (
    CONFUSION_COUNTS,
    confusion_metrics,
    confusion_flags,
    prediction,
)
from riskloom.functions.reshaping import stack_expressions
from riskloom.operators.joins import join_lookup
from riskloom.operators.ranking import exact_auc

RUN_MODEL = ("run_id", "model")

# Metrics shown on the business dashboard, one per row.
BUSINESS_METRICS = ("expected_profit", "precision", "recall", "f1", *CONFUSION_COUNTS)


def is_valid_score() -> Column:
    """Return whether a score has a binary target and a probability in [0, 1]."""
    return F.expr("target IN (0, 1) AND probability >= 0 AND probability <= 1")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the scores that are valid for evaluation."""
    return scores.filter(is_valid_score())


def filter_holdout(scores: DataFrame, holdout: str) -> DataFrame:
    """Return the scores for the given holdout."""
    return scores.filter(F.col("holdout") == holdout)


def is_tuned() -> Column:
    """Return whether the row's model is tuned, and so eligible for best-model selection."""
    return F.col("model").isin(*TUNED_MODELS)


def compute_model_metrics(scores: DataFrame) -> DataFrame:
    """Compute one row of metrics per run and model from a single aggregation of the scores.

    Each row has ``<holdout>_auc`` and ``<holdout>_accuracy`` for validation and test, the test
    business metrics, and ``is_best``, which flags the run's tuned model with the highest test
    `selection_metric`. Invalid scores are ignored, but a model with only those still gets a row.
    """
    masked_scores = scores.withColumns(
        {
            "holdout": F.when(is_valid_score(), F.col("holdout")),
            "probability": F.when(is_valid_score(), F.col("probability")).otherwise(
                0.0
            ),
        }
    )
    by_holdout = exact_auc(masked_scores, [*RUN_MODEL, "holdout"], confusion_flags())

    def pivot_metric(name: str, holdout: str, alias: str) -> Column:
        return F.expr(f"max(if(holdout = '{holdout}', {name}, NULL)) AS {alias}")

    metric_exprs = [
        pivot_metric(name, holdout, f"{holdout}_{name}")
        for name in ("auc", "accuracy")
        for holdout in (VALIDATION, TEST)
    ]
    metric_exprs += [pivot_metric(name, TEST, name) for name in BUSINESS_METRICS]
    # Only a few rows per run remain, and all later steps reuse this partitioning by run.
    by_run = by_holdout.repartition("run_id").withColumns(confusion_metrics())
    metrics = by_run.groupBy(*RUN_MODEL).agg(*metric_exprs)
    return metrics.withColumn("is_best", is_best_on(TEST))


def selection_metric(holdout: str) -> Column:
    """Return the metric used to rank models: AUC, or accuracy if the holdout has only one class."""
    return F.coalesce(f"{holdout}_auc", f"{holdout}_accuracy")


def ranks_first_on(holdout: str) -> Column:
    """Return whether this is the run's top tuned model on a holdout, breaking ties by name."""
    order = (is_tuned().desc(), selection_metric(holdout).desc_nulls_last(), "model")
    return is_tuned() & (
        F.row_number().over(Window.partitionBy("run_id").orderBy(*order)) == 1
    )


def is_best_on(holdout: str) -> Column:
    """Return whether a model ranks first on a holdout and has a non-null selection metric."""
    return selection_metric(holdout).isNotNull() & ranks_first_on(holdout)


def compare_best_models(metrics: DataFrame) -> DataFrame:
    """Compare each run's best model on the test set with its best on the validation set.

    Selecting on the test set inflates the test metric; the gap between the two shows that bias.
    """
    is_best = F.col("is_best")
    is_val_best = F.col("is_validation_choice")
    model = F.col("model")
    return (
        metrics.withColumn("is_validation_choice", is_best_on(VALIDATION))
        .groupBy("run_id")
        .agg(
            F.max(F.when(is_best, model)).alias("best_model"),
            F.max(F.when(is_best, selection_metric(TEST))).alias("selection_metric"),
            F.max(F.when(is_val_best, model)).alias("validation_choice"),
            F.max(F.when(is_val_best, selection_metric(TEST))).alias(
                "validation_choice_test_metric"
            ),
        )
        .filter(F.isnotnull("best_model"))
    )


def with_fit_metadata(metrics: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``training_seconds`` and ``model_path`` with a full outer join on run and model.

    The ``fits`` column counts how often the run fitted the model; metadata is from the latest fit.
    """
    latest_fits = fits.groupBy(*RUN_MODEL).agg(
        F.count("*").alias("fits"),
        F.max_by(finite_or_null("training_seconds"), "fit_id").alias(
            "training_seconds"
        ),
        F.max_by("model_path", "fit_id").alias("model_path"),
    )
    return metrics.join(latest_fits, list(RUN_MODEL), "full").fillna(False, "is_best")


def leaderboard(models: DataFrame) -> DataFrame:
    """Build the dashboard of tuned and baseline models from the output of `with_fit_metadata`."""
    return models.select(
        *RUN_MODEL,
        F.col("validation_auc").alias("validation_metric"),
        F.col("test_auc").alias("test_metric"),
        "validation_accuracy",
        "test_accuracy",
        "training_seconds",
    )


def business_metric_rows(metrics: DataFrame) -> DataFrame:
    """Unpivot the business metrics of each run's best model into ``metric`` and ``value`` rows."""
    exprs = {name: f"double({name})" for name in BUSINESS_METRICS}
    return metrics.filter("is_best").select(
        *RUN_MODEL, stack_expressions(exprs, "metric", "value")
    )


def best_predictions(scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return valid test scores of each run's best model with decision, income, debt and segment."""
    best_models = metrics.filter("is_best").select(*RUN_MODEL)
    return join_lookup(
        filter_holdout(filter_valid_scores(scores), TEST),
        best_models,
        RUN_MODEL,
        "left_semi",
    ).select(
        *RUN_MODEL,
        "case_id",
        "target",
        prediction().alias("prediction"),
        "probability",
        finite_or_null("a15").alias("a15"),
        finite_or_null("a3").alias("a3"),
        "a13",
    )
