"""Classification errors and profit at different decision thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.fields import TEST, VALIDATION
from riskloom.functions.decisions import (
    CONFUSION_COUNTS,
    DEFAULT_PAYOFFS,
    DEFAULT_THRESHOLD,
    Payoffs,
    confusion_metrics,
    threshold_index,
    confusion_flags,
    prediction,
)
from riskloom.operators.ordered import running_totals
from riskloom.operators.ranking import CLASS_COUNTS, class_counts, score_counts


def confusion_matrix(
    scores: DataFrame,
    group_cols: Sequence[Column | str],
    threshold: float = DEFAULT_THRESHOLD,
    payoffs: Payoffs = DEFAULT_PAYOFFS,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and expected profit per group."""
    counts = (
        F.sum(flag).alias(name) for name, flag in confusion_flags(threshold).items()
    )
    return (
        scores.groupBy(*group_cols).agg(*counts).withColumns(confusion_metrics(payoffs))
    )


def sweep_thresholds(
    scores: DataFrame, group_cols: Sequence[str], payoffs: Payoffs = DEFAULT_PAYOFFS
) -> DataFrame:
    """Compute confusion counts, approval rate and profit at thresholds of 0%, 1%, ..., 100%.

    Each score is counted once, at the highest threshold it meets. The confusion counts are then
    running sums over 101 rows per group.
    """
    threshold_bin = threshold_index(F.col("probability"), 100).alias("threshold_pct")
    entry = F.struct("threshold_pct", F.struct(*CLASS_COUNTS))
    grid = (
        scores.groupBy(*group_cols, threshold_bin)
        .agg(*class_counts())
        .groupBy(*group_cols)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn("counts", F.try_element_at("counts", "threshold_pct"))
    )
    window = Window.partitionBy(*group_cols).orderBy("threshold_pct")
    approved_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rejected_window = window.rowsBetween(Window.unboundedPreceding, -1)
    count_exprs = {
        "tp": F.sum("counts.positives").over(approved_window),
        "fp": F.sum("counts.negatives").over(approved_window),
        "tn": F.sum("counts.negatives").over(rejected_window),
        "fn": F.sum("counts.positives").over(rejected_window),
    }
    return (
        grid.withColumns(
            {name: F.coalesce(count, F.lit(0)) for name, count in count_exprs.items()}
        )
        .withColumns(confusion_metrics(payoffs))
        .select(
            *group_cols,
            "threshold_pct",
            *CONFUSION_COUNTS,
            "approval_rate",
            "expected_profit",
        )
    )


def most_profitable_threshold(
    scores: DataFrame, group_cols: Sequence[str], payoffs: Payoffs = DEFAULT_PAYOFFS
) -> DataFrame:
    """Find the threshold that maximises validation profit, and report its test profit.

    Candidates are the validation scores, and ties go to the higher threshold. Running totals for
    both holdouts share one score ordering, so each candidate's test profit needs no second pass.
    """
    target, indicators = F.col("target"), {}
    for holdout in (VALIDATION, TEST):
        in_holdout = (F.col("holdout") == holdout).cast("int")
        indicators[f"{holdout}_positives"] = in_holdout * target
        indicators[f"{holdout}_negatives"] = in_holdout * (1 - target)
    counts = score_counts(scores, group_cols, indicators)
    totals = running_totals(counts, group_cols, ["probability"], list(indicators))

    def compute_profit(holdout: str) -> Column:
        fn = F.col(f"{holdout}_positives_before")
        tp = F.col(f"{holdout}_positives_total") - fn
        fp = F.col(f"{holdout}_negatives_total") - F.col(f"{holdout}_negatives_before")
        return payoffs.profit(tp, fp, fn).alias(f"{holdout}_profit")

    is_candidate = F.col("validation_positives") + F.col("validation_negatives") > 0
    candidate = F.struct(
        compute_profit(VALIDATION),
        F.col("probability").alias("threshold"),
        compute_profit(TEST),
    )
    approved = prediction()
    positives = F.col("test_positives")
    negatives = F.col("test_negatives")
    default_profit = payoffs.profit(
        approved * positives, approved * negatives, (1 - approved) * positives
    )
    best_thresholds = totals.groupBy(*group_cols).agg(
        F.max(F.when(is_candidate, candidate)).alias("best"),
        F.sum(default_profit).alias("default_test_profit"),
    )
    return best_thresholds.filter(F.isnotnull("best")).select(
        *group_cols,
        "best.threshold",
        "best.validation_profit",
        "best.test_profit",
        "default_test_profit",
    )
