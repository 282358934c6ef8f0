"""Ranking metrics for approval scores: AUC, ROC and precision-recall curves, KS and gains.

Inputs have a ``target`` of 0 or 1 and a finite ``probability``. Tied scores are aggregated before
sorting, and the sort is partitioned into range slices (see `riskloom.operators.ordered`), so
neither a skewed group nor a skewed score ends up in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordered import SLICE, ValueSlices, running_totals
from riskloom.sources.storage import cut_lineage

CLASS_COUNTS = ("positives", "negatives")

# Pair counts overflow 64 bits at six billion rows. Exact counts also make equal AUCs compare equal.
PAIR_COUNT_TYPE = "decimal(38, 0)"
_DIGIT_BASE = 2**21

# Bin counts for the approximate AUC; each bin is narrower than 0.001.
HISTOGRAM_BINS = 1024
FINE_HISTOGRAM_BINS = 8192


def class_counts() -> list[Column]:
    """Return the aggregate expressions for ``positives`` and ``negatives``."""
    return [
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    ]


def score_counts(
    scores: DataFrame,
    group_cols: Sequence[str],
    sum_exprs: Mapping[str, Column] | None = None,
    slices: ValueSlices | None = None,
) -> DataFrame:
    """Aggregate class counts and ``sum_exprs`` by group and probability, and assign slices."""
    totals = (F.sum(expr).alias(name) for name, expr in (sum_exprs or {}).items())
    counts = scores.groupBy(*group_cols, "probability").agg(*class_counts(), *totals)
    return (slices or ValueSlices.learn(scores, "probability")).assign(
        counts, "probability"
    )


def score_distribution(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct probability, with ascending running totals.

    ``tp`` and ``fp`` count the positives and negatives at or above the row's probability.
    """
    totals = running_totals(
        score_counts(scores, group_cols), group_cols, ["probability"], CLASS_COUNTS
    )
    return totals.withColumns(
        {
            "tp": F.col("positives_total") - F.col("positives_before"),
            "fp": F.col("negatives_total") - F.col("negatives_before"),
        }
    )


def exact_auc(
    scores: DataFrame,
    group_cols: Sequence[str],
    sum_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute class counts and the exact ``auc`` per group; the AUC is null if a class is missing.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. ``sum_exprs`` are row-level expressions to sum per group in the same pass.
    """
    return auc_from_counts(
        score_counts(scores, group_cols, sum_exprs), group_cols, list(sum_exprs or {})
    )


def auc_from_counts(
    sliced_counts: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `exact_auc` from `score_counts`, counting pairs within and then across slices."""
    by_slice = _aggregate_concordant_pairs(
        sliced_counts, [SLICE, *group_cols], "probability", sum_cols
    )
    concordance = F.col("_points") + _pair_count(
        2 * _negatives_below(group_cols, SLICE)
    )
    totals = (F.sum(name).alias(name) for name in (*CLASS_COUNTS, *sum_cols, "_points"))
    return _with_auc(
        by_slice.withColumn("_points", concordance).groupBy(*group_cols).agg(*totals)
    )


def score_histogram(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count classes per group and fixed-width ``bin``. The bounded size suits streaming."""
    return scores.groupBy(*group_cols, _bin(HISTOGRAM_BINS)).agg(*class_counts())


def histogram_auc(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate the AUC from a `score_histogram`.

    Scores in the same bin count as tied, so the error is at most half the fraction of pairs whose
    scores are unequal but less than one bin width apart.
    """
    return _with_auc(_aggregate_concordant_pairs(histogram, group_cols, "bin"))


def auc_within_tolerance(
    scores: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute class counts and ``auc`` per group, with an error of at most ``tolerance``.

    A fine histogram shuffles a bounded number of rows per group. Only pairs in a bin with unequal
    scores can introduce error; if there are too many of them, this falls back to the exact AUC.
    """
    is_mixed = (
        (F.min("probability") < F.max("probability")).cast("double").alias("is_mixed")
    )
    histogram = (
        scores.groupBy(*group_cols, _bin(FINE_HISTOGRAM_BINS))
        .agg(*class_counts(), is_mixed)
        .withColumn("in_doubt", F.expr("is_mixed * positives * negatives"))
    )
    estimates = cut_lineage(
        _with_auc(
            _aggregate_concordant_pairs(histogram, group_cols, "bin", ["in_doubt"])
        )
    )
    exceeds_tolerance = F.col("in_doubt") / 2 > tolerance * F.col("positives") * F.col(
        "negatives"
    )
    if estimates.filter(exceeds_tolerance).isEmpty():
        return estimates.drop("in_doubt")
    return exact_auc(
        cut_lineage(scores.select(*group_cols, "target", "probability")), group_cols
    )


def curve_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall point for each group and distinct probability."""
    return score_distribution(scores, group_cols).select(
        *group_cols,
        F.col("probability").alias("threshold"),
        "tp",
        "fp",
        *(rate.alias(name) for name, rate in _curve_rates().items()),
    )


def separation(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and average precision per group."""
    points = score_distribution(scores, group_cols).withColumns(_curve_rates())
    precision_sum = F.sum(F.col("positives") * F.col("precision"))
    return points.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in CLASS_COUNTS),
        F.max(F.abs(F.col("true_positive_rate") - F.col("false_positive_rate"))).alias(
            "ks"
        ),
        F.try_divide(precision_sum, F.sum("positives")).alias("average_precision"),
    )


def decile_gains(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gain per score decile (1 is highest); ties share a decile."""
    distribution = score_distribution(scores, group_cols).withColumns(
        {
            "records": F.col("positives") + F.col("negatives"),
            "records_total": F.col("positives_total") + F.col("negatives_total"),
        }
    )
    decile = F.expr("int(1 + 10 * (tp + fp - records) div records_total)")
    overall_rate = F.max("positives_total") / F.max("records_total")
    return distribution.groupBy(*group_cols, decile.alias("decile")).agg(
        F.sum("records").alias("records"),
        F.sum("positives").alias("positives"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.try_divide(F.sum("positives") / F.sum("records"), overall_rate).alias("lift"),
        F.try_divide(F.max("tp"), F.max("positives_total")).alias("cumulative_gain"),
    )


def _curve_rates() -> dict[str, Column]:
    return {
        "true_positive_rate": F.try_divide("tp", "positives_total"),
        "false_positive_rate": F.try_divide("fp", "negatives_total"),
        "precision": F.col("tp") / (F.col("tp") + F.col("fp")),
    }


def _pair_count(negatives: Column) -> Column:
    return F.col("positives").cast(PAIR_COUNT_TYPE) * negatives


def _bin(num_bins: int) -> Column:
    return F.floor(F.col("probability") * num_bins).alias("bin")


def _negatives_below(group_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("negatives").over(window) - F.col("negatives")


def _aggregate_concordant_pairs(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum score counts per group and add ``_points``: two per concordant pair, one per tied pair.

    Per-row decimal arithmetic would cost more than the sort. Instead, each positive's contribution
    is split into a high and a low digit, whose sums fit in 64 bits for trillions of rows.
    """
    high_sum, low_sum = (
        F.expr(
            f"cast(sum(positives * (_earned {op} {_DIGIT_BASE})) AS {PAIR_COUNT_TYPE})"
        )
        for op in ("div", "%")
    )
    totals = (F.sum(name).alias(name) for name in (*CLASS_COUNTS, *sum_cols))
    return (
        counts.withColumn(
            "_earned", 2 * _negatives_below(group_cols, order_col) + F.col("negatives")
        )
        .groupBy(*group_cols)
        .agg(*totals, (high_sum * _DIGIT_BASE + low_sum).alias("_points"))
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    max_concordance = _pair_count(2 * F.col("negatives")).cast("double")
    auc = F.try_divide(F.col("_points").cast("double"), max_concordance)
    return totals.withColumn("auc", auc).drop("_points")
