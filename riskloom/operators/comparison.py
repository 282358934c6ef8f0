"""Pairwise model comparisons on shared cases, and performance metrics per segment."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import TUNED_MODELS
from riskloom.functions.cleaning import finite_or_null
from riskloom.functions.decisions import (
    CONFUSION_COUNTS,
    DEFAULT_PAYOFFS,
    Payoffs,
    confusion_metrics,
    confusion_flags,
    prediction,
    row_profit,
)
from riskloom.operators.ranking import exact_auc
from riskloom.operators.selection import RUN_MODEL, is_tuned

MODEL_PAIR = ("run_id", "model_a", "model_b")


def compute_segment_metrics(
    scores_df: DataFrame, payoffs: Payoffs = DEFAULT_PAYOFFS
) -> DataFrame:
    """Compute confusion counts, AUC, profit and false-positive debt per run, model and segment."""
    flags = confusion_flags()
    bad_debt = flags["fp"] * F.coalesce(finite_or_null("a3"), F.lit(0.0))
    group_cols = [*RUN_MODEL, "a13"]
    return (
        exact_auc(scores_df, group_cols, {**flags, "wrongly_approved_debt": bad_debt})
        .withColumns(confusion_metrics(payoffs))
        .select(
            *group_cols,
            *CONFUSION_COUNTS,
            "auc",
            "expected_profit",
            "wrongly_approved_debt"
        )
    )


def compute_swap_sets(
    scores_df: DataFrame, payoffs: Payoffs = DEFAULT_PAYOFFS
) -> DataFrame:
    """Compute swap sets on shared cases and the gain from switching, per run and model pair.

    Each case is reduced to one decision per model, and cases with identical decisions are
    aggregated. Only these few patterns, rather than every case, are exploded into model pairs.
    """
    decision = F.struct(
        "model",
        (prediction() == 1).alias("approves"),
        row_profit(payoffs).alias("profit"),
    )
    patterns_df = (
        scores_df.groupBy("run_id", "case_id")
        .agg(F.sort_array(F.collect_set(decision)).alias("verdicts"))
        .groupBy("run_id", "verdicts")
        .agg(F.count("*").alias("cases"))
    )
    later_models = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    pairs_df = patterns_df.select(
        "*", F.posexplode("verdicts").alias("place", "a")
    ).withColumn("b", F.explode(later_models))

    def count_cases_where(condition: Column) -> Column:
        return F.sum(F.col("cases") * condition.cast("int"))

    a_approves = F.col("a.approves")
    b_approves = F.col("b.approves")
    return pairs_df.groupBy(
        "run_id", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.sum("cases").alias("cases"),
        count_cases_where(a_approves & b_approves).alias("both_approve"),
        count_cases_where(a_approves & ~b_approves).alias("only_a_approves"),
        count_cases_where(~a_approves & b_approves).alias("only_b_approves"),
        count_cases_where(~a_approves & ~b_approves).alias("neither_approves"),
        F.sum(F.col("cases") * (F.col("b.profit") - F.col("a.profit"))).alias(
            "profit_gain"
        ),
    )


def pair_tuned_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row per case for each of the three pairs of tuned models that both scored it.

    The structs ``a`` and ``b`` hold each model's ``target`` and ``probability``.
    """

    def pivot_model_column(model: str, name: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(name))).alias(name)

    pivoted_df = (
        scores_df.filter(is_tuned())
        .groupBy("run_id", "case_id")
        .agg(
            *(
                F.struct(
                    pivot_model_column(model, "target"),
                    pivot_model_column(model, "probability"),
                ).alias(model)
                for model in TUNED_MODELS
            )
        )
    )
    pairs = (
        F.struct(
            F.lit(model_a).alias("model_a"),
            F.lit(model_b).alias("model_b"),
            F.col(model_a).alias("a"),
            F.col(model_b).alias("b"),
        )
        for model_a, model_b in combinations(sorted(TUNED_MODELS), 2)
    )
    scored_by_both = F.isnotnull("a.target") & F.isnotnull("b.target")
    return pivoted_df.select("run_id", F.inline(F.array(*pairs))).filter(scored_by_both)
