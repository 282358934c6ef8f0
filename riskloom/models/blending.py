"""Stacking: a logistic blend of each run's tuned models, compared with the best single model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import TEST, TUNED_MODELS, VALIDATION
from riskloom.functions.reshaping import stack_expressions
from riskloom.models.per_group import fit_per_group
from riskloom.operators.joins import join_lookup
from riskloom.operators.ranking import exact_auc
from riskloom.operators.selection import is_tuned, filter_holdout
from riskloom.sources.storage import cut_lineage

BLEND = "blend"

_ODDS_COLUMNS = dict(
    zip(TUNED_MODELS, ("logistic_odds", "forest_odds", "boosted_odds"), strict=True)
)


def blend_models(scores: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Fit a blend per run on its validation set and evaluate it on its test set.

    A case is counted once, and only if every tuned model has a valid score for it with the same
    holdout and target. A run's validation set must contain both classes. The ridge ``penalty``
    applies to standardised probabilities, so each model's odds ratio is per standard deviation,
    and is 1 for a model with constant scores. AUCs are null unless the test set has both classes.
    """
    probability_cols = (
        F.max(F.when(F.col("model") == name, F.col("probability"))).alias(name)
        for name in TUNED_MODELS
    )
    grouped = scores.filter(is_tuned()).groupBy(
        "run_id", "case_id", "holdout", "target"
    )
    cases = cut_lineage(
        grouped.agg(*probability_cols).dropna(subset=list(TUNED_MODELS))
    )
    blends = cut_lineage(_fit_blends(filter_holdout(cases, VALIDATION), penalty))
    return blends.join(
        _evaluate_blends(filter_holdout(cases, TEST), blends), "run_id", "left"
    ).select(
        "run_id",
        "validation_cases",
        F.coalesce("test_cases", F.lit(0)).alias("test_cases"),
        "base_odds",
        *_ODDS_COLUMNS.values(),
        "blend_auc",
        "best_single_auc",
    )


def _fit_blends(validation_df: DataFrame, penalty: float) -> DataFrame:
    """Return each run's base odds, odds ratios and ``weights`` on the raw probability scale."""

    def build_scaling_stats(name: str) -> Column:
        scale = F.when(
            F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev(name))
        )
        fields = F.avg(name).alias("mean"), F.coalesce(scale, F.lit(0.0)).alias("scale")
        return F.struct(*fields).alias(f"of_{name}")

    scaling_stats = cut_lineage(
        validation_df.groupBy("run_id").agg(*map(build_scaling_stats, TUNED_MODELS))
    )
    standardised = join_lookup(validation_df, scaling_stats, ["run_id"]).withColumns(
        {
            name: F.expr(f"({name} - of_{name}.mean) * of_{name}.scale")
            for name in TUNED_MODELS
        }
    )
    fits = fit_per_group(standardised, "run_id", "case_id", TUNED_MODELS, penalty)
    std_weights = {name: F.col("weights")[i] for i, name in enumerate(TUNED_MODELS, 1)}
    raw_weights = {
        name: weight * F.col(f"of_{name}.scale") for name, weight in std_weights.items()
    }
    intercept_offset = sum(
        weight * F.col(f"of_{name}.mean") for name, weight in raw_weights.items()
    )
    return fits.join(scaling_stats, "run_id").select(
        "run_id",
        F.col("records").alias("validation_cases"),
        F.exp(F.col("weights")[0] - intercept_offset).alias("base_odds"),
        *(
            F.exp(weight).alias(_ODDS_COLUMNS[name])
            for name, weight in std_weights.items()
        ),
        F.struct(*(weight.alias(name) for name, weight in raw_weights.items())).alias(
            "weights"
        ),
    )


def _evaluate_blends(test_df: DataFrame, blends: DataFrame) -> DataFrame:
    """Compute test AUCs per run. The blend's margin ranks cases the same as its probability."""
    margin = sum(F.col(name) * F.col("weights")[name] for name in TUNED_MODELS)
    model_cols = {name: name for name in (BLEND, *TUNED_MODELS)}
    scores = (
        join_lookup(test_df, blends.select("run_id", "weights"), ["run_id"])
        .withColumn(BLEND, margin)
        .select(
            "run_id", "target", stack_expressions(model_cols, "model", "probability")
        )
    )
    is_blend = F.col("model") == BLEND
    metrics = exact_auc(scores, ["run_id", "model"])
    return metrics.groupBy("run_id").agg(
        F.max(F.col("positives") + F.col("negatives")).alias("test_cases"),
        F.max(F.when(is_blend, F.col("auc"))).alias("blend_auc"),
        F.max(F.when(~is_blend, F.col("auc"))).alias("best_single_auc"),
    )
