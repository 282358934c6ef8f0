"""Champion/challenger evaluation and model promotion.

Each candidate is a table of logistic terms or tree nodes that also defines how to handle missing
and unseen values. The serving model is therefore a single Parquet table, regardless of model type.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fields import INPUT_FIELDS, TEST, TRAIN
from riskloom.functions.decisions import prediction
from riskloom.models.algorithms import BOOSTING, FOREST, build_ridge_estimator
from riskloom.models.fitting import (
    fit_prepared,
    limit_partition_size,
    checkpoint_vectors,
)
from riskloom.models.preparation import (
    InputStatistics,
    build_one_hot_preprocessor,
    compute_statistics_by_group,
)
from riskloom.models.scorecard import Scorecard, extract_model_terms
from riskloom.models.tree_tables import score_ensembles
from riskloom.operators.facts import Run, filter_labelled
from riskloom.operators.ranking import exact_auc
from riskloom.operators.sampling import filter_splits
from riskloom.sources.sinks import swap_table, write_table
from riskloom.sources.storage import cut_lineage, glob_escape
from riskloom.sources.tables import create_local_df
from riskloom.workers import map_concurrently

PENDING = "pending"
CHALLENGER = "challenger"
SAVED_LOGISTIC = "saved_logistic"
SAVED_ENSEMBLES = {"saved_forest": FOREST.name, "saved_boosting": BOOSTING.name}

_COMPARISON_SCHEMA = (
    "model string, train_rows bigint, test_rows bigint, pending_rows bigint, test_auc double, "
    "brier_score double, promoted boolean, expected_approvals double, run_id string"
)


def promote_best(
    facts: DataFrame,
    key: str,
    terms: DataFrame,
    nodes: DataFrame,
    output_dir: str,
    run: Run,
) -> DataFrame:
    """Evaluate the models on the latest labelled quarter and promote the best one.

    The challenger is trained on all earlier quarters. The highest AUC wins, with ties broken
    alphabetically by name. Overwrites ``model_comparison``, ``model_in_service`` and ``decisions``
    (predictions for pending applications) under ``output_dir``. If the train or test split lacks
    a class, the comparison is empty and the serving model and its decisions are left unchanged.
    """
    spark = facts.sparkSession
    path = f"{output_dir}/model_comparison"
    df = cut_lineage(limit_partition_size(_split_by_quarter(facts, key), facts.count()))
    stats = compute_statistics_by_group(filter_labelled(df), F.col("split"))
    if not all(
        stats.get(split, InputStatistics()).has_both_classes for split in (TRAIN, TEST)
    ):
        return write_table(create_local_df(spark, [], _COMPARISON_SCHEMA), path)

    models = {
        SAVED_LOGISTIC: terms,
        CHALLENGER: _fit_challenger(filter_splits(df, TRAIN), stats[TRAIN]),
    }
    for name, ensemble in SAVED_ENSEMBLES.items():
        trees = nodes.filter(F.col("model") == ensemble)
        if not trees.filter("node_no = 1").isEmpty():
            models[name] = trees
    metrics = _evaluate_models(models, filter_splits(df, TEST, PENDING)).collect()
    champion = min(metrics, key=lambda row: (-row.auc, row.model)).model
    split_sizes = stats[TRAIN].records, stats[TEST].records
    comparison_rows = [
        (
            name,
            *split_sizes,
            pending_count,
            auc,
            brier,
            name == champion,
            approvals,
            run.run_id,
        )
        for name, auc, brier, pending_count, approvals in metrics
    ]
    comparison = write_table(
        create_local_df(spark, comparison_rows, _COMPARISON_SCHEMA), path
    )

    serving_path = f"{output_dir}/model_in_service"
    metadata_cols = {"served_as": F.lit(champion), "run_id": F.lit(run.run_id)}
    swap_table(models[champion].withColumns(metadata_cols), serving_path)
    scored = score_with(
        spark.read.parquet(glob_escape(serving_path)), filter_splits(df, PENDING)
    )
    decisions = scored.withColumns(metadata_cols).select(
        key, F.col("served_as").alias("model"), "probability", "prediction", "run_id"
    )
    write_table(decisions, f"{output_dir}/decisions")
    return comparison


def score_with(model: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` using logistic terms or a single ensemble's nodes."""
    if "term" in model.columns:
        return Scorecard(model).score(facts)
    probability = F.coalesce("forest_probability", "boosted_probability").alias(
        "probability"
    )
    scored = score_ensembles(facts, model).select(*facts.columns, probability)
    return scored.withColumn("prediction", prediction())


def _split_by_quarter(facts: DataFrame, key: str) -> DataFrame:
    """Assign train, test and pending splits, dropping labelled rows with no submission time."""
    quarter = F.trunc(F.to_date("submitted_at"), "quarter")
    latest_quarter = F.lit(filter_labelled(facts).agg(F.max(quarter)).first()[0]).cast(
        "date"
    )
    time_split = F.when(quarter == latest_quarter, TEST).when(
        quarter < latest_quarter, TRAIN
    )
    split = F.when(F.isnull("target"), PENDING).otherwise(time_split).alias("split")
    return facts.select(key, *INPUT_FIELDS, "target", split).dropna(subset="split")


def _fit_challenger(train_df: DataFrame, stats: InputStatistics) -> DataFrame:
    preprocessor = build_one_hot_preprocessor(stats)
    vectors = checkpoint_vectors(preprocessor, train_df)
    model = fit_prepared(CHALLENGER, build_ridge_estimator(), preprocessor, vectors)
    return extract_model_terms(train_df.sparkSession, model)


def _evaluate_models(models: dict[str, DataFrame], df: DataFrame) -> DataFrame:
    def score_model(name: str) -> DataFrame:
        scored = score_with(models[name], df)
        return cut_lineage(
            scored.select(F.lit(name).alias("model"), "target", "probability")
        )

    scores = reduce(
        DataFrame.unionByName, map_concurrently(df.sparkSession, score_model, models)
    )
    error = F.col("probability") - F.col("target")
    is_pending = F.isnull("target")
    metrics = exact_auc(
        filter_labelled(scores), ["model"], {"squared_error": error * error}
    ).selectExpr(
        "model", "auc", "squared_error / (positives + negatives) AS brier_score"
    )
    forecast = scores.groupBy("model").agg(
        F.count_if(is_pending).alias("pending_rows"),
        F.sum(F.when(is_pending, F.col("probability")).otherwise(0.0)).alias(
            "expected_approvals"
        ),
    )
    return metrics.join(forecast, "model")
