"""Out-of-time backtesting with quarterly retraining on an expanding window."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fields import INPUT_FIELDS
from riskloom.functions.decisions import (
    CONFUSION_COUNTS,
    confusion_metrics,
    confusion_flags,
)
from riskloom.models.algorithms import LOGISTIC, ModelFamily
from riskloom.models.fitting import (
    arranged,
    fit_prepared,
    max_concurrent_fits,
    score,
    tasks_per_fit,
    vectorise,
)
from riskloom.models.preparation import (
    InputStatistics,
    build_one_hot_preprocessor,
    compute_statistics_by_group,
)
from riskloom.operators.ranking import exact_auc
from riskloom.session import temporary_settings
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df
from riskloom.workers import map_concurrently

# Otherwise Spark merges the partitions of co-partitioned quarters in a union, overloading tasks.
_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}

_SCORES_SCHEMA = "quarter_start date, train_rows bigint, target int, probability double"


def backtest_by_quarter(
    labelled: DataFrame, key: str, family: ModelFamily = LOGISTIC
) -> DataFrame:
    """For each quarter, train on all rows submitted before it and evaluate on that quarter.

    Imputation values and categories also come only from earlier data. Quarters whose training data
    lacks a class are skipped. Each quarter is materialised separately, so a fit reads only its
    training window.
    """
    spark = labelled.sparkSession
    quarter = F.col("quarter_start")
    with_quarter = labelled.filter(F.isnotnull("submitted_at")).withColumn(
        "quarter_start", F.trunc(F.to_date("submitted_at"), "quarter")
    )
    train_stats = {}
    cumulative_stats = InputStatistics()
    quarter_stats = compute_statistics_by_group(with_quarter, quarter)
    for start, stats in quarter_stats.items():
        if cumulative_stats.has_both_classes:
            train_stats[start] = cumulative_stats
        cumulative_stats = InputStatistics.combine([cumulative_stats, stats])

    def get_num_partitions(stats: InputStatistics) -> int:
        return tasks_per_fit(stats.records, len(train_stats)) if train_stats else 1

    def checkpoint_quarter(start: date) -> tuple[date, DataFrame]:
        quarter_df = with_quarter.filter(quarter == start).select(
            key, *INPUT_FIELDS, "target", quarter
        )
        return start, cut_lineage(
            arranged(quarter_df, key, get_num_partitions(quarter_stats[start]))
        )

    quarter_dfs = dict(
        map_concurrently(
            spark, checkpoint_quarter, quarter_stats if train_stats else ()
        )
    )

    def score_quarter(start: date) -> DataFrame:
        preprocessor = build_one_hot_preprocessor(train_stats[start])
        train_df = reduce(
            DataFrame.unionByName,
            (quarter_dfs[earlier] for earlier in quarter_dfs if earlier < start),
        )
        vectors = vectorise(
            preprocessor, train_df.coalesce(get_num_partitions(train_stats[start]))
        )
        model = fit_prepared(family.name, family.estimator(), preprocessor, vectors)
        scored = score(model.pipeline, quarter_dfs[start])
        train_rows = (
            F.lit(train_stats[start].records).cast("bigint").alias("train_rows")
        )
        return cut_lineage(
            scored.select("quarter_start", train_rows, "target", "probability")
        )

    parallelism = max_concurrent_fits(spark, get_num_partitions(cumulative_stats))
    with temporary_settings(spark, _UNION_PARTITIONING_CONF):
        quarter_scores = map_concurrently(
            spark, score_quarter, reversed(train_stats), parallelism
        )
    scores = reduce(
        DataFrame.unionByName,
        quarter_scores,
        create_local_df(spark, [], _SCORES_SCHEMA),
    )
    return (
        exact_auc(scores, ["quarter_start", "train_rows"], confusion_flags())
        .withColumns(confusion_metrics())
        .select(
            "quarter_start",
            "train_rows",
            F.col("records").alias("test_rows"),
            F.col("auc").alias("test_auc"),
            *CONFUSION_COUNTS,
            "expected_profit",
        )
    )
