"""Jobs that publish dashboards, summarise logged runs and run load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import scaling
from riskloom.operators.facts import Run
from riskloom.operators.load_parts import measure_partition_balance
from riskloom.operators.selection import (
    best_predictions,
    is_tuned,
    compute_model_metrics,
    with_fit_metadata,
)
from riskloom.plans.inputs import APPLICATION_KEY, load_facts, load_test_scores
from riskloom.plans.reports.publisher import Publisher
from riskloom.sources.sinks import write_table
from riskloom.sources.storage import cut_lineage, output_folder
from riskloom.sources.tables import load_table


def model_comparison_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the model dashboard: AUC, accuracy and training time by run and model."""
    fits = load_table(spark, data_dir, "model_fits")
    metrics = with_fit_metadata(
        compute_model_metrics(load_table(spark, data_dir, "score_log")), fits
    )
    return Publisher(output_folder(spark, output_dir)).model_comparison(metrics)


def business_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the business dashboard: test set profit and errors for each run's best model."""
    metrics = compute_model_metrics(
        load_test_scores(spark, data_dir).filter(is_tuned())
    )
    return Publisher(output_folder(spark, output_dir)).business_metrics(metrics)


def predictions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the test predictions of each run's best model with income, debt and segment."""
    scores = load_test_scores(spark, data_dir).filter(is_tuned())
    predictions = best_predictions(scores, compute_model_metrics(scores))
    return Publisher(output_folder(spark, output_dir)).predictions(predictions)


def run_summary_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a nested JSON summary per run and return the key metrics read back from the output."""
    scores = load_table(spark, data_dir, "score_log")
    fits = load_table(spark, data_dir, "model_fits")
    metrics = cut_lineage(with_fit_metadata(compute_model_metrics(scores), fits))
    summaries = Publisher(output_folder(spark, output_dir)).summaries(
        metrics,
        best_predictions(scores, metrics),
        load_table(spark, data_dir, "scaling_timings"),
    )
    return summaries.select(
        "run_id",
        "fitted_models",
        F.col("best_model.model").alias("best_model"),
        "best_model.test_auc",
        "business_metrics.expected_profit",
        "scaling_summary.*",
    )


def scaling_cost_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the scaling dashboard: cost and speedup or throughput for each timed load test."""
    timings = load_table(spark, data_dir, "scaling_timings")
    return Publisher(output_folder(spark, output_dir)).scaling_cost(timings)


def scaling_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise load test throughput and cost by resource level to guide cluster sizing."""
    return scaling.summarise_levels(load_table(spark, data_dir, "scaling_timings"))


def strong_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sweep's serial and parallel runtime to show whether more cores would help."""
    return scaling.fit_strong_sweeps(load_table(spark, data_dir, "scaling_timings"))


def replicated_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label totals for each replicated workload in the scaling experiment."""
    return scaling.load_totals(load_facts(spark, data_dir))


def scaling_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and log one sweep of strong and weak scaling tests, and return speedups and costs.

    Timings are appended to ``scaling_timings.parquet``, so the output directory can be used as
    the ``data_dir`` of the scaling reports.
    """
    timings = scaling.time_loads(load_facts(spark, data_dir), Run())
    timings.write.parquet(
        f"{output_folder(spark, output_dir)}/scaling_timings.parquet", "append"
    )
    return scaling.cost_report(timings)


def load_part_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repartition the replicated rows of each scaling workload and report partition skew.

    The written table also includes each workload's ``elapsed_seconds``.
    """
    partition_stats = measure_partition_balance(
        load_facts(spark, data_dir), APPLICATION_KEY
    )
    path = f"{output_folder(spark, output_dir)}/load_part_balance"
    return write_table(partition_stats, path).drop("elapsed_seconds")
