"""Data quality and profiling jobs for application data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import FLAG_FEATURES, NUMERIC_INPUTS
from riskloom.operators import binning, correlation, drift, profiling, quality
from riskloom.operators.facts import filter_labelled, submission_month, with_features
from riskloom.plans.inputs import APPLICATION_KEY, load_facts
from riskloom.plans.reports.publisher import Publisher
from riskloom.sources.sinks import write_json
from riskloom.sources.storage import output_folder
from riskloom.workers import spread


def quality_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a one-row JSON summary of data quality and class balance across all applications."""
    summary = quality.summarise_quality(load_facts(spark, data_dir))
    return write_json(summary, f"{output_folder(spark, output_dir)}/quality_summary")


def segment_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quality dashboard: volume, missingness, income and debt by segment and label."""
    return Publisher(output_folder(spark, output_dir)).segment_quality(
        load_facts(spark, data_dir)
    )


def monthly_branch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data quality by branch and month to trace where and when bad data arrives."""
    month = submission_month().alias("month_start")
    return quality.summarise_quality(load_facts(spark, data_dir), "branch_id", month)


def branch_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per branch and flag the branches that have both classes and can be modelled."""
    return quality.label_balance(load_facts(spark, data_dir), ["branch_id"])


def missing_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of missing fields and report its label distribution."""
    return quality.missing_patterns(load_facts(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input fields: missing values, distinct values, range and imputation value."""
    return profiling.profile_fields(load_facts(spark, data_dir))


def approx_numeric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric field's median and 95% range per label in a single pass."""
    return profiling.sketch_ranges(load_facts(spark, data_dir))


def category_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's approval rate with the overall rate to find predictive categories."""
    return profiling.approval_rates(filter_labelled(load_facts(spark, data_dir)))


def numeric_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric field's univariate AUC for separating approvals from rejections."""
    return profiling.single_field_auc(filter_labelled(load_facts(spark, data_dir)))


def field_evidence_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per bin, making numeric and categorical fields comparable."""
    return binning.compute_weight_of_evidence(
        filter_labelled(load_facts(spark, data_dir))
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories in the scoring data that a model would silently treat as unknown."""
    return profiling.unseen_categories(load_facts(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each field's monthly drift from the training distribution."""
    return drift.monthly_field_drift(load_facts(spark, data_dir))


def input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the ten numeric features and the label pairwise to find redundant features."""
    features = with_features(filter_labelled(spread(load_facts(spark, data_dir))))
    numeric_cols = (*NUMERIC_INPUTS, "target")
    binary_cols = (*FLAG_FEATURES, "target")
    return correlation.compute_correlations(
        features, APPLICATION_KEY, numeric_cols, binary_cols
    )
