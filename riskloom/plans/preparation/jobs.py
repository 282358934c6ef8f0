"""Preprocessing jobs. They fit on labelled applications and transform all applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS, NUMERIC_FIELDS
from riskloom.functions.features import NUMERIC_INPUTS
from riskloom.operators import encoding
from riskloom.operators.categories import category_counts, fit_category_index
from riskloom.operators.facts import filter_labelled, with_features
from riskloom.operators.imputation import (
    filled,
    learn_means,
    learn_medians,
    learn_modes,
)
from riskloom.operators.sampling import FOLD_SEED, SPLIT_SEED, with_folds, with_split
from riskloom.plans.inputs import APPLICATION_KEY, load_facts
from riskloom.workers import run_concurrently


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split labelled applications 70/15/15 into reproducible train, validation and test sets."""
    labelled = filter_labelled(load_facts(spark, data_dir)).select(
        APPLICATION_KEY, "target"
    )
    return with_split(labelled, APPLICATION_KEY, seed)


def cv_fold_assignment(
    spark: SparkSession, data_dir: str, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign labelled applications to three equal-sized folds, stratified by label."""
    labelled = filter_labelled(load_facts(spark, data_dir)).select(
        APPLICATION_KEY, "target"
    )
    return with_folds(labelled, APPLICATION_KEY, seed=seed)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the ten numeric features with the mean, as ``<feature>_imp``."""
    features = with_features(load_facts(spark, data_dir))
    fill_exprs = filled(learn_means(filter_labelled(features), NUMERIC_INPUTS))
    imputed_cols = (
        expr.cast("double").alias(f"{name}_imp") for name, expr in fill_exprs.items()
    )
    return features.select(APPLICATION_KEY, *imputed_cols)


def median_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric fields with the exact median and categorical fields with the mode."""
    facts = load_facts(spark, data_dir)
    train_df = filter_labelled(facts)
    medians, modes = run_concurrently(
        spark,
        lambda: learn_medians(train_df, NUMERIC_FIELDS),
        lambda: learn_modes(category_counts(train_df)),
    )
    return facts.withColumns(filled(medians | modes)).select(
        APPLICATION_KEY, *INPUT_FIELDS
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit category indexes for the nine categorical fields, ordered by descending frequency."""
    return fit_category_index(filter_labelled(load_facts(spark, data_dir)))


def category_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each application's categories as indexes, reserving one index for unknown values."""
    facts = load_facts(spark, data_dir)
    indexed = encoding.with_category_indexes(
        facts, encoding.fit_category_indexes(filter_labelled(facts))
    )
    return indexed.select(
        APPLICATION_KEY, *(f"{field}_idx" for field in CATEGORICAL_FIELDS)
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's feature vector: ten imputed numerics, then nine one-hot blocks."""
    features = with_features(load_facts(spark, data_dir))
    vectors = encoding.with_vector_layout(features, filter_labelled(features))
    return vectors.select(APPLICATION_KEY, "vector_size", "numbers", "hot_positions")


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's active dummy variables, as encoded for the baseline models."""
    facts = load_facts(spark, data_dir)
    encoded = encoding.with_dummies(facts, filter_labelled(facts))
    return encoded.select(APPLICATION_KEY, "dummy_count", "active_dummies")
