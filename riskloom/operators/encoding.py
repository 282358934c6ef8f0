"""Feature encodings as plain columns: category indexes, one-hot positions and dummy variables.

These tables expose model inputs to analysts and other tools, at any category cardinality.
`riskloom.models.preparation` implements the same encodings as pipeline stages saved with a model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS
from riskloom.functions.features import NUMERIC_INPUTS
from riskloom.operators.categories import (
    CategoryLookup,
    category_counts,
    fit_category_index,
)
from riskloom.operators.imputation import NO_MODE, filled, learn_means, learn_modes
from riskloom.sources.storage import cut_lineage
from riskloom.workers import run_concurrently


def fit_category_indexes(train_df: DataFrame) -> CategoryLookup:
    """Index the categories in the training data by descending frequency."""
    return CategoryLookup(fit_category_index(train_df), "category_index")


def with_category_indexes(df: DataFrame, indexes: CategoryLookup) -> DataFrame:
    """Add ``<field>_idx``. Null and unseen categories get the index after the last fitted one."""
    fallback_indexes = {f"{field}_idx": size for field, size in indexes.sizes.items()}
    return indexes.attach(df, "_idx").withColumns(filled(fallback_indexes))


def with_vector_layout(features: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a sparse representation of each row's feature vector.

    ``numbers`` holds the leading, mean-imputed numeric entries, ``hot_positions`` the active
    indexes in the one-hot blocks that follow, and ``vector_size`` the vector's length.
    """
    means, indexes = run_concurrently(
        train_df.sparkSession,
        lambda: learn_means(train_df, NUMERIC_INPUTS),
        lambda: fit_category_indexes(train_df),
    )
    fill_values = {name: mean or 0.0 for name, mean in means.items()}
    positions, block_start = [], len(NUMERIC_INPUTS)
    for field in CATEGORICAL_FIELDS:
        positions.append(F.col(f"{field}_idx") + block_start)
        block_start += indexes.sizes[field] + 1
    return with_category_indexes(features, indexes).withColumns(
        {
            "vector_size": F.lit(block_start),
            "numbers": F.array(*filled(fill_values).values()),
            "hot_positions": F.array(*positions),
        }
    )


def with_dummies(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``active_dummies``, the names of the dummy variables set to 1, and ``dummy_count``.

    Each category in the mode-imputed training data defines a dummy ``<field>_<category>``.
    ``df`` is encoded against that set, so a category unseen in training activates no dummy.
    """
    counts = cut_lineage(category_counts(train_df))
    modes = learn_modes(counts)
    # Imputation adds a category only for all-null fields, whose mode is the NO_MODE placeholder.
    has_no_mode = F.col("field").isin(
        [field for field, mode in modes.items() if mode == NO_MODE]
    )
    category = F.coalesce("category", F.when(has_no_mode, NO_MODE)).alias("category")
    known_categories = counts.select(
        "field", category, F.lit(1).alias("known")
    ).distinct()
    dummy_lookup = CategoryLookup(known_categories, "known")
    dummy_names = (
        F.when(
            F.isnotnull(f"{field}_known"), F.concat(F.lit(f"{field}_"), field)
        ).otherwise("")
        for field in CATEGORICAL_FIELDS
    )
    return dummy_lookup.attach(df.withColumns(filled(modes)), "_known").select(
        *df.columns,
        F.lit(sum(dummy_lookup.sizes.values())).alias("dummy_count"),
        F.array_remove(F.array(*dummy_names), "").alias("active_dummies"),
    )
