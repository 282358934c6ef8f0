"""Per-field data profiling of facts. Each profile covers all its fields in one aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS, NUMERIC_FIELDS
from riskloom.functions.reshaping import unpivot_fields
from riskloom.operators.categories import category_counts, most_frequent
from riskloom.operators.ordered import ValueSlices
from riskloom.operators.quality import decision_counts
from riskloom.operators.quantiles import median, value_distribution
from riskloom.operators.ranking import CLASS_COUNTS, auc_from_counts, class_counts
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df

# The percentiles that bound the central 95% of a field, and its median.
RANGE_QUANTILES = {"low": 0.025, "median": 0.5, "high": 0.975}

# The rank error of an approximate percentile is at most the value count divided by this.
SKETCH_ACCURACY = 4000

# Each label's sketches are merged in one task, so coalesce the input to at most this many partitions.
MAX_SKETCH_TASKS = 20_000


def profile_fields(facts: DataFrame) -> DataFrame:
    """Compute null and distinct counts, range, and mean, exact median or mode per input field."""
    count_exprs = [
        F.sum("records").alias("present_values"),
        F.count("*").alias("distinct_values"),
    ]
    numeric_profiles = (
        value_distribution(
            facts.select(unpivot_fields(NUMERIC_FIELDS, "value")), ["field"]
        )
        .groupBy("field")
        .agg(
            *count_exprs,
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum(F.col("value") * F.col("records")) / F.sum("records")).alias(
                "mean_value"
            ),
            median().alias("median_value"),
        )
    )
    categorical_profiles = (
        category_counts(facts)
        .filter(F.isnotnull("category"))
        .groupBy("field")
        .agg(*count_exprs, most_frequent().alias("mode_value"))
    )
    profiles = numeric_profiles.unionByName(
        categorical_profiles, allowMissingColumns=True
    )
    total_rows = facts.agg(F.count("*")).scalar()
    return _include_all_fields(
        profiles, INPUT_FIELDS, ("present_values", "distinct_values")
    ).select(
        "field",
        "present_values",
        (total_rows - F.col("present_values")).alias("missing_values"),
        "distinct_values",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "mode_value",
    )


def sketch_ranges(facts: DataFrame) -> DataFrame:
    """Estimate each numeric field's median and central 95% per label using quantile sketches."""
    quantiles = list(RANGE_QUANTILES.values())

    def build_sketch(field: str) -> Column:
        return F.struct(
            F.count(field).alias("present_values"),
            F.percentile_approx(field, quantiles, SKETCH_ACCURACY).alias("estimates"),
        )

    by_label = facts.coalesce(MAX_SKETCH_TASKS).groupBy("target")
    sketches = by_label.agg(
        *(build_sketch(name).alias(name) for name in NUMERIC_FIELDS)
    )
    estimates = (
        F.col("sketch.estimates")[i].alias(name)
        for i, name in enumerate(RANGE_QUANTILES)
    )
    return (
        sketches.select("target", unpivot_fields(NUMERIC_FIELDS, "sketch"))
        .filter(F.col("sketch.present_values") > 0)
        .select("field", "target", "sketch.present_values", *estimates)
    )


def approval_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute the approval rate per category, including null, and its lift over the overall rate."""
    rate = F.col("approved_rows") / (F.col("approved_rows") + F.col("rejected_rows"))
    overall_rate = labelled_df.agg(F.avg("target")).scalar()
    return (
        labelled_df.select("target", unpivot_fields(CATEGORICAL_FIELDS, "category"))
        .groupBy("field", "category")
        .agg(*decision_counts())
        .withColumns({"approval_rate": rate, "lift": F.try_divide(rate, overall_rate)})
    )


def single_field_auc(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact univariate AUC of each numeric field, using its value as the score."""
    values = labelled_df.select("target", unpivot_fields(NUMERIC_FIELDS, "probability"))
    non_null_df = values.filter(F.isnotnull("probability"))
    counts = cut_lineage(
        non_null_df.groupBy("field", "probability").agg(*class_counts())
    )
    sliced_df = ValueSlices.learn(counts, "probability").assign(counts, "probability")
    return _include_all_fields(
        auc_from_counts(sliced_df, ["field"]), NUMERIC_FIELDS, CLASS_COUNTS
    )


def unseen_categories(facts: DataFrame) -> DataFrame:
    """Return categories found only in unlabelled rows, with row count, branch count and first date."""
    is_labelled = F.isnotnull("target")
    # Only unlabelled rows need a branch, so the labelled majority aggregates to one row per category.
    by_branch = (
        facts.select(
            is_labelled.alias("decided"),
            F.when(~is_labelled, F.col("branch_id")).alias("branch_id"),
            "submitted_at",
            unpivot_fields(CATEGORICAL_FIELDS, "category"),
        )
        .filter(F.isnotnull("category"))
        .groupBy("field", "category", "branch_id")
        .agg(
            F.count("*").alias("records"),
            F.min("submitted_at").alias("first_time"),
            F.bool_or("decided").alias("seen"),
        )
    )
    by_category = by_branch.groupBy("field", "category").agg(
        F.sum("records").alias("records"),
        F.count("branch_id").alias("branches"),
        F.to_date(F.min("first_time")).alias("first_date"),
        F.bool_or("seen").alias("seen"),
    )
    return by_category.filter(~F.col("seen")).drop("seen")


def _include_all_fields(
    stats_df: DataFrame, fields: tuple[str, ...], count_cols: tuple[str, ...]
) -> DataFrame:
    """Add a row with zero counts for each field missing from ``stats_df``."""
    fields_df = create_local_df(
        stats_df.sparkSession, [(field,) for field in fields], "field string"
    )
    return fields_df.join(stats_df, "field", "left").fillna(0, list(count_cols))
