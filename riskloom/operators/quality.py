"""Data quality and label balance metrics for facts.

Each report is a single aggregation with map-side partial results, so a skewed branch or segment
adds only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import INPUT_FIELDS

SEGMENT_KEY = ("a13", "target")

# Maps each mean on the segment dashboard to its source column.
SEGMENT_MEANS = {
    "avg_missing_fields": "row_missing_fields",
    "avg_income_proxy": "a15",
    "avg_debt_proxy": "a3",
}


def decision_counts() -> list[Column]:
    """Return the ``approved_rows`` and ``rejected_rows`` aggregate expressions."""
    return [
        F.count_if(F.col("target") == 1).alias("approved_rows"),
        F.count_if(F.col("target") == 0).alias("rejected_rows"),
    ]


def summarise_quality(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Summarise row counts, invalid labels, missing fields and label balance per group.

    Returns a single row if no grouping columns are given.
    """
    return facts.groupBy(*group_cols).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("target")).alias("invalid_rows"),
        F.avg("row_missing_fields").alias("avg_missing_fields_per_row"),
        *decision_counts(),
    )


def summarise_segments(facts: DataFrame) -> DataFrame:
    """Compute the row count and mean missing fields, income and debt per segment and label."""
    means = (F.avg(column).alias(name) for name, column in SEGMENT_MEANS.items())
    return facts.groupBy(*SEGMENT_KEY).agg(F.count("*").alias("records"), *means)


def segment_subtotals(facts: DataFrame, partition_col: str) -> DataFrame:
    """Compute the partial counts and sums for `summarise_segments` per ``partition_col`` value."""
    agg_exprs = (
        F.expr(f"{agg_func}({column}) AS {column}_{agg_func}")
        for column in SEGMENT_MEANS.values()
        for agg_func in ("sum", "count")
    )
    return facts.groupBy(partition_col, *SEGMENT_KEY).agg(
        F.count("*").alias("records"), *agg_exprs
    )


def combine_subtotals(subtotals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `segment_subtotals` into the `summarise_segments` result."""
    means = (
        F.expr(f"try_divide(sum({column}_sum), sum({column}_count)) AS {name}")
        for name, column in SEGMENT_MEANS.items()
    )
    return subtotals.groupBy(*SEGMENT_KEY).agg(
        F.sum("records").alias("records"), *means
    )


def label_balance(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute label counts and mean income per group, flagging trainable groups with both classes."""
    target, income = F.col("target"), F.col("a15")
    label_stats = facts.groupBy(*group_cols).agg(
        *decision_counts(),
        F.count_if(target.isNull()).alias("unlabelled_rows"),
        F.avg(F.when(target == 1, income)).alias("avg_income_approved"),
        F.avg(F.when(target == 0, income)).alias("avg_income_rejected"),
    )
    return label_stats.withColumn(
        "has_both_classes", F.least("approved_rows", "rejected_rows") > 0
    )


def missing_patterns(facts: DataFrame) -> DataFrame:
    """Compute the frequency and decision counts of each combination of missing fields."""
    pattern = F.concat_ws(
        ",", *(F.when(F.isnull(field), field) for field in INPUT_FIELDS)
    )
    total_rows = facts.agg(F.count("*")).scalar()
    return (
        facts.groupBy(
            pattern.alias("missing_pattern"),
            F.col("row_missing_fields").alias("missing_fields"),
        )
        .agg(F.count("*").alias("records"), *decision_counts())
        .withColumn("share", F.col("records") / total_rows)
    )
