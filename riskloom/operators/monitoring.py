"""Model monitoring reports: branch overrides, approval forecasts and feature contribution drift.

Each report scans and aggregates the scored applications once, so a skewed branch or month adds
only one row per task to the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.decisions import confusion_flags
from riskloom.functions.reshaping import stack_expressions
from riskloom.operators.facts import filter_labelled, submission_month


def branch_overrides(scored_df: DataFrame) -> DataFrame:
    """Compute how often each branch overrides the model, and in which direction.

    ``excess_approval_rate`` is the branch's actual approval rate minus the model's expected rate
    for the same applicants, so it is comparable across different applicant mixes.
    ``standard_error`` is its standard error, assuming the predicted probabilities are correct.
    """
    flags = confusion_flags()
    probability = F.col("probability")
    approvals_variance = F.sum(probability * (1 - probability))
    by_branch = filter_labelled(scored_df).groupBy("branch_id")
    return by_branch.agg(
        F.count("*").alias("decided_rows"),
        F.sum(flags["fn"]).alias("approved_against_model"),
        F.sum(flags["fp"]).alias("rejected_against_model"),
        F.avg(flags["fn"] + flags["fp"]).alias("override_rate"),
        F.avg(F.col("target") - probability).alias("excess_approval_rate"),
        (F.sqrt(approvals_variance) / F.count("*")).alias("standard_error"),
    )


def pending_forecast(scored_df: DataFrame) -> DataFrame:
    """Forecast approvals, credit limits and debt for each branch's pending applications.

    Amounts are weighted by approval probability, and null amounts count as zero.
    """
    amount_fields = {"expected_credit_limit": "a14", "expected_debt": "a3"}
    expected_amounts = (
        F.sum(F.col("probability") * F.coalesce(field, F.lit(0.0))).alias(name)
        for name, field in amount_fields.items()
    )
    by_branch = scored_df.filter(F.isnull("target")).groupBy("branch_id")
    return by_branch.agg(
        F.count("*").alias("pending_rows"),
        F.to_date(F.min("submitted_at")).alias("waiting_since"),
        F.sum("prediction").alias("model_approvals"),
        F.sum("probability").alias("expected_approvals"),
        *expected_amounts,
    )


def contribution_shift(
    explained_df: DataFrame, contribution_cols: Mapping[str, str]
) -> DataFrame:
    """Compute each feature's monthly mean contribution and its ``shift`` from the labelled mean.

    ``contribution_cols`` maps each feature to its log-odds contribution column. A month's shifts
    sum to the change in its mean log odds. They are null if there are no labelled rows.
    """
    is_labelled = F.isnotnull("target").alias("decided")
    totals = (
        explained_df.groupBy(submission_month().alias("month_start"), is_labelled)
        .agg(
            F.count("*").alias("records"),
            *(F.sum(c).alias(c) for c in contribution_cols.values()),
        )
        .select(
            "month_start",
            "decided",
            "records",
            stack_expressions(contribution_cols, "feature", "total"),
        )
    )
    # Window partitions are small: after aggregation, a feature has at most two rows per month.
    baseline_total, baseline_records = (
        F.sum(F.when(F.col("decided"), F.col(name))).over(Window.partitionBy("feature"))
        for name in ("total", "records")
    )
    mean = F.sum("total") / F.sum("records")
    return (
        totals.withColumn("base_mean", baseline_total / baseline_records)
        .filter(F.isnotnull("month_start"))
        .groupBy("feature", "month_start")
        .agg(
            F.sum("records").alias("records"),
            mean.alias("mean_contribution"),
            (mean - F.max("base_mean")).alias("shift"),
        )
    )
