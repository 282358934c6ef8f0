"""Monthly drift of applications from the training data, as a population stability index (PSI)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import probability_band
from riskloom.operators.binning import field_bins, fit_decile_edges
from riskloom.operators.facts import filter_labelled, submission_month
from riskloom.operators.joins import join_lookup
from riskloom.sources.storage import cut_lineage
from riskloom.workers import run_concurrently

# Lower bound on bin shares, which keeps the logarithm finite for empty bins.
SHARE_FLOOR = 0.0001


def monthly_field_drift(facts: DataFrame) -> DataFrame:
    """Compute the PSI per input field and month, using the labelled rows as the baseline."""
    bins = field_bins(fit_decile_edges(filter_labelled(facts)))
    counts = (
        facts.withColumn("month_start", submission_month())
        .select("month_start", "target", bins)
        .groupBy("field", "bin", "month_start")
        .agg(*_population_counts())
    )
    return stability_index(cut_lineage(counts), "field", "month_start")


def monthly_score_drift(scored_df: DataFrame) -> DataFrame:
    """Compute each month's mean score, approval rate and PSI against the labelled rows.

    The month itself needs no labels, so this detects drift long before AUC can be measured.
    """
    counts = cut_lineage(
        scored_df.groupBy(
            probability_band().alias("bin"), submission_month().alias("month_start")
        )
        .agg(
            *_population_counts(),
            F.sum("probability").alias("probability"),
            F.sum("prediction").alias("approvals"),
        )
        .withColumn("field", F.lit("probability"))
    )
    monthly_stats = counts.groupBy("month_start").agg(
        (F.sum("probability") / F.sum("records")).alias("mean_probability"),
        (F.sum("approvals") / F.sum("records")).alias("approval_rate"),
    )
    return (
        stability_index(counts, "field", "month_start")
        .join(monthly_stats, "month_start")
        .select("month_start", "records", "mean_probability", "approval_rate", "psi")
    )


def stability_index(counts: DataFrame, group_col: str, period_col: str) -> DataFrame:
    """Compute ``records`` and ``psi`` per group and non-null period, for groups with a baseline.

    ``counts`` has one row per group, ``bin`` and period, with the row count in ``records`` and
    the baseline row count in ``base_records``. It is read several times.

    Bins missing from a period also contribute to its PSI. To avoid a cross join of bins and
    periods, each period starts from the PSI with all bins empty, corrected for the bins present.
    """
    # Wrap the bin in a struct to make the join key null-safe.
    counts = counts.withColumn("bin", F.struct("bin"))
    baseline_counts = counts.groupBy(group_col, "bin").agg(
        F.sum("base_records").alias("records")
    )
    baseline_shares, period_shares = run_concurrently(
        counts.sparkSession,
        lambda: _with_shares(baseline_counts, [group_col]),
        lambda: _with_shares(
            counts.filter(F.isnotnull(period_col)), [group_col, period_col]
        ),
    )
    baseline_shares = baseline_shares.select(
        group_col, "bin", F.col("share").alias("base_share")
    )

    empty_bin_term = _psi_term(F.lit(SHARE_FLOOR), F.col("base_share"))
    correction = _psi_term(F.col("share"), F.col("base_share")) - empty_bin_term
    initial_psi = baseline_shares.groupBy(group_col).agg(
        F.sum(empty_bin_term).alias("start")
    )
    corrections = (
        period_shares.join(baseline_shares, [group_col, "bin"])
        .groupBy(group_col, period_col)
        .agg(F.sum("records").alias("records"), F.sum(correction).alias("correction"))
    )
    psi = F.greatest(F.col("start") + F.col("correction"), F.lit(0.0))
    return corrections.join(initial_psi, group_col).select(
        group_col, period_col, "records", psi.alias("psi")
    )


def _population_counts() -> list[Column]:
    return [F.count("*").alias("records"), F.count("target").alias("base_records")]


def _with_shares(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    group_sizes = counts.groupBy(*group_cols).agg(F.sum("records").alias("size"))
    share = F.greatest(F.col("records") / F.col("size"), F.lit(SHARE_FLOOR))
    joined_df = join_lookup(counts, group_sizes.filter(F.col("size") > 0), group_cols)
    return joined_df.withColumn("share", share)


def _psi_term(share: Column, baseline_share: Column) -> Column:
    return (share - baseline_share) * F.ln(share / baseline_share)
