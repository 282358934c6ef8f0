"""Binning of numeric and categorical fields, and weight of evidence (WoE) per bin.

Numeric values are binned at the exact deciles of a baseline population and categories by value.
Missing values get a separate bin.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from riskloom.functions.literals import sql_literal
from riskloom.functions.reshaping import unpivot_fields, stack_expressions
from riskloom.operators.quality import decision_counts
from riskloom.operators.quantiles import quantile, value_distribution
from riskloom.workers import run_concurrently

NUMBER_BINS = 10

# Replaces a count of 0 so that a single-class bin has a finite WoE.
ZERO_COUNT_SMOOTHING = 0.5


def fit_decile_edges(baseline_df: DataFrame) -> dict[str, list[float]]:
    """Return the nine decile edges of each numeric field, or an empty list if it has no values."""
    distribution_df = value_distribution(
        baseline_df.select(unpivot_fields(NUMERIC_FIELDS, "value")), ["field"]
    )
    edges = F.array(
        *(quantile(decile, NUMBER_BINS) for decile in range(1, NUMBER_BINS))
    )
    edges_by_field = dict(distribution_df.groupBy("field").agg(edges).collect())
    return {field: edges_by_field.get(field, []) for field in NUMERIC_FIELDS}


def field_bins(edges: Mapping[str, list[float]]) -> Column:
    """Unpivot the inputs to one row per ``field`` with its ``bin``.

    The bin is the category or, for a numeric field, the number of edges below the value.
    """
    numeric_bins = {
        field: _numeric_bin_sql(field, edges[field]) for field in NUMERIC_FIELDS
    }
    return stack_expressions(
        numeric_bins | {field: field for field in CATEGORICAL_FIELDS}, "field", "bin"
    )


def compute_weight_of_evidence(labelled_df: DataFrame) -> DataFrame:
    """Compute the weight of evidence and information value (IV) per field and bin.

    WoE is the log of the bin's share of all approvals over its share of all rejections. Summing IV
    over a field's bins gives the usual measure of how well it separates the classes. Numeric bins
    include their ``upper_edge``. Both metrics are null unless the data contains both classes.
    """
    edges, totals = run_concurrently(
        labelled_df.sparkSession,
        lambda: fit_decile_edges(labelled_df),
        labelled_df.agg(*decision_counts()).first,
    )
    approved_share, rejected_share = (
        F.try_divide(F.greatest(name, F.lit(ZERO_COUNT_SMOOTHING)), F.lit(total))
        for name, total in totals.asDict().items()
    )
    woe = F.ln(approved_share / rejected_share)
    return (
        labelled_df.select("target", field_bins(edges))
        .groupBy("field", "bin")
        .agg(*decision_counts())
        .select(
            "field",
            "bin",
            _upper_edge(edges).alias("upper_edge"),
            "approved_rows",
            "rejected_rows",
            woe.alias("weight_of_evidence"),
            ((approved_share - rejected_share) * woe).alias("information_value"),
        )
    )


def _numeric_bin_sql(field: str, edges: list[float]) -> str:
    when_clauses = " ".join(
        f"WHEN {field} <= {sql_literal(edge)} THEN '{bin_index}'"
        for bin_index, edge in enumerate(edges)
    )
    return f"CASE {when_clauses} WHEN {field} IS NOT NULL THEN '{len(edges)}' END"


def _upper_edge(edges: Mapping[str, list[float]]) -> Column:
    when_clauses = " ".join(
        f"WHEN field = '{field}' AND bin = '{bin_index}' THEN {sql_literal(edge)}"
        for field, field_edges in edges.items()
        for bin_index, edge in enumerate(field_edges)
    )
    return F.expr(f"CASE {when_clauses} END" if when_clauses else "double(NULL)")
