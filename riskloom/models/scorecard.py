"""Build, apply and explain a logistic regression model stored as a table of terms."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS, INPUT_FIELDS
from riskloom.functions.cleaning import finite_or_null
from riskloom.functions.decisions import prediction, sigmoid
from riskloom.functions.features import (
    NUMERIC_INPUT_SOURCE_FIELDS,
    NUMERIC_INPUTS,
    numeric_input_sql,
)
from riskloom.functions.literals import sql_literal
from riskloom.models.fitting import FittedModel
from riskloom.operators.categories import CategoryLookup
from riskloom.operators.imputation import learn_means
from riskloom.operators.ranking import auc_within_tolerance, exact_auc
from riskloom.operators.sampling import with_donor
from riskloom.sources.tables import schema_of, create_local_df
from riskloom.workers import run_concurrently

INTERCEPT = "intercept"

# The column that holds each feature's contribution to the margin.
CONTRIBUTION_COLUMNS = {
    name: f"{name}_contribution" for name in (*NUMERIC_INPUTS, *CATEGORICAL_FIELDS)
}

MAX_REJECTION_REASONS = 3

# A feature must lower the margin by more than this to count as a rejection reason.
MIN_SHORTFALL = 0.000001

SHUFFLED_AUC_TOLERANCE = 0.0002


class Scorecard:
    """A ``model_terms`` table compiled to column expressions, so scoring needs no shuffle."""

    def __init__(self, terms_df: DataFrame):
        weight = F.coalesce(finite_or_null("weight"), F.lit(0.0))
        imputed_contribution = weight * F.coalesce(
            finite_or_null("fill_value"), F.lit(0.0)
        )
        numeric_terms_df = (
            terms_df.filter(F.col("feature").isin(INTERCEPT, *NUMERIC_INPUTS))
            .groupBy("feature")
            .agg(
                F.sum(weight).alias("weight"),
                F.sum(imputed_contribution).alias("if_missing"),
            )
        )
        by_category = terms_df.groupBy(F.col("feature").alias("field"), "category")
        numeric_terms, self._categories = run_concurrently(
            terms_df.sparkSession,
            numeric_terms_df.collect,
            lambda: CategoryLookup(
                by_category.agg(F.sum(weight).alias("weight")), "weight"
            ),
        )
        self._weights = defaultdict(
            float, {row.feature: row.weight for row in numeric_terms}
        )
        self._if_missing = defaultdict(
            float, {row.feature: row.if_missing for row in numeric_terms}
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the `CONTRIBUTION_COLUMNS`, ``probability`` and ``prediction`` to typed rows."""
        return self.add_up(self.look_up(df))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add each row's category weights. This is the first step of `explain`."""
        return self._categories.attach(df, "_contribution")

    def add_up(self, with_weights_df: DataFrame) -> DataFrame:
        """Compute the contributions and sum them into a score, the second step of `explain`.

        Requires only the category weights from `look_up` and the `NUMERIC_INPUT_SOURCE_FIELDS`.
        """
        terms = {
            name: f"coalesce({numeric_input_sql(name)} * {sql_literal(self._weights[name])}, "
            f"{sql_literal(self._if_missing[name])})"
            for name in NUMERIC_INPUTS
        }
        terms |= {
            name: f"coalesce({CONTRIBUTION_COLUMNS[name]}, 0)"
            for name in CATEGORICAL_FIELDS
        }
        margin = " + ".join(
            [sql_literal(self._weights[INTERCEPT]), *CONTRIBUTION_COLUMNS.values()]
        )
        return (
            with_weights_df.withColumns(
                {CONTRIBUTION_COLUMNS[name]: F.expr(sql) for name, sql in terms.items()}
            )
            .withColumn("probability", sigmoid(F.expr(margin)))
            .withColumn("prediction", prediction())
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the approval ``probability`` and the ``prediction`` to typed rows."""
        return self.explain(df).select(*df.columns, "probability", "prediction")


def extract_model_terms(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Convert a fitted logistic model to a ``model_terms`` table that gives the same probabilities.

    In a scorecard, missing and unseen categories contribute 0. Their weight is therefore added to
    the intercept, and the field's other weights are expressed relative to it.
    """
    fill_values = model.preparation.fill_values
    weights = dict(
        zip(model.preparation.slots, model.classifier.coefficients, strict=True)
    )
    unknown_weights = {
        field: weights.pop((field, None)) for field in CATEGORICAL_FIELDS
    }
    terms = [
        (
            INTERCEPT,
            INTERCEPT,
            None,
            None,
            model.classifier.intercept + sum(unknown_weights.values()),
        )
    ]
    for (name, category), weight in weights.items():
        if category is None:
            terms.append((name, name, None, fill_values[name], weight))
        else:
            terms.append(
                (
                    f"{name}={category}",
                    name,
                    category,
                    None,
                    weight - unknown_weights[name],
                )
            )
    return create_local_df(spark, terms, schema_of("model_terms"))


def explain_rejections(
    scorecard: Scorecard, applications_df: DataFrame, key: str
) -> DataFrame:
    """Return the features that lower each rejected application's score the most.

    A feature's ``shortfall`` is how far its contribution falls below its mean over all
    applications. The few features are sorted in a per-row array, so no window function is needed.
    """
    explained_df = scorecard.explain(applications_df)
    means = learn_means(explained_df, list(CONTRIBUTION_COLUMNS.values()))
    deviations_sql = ", ".join(
        f"struct({column} - {sql_literal(means[column] or 0.0)} AS gap, '{name}' AS name)"
        for name, column in CONTRIBUTION_COLUMNS.items()
    )
    top_reasons = F.expr(
        f"slice(sort_array(array({deviations_sql})), 1, {MAX_REJECTION_REASONS})"
    )
    return (
        explained_df.select(
            key, F.posexplode(F.when(F.col("prediction") == 0, top_reasons))
        )
        .filter(-F.col("col.gap") > MIN_SHORTFALL)
        .select(
            key,
            (F.col("pos") + 1).alias("reason_rank"),
            F.col("col.name").alias("feature"),
            (-F.col("col.gap")).alias("shortfall"),
        )
    )


def compute_permutation_importance(
    scorecard: Scorecard, labelled_df: DataFrame, key: str, seed: int = 42
) -> DataFrame:
    """Compute the drop in AUC when each field's values are randomly permuted.

    All fields share one row permutation: every row is scored once per field, with that field taken
    from its donor row. Categories are looked up once and replaced by their weights, and the
    fifteen copies are aggregated directly into histograms without being shuffled.
    """
    field_by_column = {name: name for name in NUMERIC_INPUT_SOURCE_FIELDS}
    field_by_column |= {CONTRIBUTION_COLUMNS[name]: name for name in CATEGORICAL_FIELDS}
    with_weights_df = scorecard.look_up(labelled_df).select(
        key, *field_by_column, "target"
    )
    permuted_cols = {
        column: F.expr(
            f"if(field_no = {INPUT_FIELDS.index(field)}, donor.{column}, {column})"
        )
        for column, field in field_by_column.items()
    }
    permuted_df = scorecard.add_up(
        with_donor(with_weights_df, key, list(field_by_column), seed)
        .withColumn("field_no", F.explode(F.lit(list(range(len(INPUT_FIELDS))))))
        .withColumns(permuted_cols)
    )
    base_auc, permuted_auc_rows = run_concurrently(
        labelled_df.sparkSession,
        lambda: exact_auc(scorecard.add_up(with_weights_df), []).first().auc,
        lambda: auc_within_tolerance(
            permuted_df, ["field_no"], SHUFFLED_AUC_TOLERANCE
        ).collect(),
    )
    auc_by_field = {INPUT_FIELDS[row.field_no]: row.auc for row in permuted_auc_rows}
    return create_local_df(
        labelled_df.sparkSession,
        [(field, base_auc, auc_by_field.get(field)) for field in INPUT_FIELDS],
        "field string, base_auc double, shuffled_auc double",
    ).withColumn("importance", F.col("base_auc") - F.col("shuffled_auc"))
