"""The four features derived from an application's fields.

They are SQL strings so that the same definition builds the feature table and is saved with each
model.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.fields import NUMERIC_FIELDS
from riskloom.functions.cleaning import finite_or_null_sql

HIGH_CREDIT_LIMIT = 200

DERIVED_FEATURE_SQL = {
    "debt_income_ratio_proxy": finite_or_null_sql(
        f"try_divide(a3, {finite_or_null_sql('a2')} + 1)"
    ),
    "income_stability_proxy": f"log1p(coalesce({finite_or_null_sql('a15')}, 0))",
    "has_credit_history_flag": "if(a9 = 't', 1, 0)",
    "high_credit_limit_flag": f"if({finite_or_null_sql('a14')} >= {HIGH_CREDIT_LIMIT}, 1, 0)",
}
DERIVED_FEATURES = tuple(DERIVED_FEATURE_SQL)
FLAG_FEATURES = ("has_credit_history_flag", "high_credit_limit_flag")

# The ten numeric model inputs, in feature vector order.
NUMERIC_INPUTS = (*NUMERIC_FIELDS, *DERIVED_FEATURES)

# Source fields needed to compute the numeric inputs.
NUMERIC_INPUT_SOURCE_FIELDS = (*NUMERIC_FIELDS, "a9")


def derived_features() -> dict[str, Column]:
    """Return the derived feature columns by name, for use with ``withColumns``."""
    return {name: F.expr(sql) for name, sql in DERIVED_FEATURE_SQL.items()}


def numeric_input_sql(name: str) -> str:
    """Return SQL that computes a numeric model input from the typed fields, or null if missing."""
    return DERIVED_FEATURE_SQL.get(name) or finite_or_null_sql(name)
