"""The sixteen credit application fields and the constants shared by all jobs.

Senders anonymise the fields as ``a1`` to ``a16``. Those with a known meaning are ``a2`` (debt
ratio denominator), ``a3`` (debt), ``a9`` (credit history), ``a13`` (segment), ``a14`` (credit
limit), ``a15`` (income) and ``a16`` (the decision).
"""

INPUT_FIELDS = tuple(f"a{number}" for number in range(1, 16))
LABEL_FIELD = "a16"
FIELDS = (*INPUT_FIELDS, LABEL_FIELD)

# Input fields by type.
NUMERIC_FIELDS = ("a2", "a3", "a8", "a11", "a14", "a15")
CATEGORICAL_FIELDS = ("a1", "a4", "a5", "a6", "a7", "a9", "a10", "a12", "a13")

# The two label values that represent a decision.
APPROVED = "+"
REJECTED = "-"

# Income, debt and segment are included with every score so that dashboards can slice by them.
CONTEXT_FIELDS = ("a15", "a3", "a13")

# Dataset split names.
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Candidates for a run's best model. All other models are baselines.
TUNED_MODELS = ("logistic_regression", "random_forest", "gbt_classifier")
