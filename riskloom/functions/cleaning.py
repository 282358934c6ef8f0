"""Cleaning rules for missing values, numeric parsing and label encoding.

The rules take column names and are written in SQL. Across sixteen fields, this builds a plan many
times faster than chained ``Column`` calls, each of which is a round trip to the JVM.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.fields import APPROVED, INPUT_FIELDS, REJECTED

# Placeholders that senders use for missing values, matched case-insensitively.
MISSING_MARKERS = ("", "?", "na", "nan", "null")

# Matching against every case variant is cheaper than Unicode case mapping.
_MISSING_MARKER_CASE_VARIANTS = tuple(
    "".join(letters)
    for marker in MISSING_MARKERS
    for letters in product(*(sorted({letter, letter.upper()}) for letter in marker))
)

# Spark's cast also accepts forms such as "1d", "0x1p3" and "inf", so the text is validated first.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(finite_or_null_sql(column))


def parse_text(column: str) -> Column:
    """Trim spaces from raw text and replace missing-value markers with null."""
    return F.expr(
        f"if(trim({column}) IN {_MISSING_MARKER_CASE_VARIANTS}, NULL, trim({column}))"
    )


def parse_number(column: str) -> Column:
    """Parse ASCII decimal text as a double. Any other input gives null rather than an error.

    Values such as ``1e999`` overflow to infinity, which `finite_or_null` handles as usual.
    """
    is_number = f"trim({column}) RLIKE r'{DECIMAL_PATTERN}'"
    return F.expr(f"if({is_number}, try_cast({column} AS double), NULL)")


def encode_label(label: str) -> Column:
    """Encode an approval as 1, a rejection as 0 and anything else as null.

    An undecided application is not a rejection; counting it as one would bias every model.
    """
    return F.expr(f"CASE {label} WHEN '{APPROVED}' THEN 1 WHEN '{REJECTED}' THEN 0 END")


def missing_field_count() -> Column:
    """Count the nulls in a cleaned row's fifteen input fields."""
    return F.expr(" + ".join(f"int({field} IS NULL)" for field in INPUT_FIELDS))
