"""Generators that turn columns into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_expressions(expressions: Mapping[str, str], name: str, value: str) -> Column:
    """One row per SQL expression: its key in the column ``name``, its result in ``value``."""
    cells = ", ".join(f"'{key}', {sql}" for key, sql in expressions.items())
    return F.expr(f"stack({len(expressions)}, {cells}) AS ({name}, {value})")


def unpivot_fields(fields: Iterable[str], value: str) -> Column:
    """One row per field, so that a single aggregation serves all fields in one scan."""
    return stack_expressions({field: field for field in fields}, "field", value)
