"""Render fitted values as SQL literals."""

import re

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 ]*")


def sql_literal(value: str | int | float) -> str:
    """Return SQL that evaluates to exactly ``value``.

    Categories are untrusted input, so strings with anything other than letters, digits and spaces
    are hex-encoded. This prevents SQL injection through quotes, backslashes or ``${...}``.
    """
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"
