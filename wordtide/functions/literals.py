"""Render long literal lists as SQL text, which takes one JVM call instead of thousands."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_sql_in_list(values: Iterable[int | float | str]) -> str:
    """Format values for a SQL ``IN`` list. Empty input gives ``NULL``, which matches nothing."""
    return ", ".join(map(_to_sql_literal, values)) or "NULL"


def array_literal(values: Iterable[int | float | str]) -> Column:
    """Build an array literal. ``values`` must not be empty."""
    return expr(f"array({to_sql_in_list(values)})")


def _to_sql_literal(value: int | float | str) -> str:
    if isinstance(value, str):
        # Hex literals need no escaping, regardless of the text or the parser settings.
        return f"string(X'{value.encode().hex()}')"
    return f"{value}L" if isinstance(value, int) else f"{value!r}D"
