"""Quote values and assemble Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal


def literal(value: str | int | float | Decimal) -> str:
    """Format a string or number as a SQL literal; a float becomes a double."""
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return format(Decimal(value), "f")


def array(items: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(items)})"


def is_in(column: str, values: Iterable[str | int | Decimal]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``; the result is true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, value)`` branches; the first match wins."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise
