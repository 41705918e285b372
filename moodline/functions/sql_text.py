"""SQL string builders for expressions with hundreds of subexpressions.

Spark parses a SQL string in one call, whereas the Column API makes several JVM calls
for every subexpression.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def sql_struct(**fields: object) -> str:
    """Build a SQL struct with one field per keyword argument."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def sql_case(branches: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """Build a CASE expression from (condition, value) pairs, or return ``otherwise`` as SQL if there are none."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )


def sql_double(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"{float(value)!r}D"


def sql_word_set(words: Iterable[str]) -> str:
    """Build the value list of an ``IN`` clause. Words are not escaped and must contain only a-z."""
    return "('" + "', '".join(sorted(words)) + "')"
