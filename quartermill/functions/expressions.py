"""Helpers for using Spark SQL expressions in DataFrame calls.

Catalyst builds the same plan from SQL strings as from the Column API, but a string reaches the JVM in one call instead
of several per operator, which matters for short jobs and for every micro-batch. Only the library's own identifiers and
numbers are interpolated. Symbols, sectors and other data are always passed as literal columns, as parameters or through
``text``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` or ``groupBy``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def comma_separated(*expressions: str) -> str:
    return ", ".join(expressions)


def array_of(expressions: Iterable[str]) -> str:
    return f"array({comma_separated(*expressions)})"


def struct_of(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    return f"struct({comma_separated(*(f'{sql} AS {name}' for name, sql in fields.items()))})"


def number(value: float) -> str:
    """Build an exact double literal. A plain SQL number would be parsed as a decimal."""
    return f"double('{float(value)}')"


def text(value: str) -> str:
    """Build an exact string literal, hex-encoded to prevent SQL injection."""
    return f"string(x'{value.encode().hex()}')"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    return f"({value} IN ({comma_separated(*map(repr, allowed_values))}))"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions)})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that none of the given columns is null."""
    return all_of(f"{name} IS NOT NULL" for name in columns)


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
