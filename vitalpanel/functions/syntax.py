"""Conversions between Python values, SQL expression strings and ``Column`` objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``.

    Example: ``aliased_exprs(row_count="count(*)")``.
    """
    return [
        F.expr(f"{expression} AS `{alias}`")
        for alias, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """Return an exact SQL double literal, supporting null, NaN and infinity."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expression to block filter pushdown without changing its value.

    Catalyst inlines a column's definition into filters on it, so it would be evaluated twice for
    matching rows. A generator blocks this inlining, and a one-element generator adds no rows.
    """
    return f"explode(array({expression}))"
