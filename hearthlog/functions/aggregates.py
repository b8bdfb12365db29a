"""Aggregation helpers that supplement the built-in SQL aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_incomplete(aggregate: Column, *columns: str) -> Column:
    """Return `aggregate`, or null if any of `columns` is null in any row of the group.

    SQL aggregates ignore nulls, so a max date or a sum over incomplete data would otherwise be misleading.
    """
    return F.when(F.expr(f"count({', '.join(columns)}) = count(*)"), aggregate)


def named_aggregates(**expressions: str) -> list[Column]:
    """Convert SQL aggregate expressions to columns for `agg`, each aliased to its keyword."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]
