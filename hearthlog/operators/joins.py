"""Null-safe joins, needed for join keys with nullable columns such as a device's side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on the shared `keys`, which appear once in the result.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by `keys`. That is the only plan
    shape in which AQE splits a skewed key, so this is also suitable for joining rows to their own group's aggregates.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join_on(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `others` (null-safe semi join)."""
    return join_on(rows, others.select(*keys).distinct(), keys, "semi")


def without_partner(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in `others` (null-safe anti join)."""
    return join_on(rows, others.select(*keys).distinct(), keys, "anti")


def full_join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join on `keys`.

    Implemented as an inner join plus two anti joins, since AQE can split a skewed key in those but not in a full join.
    """
    return (
        join_on(left, right, keys)
        .unionByName(without_partner(left, right, keys), allowMissingColumns=True)
        .unionByName(without_partner(right, left, keys), allowMissingColumns=True)
    )
