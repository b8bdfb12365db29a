"""SQL quoting helpers for expressions built from form column names, which may contain any character."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | None, sql_type: str = "string") -> str:
    """Format a Python value as a Spark SQL literal cast to `sql_type`."""
    sql_value = (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
    return f"CAST({sql_value} AS {sql_type})"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a Spark SQL array literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"
