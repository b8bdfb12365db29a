"""Union CSV files with different headers into one wide table of string columns."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.quoting import identifier, string_array_literal
from hearthlog.sources.scratch import stage

# The widest table that Spark can plan and write to Parquet in reasonable time.
MAX_COLUMNS = 10_000


class UnionResult(NamedTuple):
    """The wide table, and the `file_path` of every file excluded by the column limit."""

    rows: DataFrame
    left_out: DataFrame


def nullify_duplicate_headers(df: DataFrame) -> DataFrame:
    """Replace duplicate names in `header` with null, keeping the first occurrence."""
    dedup_expr = "transform(header, (name, i) -> if(array_position(header, name) = i + 1, name, NULL))"
    return df.withColumn(
        "header",
        F.expr(
            f"if(size(array_distinct(header)) = size(header), header, {dedup_expr})"
        ),
    )


def union_by_header(
    records: DataFrame,
    keep_cols: Sequence[str],
    required_cols: Sequence[str],
    reserved_cols: Collection[str] = (),
) -> UnionResult:
    """Return `keep_cols` plus one column per name in `required_cols` or any `header`, null where a file lacks it.

    Names that collide with `keep_cols` or `reserved_cols` get a trailing underscore. Malformed input, such as a file
    without a header, can produce more than `MAX_COLUMNS` names. In that case the least common names are dropped, those
    from the widest files first, and the files that contain them are excluded.
    """
    headers = stage(records.filter("row_no = 1").select("file_path", "header"))
    header_names = _get_most_common_names(headers)
    excluded = headers.limit(0)
    if len(header_names) > MAX_COLUMNS:
        within_limit = F.expr(
            f"size(array_except(array_compact(header), {string_array_literal(header_names[:-1])})) = 0"
        )
        headers, excluded = headers.filter(within_limit), headers.filter(~within_limit)
        header_names = _get_most_common_names(headers)
    names = list(dict.fromkeys([*required_cols, *sorted(header_names)]))
    protected_names = {*keep_cols, *reserved_cols}

    def build_column_expr(index: int, name: str) -> str:
        alias = name
        while name in protected_names and (alias in protected_names or alias in names):
            alias += "_"
        return f"get(source.cells, source.places[{index}]) AS {identifier(alias)}"

    positions_expr = f"transform({string_array_literal(names)}, name -> int(array_position(header, name)) - 1) AS places"
    aligned = records.join(
        stage(headers.selectExpr("file_path", positions_expr)), "file_path"
    ).alias("source")
    wide = aligned.selectExpr(
        *keep_cols,
        *(build_column_expr(index, name) for index, name in enumerate(names)),
    )
    return UnionResult(wide, excluded.select("file_path"))


def _get_most_common_names(headers: DataFrame) -> list[str]:
    names = (
        headers.selectExpr("explode(header) AS name", "size(header) AS width")
        .dropna()
        .groupBy("name")
    )
    ranked = names.agg(F.expr("struct(-count(*), min(width)) AS rank")).orderBy(
        "rank", "name"
    )
    return [row.name for row in ranked.take(MAX_COLUMNS + 1)]
