"""Parse CSV records and cells from DataFrames that hold the text of one file per row.

Spark's CSV source aligns columns across files by position, cannot number the records within a file, and does not report
a record's cell count. Field exports are affected by all three, so files are parsed with Spark's string functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.operators.ordering import repartition_for_explode
from hearthlog.sources.scratch import stage

# A cell is an optional quoted part followed by anything up to the next comma or line end. Possessive quantifiers prevent
# backtracking, so matching takes linear time and no stack. An unclosed quote is treated as a literal character.
QUOTED_PATTERN = r' *+"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)
_NULL_VALUES = ("", "NA")
_RECORDS_PER_CHUNK = 5_000


def headers(files: DataFrame) -> DataFrame:
    """Replace `file_text` with `header`, an array of lowercase column names with null for unnamed columns."""
    first_record = F.regexp_extract("file_text", _RECORD_PATTERN, 1)
    return files.withColumn("header", parse_header_names(first_record)).drop(
        "file_text"
    )


def records(files: DataFrame, deal_out: bool = True) -> DataFrame:
    """Explode `file_text` into one row per data record.

    Adds `header`, `first_cells` (the cells of the file's first data record), `row_no` (1-based) and the raw `cells`.
    If `deal_out` is true, records are repartitioned in chunks right after extraction, so that a large file is processed
    by many tasks in parallel. This shuffle can be skipped for files that are known to be small.
    """
    return _explode_numbered_records(
        _extract_records(files).withColumns(
            {"top": F.col("records"), "n_before": F.lit(0)}
        ),
        deal_out,
    )


def parse_split_records(splits: DataFrame) -> DataFrame:
    """Parse records like `records`, from record-aligned file splits ordered by `start`."""
    split_records = stage(_extract_records(splits))
    file_window = Window.partitionBy("file_path").orderBy("start")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        split_records.selectExpr(
            "file_path",
            "start",
            "size(records) AS n_records",
            "slice(records, 1, 2) AS top",
        )
        .withColumn(
            "n_before", F.sum("n_records").over(file_window) - F.col("n_records")
        )
        .withColumn(
            "top",
            F.flatten(
                F.collect_list(F.expr("if(n_before < 2, top, NULL)")).over(
                    unbounded_window
                )
            ),
        )
    )
    return _explode_numbered_records(
        split_records.join(stage(offsets), ["file_path", "start"]).drop(
            "start", "n_records"
        ),
        deal_out=False,
    )


def _extract_records(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "records", F.regexp_extract_all("file_text", F.lit(_RECORD_PATTERN))
    ).drop("file_text")


def _explode_numbered_records(df: DataFrame, deal_out: bool) -> DataFrame:
    """Explode `records` into rows numbered from the offset `n_before`. `top` holds the file's leading records."""
    passthrough_cols = df.drop("records", "top", "n_before").columns
    file_cols = [*passthrough_cols, "header", "first_cells"]
    chunks = (
        df.withColumns(
            {
                "header": parse_header_names(F.get("top", 0)),
                "first_cells": split_cells(F.get("top", 1)),
            }
        )
        .selectExpr(
            "*", f"explode(sequence(0, size(records), {_RECORDS_PER_CHUNK})) AS skipped"
        )
        .selectExpr(
            *file_cols,
            "n_before + skipped AS first_row",
            f"slice(records, skipped + 1, {_RECORDS_PER_CHUNK}) AS chunk",
        )
    )
    if deal_out:
        chunks = repartition_for_explode(chunks, "file_path", "first_row")
    return (
        chunks.selectExpr(
            *file_cols, "first_row", "posexplode(chunk) AS (place, record)"
        )
        .select(
            *file_cols,
            F.expr("bigint(first_row + place) AS row_no"),
            split_cells(F.col("record")).alias("cells"),
        )
        .filter("row_no > 0")
    )


def split_cells(record: Column) -> Column:
    """Split a record into its raw cells."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})")
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def parse_header_names(record: Column) -> Column:
    """Parse a header record into lowercase column names."""
    return F.transform(split_cells(record), lambda raw: F.lower(clean_cell(raw)))


def clean_cell(raw: Column) -> Column:
    """Unquote and trim a cell, returning null if the result is empty or `NA`."""
    trimmed = F.trim(raw)
    unquoted = F.replace(
        trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(trimmed.like('"%"'), F.trim(unquoted)).otherwise(trimmed)
    return F.when(~text.isin(*_NULL_VALUES), text)


def get_cell_by_name(name: str, cells_col: str = "cells") -> Column:
    """Return the cleaned cell of the first column named `name`, or null if there is none or the record is too short."""
    return clean_cell(
        F.get(cells_col, F.array_position("header", name).cast("int") - 1)
    )


def surplus_cells() -> Column:
    """Return the record's cell count minus the header's, which is negative for a short record."""
    return F.expr("size(cells) - size(header) AS surplus_cells")
