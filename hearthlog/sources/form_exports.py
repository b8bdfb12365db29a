"""Read field form exports, which are wide CSV files whose schema varies from file to file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.quoting import literal, string_array_literal
from hearthlog.operators.form_layout import required_columns
from hearthlog.operators.forms import PROVENANCE_COLUMNS
from hearthlog.sources.csv_text import clean_cell, surplus_cells
from hearthlog.sources.delivery import Delivery
from hearthlog.sources.stacking import (
    UnionResult,
    union_by_header,
    nullify_duplicate_headers,
)

_RESERVED_NAMES = {*PROVENANCE_COLUMNS, "file_stamp", "versions", "outcome"}


def read_records(delivery: Delivery, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return one row per record with its cleaned `cells` and `header`. Duplicate header names are set to null."""
    has_values = "exists(arrays_zip(header, cells), x -> x.header IS NOT NULL AND x.cells IS NOT NULL)"
    return (
        _normalize_headers(delivery.records(), config)
        .select(
            "file_path",
            "row_no",
            "header",
            F.transform("cells", clean_cell).alias("cells"),
            surplus_cells(),
        )
        .withColumn("_blank", ~F.expr(has_values))
    )


def explode_non_null_cells(records: DataFrame) -> DataFrame:
    """Return one row per named, non-null cell, with the `irc` and `file_date` of its record."""
    cells = "inline(arrays_zip(header, cells)) AS (column_name, cell)"
    return records.selectExpr("file_path", "row_no", cells, "irc", "file_date").dropna(
        subset=["column_name", "cell"]
    )


def union_records(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG, keep_blank: bool = True
) -> UnionResult:
    """Union the records into one wide table that always includes the required form columns."""
    passthrough_cols = ["file_path", "row_no", "_blank"]
    wide, excluded = union_by_header(
        records, passthrough_cols, required_columns(config), _RESERVED_NAMES
    )
    return UnionResult(
        (wide if keep_blank else wide.filter("NOT _blank")).drop("_blank"), excluded
    )


def detect_header_drift(
    delivery: Delivery, known_cols: list[str], config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each file's missing and extra columns relative to `known_cols`, and whether it has all required ones."""
    return (
        delivery.paths()
        .join(_normalize_headers(delivery.headers(), config), "file_path", "left")
        .selectExpr("file_path", "array_compact(coalesce(header, array())) AS names")
        .selectExpr(
            "file_path",
            "size(names) AS n_columns",
            f"sort_array(array_except({string_array_literal(known_cols)}, names)) AS missing_columns",
            f"sort_array(array_except(names, {string_array_literal(known_cols)})) AS extra_columns",
            f"size(array_except({string_array_literal(required_columns(config))}, names)) = 0 AS usable",
        )
    )


def _normalize_headers(df: DataFrame, config: StudyConfig) -> DataFrame:
    for alias, canonical_name in config.header_aliases:
        df = df.withColumn(
            "header",
            F.expr(
                f"transform(header, x -> if(x = {literal(alias)}, {literal(canonical_name)}, x))"
            ),
        )
    return nullify_duplicate_headers(df)
