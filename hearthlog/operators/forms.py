"""Track versions of wide-format form records across cumulative exports, and unpivot them into the step log."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.names import export_site, export_stamp
from hearthlog.functions.parsing import parse_date, parse_date_stamp
from hearthlog.functions.quoting import identifier, literal, string_array_literal
from hearthlog.operators.form_layout import (
    DEVICE_FIELDS,
    STEP_FIELDS,
    STEPS,
    date_column,
    parse_device_columns,
)
from hearthlog.operators.joins import without_partner
from hearthlog.operators.ordering import running_totals

RECORD_KEY = ["irc", "hhid", "study_event"]
# Sorts a record's versions from oldest to newest. Undated files sort first.
VERSION_ORDER = ["file_date", "file_path", "row_no"]
# Source metadata columns, as opposed to form data.
PROVENANCE_COLUMNS = ("irc", *VERSION_ORDER)


def with_export_metadata(
    df: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add `irc`, `file_stamp` and `file_date`, parsed from `file_path`."""
    path = F.col("file_path")
    metadata = F.struct(
        export_site(path, config).alias("irc"),
        export_stamp(path, config).alias("file_stamp"),
    )
    return (
        df.drop("irc", "file_stamp", "file_date")
        .select("*", F.inline(F.array(metadata)))
        .withColumn("file_date", parse_date_stamp(F.col("file_stamp")))
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each record with all its columns, plus a `versions` count."""
    non_key_columns_sql = ", ".join(
        identifier(name) for name in records.columns if name not in RECORD_KEY
    )
    latest_version_sql = (
        f"max_by(struct({non_key_columns_sql}), struct({', '.join(VERSION_ORDER)}))"
    )
    return (
        records.groupBy(*RECORD_KEY)
        .agg(*named_aggregates(newest=latest_version_sql, versions="count(*)"))
        .select(*RECORD_KEY, "newest.*", "versions")
    )


def get_superseded_versions(
    records: DataFrame, latest_versions: DataFrame
) -> DataFrame:
    """Return the record key and source location of each version superseded by a newer one."""
    return without_partner(
        records.select(*RECORD_KEY, *VERSION_ORDER),
        latest_versions,
        ["file_path", "row_no"],
    )


def select_step_columns(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Prune to the columns `build_step_log` needs, keeping notes and other forms out of the preceding shuffle."""
    fields = parse_device_columns(records.columns, config)
    date_columns = [
        name for name in records.columns if name.startswith(date_column(1, config))
    ]
    return records.selectExpr(
        *RECORD_KEY,
        *VERSION_ORDER,
        *map(identifier, [*date_columns, *(item.column for item in fields)]),
    )


def build_step_log(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Unpivot records to one row per install, download or stop that has a date or a time. Requires no shuffle."""
    columns_by_slot: dict[tuple, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for item in parse_device_columns(records.columns, config):
        if item.field:
            columns_by_slot[item.crf_copy, item.slot][item.field].append(
                identifier(item.column)
            )

    def build_slot_struct_sql(crf_copy: int, slot: int | None) -> str:
        # Later form copies fall back to the second copy's date column if they have none of their own.
        date_source_copy = (
            crf_copy
            if date_column(crf_copy, config) in records.columns
            else min(crf_copy, 2)
        )
        field_exprs = (
            f"coalesce({', '.join([*columns_by_slot[crf_copy, slot][name], literal(None)])}) AS {name}"
            for name in (*DEVICE_FIELDS, *STEP_FIELDS)
        )
        return (
            f"struct({crf_copy} AS crf_copy, {literal(slot, 'int')} AS slot,"
            f" {identifier(date_column(date_source_copy, config))} AS crf_date, {', '.join(field_exprs)})"
        )

    slot_structs_sql = ", ".join(
        build_slot_struct_sql(*slot_key)
        for slot_key in list(columns_by_slot) or [(1, None)]
    )
    step_structs_sql = ", ".join(
        f"struct('{step}' AS step, {step}_date AS date, {step}_time AS step_time)"
        for step in STEPS
    )
    return (
        records.selectExpr(*RECORD_KEY, f"inline(array({slot_structs_sql}))")
        .selectExpr("*", f"inline(array({step_structs_sql}))")
        .filter("date IS NOT NULL OR step_time IS NOT NULL")
        .select(
            *RECORD_KEY,
            "crf_copy",
            "slot",
            "step",
            parse_date(F.col("crf_date")).alias("crf_date"),
            F.col("dot").alias("dot_id"),
            "stove",
            "area",
            "dot_continue",
            parse_date(F.col("date")).alias("step_date"),
            "step_time",
        )
    )


def unpivot_device_fields(
    records: DataFrame, id_columns: Sequence[str], config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Unpivot to one row per non-null device field, with `id_columns` and the parsed parts of the field name."""
    part_types = {
        "field_name": "string",
        "form_code": "string",
        "field": "string",
        "slot": "int",
        "crf_copy": "int",
    }
    fields = parse_device_columns(records.columns, config)
    cells_sql = f"CAST(array({', '.join(identifier(item.column) for item in fields)}) AS array<string>)"

    def build_part_lookup_sql(part: str) -> str:
        values = ", ".join(
            literal(getattr(item, part), part_types[part]) for item in fields
        )
        return f"CAST(array({values}) AS array<{part_types[part]}>)[position] AS {part}"

    return (
        records.selectExpr(*id_columns, f"posexplode({cells_sql}) AS (position, cell)")
        .filter("cell IS NOT NULL")
        .selectExpr(*id_columns, *map(build_part_lookup_sql, part_types), "cell")
    )


def merge_slot_versions(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge all versions of a record into one row per device slot, listing fields that disagree in `conflicts`."""
    slot_key = [*RECORD_KEY, "crf_copy", "slot"]
    fields = (
        unpivot_device_fields(records, RECORD_KEY, config)
        .groupBy(*slot_key, "field")
        .agg(
            *named_aggregates(
                agreed="if(min(cell) = max(cell), min(cell), NULL)", n_cells="count(*)"
            )
        )
    )
    return fields.groupBy(*slot_key).agg(
        *named_aggregates(
            **{
                name: f"max(agreed) FILTER (WHERE field = '{name}')"
                for name in ("visit", *DEVICE_FIELDS, *STEP_FIELDS)
            },
            repeated_fields="int(count_if(n_cells > 1))",
            conflicts="sort_array(collect_list(field) FILTER (WHERE agreed IS NULL))",
        )
    )


def diff_record_versions(records: DataFrame) -> DataFrame:
    """Return one row per cell that changed between consecutive versions of a record."""
    columns = [
        name
        for name in records.columns
        if name not in (*RECORD_KEY, *PROVENANCE_COLUMNS)
    ]
    versions = running_totals(
        records.select(*RECORD_KEY, *VERSION_ORDER, _cells(columns).alias("cells")),
        RECORD_KEY,
        VERSION_ORDER,
        {"version_no": F.lit(1)},
    )
    # Pair consecutive versions by grouping on the newer version number, so records with many versions cause no skew.
    version_pairs = (
        versions.selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy(*RECORD_KEY, F.expr("version_no + age").alias("version_no"))
        .agg(
            *named_aggregates(
                file_path="first(file_path) FILTER (WHERE age = 0)",
                old_cell="first(cells) FILTER (WHERE age = 1)",
                new_cell="first(cells) FILTER (WHERE age = 0)",
            )
        )
        .filter("old_cell != new_cell")
        .withColumn("column_name", F.expr(string_array_literal(columns)))
    )
    return (
        version_pairs.selectExpr(
            *RECORD_KEY,
            "version_no",
            "file_path",
            "inline(arrays_zip(column_name, old_cell, new_cell))",
        )
        .filter("NOT old_cell <=> new_cell")
        .selectExpr(
            *RECORD_KEY,
            "version_no",
            "column_name",
            "file_path",
            "old_cell",
            "new_cell",
            """CASE WHEN old_cell IS NULL THEN 'filled'
                    WHEN new_cell IS NULL THEN 'cleared'
                    ELSE 'edited' END AS change_kind""",
        )
    )


def profile_fields(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile each form column per site: non-null count, distinct count, unparseable dates and most frequent value."""
    columns = [
        name for name in records.columns if name.startswith(f"{config.form_code}_")
    ]
    value_counts = (
        records.select("irc", F.posexplode(_cells(columns)).alias("position", "cell"))
        .groupBy("irc", "position", "cell")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "column_name": F.expr(string_array_literal(columns))[F.col("position")],
                "date": parse_date(F.col("cell")),
            }
        )
    )
    return value_counts.groupBy("irc", "column_name").agg(
        *named_aggregates(
            n_records="sum(n)",
            n_filled="sum(if(cell IS NULL, 0, n))",
            n_values="count(cell)",
            bad_dates="if(contains(column_name, 'date'), sum(if(cell IS NOT NULL AND date IS NULL, n, 0)), NULL)",
            top_value="min_by(cell, struct(-n, cell)) FILTER (WHERE cell IS NOT NULL)",
        )
    )


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across `columns` in each row."""
    return F.size(F.array_compact(_cells(columns)))


def _cells(columns: Sequence[str]) -> Column:
    cells_sql = ", ".join(f"string({identifier(name)})" for name in columns)
    return F.expr(f"CAST(array({cells_sql}) AS array<string>)")
