"""Read logger server exports. Each folder contains a catalog, the tagged events, and one file per mission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.names import is_study_campaign
from hearthlog.functions.parsing import parse_id, parse_instant, written_date
from hearthlog.operators.missions import clean_catalog
from hearthlog.operators.readings import parse_lines, filter_valid_lines
from hearthlog.sources.csv_text import clean_cell, get_cell_by_name, surplus_cells
from hearthlog.sources.delivery import Delivery
from hearthlog.sources.scratch import stage
from hearthlog.sources.stacking import nullify_duplicate_headers

CATALOG_FILE = "missions.csv"
EVENTS_FILE = "events.csv"

_CATALOG_COLUMNS = ("campaign", "dot_name", "mission_name", "creator_username")


def read_catalogs(delivery: Delivery) -> DataFrame:
    """Read the missions listed in each `folder`, with the expected `file_path` of their readings.

    Entries without a valid `id` are dropped, and the first entry is kept for duplicate ids.
    """
    return deduplicate_catalog_entries(read_catalog_entries(delivery)).drop("row_no")


def read_catalog_entries(delivery: Delivery) -> DataFrame:
    """Read all catalog records, with a null `id` where it cannot be parsed."""
    entry = F.struct(*(get_cell_by_name(name).alias(name) for name in _CATALOG_COLUMNS))
    return delivery.records(CATALOG_FILE).select(
        "file_path",
        _folder(),
        "row_no",
        parse_id(get_cell_by_name("id")).alias("id"),
        entry.alias("entry"),
    )


def deduplicate_catalog_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per catalog and non-null `id`. Returns the columns of `read_catalogs` plus `row_no`."""
    return (
        entries.groupBy("file_path", "id")
        .agg(*named_aggregates(entry="min_by(entry, row_no)", row_no="min(row_no)"))
        .filter("id IS NOT NULL")
        .select(
            _folder(), "row_no", "id", "entry.*", _sibling_path("concat(id, '.csv')")
        )
    )


def select_study_files(
    catalogs: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the reading files that belong to the study, with their mission, site and device."""
    return clean_catalog(catalogs, config).select(
        "file_path", "folder", "mission_id", "irc", "dot_id"
    )


def read_lines(delivery: Delivery, files: DataFrame) -> DataFrame:
    """Read records with `read_text_lines` and parse their timestamps and values."""
    return parse_lines(read_text_lines(delivery, files))


def read_text_lines(delivery: Delivery, files: DataFrame) -> DataFrame:
    """Read the records of the given reading files as text, with the date of each file's first record."""
    records = delivery.records_of(files).withColumns(
        {
            "ts_text": get_cell_by_name("timestamp"),
            "value_text": get_cell_by_name("value"),
            "first_ts_text": get_cell_by_name("timestamp", "first_cells"),
        }
    )
    dot_date = written_date(F.col("first_ts_text")).alias("dot_date")
    return records.select(
        *files.columns, "row_no", "ts_text", "value_text", dot_date, surplus_cells()
    )


def read_full_records(delivery: Delivery, files: DataFrame) -> DataFrame:
    """Read the records of the given reading files with `ts`, `temp_c`, `probe` and all cleaned `cells`."""
    text_cols = {
        "ts_text": get_cell_by_name("timestamp"),
        "value_text": get_cell_by_name("value"),
        "probe": get_cell_by_name("probe"),
    }
    records = nullify_duplicate_headers(delivery.records_of(files)).withColumns(
        text_cols
    )
    return parse_lines(records).select(
        *files.columns,
        "row_no",
        "header",
        F.transform("cells", clean_cell).alias("cells"),
        "ts",
        "temp_c",
        "probe",
    )


def build_probe_series(records: DataFrame) -> DataFrame:
    """Keep the last valid reading by folder and row number per mission, probe and timestamp, with its extra cells."""
    extras = """sort_array(filter(zip_with(header, cells, (name, cell) -> struct(name AS column_name, cell AS cell)),
                                  x -> x.cell IS NOT NULL AND x.column_name NOT IN ('timestamp', 'value')))"""
    key = ["mission_id", "probe", "ts"]
    return (
        filter_valid_lines(records)
        .groupBy(*key)
        .agg(
            *named_aggregates(
                last=f"max(struct(folder, row_no, temp_c, {extras} AS extra_cells))",
                copies="count(*)",
            )
        )
        .select(
            *key,
            "last.folder",
            "last.row_no",
            "last.temp_c",
            "copies",
            "last.extra_cells",
        )
    )


def read_events(delivery: Delivery) -> DataFrame:
    """Read and parse all event records. `bad_cells` counts the non-null cells that failed to parse."""
    parsers = {
        "mission": parse_id,
        "start_time": parse_instant,
        "stop_time": parse_instant,
    }
    raw_df = delivery.records(EVENTS_FILE).withColumns(
        {f"{name}_text": get_cell_by_name(name) for name in parsers}
    )
    return raw_df.withColumns(
        {name: parse(F.col(f"{name}_text")) for name, parse in parsers.items()}
    ).select(
        "file_path",
        _folder(),
        "row_no",
        F.col("mission").alias("mission_id"),
        get_cell_by_name("event_kind").alias("event_kind"),
        "start_time",
        "stop_time",
        F.expr(
            " + ".join(
                f"int({name}_text IS NOT NULL AND {name} IS NULL)" for name in parsers
            )
        ).alias("bad_cells"),
    )


def manifest(
    delivery: Delivery, catalogs: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every file that is `present` or listed. `expected` is false for other studies and null if unlisted."""
    metadata_files = (
        delivery.paths()
        .withColumn("name", F.explode(F.lit([CATALOG_FILE, EVENTS_FILE])))
        .select(_sibling_path("name"), F.lit(True).alias("expected"))
    )
    mission_files = catalogs.select(
        "file_path", is_study_campaign(F.col("campaign"), config).alias("expected")
    )
    return stage(
        metadata_files.unionByName(mission_files.fillna({"expected": False}))
        .unionByName(
            delivery.paths().withColumn("present", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            *named_aggregates(
                expected="bool_or(expected)", present="bool_or(present) IS TRUE"
            )
        )
    )


def audit_manifest(
    delivery: Delivery, catalogs: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the `state` of every file that is expected or present, with record counts for those that are both."""
    files = manifest(delivery, catalogs, config)
    record_counts = (
        delivery.records_of(files.filter("expected AND present").select("file_path"))
        .select("file_path", surplus_cells())
        .groupBy("file_path")
        .agg(
            *named_aggregates(
                n_records="count(*)", ragged_records="count_if(surplus_cells != 0)"
            )
        )
    )
    state = """CASE WHEN expected IS NULL THEN 'stray'
                    WHEN NOT expected THEN 'other_study'
                    WHEN NOT present THEN 'missing'
                    WHEN n_records IS NULL THEN 'empty'
                    ELSE 'ok' END"""
    return (
        files.filter("expected OR present")
        .join(record_counts, "file_path", "left")
        .select(
            _folder(),
            F.substring_index("file_path", "/", -1).alias("file_name"),
            F.expr(state).alias("state"),
            *(
                F.expr(f"if(expected AND present, zeroifnull({name}), NULL) AS {name}")
                for name in ("n_records", "ragged_records")
            ),
        )
    )


def _folder() -> Column:
    return F.regexp_extract("file_path", "(?s)^(.*)/", 1).alias("folder")


def _sibling_path(file_name_expr: str) -> Column:
    """Replace the file name in `file_path` with the value of the SQL expression `file_name_expr`."""
    return F.concat(
        F.regexp_extract("file_path", "(?s)^.*/", 0), F.expr(file_name_expr)
    ).alias("file_path")
