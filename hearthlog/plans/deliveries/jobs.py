"""Ingest newly delivered CSV exports and merge them into the stored tables.

A delivery is the subfolder `logger_files` or `form_files` of the data folder, or a Parquet table of that name with one
row per file.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.clock import utc_date
from hearthlog.operators import forms, merges, readings
from hearthlog.operators.forms import PROVENANCE_COLUMNS, RECORD_KEY
from hearthlog.operators.joins import join_on
from hearthlog.operators.panels import PANEL_KEY
from hearthlog.plans.deliveries.intake import MERGE_KEYS, DeliveryReader
from hearthlog.plans.quality_control.jobs import quality_control_run
from hearthlog.plans.study import Study
from hearthlog.session import run_concurrently
from hearthlog.sources import form_exports, logger_exports
from hearthlog.sources.inputs import MANUAL_INPUTS
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage
from hearthlog.sources.stacking import union_by_header

_RECORD_POSITION_COLUMNS = ["folder", "mission_id", "row_no"]
_EVENT_COLUMNS = ["mission_id", "event_kind", "start_time", "stop_time"]


def ingest_mission_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the missions listed in each folder of a logger delivery, without filtering by study."""
    catalogs = logger_exports.read_catalogs(
        Study(spark, data_dir).delivery("logger_files")
    )
    return Outputs(spark, out_dir).store(
        "ingest_mission_catalog", catalogs.drop("file_path")
    )


def ingest_logger_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store the study's parsed readings from a logger delivery, and report missing files and ragged records.

    Each folder's catalog is read first, so only the files of missions that belong to the study are loaded.
    """
    delivery = Study(spark, data_dir, config).delivery("logger_files")
    outputs = Outputs(spark, out_dir)
    files = stage(
        logger_exports.select_study_files(
            logger_exports.read_catalogs(delivery), config
        )
    )
    columns = [*_RECORD_POSITION_COLUMNS, "irc", "dot_id", "ts", "temp_c", "dot_date"]
    lines = logger_exports.read_lines(delivery, files).select(*columns, "surplus_cells")
    stored = outputs.store("ingest_logger_export", lines)
    missing_files = files.join(delivery.paths(), "file_path", "anti")
    run_concurrently(
        spark,
        lambda: outputs.report("missing_logger_files", missing_files, ["file_path"]),
        lambda: outputs.report(
            "ragged_logger_records",
            stored.filter("surplus_cells != 0"),
            _RECORD_POSITION_COLUMNS,
        ),
    )
    return stored.select(*columns)


def separate_probe_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Split each delivered recording into one series per probe, so a second probe is not mistaken for a correction.

    The table `delivered_logger_records` keeps every record of the study's files with all its columns, unioned by name.
    """
    delivery = Study(spark, data_dir, config).delivery("logger_files")
    outputs = Outputs(spark, out_dir)
    files = stage(
        logger_exports.select_study_files(
            logger_exports.read_catalogs(delivery), config
        )
    )
    records = stage(logger_exports.read_full_records(delivery, files))
    wide_df, skipped_files = union_by_header(
        records, [*_RECORD_POSITION_COLUMNS, "ts", "temp_c"], ["timestamp", "value"]
    )
    outputs.store("delivered_logger_records", wide_df)
    outputs.report("unstacked_logger_files", skipped_files, ["file_path"])
    return logger_exports.build_probe_series(records)


def ingest_event_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the parsed events of every folder in a logger delivery, and report records with unparseable values."""
    delivery = Study(spark, data_dir).delivery("logger_files")
    outputs = Outputs(spark, out_dir)
    stored = outputs.store(
        "ingest_event_export", logger_exports.read_events(delivery).drop("file_path")
    )
    outputs.report(
        "unreadable_events", stored.filter("bad_cells > 0"), ["folder", "row_no"]
    )
    return stored


def ingest_form_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Union delivered form files by column name into one stored table of strings, and report ragged records.

    Returns the non-null cells with the site and export date of their file. This includes files that were excluded
    from the wide table for having too many columns, which are reported in `unstacked_form_files`.
    """
    delivery = Study(spark, data_dir, config).delivery("form_files")
    outputs = Outputs(spark, out_dir)
    records = stage(form_exports.read_records(delivery, config))
    wide_df, skipped_files = form_exports.union_records(records, config)
    ragged_records = records.filter("surplus_cells != 0").select(
        "file_path", "row_no", "surplus_cells"
    )
    run_concurrently(
        spark,
        lambda: outputs.store(
            "ingest_form_exports", forms.with_export_metadata(wide_df, config)
        ),
        lambda: outputs.report("unstacked_form_files", skipped_files, ["file_path"]),
        lambda: outputs.report(
            "ragged_form_records", ragged_records, ["file_path", "row_no"]
        ),
    )
    return form_exports.explode_non_null_cells(
        forms.with_export_metadata(records, config)
    )


def export_manifest_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Check each logger export folder against its catalog and report missing, empty and unexpected files."""
    delivery = Study(spark, data_dir, config).delivery("logger_files")
    audit = logger_exports.audit_manifest(
        delivery, logger_exports.read_catalogs(delivery), config
    )
    return Outputs(spark, out_dir).report(
        "export_manifest_audit", audit, ["folder", "file_name"]
    )


def form_header_drift(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Detect schema drift between the header of each delivered form file and the columns of the stored records."""
    study = Study(spark, data_dir, config)
    known_columns = study.table("form_records").drop("file_path", "row_no").columns
    return form_exports.detect_header_drift(
        study.delivery("form_files"), known_columns, config
    )


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert a logger delivery into the readings table, inserting new timestamps and updating changed values.

    The first run initializes the table from the loaded readings; `outcome` compares each row with that baseline.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    schema = "mission_id long, ts timestamp, temp_c double, outcome string"
    target = outputs.dated_table(
        "upsert_readings", schema, utc_date("ts"), merges.READING_KEY
    )

    def initialize_target() -> None:
        if not target.exists():
            target.write(
                study.readings.selectExpr(
                    *merges.READING_KEY, "temp_c", "'unchanged' AS outcome"
                )
            )

    lines, _ = run_concurrently(
        spark, partial(_read_delivered_lines, study), initialize_target
    )
    outputs.store("unreadable_delivered_lines", readings.filter_invalid_lines(lines))
    target.upsert(
        merges.get_reading_upserts(target.near(lines), lines), merges.READING_KEY
    )
    return target.read()


def upsert_form_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert delivered form files into the current records table, keeping the latest export and adding new columns.

    The first run initializes the table from the loaded records; `outcome` compares each row with that baseline.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    target = outputs.table("upsert_form_records")
    if not target.exists():
        target.write(
            forms.get_latest_versions(study.form_versions)
            .drop("versions")
            .withColumn("outcome", F.lit("kept"))
        )

    records = stage(form_exports.read_records(study.delivery("form_files"), config))
    wide_df, skipped_files = form_exports.union_records(
        records, config, keep_blank=False
    )
    outputs.report("unstacked_form_files", skipped_files, ["file_path"])
    delivered = forms.with_export_metadata(wide_df, config).drop("file_stamp")
    target.upsert(merges.get_record_upserts(target.read(), delivered), RECORD_KEY)
    merged = target.read()
    non_null_count = forms.count_non_null(
        [
            name
            for name in merged.columns
            if name not in (*PROVENANCE_COLUMNS, "outcome")
        ]
    )
    return merged.select(
        *RECORD_KEY,
        "file_path",
        "row_no",
        "file_date",
        non_null_count.alias("filled_cells"),
        "outcome",
    )


def replace_mission_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace all stored events of each mission that has events in a logger delivery.

    Events have no primary key, so they are replaced by mission. Those without a mission are quarantined.
    """
    study = Study(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    target = outputs.table("replace_mission_events")
    if not target.exists():
        initial_events = study.table("device_events").withColumnRenamed(
            "mission", "mission_id"
        )
        target.write(initial_events.selectExpr(*_EVENT_COLUMNS, "'stored' AS origin"))

    delivered = stage(logger_exports.read_events(study.delivery("logger_files")))
    outputs.store("events_without_mission", delivered.filter("mission_id IS NULL"))
    target.upsert(
        merges.keep_latest_delivery(delivered).selectExpr(
            *_EVENT_COLUMNS, "'delivered' AS origin"
        ),
        ["mission_id"],
    )
    return target.read()


def import_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build a study's input tables from its CSV exports alone, and return their row counts.

    `out_dir` can then be used as the data folder of the other jobs. Id corrections and site clocks are copied over.
    Every skipped file and record is listed in the `delivery_problems` report.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    reader = DeliveryReader(study)
    tables = reader.tables | {name: study.table(name) for name in MANUAL_INPUTS}
    write_tasks = (partial(outputs.store, name, df) for name, df in tables.items())
    run_concurrently(spark, partial(reader.report, outputs), *write_tasks)
    return outputs.row_counts(sorted(tables))


def refresh_study_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge a new delivery into the stored study, refresh all standard outputs, and compare household usage.

    The merged tables are written to the `study` subfolder of `out_dir`, which any job can use as its data folder. The
    first run initializes it from the tables in `data_dir`, which are also the baseline for `previous_hours`. An
    interrupted run is safe to retry. Skipped files and records are listed in the `delivery_problems` report.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    merged_store = Outputs(spark, f"{outputs.folder}/study")
    tables_to_copy = [
        *MANUAL_INPUTS,
        *(name for name in MERGE_KEYS if not merged_store.table(name).exists()),
    ]
    reader, previous_usage, *_ = run_concurrently(
        spark,
        partial(DeliveryReader, study),
        lambda: stage(
            study.household_usage.selectExpr(
                *PANEL_KEY, "cooking_hours AS previous_hours"
            )
        ),
        *(
            partial(merged_store.store, name, study.table(name))
            for name in tables_to_copy
        ),
    )
    reader.drop_stale_forms(Study(spark, merged_store.folder, config).form_versions)
    upsert_tasks = (
        partial(merged_store.table(name).upsert, reader.tables[name], key)
        for name, key in MERGE_KEYS.items()
    )
    run_concurrently(spark, partial(reader.report, outputs), *upsert_tasks)

    quality_control_run(spark, merged_store.folder, outputs.folder, config)
    reading_counts = (
        outputs.table("label_readings")
        .read()
        .groupBy(*PANEL_KEY)
        .agg(F.count("*").alias("labelled_readings"))
    )
    current_usage = join_on(
        outputs.table("household_usage").read(), reading_counts, PANEL_KEY, "left"
    )
    return join_on(
        current_usage.fillna({"labelled_readings": 0}),
        previous_usage,
        PANEL_KEY,
        "left",
    )


def _read_delivered_lines(study: Study) -> DataFrame:
    """Read and parse the delivered logger lines of the study's missions, keeping the raw text only for invalid lines."""
    delivery = study.delivery("logger_files")
    files = stage(
        logger_exports.select_study_files(
            logger_exports.read_catalogs(delivery), study.config
        )
    )
    lines = readings.nullify_valid_raw_text(logger_exports.read_lines(delivery, files))
    return stage(
        lines.select(
            *_RECORD_POSITION_COLUMNS,
            "ts_text",
            "value_text",
            "ts",
            "temp_c",
            "problem",
        )
    )
