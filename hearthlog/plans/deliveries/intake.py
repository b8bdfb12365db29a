"""Convert delivered logger and form exports to the study's input schemas and report data quality problems."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.operators import forms, merges
from hearthlog.operators.joins import without_partner
from hearthlog.plans.study import Study
from hearthlog.session import run_concurrently
from hearthlog.sources import form_exports, logger_exports
from hearthlog.sources.inputs import INPUT_COLUMNS
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage

# Upsert keys per table. Catalog entries, lines and events are replaced by mission; form records by file and record key.
MERGE_KEYS = {
    "missions": ["id"],
    "raw_readings": ["mission_id"],
    "device_events": ["mission"],
    "form_records": ["file_path", "hhid", "study_event"],
}


class DeliveryReader:
    """Reads a study's logger and form deliveries. `tables` holds the rows to ingest for each table in `MERGE_KEYS`.

    A mission exported several times is read from the latest folder that has rows for the given table, so a missing
    or empty file in a later export does not discard its readings.
    """

    def __init__(self, study: Study):
        self._config = study.config
        self._loggers = study.delivery("logger_files")
        self._forms = study.delivery("form_files")
        self._problems: list[DataFrame] = []
        self.tables: dict[str, DataFrame] = {}
        run_concurrently(study.spark, self._take_loggers, self._take_forms)

    def drop_stale_forms(self, stored_versions: DataFrame) -> None:
        """Keep only the latest delivered version of each record, dropping it too if a stored version is newer."""
        records = self.tables["form_records"]
        stored = forms.get_latest_versions(
            stored_versions.select(*forms.RECORD_KEY, *forms.VERSION_ORDER)
        )
        delivered = forms.with_export_metadata(records, self._config)
        upserts = stage(
            merges.get_record_upserts(
                stored.withColumn("outcome", F.lit("kept")), delivered
            )
        )
        self._note(
            forms.get_superseded_versions(delivered, upserts), "superseded_record"
        )
        self.tables["form_records"] = upserts.drop(
            "irc", "file_stamp", "file_date", "outcome"
        )

    def report(self, outputs: Outputs) -> None:
        """Write `delivery_problems`: every file (null `row_no`) and record skipped or only partly ingested (`taken`)."""
        outputs.report(
            "delivery_problems",
            reduce(DataFrame.union, self._problems),
            ["file_path", "row_no", "problem"],
        )

    def _take_loggers(self) -> None:
        entries = stage(logger_exports.read_catalog_entries(self._loggers))
        catalogs = stage(logger_exports.deduplicate_catalog_entries(entries))
        self._note(entries.filter("id IS NULL"), "unreadable_id")
        missions = stage(merges.keep_latest_delivery(catalogs, "id"))
        self._note(
            without_partner(
                entries.dropna(subset="id"), missions, ["folder", "row_no"]
            ),
            "superseded_record",
        )

        files = logger_exports.select_study_files(catalogs, self._config)
        lines = stage(
            logger_exports.read_text_lines(
                self._loggers, files.select("file_path", "folder", "mission_id")
            )
        )
        non_empty_files = stage(
            lines.filter("row_no = 1").select("file_path", "folder", "mission_id")
        )
        latest_files = stage(merges.keep_latest_delivery(non_empty_files))
        self._note(
            non_empty_files.join(latest_files, "file_path", "anti"), "superseded_file"
        )
        lines = lines.join(latest_files, "file_path", "semi")
        self._note(lines.filter("surplus_cells != 0"), "ragged_record", taken=True)

        manifest = logger_exports.manifest(self._loggers, catalogs, self._config)
        self._note(manifest.filter("expected AND NOT present"), "missing_file")
        self._note(manifest.filter("expected IS NULL"), "stray_file")
        self._note(manifest.filter("present AND NOT expected"), "other_study")
        files_without_rows = files.join(non_empty_files, "file_path", "anti")
        self._note(
            manifest.filter("present").join(files_without_rows, "file_path", "semi"),
            "empty_file",
        )

        events = stage(logger_exports.read_events(self._loggers))
        latest_events = stage(merges.keep_latest_delivery(events))
        self._note(events.filter("mission_id IS NULL"), "unreadable_id")
        superseded = without_partner(
            events.dropna(subset="mission_id"), latest_events, ["folder", "mission_id"]
        )
        self._note(superseded, "superseded_record")
        self._note(latest_events.filter("bad_cells > 0"), "unreadable_time", taken=True)

        logger_tables = {
            "missions": missions,
            "raw_readings": lines.withColumns(
                {"line_no": F.col("row_no"), "loaded_at": F.current_timestamp()}
            ),
            "device_events": latest_events.withColumnRenamed("mission_id", "mission"),
        }
        self.tables.update(
            {
                name: df.select(*INPUT_COLUMNS[name])
                for name, df in logger_tables.items()
            }
        )

    def _take_forms(self) -> None:
        records = stage(form_exports.read_records(self._forms, self._config))
        union_result = form_exports.union_records(
            records, self._config, keep_blank=False
        )
        self._note(
            self._forms.paths().join(records.filter("row_no = 1"), "file_path", "anti"),
            "empty_file",
        )
        self._note(union_result.left_out, "too_many_columns")
        self._note(records.filter("_blank"), "blank_record")
        self._note(
            records.filter("surplus_cells != 0 AND NOT _blank"),
            "ragged_record",
            taken=True,
        )
        self.tables["form_records"] = union_result.rows

    def _note(self, df: DataFrame, problem: str, taken: bool = False) -> None:
        row_no_expr = "row_no" if "row_no" in df.columns else "bigint(NULL) AS row_no"
        self._problems.append(
            df.selectExpr(
                "file_path", row_no_expr, f"'{problem}' AS problem", f"{taken} AS taken"
            )
        )
