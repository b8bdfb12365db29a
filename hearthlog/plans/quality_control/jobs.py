"""Pipeline that builds all standard outputs of a study."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.operators import deployments, forms, panels, reconcile, usage
from hearthlog.operators.form_layout import required_columns
from hearthlog.plans.study import DEPLOYMENTS_INPUTS, Study
from hearthlog.session import run_concurrently
from hearthlog.sources.inputs import require_columns
from hearthlog.sources.outputs import Outputs

_LOGGER_INPUTS = ("missions", "raw_readings")
_RECONCILIATION_INPUTS = (*_LOGGER_INPUTS, *DEPLOYMENTS_INPUTS)
INPUTS = (*_RECONCILIATION_INPUTS, "device_events")


@dataclass(frozen=True)
class OutputSpec:
    """Input dependencies and storage layout of an output. Setting `csv_order` marks it as a CSV report."""

    inputs: Sequence[str]
    csv_order: Sequence[str] = ()
    partition_by: Sequence[str] = ()


# Each output contains the result of the job with the same name.
OUTPUTS = {
    "load_readings": OutputSpec(_LOGGER_INPUTS),
    "tidy_forms": OutputSpec(["form_records"]),
    "followup_schedule": OutputSpec(["form_records"], csv_order=["next_check", "hhid"]),
    "build_deployments": OutputSpec(DEPLOYMENTS_INPUTS),
    "site_source_counts": OutputSpec(_RECONCILIATION_INPUTS, csv_order=["irc"]),
    "unlisted_device_report": OutputSpec(
        _RECONCILIATION_INPUTS, csv_order=["irc", "dot_id"]
    ),
    "reconciliation_crosstab": OutputSpec(
        _RECONCILIATION_INPUTS, csv_order=["status_rank"]
    ),
    "download_coverage_counts": OutputSpec(
        _RECONCILIATION_INPUTS, csv_order=["irc", "has_downloads", "mission_missing"]
    ),
    "household_usage": OutputSpec(INPUTS),
    "usage_report": OutputSpec(INPUTS, csv_order=["metric_no"]),
    "label_readings": OutputSpec(INPUTS),
    "panel_series": OutputSpec(INPUTS, partition_by=panels.PANEL_PARTITION_COLUMNS),
}


def quality_control_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write a study's twelve standard outputs, from parsed readings to dashboard panels, and return their row counts.

    Each output is tagged with a fingerprint of its input files and the configuration. Up-to-date outputs are read
    instead of rebuilt, so an interrupted run resumes where it stopped and new forms do not reload the readings.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    # Fingerprint the inputs before listing them, so that the next run detects any file that arrives during this one.
    study.version(INPUTS)
    for name in INPUTS:
        study.table(name)
    require_columns(
        study.table("form_records"), required_columns(config), "form_records"
    )
    run = _PipelineRun(study, outputs)
    if not run.is_finished():
        run_concurrently(
            spark, run.store_forms, lambda: study.prepare("index", "covered_ranges")
        )
        run_concurrently(
            spark, run.store_readings, run.store_reconciliation, run.store_usage
        )
    return outputs.row_counts(OUTPUTS)


@dataclass(frozen=True)
class _PipelineRun:
    """Steps of a pipeline run. Downstream steps read the outputs written by upstream steps."""

    study: Study
    outputs: Outputs

    def is_finished(self) -> bool:
        return all(self.outputs.table(name).is_at(self._tag(name)) for name in OUTPUTS)

    def store_forms(self) -> None:
        study = self.study
        study.steps = self._keep(
            "tidy_forms", lambda: forms.build_step_log(study.step_records, study.config)
        )
        study.deployments = self._keep(
            "build_deployments",
            lambda: deployments.summarize_deployments(study.numbered_steps),
        )

    def store_readings(self) -> None:
        loaded = self._keep("load_readings", lambda: self.study.study_lines)
        # Only the study's own lines are labelled, so reuse the stored ones to avoid parsing them again.
        self.study.lines = loaded.select("mission_id", "line_no", "ts", "temp_c")
        labelled = self._keep("label_readings", lambda: self.study.labelled_readings)
        self._keep(
            "panel_series", lambda: self.study.panel_points(labelled, arranged=True)
        )

    def store_reconciliation(self) -> None:
        study, config = self.study, self.study.config
        self._keep(
            "site_source_counts",
            lambda: reconcile.count_by_source(study.deployments, study.recordings),
        )
        self._keep(
            "unlisted_device_report",
            lambda: reconcile.count_unlisted_device_recordings(
                study.deployments, study.recordings, config
            ),
        )
        self._keep(
            "reconciliation_crosstab",
            lambda: reconcile.build_status_crosstab(study.reconciled(), config),
        )
        self._keep(
            "download_coverage_counts",
            lambda: reconcile.compute_download_coverage(study.reconciled(strict=True)),
        )

    def store_usage(self) -> None:
        study, config = self.study, self.study.config
        self._keep(
            "followup_schedule",
            lambda: deployments.followup_schedule(study.steps, config),
        )
        household_usage = self._keep("household_usage", lambda: study.household_usage)
        self._keep(
            "usage_report",
            lambda: usage.report(usage.aggregate_by_site(household_usage), config),
        )

    def _tag(self, name: str) -> str:
        uses_site_clocks = (
            name == "panel_series" and self.study.config.panels_use_site_clocks
        )
        return self.study.version(
            [*OUTPUTS[name].inputs, *(["site_clocks"] if uses_site_clocks else [])]
        )

    def _keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = self.outputs.table(name)
        spec = OUTPUTS[name]
        tag = self._tag(name)
        return (
            table.read()
            if table.is_at(tag)
            else table.write(build(), spec.partition_by, spec.csv_order, tag)
        )
