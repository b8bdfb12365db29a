"""Transform field forms into steps, schedules and deployments."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.operators import deployments, forms, visits
from hearthlog.operators.forms import RECORD_KEY, VERSION_ORDER
from hearthlog.plans.study import DEPLOYMENTS_INPUTS, Study
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage


def export_file_metadata(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse the site and export date from the path of every form file, loaded or newly delivered."""
    study = Study(spark, data_dir, config)
    paths = (
        study.table("form_records")
        .select("file_path")
        .union(study.delivery("form_files").paths())
    )
    return forms.with_export_metadata(paths.distinct(), config)


def current_form_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store the latest version of each form record and report the versions it supersedes.

    Exports are cumulative, so most records arrive many times. Returns the source file and row of each latest version.
    """
    versions = Study(spark, data_dir, config).form_versions
    outputs = Outputs(spark, out_dir)
    current = outputs.store("current_form_records", forms.get_latest_versions(versions))
    outputs.report(
        "superseded_form_records",
        forms.get_superseded_versions(versions, current),
        [*RECORD_KEY, *VERSION_ORDER],
    )
    return current.select(*RECORD_KEY, "file_path", "row_no", "file_date", "versions")


def unpivot_form_fields(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Unpivot the non-null device fields of all exports to one row per cell, with its field, slot and form copy."""
    return forms.unpivot_device_fields(
        Study(spark, data_dir, config).table("form_records"),
        ["file_path", "row_no"],
        config,
    )


def pivot_form_slots(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot all exports to one row per device slot, and list the fields whose values conflict between exports."""
    return forms.merge_slot_versions(
        Study(spark, data_dir, config).form_versions, config
    )


def form_record_changes(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the audit trail of the forms: each cell that was filled, edited or cleared between consecutive exports."""
    return forms.diff_record_versions(Study(spark, data_dir, config).form_versions)


def form_field_profile(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile the completeness and validity of each field in the current records, per site."""
    return forms.profile_fields(
        forms.get_latest_versions(Study(spark, data_dir, config).form_versions), config
    )


def tidy_forms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store the log of installs, downloads and stops on the current forms, and report records with multiple versions."""
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    repeated_records = study.step_records.filter("versions > 1").select(
        *RECORD_KEY, "versions"
    )
    outputs.report("repeated_form_records", repeated_records, RECORD_KEY)
    return outputs.store("tidy_forms", forms.build_step_log(study.step_records, config))


def household_visit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """List each household's visits with all values recorded for each device slot and the number of days late.

    Also writes `detailed_steps`: the step log with the visit number and one column per slot field.
    """
    records = stage(Study(spark, data_dir, config).step_records)
    Outputs(spark, out_dir).store(
        "detailed_steps", visits.build_detailed_step_log(records, config)
    )
    return visits.build_visit_log(records, config)


def followup_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report when each household is next due for a download, and which devices are deployed there."""
    schedule = deployments.followup_schedule(
        Study(spark, data_dir, config).steps, config
    )
    return Outputs(spark, out_dir).report(
        "followup_schedule", schedule, ["next_check", "hhid"]
    )


def overdue_devices(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the loggers that the forms show as still deployed past their follow-up date, for teams to recover."""
    study = Study(spark, data_dir, config)
    return deployments.overdue_devices(
        study.numbered_steps, study.form_versions, config
    )


def label_steps(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Correct the step log's device ids, start a new numbered set at each install, and flag where data is expected."""
    return deployments.flag_expected_data(
        Study(spark, data_dir, config).numbered_steps
    ).select(
        *RECORD_KEY,
        "crf_copy",
        "slot",
        "step",
        "crf_date",
        "dot_id",
        "stove",
        "step_date",
        "set_no",
        "expect_data"
    )


def build_deployments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store the deployments: the periods during which one device monitored one stove of a household.

    If `out_dir` is the data folder, the other jobs read this table instead of recomputing it from the forms.
    """
    study = Study(spark, data_dir, config)
    input_version = study.version(DEPLOYMENTS_INPUTS)
    deployments_df = deployments.summarize_deployments(study.numbered_steps)
    return (
        Outputs(spark, out_dir)
        .table("build_deployments")
        .write(deployments_df, tag=input_version)
    )


def step_sequence_audit(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check that each device's steps follow the order install, download, stop, with consistent dates and one stove."""
    return deployments.audit_sequences(Study(spark, data_dir, config).numbered_steps)


def id_correction_audit(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize each manual id correction's usage, to find rules that are unused, shadowed or match several households."""
    study = Study(spark, data_dir, config)
    return deployments.summarize_correction_usage(
        forms.build_step_log(study.step_records, config), study.table("id_corrections")
    )
