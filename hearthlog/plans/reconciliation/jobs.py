"""Jobs that reconcile forms with recordings and diagnose discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.operators import devices, missions, readings, reconcile
from hearthlog.operators.deployments import DEPLOYMENT_KEY
from hearthlog.plans.study import Study
from hearthlog.sources.outputs import Outputs


def harmonize_device_ids(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split each device id entered in a logger or form into padded ids with their left/right marker."""
    study = Study(spark, data_dir, config)
    raw_ids = study.missions.selectExpr("'logger' AS origin", "dot_id").union(
        study.steps.selectExpr("'form'", "dot_id")
    )
    return missions.harmonize_ids(raw_ids.distinct(), config)


def study_missions(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return recordings that started on or after their site's first install, which excludes practice runs."""
    study = Study(spark, data_dir, config)
    spans = readings.get_recording_spans(
        readings.parse_times(study.table("raw_readings"))
    )
    return study.recordings.join(spans, "mission_id")


def site_source_counts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare per-site counts of downloads reported on forms and recordings received."""
    study = Study(spark, data_dir, config).prepare("index", "deployments")
    return reconcile.count_by_source(study.deployments, study.recordings)


def unlisted_device_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report devices that have recordings but do not appear on any form."""
    study = Study(spark, data_dir, config).prepare("index", "deployments")
    unlisted = reconcile.count_unlisted_device_recordings(
        study.deployments, study.recordings, config
    )
    return Outputs(spark, out_dir).report(
        "unlisted_device_report", unlisted, ["irc", "dot_id"]
    )


def reconcile_canonical(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match deployments to recordings on harmonized device ids and assign a status to every row from both sides."""
    return Study(spark, data_dir, config).reconciled()


def reconcile_strict(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile with the strict rule used for usage metrics: device ids must also match exactly as entered."""
    return Study(spark, data_dir, config).reconciled(strict=True)


def reconciliation_crosstab(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report how many rows are matched, awaiting a download, missing or unlisted at each site."""
    crosstab = reconcile.build_status_crosstab(
        Study(spark, data_dir, config).reconciled(), config
    )
    return (
        Outputs(spark, out_dir)
        .report("reconciliation_crosstab", crosstab, ["status_rank"])
        .orderBy("status_rank")
    )


def download_coverage_counts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cross-tabulate, per site, whether a download was reported and whether a recording was received."""
    return reconcile.compute_download_coverage(
        Study(spark, data_dir, config).reconciled(strict=True)
    )


def attach_missions(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join deployments to their recordings and reading counts, matching on the device id exactly as entered."""
    study = Study(spark, data_dir, config).prepare("index", "deployments")
    reading_counts = study.index.groupBy("mission_id").agg(
        F.sum("n_lines").alias("n_readings")
    )
    return reconcile.attach_missions(
        study.deployments, study.recordings.join(reading_counts, "mission_id")
    ).select(
        *DEPLOYMENT_KEY,
        "mission_id",
        "downloads",
        "start_date",
        "last_date",
        "n_readings"
    )


def deployment_coverage(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute how many days of each deployment have a valid reading in its recordings."""
    study = Study(spark, data_dir, config).prepare("index", "deployments")
    return reconcile.compute_day_coverage(
        study.deployments,
        study.matched_pairs,
        readings.get_daily_time_bounds(study.lines),
    )


def assign_readings_by_window(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each reading to its device's household on that day, regardless of the recording's start date."""
    study = Study(spark, data_dir, config)
    timestamped_lines = readings.parse_times(study.table("raw_readings")).select(
        "mission_id", "line_no", "ts"
    )
    return reconcile.assign_lines_to_deployments(
        timestamped_lines, study.missions, study.deployments, config
    )


def device_double_booking(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find devices that the forms assign to two households for overlapping periods."""
    return devices.find_overlapping_placements(
        devices.get_placements(Study(spark, data_dir, config).deployments, config)
    )


def device_sharing_groups(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find connected components of households that share devices, bounding the impact of a mix-up or faulty logger."""
    return devices.find_sharing_groups(
        devices.get_placements(Study(spark, data_dir, config).deployments, config)
    )


def suggest_mission_matches(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Suggest deployments for unlisted recordings whose id has one typo or whose start is up to three days off."""
    return devices.suggest_matches(Study(spark, data_dir, config).reconciled())


def resolve_mission_matches(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve the suggested matches into a one-to-one assignment, taking the closest matches first."""
    return devices.resolve_matches(suggest_mission_matches(spark, data_dir, config))
