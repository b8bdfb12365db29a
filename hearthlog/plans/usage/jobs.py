"""Jobs that compute household cooking metrics by stove type."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.operators import estimates, events, observed, usage
from hearthlog.plans.study import Study
from hearthlog.session import run_concurrently
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage


def mission_event_totals(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each recording's cooking event count and total hours, using the events as tagged."""
    return events.mission_totals(Study(spark, data_dir, config).events)


def household_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write monitored days, cooking events and cooking hours per household and stove type."""
    return Outputs(spark, out_dir).store(
        "household_usage", Study(spark, data_dir, config).household_usage
    )


def site_usage(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the study's primary metric: cooking hours per monitored day, by site and stove type."""
    return usage.aggregate_by_site(Study(spark, data_dir, config).household_usage)


def usage_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report the four published usage metrics side by side for every site and stove type."""
    report = usage.report(site_usage(spark, data_dir, config), config)
    return Outputs(spark, out_dir).report("usage_report", report, ["metric_no"])


def usage_sensitivity(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run a sensitivity analysis of the primary metric by successively dropping its calculation conventions."""
    study = Study(spark, data_dir, config)
    sessions = events.merge_sessions(study.events).withColumnsRenamed(
        {"session_start": "start_time", "session_end": "stop_time"}
    )
    inputs = (
        study.reconciled(strict=True),
        study.reconciled(),
        *map(events.mission_totals, (study.events, sessions)),
    )
    return usage.compute_sensitivity(
        *run_concurrently(spark, *(partial(stage, df) for df in inputs)), config
    )


def usage_confidence_interval(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bootstrap a 95% confidence interval for cooking hours per monitored day by resampling households."""
    return estimates.bootstrap_usage_intervals(
        Study(spark, data_dir, config).household_usage
    )


def merge_cooking_events(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge each recording's overlapping or contiguous cooking events into sessions."""
    return events.merge_sessions(Study(spark, data_dir, config).events)


def daily_household_cooking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write cooking hours per household, stove type and local day with readings, including days without cooking."""
    return Outputs(spark, out_dir).store(
        "daily_household_cooking", Study(spark, data_dir, config).daily_cooking
    )


def observed_usage_rollup(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up cooking hours per observed day by site, stove type and month, with subtotals and a grand total."""
    return observed.rollup(Study(spark, data_dir, config).daily_cooking)


def stove_stacking(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each household's days on gas, on traditional stoves and on both, and find its longest gas-only streak."""
    return observed.summarize_stove_stacking(
        Study(spark, data_dir, config).daily_cooking
    )


def simultaneous_stove_use(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find periods in which a household used gas and traditional stoves simultaneously."""
    study = Study(spark, data_dir, config)
    return observed.find_simultaneous_use(study.serving_missions, study.events)


def rolling_usage_trend(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each site's cooking hours per observed day over a trailing window of `config.followup_days` days."""
    return observed.compute_rolling_trend(
        Study(spark, data_dir, config).daily_cooking, config.followup_days
    )


def top_traditional_users(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the top ten households per site by traditional stove usage, among those that also have gas."""
    return observed.rank_traditional_users(Study(spark, data_dir, config).daily_cooking)


def approx_monitored_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimate distinct devices and device-hours per site and month, and totals from the stored monthly sketches."""
    study = Study(spark, data_dir, config)
    sketches = Outputs(spark, out_dir).store(
        "monitoring_sketches",
        estimates.build_effort_sketches(study.lines, study.missions),
    )
    return estimates.estimate_effort_totals(sketches)
