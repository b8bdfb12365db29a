"""Jobs that validate and analyse the temperature time series."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.operators import clocks, events, quality, readings, screening, signals
from hearthlog.plans.study import Study
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage


def mission_quality_profile(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile each recording: invalid lines, duplicates, clock jumps, out-of-range values and sampling interval."""
    return quality.profile(Study(spark, data_dir, config).lines, config)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 minutes in which an active logger produced no valid reading."""
    return quality.find_gaps(Study(spark, data_dir).lines)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least one hour in which a sensor reported a constant temperature."""
    return quality.find_stuck_runs(Study(spark, data_dir).readings)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single readings that jump more than 100 degrees from both neighbours, and propose a replacement."""
    return quality.find_spikes(Study(spark, data_dir).readings)


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully or partially duplicated recordings uploaded under different mission ids."""
    return quality.duplicate_recordings(Study(spark, data_dir).readings)


def repair_clock_resets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all lines, correcting timestamps after a clock reset to the year 2000 and preserving the originals."""
    return Outputs(spark, out_dir).store(
        "repair_clock_resets", clocks.repair_resets(Study(spark, data_dir).lines)
    )


def recover_reading_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Recover unparseable timestamps from fallback formats or adjacent lines, and write the affected lines."""
    recovered = clocks.recover_timestamps(
        Study(spark, data_dir).lines, config.time_spellings
    )
    return Outputs(spark, out_dir).store("recover_reading_times", recovered)


def screen_study_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Repair clock resets, replace spikes, and quarantine stuck, out-of-range and duplicate-upload readings.

    Valid readings are written to `accepted_readings`, and the rest to `quarantined_readings` with a rejection reason.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    screened = stage(screening.screen_readings(study.lines, study.missions))
    outputs.store("accepted_readings", screened.filter("clean_c IS NOT NULL"))
    outputs.store("quarantined_readings", screened.filter("clean_c IS NULL"))
    return screened


def device_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report each physical logger's fault rates across all recordings and studies to identify devices to retire."""
    study = Study(spark, data_dir, config)
    fault_rates = screening.device_health(study.lines, study.table("missions"), config)
    return Outputs(spark, out_dir).report("device_health", fault_rates, ["dot_id"])


def event_quality_audit(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag cooking events that distort usage: duplicate, open-ended, reversed, overlapping or outside the recording."""
    study = Study(spark, data_dir, config)
    return events.audit_events(
        study.events,
        study.table("missions"),
        readings.get_recording_spans(readings.filter_valid_lines(study.lines)),
    )


def event_temperature_features(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute temperature curve features for each cooking event."""
    study = Study(spark, data_dir, config)
    return events.compute_temperature_features(study.events, study.readings, config)


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all recordings to a common five-minute grid, filling gaps of up to 30 minutes."""
    return signals.resample(Study(spark, data_dir).readings_ahead(signals.MAX_GAP))


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's 30-minute rolling mean and its rise above the trailing 24-hour minimum."""
    return signals.rolling_baseline(Study(spark, data_dir).readings)


def detect_heat_events(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Detect stove use from temperature alone using hysteresis: on above `config.guide_c`, off below 40 degrees."""
    return signals.find_heat_events(
        Study(spark, data_dir, config).readings, config.guide_c
    )


def untagged_heat_events(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find heat events that overlap no tagged cooking event.

    These may be meals missing from the usage metrics, sun exposure or sensor faults.
    """
    study = Study(spark, data_dir, config)
    return events.find_untagged_events(
        stage(signals.find_heat_events(study.readings, config.guide_c)),
        study.covered_ranges,
    )


def mission_heat_thresholds(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute an adaptive threshold for each recording that separates its idle and hot temperatures."""
    return signals.compute_heat_thresholds(
        Study(spark, data_dir, config).readings, config.guide_c
    )


def fit_cooling_rates(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the stove's post-cooking cooling rate for each recording."""
    study = Study(spark, data_dir, config)
    return signals.cooling_rates(study.readings, study.covered_ranges)
