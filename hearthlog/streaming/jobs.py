"""Streaming jobs. Each streams `<table>.parquet` from the data directory and returns the table that it maintains.

Rerunning a job with the same `out_dir` resumes from its checkpoint and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import HOUR, elapsed
from hearthlog.operators import events, forms, readings
from hearthlog.plans.study import Study
from hearthlog.sources.outputs import Outputs
from hearthlog.streaming import updates
from hearthlog.streaming.runner import AVAILABLE_NOW, BatchUpdate, Pace, run


def stream_load_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse incoming lines, enrich them with site and device, and store the deduplicated readings.

    Unparseable lines and lines from missions outside the study are quarantined with their raw text.
    """
    lines = readings.parse_lines(
        pace.follow(spark, data_dir, "raw_readings").drop("loaded_at")
    )

    def process_batch(batch: DataFrame, outputs: Outputs, tag: str) -> None:
        study = Study(batch.sparkSession, data_dir, config)
        updates.append_new_readings(
            batch, outputs, tag, study.table("missions"), study.missions
        )

    return _run_table_stream(
        "stream_load_readings", lines, process_batch, out_dir, pace
    )


def stream_temperature_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly temperature statistics per mission. Late lines count toward their event-time window."""
    lines = _stream_timestamped_lines(spark, data_dir, pace).drop("line_no")
    process_batch = partial(updates.merge_hourly_windows, hot_above=config.guide_c)
    windows = _run_table_stream(
        "stream_temperature_windows", lines, process_batch, out_dir, pace
    )
    return windows.withColumn("mean_temp", F.try_divide("sum_temp", "n_valid")).drop(
        "sum_temp"
    )


def stream_heat_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Group lines above the `guide_c` threshold into stove-use sessions. A late line may extend one or merge two."""
    hot_lines = _stream_timestamped_lines(spark, data_dir, pace).filter(
        F.col("temp_c") > config.guide_c
    )
    return _run_table_stream(
        "stream_heat_sessions", hot_lines, updates.merge_heat_sessions, out_dir, pace
    )


def stream_cooking_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming lines to the cooking events whose time range contains them, regardless of arrival order."""
    cooking_events = events.filter_cooking_events(
        pace.follow(spark, data_dir, "device_events"), config
    )
    lines = pace.follow(spark, data_dir, "raw_readings").drop("loaded_at")
    lines_and_events = lines.unionByName(cooking_events, allowMissingColumns=True)
    return _run_table_stream(
        "stream_cooking_readings",
        lines_and_events,
        updates.append_cooking_pairs,
        out_dir,
        pace,
    )


def stream_mission_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a status row per mission with its latest valid reading, last upload time and maximum delay.

    The state is only one small row per mission, so this job can use Spark's stateful streaming aggregation.
    """
    valid_filter = "FILTER (WHERE problem IS NULL)"
    status = (
        readings.parse_lines(pace.follow(spark, data_dir, "raw_readings"))
        .withColumn("delay", elapsed("ts", "loaded_at", HOUR))
        .groupBy("mission_id")
        .agg(
            *named_aggregates(
                n_lines="count(*)",
                n_unreadable="count(problem)",
                last_ts=f"max(ts) {valid_filter}",
                last_temp=f"max_by(temp_c, struct(ts, line_no)) {valid_filter}",
                last_loaded_at="max(loaded_at)",
                max_delay_hours=f"max(delay) {valid_filter}",
            )
        )
    )
    return _run_table_stream(
        "stream_mission_status",
        status,
        updates.upsert_mission_status,
        out_dir,
        pace,
        "update",
    )


def stream_followup_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the follow-up schedule as form exports arrive and revise or retract earlier entries."""
    versions = forms.select_step_columns(
        forms.with_export_metadata(
            pace.follow(spark, data_dir, "form_records"), config
        ),
        config,
    )
    return _run_table_stream(
        "stream_followup_schedule",
        versions,
        partial(updates.update_schedule, config=config),
        out_dir,
        pace,
    )


def stream_site_cooking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-site totals of deduplicated cooking events over seven-day sliding windows."""
    cooking_events = events.filter_valid_events(
        events.filter_cooking_events(
            pace.follow(spark, data_dir, "device_events"), config
        )
    )

    def process_batch(batch: DataFrame, outputs: Outputs, tag: str) -> None:
        sites = Study(batch.sparkSession, data_dir, config).missions.select(
            "mission_id", "irc"
        )
        updates.update_weekly_totals(batch.join(sites, "mission_id"), outputs, tag)

    return _run_table_stream(
        "stream_site_cooking", cooking_events, process_batch, out_dir, pace
    )


def _stream_timestamped_lines(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    return updates.parse_timestamped_lines(pace.follow(spark, data_dir, "raw_readings"))


def _run_table_stream(
    name: str,
    stream: DataFrame,
    process_batch: BatchUpdate,
    out_dir: str | None,
    pace: Pace,
    output_mode: str = "append",
) -> DataFrame:
    outputs = Outputs(stream.sparkSession, out_dir)
    run(stream, name, outputs, process_batch, pace, output_mode)
    return updates.get_result_table(outputs, name).read()
