"""Transformations for tagged events.

Except in `filter_cooking_events`, `events` has the columns `mission_id`, `start_time` and `stop_time`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import null_if_incomplete, named_aggregates
from hearthlog.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    elapsed,
    period_index,
    total_hours,
)
from hearthlog.operators import intervals, series
from hearthlog.operators.ordering import explode_range, repartition_for_explode
from hearthlog.sources.scratch import stage

EVENT_KEY = ["mission_id", "start_time", "stop_time"]

_BIN_SECONDS = 15 * MINUTE


def filter_cooking_events(
    device_events: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the events tagged as cooking, including duplicates."""
    return device_events.filter(F.col("event_kind") == config.cooking_kind).selectExpr(
        "mission AS mission_id", "start_time", "stop_time"
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null mission id and a positive duration."""
    return events.filter("mission_id IS NOT NULL AND start_time < stop_time")


def mission_totals(events: DataFrame) -> DataFrame:
    """Count events and sum their hours per mission, without deduplicating. Hours are null if any is open-ended."""
    hours = null_if_incomplete(
        total_hours("start_time", "stop_time"), "start_time", "stop_time"
    )
    return events.groupBy("mission_id").agg(
        F.count("*").alias("cooking_events"), hours.alias("cooking_hours")
    )


def to_minute_ranges(events: DataFrame) -> DataFrame:
    """Split each event into one inclusive range from `first_minute` to `last_minute` per clock `hour`.

    Start and stop may be in either order. An event with only one endpoint covers that single minute.
    """
    endpoints = [period_index(name, MINUTE) for name in ("start_time", "stop_time")]
    event_ranges = events.withColumns(
        {"first_minute": F.least(*endpoints), "last_minute": F.greatest(*endpoints)}
    )
    hourly_ranges = explode_range(
        event_ranges,
        F.expr("floor(first_minute / 60)"),
        F.expr("floor(last_minute / 60)"),
        "hour",
    )
    return hourly_ranges.withColumns(
        {
            "first_minute": F.expr("greatest(first_minute, hour * 60)"),
            "last_minute": F.expr("least(last_minute, hour * 60 + 59)"),
        }
    )


def expand_minutes(events: DataFrame) -> DataFrame:
    """Explode each event into one row per clock minute that it overlaps."""
    return (
        repartition_for_explode(to_minute_ranges(events), "mission_id", "hour")
        .selectExpr(
            "mission_id", "explode(sequence(first_minute, last_minute)) AS minute"
        )
        .selectExpr("mission_id", "timestamp_seconds(minute * 60) AS minute_ts")
    )


def covered_ranges(events: DataFrame) -> DataFrame:
    """Split the output of `to_minute_ranges` into disjoint ranges, counting the events that cover each as `n_events`.

    However the events overlap, a reading matches at most one range, out of at most 60 candidates for its hour.
    """
    deltas = (
        to_minute_ranges(events.filter("mission_id IS NOT NULL"))
        .selectExpr(
            "mission_id",
            "hour",
            "stack(2, first_minute, 1, last_minute + 1, -1) AS (first_minute, change)",
        )
        .groupBy("mission_id", "hour", "first_minute")
        .agg(F.sum("change").alias("change"))
    )
    hour_window = Window.partitionBy("mission_id", "hour").orderBy("first_minute")
    return deltas.select(
        "mission_id",
        "hour",
        "first_minute",
        (F.lead("first_minute").over(hour_window) - 1).alias("last_minute"),
        F.sum("change").over(hour_window).alias("n_events"),
    ).filter("n_events > 0")


def join_minute_ranges(
    lines: DataFrame, ranges: DataFrame, how: str = "inner", ts_column: str = "ts"
) -> DataFrame:
    """Join lines to the minute ranges that contain their timestamp, using an equi-join on mission and hour."""
    # Lines with a null timestamp never match. Salt their join key with the line number to avoid skew.
    null_key_salt = F.col("line_no") if "line_no" in lines.columns else F.lit(None)
    condition = (
        F.expr("mission_id = _range_mission")
        & (F.coalesce(period_index(ts_column, HOUR), null_key_salt) == F.col("hour"))
        & period_index(ts_column, MINUTE).between(
            F.col("first_minute"), F.col("last_minute")
        )
    )
    return lines.join(
        ranges.withColumnRenamed("mission_id", "_range_mission"), condition, how
    ).drop("_range_mission", "hour", "first_minute", "last_minute")


def merge_sessions(events: DataFrame) -> DataFrame:
    """Merge each mission's overlapping or adjacent events into sessions to avoid double-counting time."""
    distinct_events = (
        filter_valid_events(events)
        .groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("n_events"))
    )
    return intervals.merge_intervals(
        distinct_events, ["mission_id"], {"n_events": F.sum}
    ).select(
        "mission_id",
        F.col("start_time").alias("session_start"),
        F.col("stop_time").alias("session_end"),
        "n_events",
        elapsed("start_time", "stop_time", HOUR).alias("session_hours"),
    )


def find_untagged_events(heat_events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find the heat events (`event_start` to `event_end`) that do not overlap any minute covered by `ranges`."""
    heat_intervals = heat_events.selectExpr(
        "mission_id", "event_start AS start_time", "event_end AS stop_time"
    )
    tagged_ranges = ranges.selectExpr(
        "mission_id", "hour", "first_minute AS tagged_from", "last_minute AS tagged_to"
    )
    tagged_events = (
        to_minute_ranges(heat_intervals)
        .join(tagged_ranges, ["mission_id", "hour"])
        .filter("first_minute <= tagged_to AND tagged_from <= last_minute")
        .selectExpr("mission_id", "start_time AS event_start")
    )
    return heat_events.join(tagged_events, tagged_events.columns, "anti")


def audit_events(
    events: DataFrame, catalog: DataFrame, recording_spans: DataFrame
) -> DataFrame:
    """Deduplicate events, count their `copies`, and flag data quality issues that could distort usage metrics."""
    distinct_events = events.groupBy(*EVENT_KEY).agg(F.count("*").alias("copies"))
    is_outside_sql = "first_ts IS NULL OR least(start_time, stop_time) < first_ts OR greatest(start_time, stop_time) > last_ts"
    return (
        distinct_events.join(
            _find_overlapping_events(distinct_events), EVENT_KEY, "left"
        )
        .join(
            catalog.selectExpr("id AS mission_id", "true AS catalogued"),
            "mission_id",
            "left",
        )
        .join(
            stage(recording_spans.select("mission_id", "first_ts", "last_ts")),
            "mission_id",
            "left",
        )
        .selectExpr(
            *EVENT_KEY,
            "copies",
            "start_time IS NULL OR stop_time IS NULL AS open_ended",
            "(stop_time < start_time) IS TRUE AS reversed",
            "catalogued IS NULL AS unknown_mission",
            f"({is_outside_sql}) IS TRUE AS outside_recording",
            "overlapping IS TRUE AS overlapping",
        )
    )


def _find_overlapping_events(distinct_events: DataFrame) -> DataFrame:
    # Sorted by start time, an event overlaps another if and only if it starts before an earlier event stops or stops
    # after the next event starts.
    partition_keys = ["mission_id", "day"]
    segments = intervals.split_at_midnight(
        filter_valid_events(distinct_events).withColumn("event", F.struct(*EVENT_KEY))
    )
    overlaps_previous = intervals.max_previous_stop(partition_keys) > F.col(
        "start_time"
    )
    overlaps_next = F.lead("start_time").over(
        intervals.window_by_start(partition_keys)
    ) < F.col("stop_time")
    return (
        segments.select(
            "event.*", (overlaps_previous | overlaps_next).alias("overlapping")
        )
        .filter("overlapping")
        .distinct()
    )


def compute_temperature_features(
    events: DataFrame, readings: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute temperature features for each distinct event from the readings between its start and stop, inclusive.

    Events are split into segments along 15-minute bins, and readings are aggregated once per distinct segment.
    Overlapping events share all but their first and last segments, so the cost does not multiply with overlap depth.
    Segments are repartitioned by slice to co-locate them with the readings.
    """
    bin_micros = _BIN_SECONDS * MICROS_PER_SECOND
    segment_key = ["mission_id", "tile", "piece_start", "piece_stop"]
    distinct_events = events.filter(
        "mission_id IS NOT NULL AND start_time <= stop_time"
    ).distinct()
    binned_events = explode_range(
        distinct_events,
        period_index("start_time", _BIN_SECONDS),
        period_index("stop_time", _BIN_SECONDS),
        "tile",
    )
    segments = binned_events.selectExpr(
        "*",
        f"greatest(start_time, timestamp_micros(tile * {bin_micros})) AS piece_start",
        f"least(stop_time, timestamp_micros((tile + 1) * {bin_micros} - 1)) AS piece_stop",
    )
    segments_by_slice = (
        segments.withColumn("slice", period_index("piece_start", series.SLICE_SECONDS))
        .repartition(*series.SLICE_KEY)
        .groupBy(*series.SLICE_KEY, "tile")
        .agg(*named_aggregates(pieces="collect_set(struct(piece_start, piece_stop))"))
        .groupBy(*series.SLICE_KEY)
        .agg(
            *named_aggregates(
                by_tile="map_from_entries(collect_list(struct(tile, pieces)))"
            )
        )
    )
    segment_stats = (
        series.with_slice(readings)
        .join(segments_by_slice.hint("merge"), series.SLICE_KEY)
        .withColumn("tile", period_index("ts", _BIN_SECONDS))
        .selectExpr(
            *series.SLICE_KEY,
            "tile",
            "ts",
            "temp_c",
            "inline(try_element_at(by_tile, tile))",
        )
        .filter("ts BETWEEN piece_start AND piece_stop")
        .groupBy("slice", *segment_key)
        .agg(
            *named_aggregates(
                n="count(*)",
                hot=f"count_if(temp_c > {config.guide_c}D)",
                total="sum(temp_c)",
                first_temp="min_by(temp_c, ts)",
                peak="min(struct(-temp_c AS depth, ts))",
            )
        )
    )
    return (
        segments.join(segment_stats, segment_key, "left")
        .groupBy(*EVENT_KEY)
        .agg(
            *named_aggregates(
                n_readings="zeroifnull(sum(n))",
                n_hot="zeroifnull(sum(hot))",
                mean_temp="sum(total) / sum(n)",
                peak_temp="-min(peak).depth",
            ),
            elapsed("start_time", F.expr("min(peak).ts"), MINUTE).alias(
                "minutes_to_peak"
            ),
            *named_aggregates(
                rise_c="-min(peak).depth - min_by(first_temp, tile) FILTER (WHERE n > 0)"
            ),
        )
    )
