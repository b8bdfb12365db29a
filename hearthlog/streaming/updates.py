"""Micro-batch handlers that update the output tables. The results do not depend on batch order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.config import StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    elapsed,
    floor_time,
    period_index,
    add_minutes,
    total_hours,
    utc_date,
)
from hearthlog.operators import deployments, events, forms, intervals, readings, series
from hearthlog.operators.events import EVENT_KEY
from hearthlog.operators.joins import semi_join_on
from hearthlog.operators.signals import MAX_GAP
from hearthlog.sources.dated_tables import DatePartitionedTable
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage
from hearthlog.sources.tables import Table

# Schemas of the tables maintained by the streaming jobs.
SCHEMAS = {
    "stream_load_readings": "mission_id long, ts timestamp, temp_c double, irc string, dot_id string",
    "stream_temperature_windows": "mission_id long, window_start timestamp, n_lines long, n_valid long, n_hot long,"
    " min_temp double, max_temp double, sum_temp double",
    "stream_heat_sessions": "mission_id long, session_start timestamp, session_end timestamp, n_lines long,"
    " peak_temp double",
    "stream_cooking_readings": "mission_id long, line_no long, ts timestamp, temp_c double, start_time timestamp,"
    " stop_time timestamp",
    "stream_mission_status": "mission_id long, n_lines long, n_unreadable long, last_ts timestamp, last_temp double,"
    " last_loaded_at timestamp, max_delay_hours double",
    "stream_followup_schedule": "hhid string, first_visit date, most_recent date, next_check date,"
    " active_devices long, device_list string",
    "stream_site_cooking": "irc string, window_start date, cooking_events long, n_missions long, cooking_hours double",
    "paired_lines": "mission_id long, line_no long, ts timestamp, temp_c double",
    "paired_events": "mission_id long, start_time timestamp, stop_time timestamp",
    "counted_events": "mission_id long, start_time timestamp, stop_time timestamp, irc string",
}

# Tables that grow with the readings or events are partitioned by a date derived from a timestamp or interval bounds.
_PARTITION_DATE_COLUMNS = {
    "stream_load_readings": ["ts"],
    "stream_temperature_windows": ["window_start"],
    "stream_heat_sessions": ["session_start", "session_end"],
    "stream_cooking_readings": ["ts"],
    "paired_lines": ["ts"],
    "paired_events": ["start_time", "stop_time"],
    "counted_events": ["start_time"],
}

_WINDOW_DAYS = 7


def get_result_table(outputs: Outputs, name: str) -> Table | DatePartitionedTable:
    """Return one of the tables in `SCHEMAS`. It reads as empty until its first batch is written."""
    if name not in _PARTITION_DATE_COLUMNS:
        return outputs.table(name, SCHEMAS[name])
    return outputs.dated_table(
        name,
        SCHEMAS[name],
        _partition_date(*_PARTITION_DATE_COLUMNS[name]),
        ["mission_id", *_PARTITION_DATE_COLUMNS[name]],
    )


def _partition_date(start_col: str, end_col: str | None = None) -> Column:
    """Return an interval's earliest date. The rare intervals longer than a day get null, so every batch reads them."""
    earliest, latest = (
        func(start_col, end_col or start_col) for func in (F.least, F.greatest)
    )
    return F.when(elapsed(earliest, latest) <= DAY, utc_date(earliest))


def parse_timestamped_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse raw lines and keep those with a valid timestamp."""
    return (
        readings.parse_lines(raw_lines)
        .filter("ts IS NOT NULL")
        .select("mission_id", "line_no", "ts", "temp_c")
    )


def append_new_readings(
    lines: DataFrame,
    outputs: Outputs,
    tag: str,
    catalog: DataFrame,
    missions: DataFrame,
) -> None:
    """Append new readings for `missions`, and quarantine unparseable lines and lines from other missions."""
    key_cols = ["mission_id", "ts", "temp_c"]
    mission_lookup = catalog.selectExpr("id AS mission_id", "true AS catalogued").join(
        missions.select("mission_id", "irc", "dot_id"), "mission_id", "left"
    )
    problem_expr = "CASE WHEN catalogued IS NULL THEN 'unknown_mission' WHEN irc IS NULL THEN 'other_study' ELSE problem END"
    validated = lines.join(stage(mission_lookup), "mission_id", "left").withColumn(
        "problem", F.expr(problem_expr)
    )
    lines = stage(readings.nullify_valid_raw_text(validated))
    rejected = lines.filter("problem IS NOT NULL").select(
        "mission_id", "line_no", "ts_text", "value_text", "problem"
    )
    outputs.table("quarantined_lines").append(rejected, tag)
    accepted = series.repartition_by_mission_slice(
        lines.filter("problem IS NULL").select(*key_cols, "irc", "dot_id")
    )
    _insert_new_rows(
        get_result_table(outputs, "stream_load_readings"), accepted, key_cols, tag
    )


def merge_hourly_windows(
    lines: DataFrame, outputs: Outputs, tag: str, hot_above: float
) -> None:
    """Merge the batch's hourly count, min, max and sum aggregates into the existing rows for the same windows."""
    key_cols = ["mission_id", "window_start"]
    table = get_result_table(outputs, "stream_temperature_windows")
    windows = lines.groupBy(
        "mission_id", floor_time("ts", HOUR).alias("window_start")
    ).agg(
        *named_aggregates(
            n_lines="count(*)",
            n_valid="count(temp_c)",
            n_hot=f"count_if(temp_c > {hot_above}D)",
            min_temp="min(temp_c)",
            max_temp="max(temp_c)",
            sum_temp="sum(temp_c)",
        )
    )
    if table.exists():
        incoming = stage(windows)
        windows = (
            incoming.unionByName(semi_join_on(table.near(incoming), incoming, key_cols))
            .groupBy(*key_cols)
            .agg(
                *named_aggregates(
                    **{name: f"sum({name})" for name in ("n_lines", "n_valid", "n_hot")}
                ),
                *named_aggregates(
                    min_temp="min(min_temp)",
                    max_temp="max(max_temp)",
                    sum_temp="sum(sum_temp)",
                ),
            )
        )
    table.upsert(windows, key_cols, tag=tag)


def merge_heat_sessions(hot_lines: DataFrame, outputs: Outputs, tag: str) -> None:
    """Merge the batch's hot lines into their missions' existing sessions in nearby date partitions."""
    table = get_result_table(outputs, "stream_heat_sessions")
    # Lines in the same `MAX_GAP` time bucket always share a session, so they can be pre-aggregated before any shuffle.
    sessions = (
        hot_lines.groupBy("mission_id", period_index("ts", MAX_GAP).alias("period"))
        .agg(
            *named_aggregates(
                session_start="min(ts)",
                session_end="max(ts)",
                n_lines="count(*)",
                peak_temp="max(temp_c)",
            )
        )
        .drop("period")
    )
    incoming = stage(sessions)
    existing = stage(
        semi_join_on(table.near(incoming, before=2, after=1), incoming, ["mission_id"])
    )
    gap_minutes = MAX_GAP // MINUTE
    padded = incoming.unionByName(existing).withColumns(
        {
            "start_time": F.col("session_start"),
            "stop_time": add_minutes("session_end", gap_minutes),
        }
    )
    merged = intervals.merge_intervals(
        padded, ["mission_id"], {"n_lines": F.sum, "peak_temp": F.max}
    ).select(
        "mission_id",
        F.col("start_time").alias("session_start"),
        add_minutes("stop_time", -gap_minutes).alias("session_end"),
        "n_lines",
        "peak_temp",
    )
    merged = stage(merged)
    table.upsert(
        merged.subtract(existing),
        ["mission_id", "session_start"],
        existing.subtract(merged),
        tag,
    )


def append_cooking_pairs(arrivals: DataFrame, outputs: Outputs, tag: str) -> None:
    """Range-join lines to events and append the matches. `arrivals` holds both; rows with a `line_no` are raw lines.

    New lines are joined to all events so far, and new events to previous lines, so each pair is emitted exactly once.
    """
    pairs_table = get_result_table(outputs, "stream_cooking_readings")
    lines_table = get_result_table(outputs, "paired_lines")
    events_table = get_result_table(outputs, "paired_events")
    new_lines = lines_table.append(
        parse_timestamped_lines(arrivals.filter("line_no IS NOT NULL")), tag
    )
    new_events = events_table.append(
        arrivals.filter("line_no IS NULL").select(*EVENT_KEY), tag
    )

    all_ranges = stage(
        events.to_minute_ranges(events_table.near(new_lines, utc_date("ts"), before=1))
    )
    new_ranges = stage(events.to_minute_ranges(new_events))
    previous_lines = lines_table.near(
        new_ranges, utc_date(F.timestamp_seconds(F.col("hour") * HOUR)), without=tag
    )
    matches = events.join_minute_ranges(new_lines, all_ranges).union(
        events.join_minute_ranges(previous_lines, new_ranges)
    )
    pairs_table.append(matches, tag)


def upsert_mission_status(changed: DataFrame, outputs: Outputs, tag: str) -> None:
    """Upsert the rows updated by the streaming aggregation.

    The write is untagged: it is already idempotent, and a replayed batch must be consumed for Spark to commit its state.
    """
    get_result_table(outputs, "stream_mission_status").upsert(
        stage(changed), ["mission_id"]
    )


def update_schedule(
    versions: DataFrame, outputs: Outputs, tag: str, config: StudyConfig
) -> None:
    """Keep the latest of each record's incoming and stored versions, then rebuild the affected households' schedule."""
    records = outputs.table("scheduled_records")
    schedule = get_result_table(outputs, "stream_followup_schedule")
    incoming = stage(versions)
    candidates = incoming
    if records.exists():
        candidates = incoming.unionByName(
            semi_join_on(records.read(), incoming, forms.RECORD_KEY),
            allowMissingColumns=True,
        )
    records.upsert(
        forms.get_latest_versions(candidates).drop("versions"),
        forms.RECORD_KEY,
        tag=tag,
    )

    steps = forms.build_step_log(
        semi_join_on(records.read(), incoming, ["hhid"]), config
    )
    households = incoming.select("hhid").distinct()
    schedule.upsert(
        deployments.followup_schedule(stage(steps), config), ["hhid"], households, tag
    )


def update_weekly_totals(cooking_events: DataFrame, outputs: Outputs, tag: str) -> None:
    """Insert new events and recompute the per-site seven-day windows that contain them."""
    key_cols = ["irc", "window_start"]
    events_table = get_result_table(outputs, "counted_events")
    new_events = _insert_new_rows(events_table, stage(cooking_events), EVENT_KEY, tag)
    nearby_events = events_table.near(
        new_events, before=_WINDOW_DAYS - 1, after=_WINDOW_DAYS - 1
    )

    def explode_to_windows(df: DataFrame) -> DataFrame:
        daily_totals = df.groupBy(
            "irc", "mission_id", utc_date("start_time").alias("date")
        ).agg(
            F.count("*").alias("n"),
            total_hours("start_time", "stop_time").alias("hours"),
        )
        return daily_totals.selectExpr(
            "*", f"explode(sequence(0, {_WINDOW_DAYS - 1})) AS age"
        ).selectExpr("*", "date_sub(date, age) AS window_start")

    totals = (
        semi_join_on(
            explode_to_windows(nearby_events), explode_to_windows(new_events), key_cols
        )
        .groupBy(*key_cols)
        .agg(
            *named_aggregates(
                cooking_events="sum(n)",
                n_missions="count(DISTINCT mission_id)",
                cooking_hours="sum(hours)",
            )
        )
    )
    get_result_table(outputs, "stream_site_cooking").upsert(totals, key_cols, tag=tag)


def _insert_new_rows(
    table: DatePartitionedTable, df: DataFrame, key_cols: Sequence[str], tag: str
) -> DataFrame:
    """Append and return the distinct rows whose key is not yet in the table. The key must determine the partition date."""
    new_rows = df.distinct().drop("slice")
    if table.exists():
        new_rows = new_rows.join(
            semi_join_on(table.near(df), df, key_cols).hint("merge"),
            list(key_cols),
            "anti",
        )
    return table.append(new_rows, tag)
