"""Datasets for the dashboard, which shows one panel of temperature traces per household and stove type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    add_minutes,
    utc_date,
)
from hearthlog.operators.ordering import running_totals, sort_globally
from hearthlog.sources.scratch import stage

PANEL_KEY = ["irc", "hhid", "stove_type"]
PANEL_PARTITION_COLUMNS = ["irc", "stove_type"]
MAX_LIST_POINTS = 10_000


def build_plot_points(
    labelled: DataFrame,
    utc_offset_minutes: Column | int,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build plot points for known households, with local times, series names, log temperatures and a guide line."""
    bucket_seconds = config.overlay_minutes * MINUTE
    overlay_day = F.unix_date(F.lit(config.overlay_date).cast("date")).cast("long")
    time_of_day = F.expr(
        f"pmod(unix_seconds(local_ts), {DAY}) div {bucket_seconds} * {bucket_seconds}"
    )
    return (
        labelled.filter("irc IS NOT NULL AND hhid IS NOT NULL")
        .withColumn("local_ts", add_minutes("ts", utc_offset_minutes))
        .withColumn("local_date", utc_date("local_ts"))
        .select(
            *PANEL_KEY,
            "mission_id",
            *(["line_no"] if "line_no" in labelled.columns else []),
            "dot_id",
            "event",
            "local_ts",
            "local_date",
            F.timestamp_seconds(overlay_day * DAY + time_of_day).alias("overlay_ts"),
            F.expr(
                "concat(coalesce(dot_id, 'NA'), ' ', coalesce(string(local_date), 'NA')) AS series"
            ),
            "temp_c",
            F.log10("temp_c").alias("log10_temp"),
            F.lit(float(config.guide_c)).alias("guide_c"),
        )
    )


def cluster_by_panel(labelled: DataFrame) -> DataFrame:
    """Sort labelled readings by panel and time, so that fetching one panel skips the row groups of all others.

    Rows are range-partitioned evenly, so a very large panel spans consecutive files.
    """
    return sort_globally(
        labelled, [*PANEL_PARTITION_COLUMNS, "hhid", F.asc_nulls_last("ts"), "line_no"]
    )


def fetch_panel(points: DataFrame, irc: str, hhid: str, stove_type: str) -> DataFrame:
    """Return the points of one panel, sorted by time."""
    panel_filter = (
        (F.col("irc") == irc)
        & (F.col("stove_type") == stove_type)
        & (F.col("hhid") == hhid)
    )
    return points.filter(panel_filter).orderBy(
        F.asc_nulls_last("local_ts"), "mission_id", "line_no"
    )


def nest_traces(points: DataFrame) -> DataFrame:
    """Collect the points of each trace (one per panel, device and local day) into arrays sorted by time.

    A trace with more than `MAX_LIST_POINTS` points is split into chunks numbered by `part_no`.
    """
    trace_keys = [*PANEL_KEY, "dot_id", "local_date"]
    point_cols = ["local_ts", "mission_id", "line_no", "temp_c", "event"]
    valid_points = stage(
        points.filter("local_ts IS NOT NULL").select(*trace_keys, *point_cols)
    )
    return (
        running_totals(valid_points, trace_keys, point_cols, {"point_no": F.lit(1)})
        .groupBy(
            *trace_keys, F.ceil(F.col("point_no") / MAX_LIST_POINTS).alias("part_no")
        )
        .agg(F.sort_array(F.collect_list(F.struct(*point_cols))).alias("points"))
    )


def index(points: DataFrame) -> DataFrame:
    """Return one row per panel, with the summary statistics that the dashboard filters and sorts by."""
    trace_stats = points.groupBy(*PANEL_KEY, "mission_id", "dot_id", "local_date").agg(
        *named_aggregates(
            n="count(*)",
            n_cooking="count_if(event = 'cooking')",
            first_ts="min(local_ts)",
            last_ts="max(local_ts)",
            peak="max(temp_c)",
        )
    )
    return trace_stats.groupBy(*PANEL_KEY).agg(
        *named_aggregates(
            n_points="sum(n)",
            n_missions="count(DISTINCT mission_id)",
            n_series="count(DISTINCT struct(dot_id, local_date))",
            devices="sort_array(collect_set(dot_id))",
            first_local_ts="min(first_ts)",
            last_local_ts="max(last_ts)",
            max_temp="max(peak)",
            cooking_share="sum(n_cooking) / sum(n)",
        )
    )


def downsample(points: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Keep the first, last, minimum and maximum point of each trace per time bucket (M4; Jugel et al., 2014)."""
    trace_keys = [*PANEL_KEY, "mission_id"]
    rank_exprs = (
        "unix_micros(local_ts)",
        "-unix_micros(local_ts)",
        "temp_c",
        "-temp_c",
    )
    extrema_sql = ", ".join(
        f"min(struct({rank_expr} AS rank, point)).point" for rank_expr in rank_exprs
    )
    return (
        points.filter("local_ts IS NOT NULL AND temp_c IS NOT NULL")
        .withColumn("point", F.struct("line_no", "local_ts", "temp_c", "event"))
        .groupBy(*trace_keys, period_index("local_ts", bucket_seconds))
        .agg(*named_aggregates(picked=f"array_distinct(array({extrema_sql}))"))
        .select(*trace_keys, F.inline("picked"))
    )


def sample(panels: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Sample panels by household id hash, stratified by site and stove type, and add their sampling weights.

    Spark applies the rank limit within each partition before the shuffle, so a large stratum does not cause skew.
    """
    hash_window = Window.partitionBy(*PANEL_PARTITION_COLUMNS).orderBy(
        F.sha2("hhid", 256)
    )
    sampled = panels.withColumn("draw_no", F.row_number().over(hash_window)).filter(
        F.col("draw_no") <= per_stratum
    )
    stratum_sizes = panels.groupBy(*PANEL_PARTITION_COLUMNS).agg(
        F.count("*").alias("stratum_panels")
    )
    return sampled.join(stratum_sizes, PANEL_PARTITION_COLUMNS).selectExpr(
        *PANEL_PARTITION_COLUMNS,
        "hhid",
        "draw_no",
        "stratum_panels",
        f"stratum_panels / least(stratum_panels, {per_stratum}) AS weight",
    )
