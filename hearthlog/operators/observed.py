"""Usage metrics over observed days (local days with logger readings). Overlapping time is counted only once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import (
    MINUTE,
    elapsed,
    add_minutes,
    total_hours,
    utc_date,
)
from hearthlog.functions.names import LPG, TRADITIONAL
from hearthlog.operators import intervals
from hearthlog.operators.deployments import HOUSEHOLD_KEY
from hearthlog.operators.events import filter_valid_events
from hearthlog.operators.ordering import explode_range
from hearthlog.sources.scratch import stage

_STOVE_KEY = [*HOUSEHOLD_KEY, "stove_type"]
_GROUP_KEY = ["irc", "stove_type"]


def daily_cooking(
    serving_missions: DataFrame, daily_time_bounds: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute cooking hours per household, stove type and observed local day.

    `serving_missions` must include `utc_offset_minutes`. A UTC day overlaps at most two local days, so its first and
    last readings are enough to determine which of them were observed.
    """
    offset = F.col("utc_offset_minutes")
    local_dates = F.array(
        utc_date(add_minutes("first_ts", offset)),
        utc_date(add_minutes("last_ts", offset)),
    )
    observed_days = (
        serving_missions.join(daily_time_bounds, "mission_id")
        .filter("reading_date >= start_date")
        .select(*_STOVE_KEY, F.explode(local_dates).alias("local_date"))
    )
    local_events = serving_missions.join(
        filter_valid_events(events).distinct(), "mission_id"
    ).select(
        *_STOVE_KEY,
        *(
            add_minutes(name, offset).alias(name)
            for name in ("start_time", "stop_time")
        ),
    )
    cooking_intervals = intervals.merge_within_days(
        local_events, _STOVE_KEY
    ).withColumn("local_date", utc_date("start_time"))
    return (
        observed_days.unionByName(cooking_intervals, allowMissingColumns=True)
        .groupBy(*_STOVE_KEY, "local_date")
        .agg(
            F.zeroifnull(total_hours("start_time", "stop_time")).alias("cooking_hours"),
            *named_aggregates(is_observed="bool_or(start_time IS NULL)"),
        )
        .filter("is_observed")
        .drop("is_observed")
    )


def rollup(daily: DataFrame) -> DataFrame:
    """Roll up hours per observed day by site, stove type and month; `depth` is the number of grouping keys in use."""
    monthly = daily.groupBy(
        *_STOVE_KEY, F.trunc("local_date", "month").alias("month_start")
    ).agg(*named_aggregates(days="count(*)", hours="sum(cooking_hours)"))
    keys = [*_GROUP_KEY, "month_start"]
    return (
        monthly.withColumn("household", F.struct(*HOUSEHOLD_KEY))
        .rollup(*keys)
        .agg(
            *named_aggregates(
                depth=f"int({len(keys)} - bit_count(grouping_id()))",
                households="count(DISTINCT household)",
                stove_days="sum(days)",
                cooking_hours="sum(hours)",
            )
        )
        .filter("stove_days > 0")
        .selectExpr(
            "depth",
            *keys,
            "households",
            "stove_days",
            "cooking_hours",
            "cooking_hours / stove_days AS hours_per_day",
        )
    )


def summarize_stove_stacking(daily: DataFrame) -> DataFrame:
    """Summarize each household's LPG and traditional stove use on the days when both types were observed."""
    paired_days = (
        daily.groupBy(*HOUSEHOLD_KEY, "local_date")
        .agg(
            *named_aggregates(
                **{
                    kind: f"max(cooking_hours) FILTER (WHERE stove_type = '{kind}')"
                    for kind in (LPG, TRADITIONAL)
                }
            )
        )
        .dropna()
        .withColumn("lpg_only", F.expr("lpg > 0 AND traditional = 0"))
    )
    # Gaps and islands: date minus running LPG-only count is constant in a streak. A household has one row per date.
    running_lpg_days = F.count_if("lpg_only").over(
        Window.partitionBy(*HOUSEHOLD_KEY).orderBy("local_date")
    )
    return (
        paired_days.withColumn("streak", F.unix_date("local_date") - running_lpg_days)
        .withColumn(
            "streak_days",
            F.count_if("lpg_only").over(Window.partitionBy(*HOUSEHOLD_KEY, "streak")),
        )
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *named_aggregates(
                lpg_only_days="count_if(lpg_only)",
                traditional_only_days="count_if(lpg = 0 AND traditional > 0)",
                both_days="count_if(lpg > 0 AND traditional > 0)",
                idle_days="count_if(lpg = 0 AND traditional = 0)",
                lpg_share="try_divide(sum(lpg), sum(lpg) + sum(traditional))",
                longest_lpg_streak="max(streak_days)",
            )
        )
    )


def find_simultaneous_use(serving_missions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the intervals in which a household used an LPG stove and a traditional stove at the same time."""
    cooking_intervals = intervals.merge_within_days(
        serving_missions.join(filter_valid_events(events).distinct(), "mission_id"),
        _STOVE_KEY,
    )
    # Intervals of the same stove type are disjoint after merging, so any overlap is with the other type.
    overlaps = (
        cooking_intervals.withColumn(
            "other_stop", intervals.max_previous_stop([*HOUSEHOLD_KEY, "day"])
        )
        .filter("other_stop > start_time")
        .withColumn("stop_time", F.least("stop_time", "other_stop"))
    )
    return intervals.merge_across_midnight(overlaps, HOUSEHOLD_KEY).select(
        *HOUSEHOLD_KEY,
        F.col("start_time").alias("overlap_start"),
        F.col("stop_time").alias("overlap_end"),
        elapsed("start_time", "stop_time", MINUTE).alias("overlap_minutes"),
    )


def compute_rolling_trend(daily: DataFrame, window_days: int) -> DataFrame:
    """Compute observed days, households and hours per day over the trailing `window_days` by site, stove type and date.

    Each household is counted only on its latest day in the window. That turns the distinct count into a plain sum, so
    rows can be pre-aggregated by date before they are exploded across the windows.
    """
    next_date = F.lead("local_date").over(
        Window.partitionBy(*_STOVE_KEY).orderBy("local_date")
    )
    date_totals = stage(
        daily.withColumn(
            "latest_for",
            F.least(F.datediff(next_date, "local_date"), F.lit(window_days)),
        )
        .groupBy(
            *_GROUP_KEY, F.unix_date("local_date").alias("observed_on"), "latest_for"
        )
        .agg(*named_aggregates(n="count(*)", hours="sum(cooking_hours)"))
    )
    window_totals = (
        date_totals.withColumn(
            "age", F.expr(f"explode(sequence(0, {window_days - 1}))")
        )
        .groupBy(*_GROUP_KEY, F.expr("observed_on + age").alias("day"))
        .agg(
            *named_aggregates(
                stove_days="sum(n)",
                households="sum(if(age < latest_for, n, 0))",
                hours="sum(hours)",
            )
        )
    )
    bounds = date_totals.groupBy(*_GROUP_KEY).agg(
        *named_aggregates(first_day="min(observed_on)", last_day="max(observed_on)")
    )
    return (
        explode_range(bounds, F.col("first_day"), F.col("last_day"), "day")
        .join(window_totals, [*_GROUP_KEY, "day"], "left")
        .selectExpr(
            *_GROUP_KEY,
            "date_from_unix_date(day) AS local_date",
            "zeroifnull(stove_days) AS stove_days",
            "zeroifnull(households) AS households",
            "hours / stove_days AS hours_per_day",
        )
    )


def rank_traditional_users(
    daily: DataFrame, top_n: int = 10, min_days: int = 3
) -> DataFrame:
    """Return each site's `top_n` households by daily traditional stove hours, among those with a monitored LPG stove."""
    households = (
        daily.groupBy(*HOUSEHOLD_KEY)
        .agg(
            *named_aggregates(
                has_lpg=f"bool_or(stove_type = '{LPG}')",
                observed_days=f"count_if(stove_type = '{TRADITIONAL}')",
                hours_per_day=f"avg(cooking_hours) FILTER (WHERE stove_type = '{TRADITIONAL}')",
            )
        )
        .filter(f"has_lpg AND observed_days >= {min_days} AND hours_per_day > 0")
    )
    # Round to six decimals so that floating-point noise does not break ties.
    rank_window = Window.partitionBy("irc").orderBy(
        F.round("hours_per_day", 6).desc(), "hhid"
    )
    return households.select(
        "irc",
        F.row_number().over(rank_window).alias("rank_no"),
        "hhid",
        "observed_days",
        "hours_per_day",
    ).filter(F.col("rank_no") <= top_n)
