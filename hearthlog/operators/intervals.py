"""Operations on half-open time intervals, stored in the `start_time` and `stop_time` columns.

Intervals are split at UTC midnight so that a key with a long history can be processed in parallel, partitioned by day.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlog.functions.clock import DAY, period_index
from hearthlog.operators.ordering import explode_range

Aggregators = Mapping[str, Callable[[str], Column]]


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split positive-length intervals into one segment per `day`; `is_first_piece` flags the first segment of each."""
    last_instant = F.timestamp_micros(F.unix_micros("stop_time") - 1)
    return explode_range(
        intervals,
        period_index("start_time", DAY),
        period_index(last_instant, DAY),
        "day",
    ).withColumns(
        {
            "is_first_piece": F.expr(f"start_time >= timestamp_seconds(day * {DAY})"),
            "start_time": F.expr(
                f"greatest(start_time, timestamp_seconds(day * {DAY}))"
            ),
            "stop_time": F.expr(
                f"least(stop_time, timestamp_seconds((day + 1) * {DAY}))"
            ),
        }
    )


def window_by_start(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by start time, then stop time."""
    return Window.partitionBy(*keys).orderBy("start_time", "stop_time")


def max_previous_stop(keys: Sequence[str]) -> Column:
    """Return the maximum `stop_time` of the preceding intervals with the same `keys`, or null for the first."""
    return F.max("stop_time").over(
        window_by_start(keys).rowsBetween(Window.unboundedPreceding, -1)
    )


def merge_within_days(
    intervals: DataFrame, keys: Sequence[str], aggregators: Aggregators | None = None
) -> DataFrame:
    """Merge each key's intervals into disjoint segments that never cross midnight.

    `aggregators` maps additional columns to aggregate functions. Only an interval's first segment carries its values.
    """
    aggregators = aggregators or {}
    segments = split_at_midnight(intervals).withColumns(
        {name: F.when(F.col("is_first_piece"), F.col(name)) for name in aggregators}
    )
    return _merge(segments, [*keys, "day"], aggregators)


def merge_across_midnight(
    segments: DataFrame, keys: Sequence[str], aggregators: Aggregators | None = None
) -> DataFrame:
    """Merge disjoint single-day segments that are adjacent at midnight.

    Only segments that touch midnight (at most two per day) are sorted across a key's full history.
    """
    interior_day = F.expr(
        f"CASE WHEN start_time > timestamp_seconds(day * {DAY}) AND stop_time < timestamp_seconds((day + 1) * {DAY})"
        " THEN day END"
    )
    return _merge(
        segments.withColumn("day", interior_day), [*keys, "day"], aggregators or {}
    ).drop("day")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], aggregators: Aggregators | None = None
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals of positive length."""
    return merge_across_midnight(
        merge_within_days(intervals, keys, aggregators), keys, aggregators
    )


def _merge(
    intervals: DataFrame, keys: Sequence[str], aggregators: Aggregators
) -> DataFrame:
    is_group_start = F.coalesce(
        F.col("start_time") > max_previous_stop(keys), F.lit(True)
    )
    return (
        intervals.withColumn("_opens", is_group_start)
        .withColumn("_union", F.count_if("_opens").over(window_by_start(keys)))
        .groupBy(*keys, "_union")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("stop_time").alias("stop_time"),
            *(aggregate(name).alias(name) for name, aggregate in aggregators.items()),
        )
        .drop("_union")
    )
