"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400

MICROS_PER_SECOND = 1_000_000


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `ts`, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def floor_time(ts: Column | str, period_seconds: int) -> Column:
    """Round `ts` down to a multiple of `period_seconds`."""
    return F.timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def week_index(date: Column | str) -> Column:
    """Return the index of the seven-day period containing `date`, counted from the epoch."""
    return F.floor(F.unix_date(date) / 7)


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """Add `minutes` to `ts`, for example to apply a site's UTC offset."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(minutes).cast("long") * (MINUTE * MICROS_PER_SECOND)
    )


def elapsed(start: Column | str, end: Column | str, unit: int = SECOND) -> Column:
    """Return the fractional duration from `start` to `end` in the given `unit`; negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit * MICROS_PER_SECOND)


def total_hours(start: Column | str, end: Column | str) -> Column:
    """Return an aggregate expression that sums interval durations in hours.

    Whole microseconds are summed as doubles. The sum is exact, and therefore independent of row order, up to 285 years
    per group. Larger totals do not overflow.
    """
    return F.sum((F.unix_micros(end) - F.unix_micros(start)).cast("double")) / (
        HOUR * MICROS_PER_SECOND
    )
