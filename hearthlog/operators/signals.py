"""Signal processing on temperature time series. `readings` has one `temp_c` per `mission_id` and `ts`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import DAY, MICROS_PER_SECOND, MINUTE, elapsed
from hearthlog.operators import series
from hearthlog.operators.events import join_minute_ranges
from hearthlog.operators.ordering import running_totals
from hearthlog.sources.scratch import stage

# Readings further apart than this are not treated as consecutive.
MAX_GAP = 30 * MINUTE
# Valid measurement range of a working probe.
SCALE_MIN_C = -40.0
SCALE_MAX_C = 2000.0
# Temperature below which a stove is considered cold.
COLD_C = 40.0


def resample(
    readings: DataFrame, step: int = 5 * MINUTE, max_gap: int = MAX_GAP
) -> DataFrame:
    """Resample readings to a grid of `step` seconds, interpolating linearly across gaps of up to `max_gap`.

    Input that already has an overlap margin is not reshuffled. That margin must be at least `max_gap`.
    """
    step_micros = step * MICROS_PER_SECOND
    # Each reading generates the grid timestamps in the interval [ts, next_ts).
    intervals = series.with_neighbours(readings, after=max_gap).selectExpr(
        "*",
        f"unix_micros(ts) + pmod(-unix_micros(ts), {step_micros}L) AS first_at",
        "coalesce(unix_micros(next_ts) - 1, unix_micros(ts)) AS last_at",
    )
    grid_points = (
        intervals.filter("first_at <= last_at")
        .selectExpr(
            "*", f"explode(sequence(first_at, last_at, {step_micros}L)) AS grid_at"
        )
        .selectExpr(
            "*",
            "timestamp_micros(grid_at) AS grid_ts",
            "grid_at > unix_micros(ts) AS interpolated",
        )
    )
    interpolated = F.col("temp_c") + F.expr("next_temp - temp_c") * (
        elapsed("ts", "grid_ts") / elapsed("ts", "next_ts")
    )
    temperature = F.when(F.col("interpolated"), interpolated).otherwise(F.col("temp_c"))
    return grid_points.select(
        "mission_id", "grid_ts", temperature.alias("temp_c"), "interpolated"
    )


def rolling_baseline(
    readings: DataFrame, smoothing_window: int = 30 * MINUTE, baseline_window: int = DAY
) -> DataFrame:
    """Add a trailing mean, a trailing minimum as the ambient temperature baseline, and the excess over that baseline."""
    windows = [
        (smoothing_window, {"total": F.sum, "n": F.count}),
        (baseline_window, {"baseline_c": F.min}),
    ]
    return series.with_trailing_windows(
        readings.select("mission_id", "ts", "temp_c"), windows
    ).selectExpr(
        "mission_id",
        "ts",
        "temp_c",
        "total / n AS smooth_c",
        "baseline_c",
        "temp_c - baseline_c AS excess_c",
    )


def find_heat_events(
    readings: DataFrame,
    on_above: float,
    off_below: float = COLD_C,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Detect stove use with hysteresis: an event starts above `on_above` and ends below `off_below` or at a gap.

    Expressed statelessly, an event is the part of a contiguous warm run from its first hot reading onward.
    """
    numbered = series.number_fragments(readings, F.col("temp_c") >= off_below, max_gap)
    running_window = series.slice_window().rowsBetween(Window.unboundedPreceding, 0)
    last_hot_fragment = F.max(
        F.when(F.col("temp_c") > on_above, F.col("fragment_no"))
    ).over(running_window)
    fragments = series.summarize_fragments(
        numbered.withColumn("is_on", last_hot_fragment == F.col("fragment_no")),
        *named_aggregates(
            on_from="min(ts) FILTER (WHERE is_on)",
            n_on="count_if(is_on)",
            peak="max(temp_c)",
        ),
    )
    return (
        series.link_fragments(fragments.filter("at_edge OR n_on > 0"), max_gap)
        .withColumn(
            "event_start", F.min("on_from").over(Window.partitionBy(*series.RUN_KEY))
        )
        .filter("last_ts >= event_start")
        .groupBy(*series.RUN_KEY, "event_start")
        .agg(
            *named_aggregates(
                event_end="max(last_ts)",
                n_readings="sum(if(first_ts > event_start, n_readings, n_on))",
                peak_temp="max(peak)",
            )
        )
        .select("mission_id", "event_start", "event_end", "n_readings", "peak_temp")
    )


def compute_heat_thresholds(readings: DataFrame, initial_c: float) -> DataFrame:
    """Compute each mission's idle/hot threshold by iterative selection (Ridler and Calvard, 1978).

    The method moves the threshold to the midpoint of the two class means until it converges. The midpoint is
    non-decreasing in the split point, so the search is monotonic and stops at the first split that does not move it
    further. Running totals over the histogram give the midpoint of every split at once, so no iteration is needed.
    """
    histogram = stage(
        readings.filter(F.col("temp_c").between(SCALE_MIN_C, SCALE_MAX_C))
        .groupBy("mission_id", "temp_c")
        .agg(*named_aggregates(n="count(*)", heat="count(*) * temp_c"))
    )
    totals = histogram.groupBy("mission_id").agg(
        *named_aggregates(
            n_all="sum(n)",
            heat_all="sum(heat)",
            n_start=f"sum(if(temp_c <= {initial_c}D, n, 0))",
            heat_start=f"sum(if(temp_c <= {initial_c}D, heat, 0))",
        )
    )
    totals = stage(
        totals.selectExpr(
            "*", f"{_midpoint_sql('n_start', 'heat_start')} > {initial_c}D AS rises"
        )
    )
    # A temperature represents the split just below it in an upward search, and just above it in a downward search.
    splits = (
        running_totals(
            histogram,
            ["mission_id"],
            ["temp_c"],
            {"n_to": F.col("n"), "heat_to": F.col("heat")},
        )
        .join(totals, "mission_id")
        .filter(f"rises = (temp_c > {initial_c}D)")
        .selectExpr(
            "*",
            "n_to - if(rises, n, 0) AS n_idle",
            "heat_to - if(rises, heat, 0) AS heat_idle",
        )
    )
    converged_splits = (
        splits.filter(f"rises = (temp_c > {_midpoint_sql('n_idle', 'heat_idle')})")
        .groupBy("mission_id")
        .agg(
            *named_aggregates(
                **{
                    name: f"min_by({name}, if(rises, temp_c, -temp_c))"
                    for name in ("n_idle", "heat_idle")
                }
            )
        )
    )
    return (
        totals.join(converged_splits, "mission_id", "left")
        .withColumns(
            {
                "n_idle": F.coalesce("n_idle", "n_start"),
                "heat_idle": F.coalesce("heat_idle", "heat_start"),
            }
        )
        .selectExpr(
            "mission_id",
            f"coalesce({_midpoint_sql('n_idle', 'heat_idle')}, {initial_c}D) AS threshold_c",
            "try_divide(heat_idle, n_idle) AS idle_mean",
            "try_divide(heat_all - heat_idle, n_all - n_idle) AS hot_mean",
            "n_idle",
            "n_all - n_idle AS n_hot",
        )
    )


def _midpoint_sql(idle_count_col: str, idle_sum_col: str) -> str:
    return f"(try_divide({idle_sum_col}, {idle_count_col}) + try_divide(heat_all - {idle_sum_col}, n_all - {idle_count_col})) / 2"


def cooling_rates(
    readings: DataFrame, covered_ranges: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Fit Newton's law of cooling to each mission's consecutive warm readings outside its tagged events.

    The change per minute is regressed on the temperature, so the cooling rate is the negated slope.
    """
    both_warm = F.col("temp_c").between(COLD_C, SCALE_MAX_C) & F.col(
        "previous_temp"
    ).between(COLD_C, SCALE_MAX_C)
    pairs = series.filter_with_neighbours(readings, both_warm, MAX_GAP)
    for ts_col in ("ts", "previous_ts"):
        pairs = join_minute_ranges(pairs, covered_ranges, "anti", ts_col)
    change_per_minute = F.expr("temp_c - previous_temp") / elapsed(
        "previous_ts", "ts", MINUTE
    )
    return (
        pairs.withColumns(
            {"x": F.expr("(temp_c + previous_temp) / 2"), "y": change_per_minute}
        )
        .groupBy("mission_id")
        .agg(
            *named_aggregates(
                n_pairs="count(*)",
                slope="regr_slope(y, x)",
                intercept="regr_intercept(y, x)",
                varies="min(x) < max(x)",
            )
        )
        .filter(f"varies AND n_pairs >= {min_pairs}")
        .selectExpr(
            "mission_id",
            "n_pairs",
            "slope",
            "intercept",
            "CASE WHEN slope < -1e-6 THEN ln(2) / -slope END AS half_life_minutes",
        )
    )
