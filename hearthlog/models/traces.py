"""Summary metrics for each mission's temperature trace, independent of sampling rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import MINUTE, elapsed, floor_time
from hearthlog.operators import series
from hearthlog.operators.readings import filter_valid_lines
from hearthlog.operators.signals import COLD_C, MAX_GAP, SCALE_MAX_C, SCALE_MIN_C

_ROOM_TEMP_C = 20
# Fewer hot points than this indicate isolated spikes rather than stove use.
_MIN_HOT_POINTS = 5


def resample_to_five_minutes(lines: DataFrame) -> DataFrame:
    """Resample each mission to five-minute means and add `slope` per minute. Off-scale points have a null `temp_c`."""
    points = (
        series.repartition_by_mission_slice(filter_valid_lines(lines))
        .groupBy(*series.SLICE_KEY, floor_time("ts", 5 * MINUTE).alias("ts"))
        .agg(
            *named_aggregates(
                temp_c=f"avg(temp_c) FILTER (WHERE temp_c BETWEEN {SCALE_MIN_C}D AND {SCALE_MAX_C}D)"
            )
        )
    )
    slope = F.expr("temp_c - previous_temp") / elapsed("previous_ts", "ts", MINUTE)
    return series.with_neighbours(points, before=MAX_GAP).withColumn("slope", slope)


def compute_trace_metrics(
    points: DataFrame, threshold_c: float, **extra_aggregates: str
) -> DataFrame:
    """Compute one row of metrics per mission, including any SQL expressions in `extra_aggregates`.

    Heat metrics are null if the stove stayed cold. They use geometric means to limit the effect of isolated spikes.
    """
    is_hot = f"temp_c > {threshold_c}D"
    is_warm = f"temp_c > {COLD_C}D"
    heat_metrics = {
        "hot_mean": f"exp(avg(ln(temp_c)) FILTER (WHERE {is_hot}))",
        "hot_spread": f"stddev_pop(temp_c) FILTER (WHERE {is_hot})",
        "heating_rate": f"exp(avg(ln(slope)) FILTER (WHERE slope > 0.01 AND {is_hot}))",
        "cooling_rate": f"exp(avg(ln(try_divide(-slope, temp_c - {_ROOM_TEMP_C}))) FILTER (WHERE slope < -0.01 AND {is_warm}))",
    }
    return points.groupBy("mission_id").agg(
        *named_aggregates(
            **{
                name: f"if(count_if({is_hot}) >= {_MIN_HOT_POINTS}, {sql}, NULL)"
                for name, sql in heat_metrics.items()
            },
            hot_share=f"avg(int({is_hot}))",
            idle_mean=f"avg(temp_c) FILTER (WHERE NOT {is_hot})",
            flat_share="avg(int(abs(slope) < 1e-9))",
            off_scale_share="avg(int(temp_c IS NULL))",
            **extra_aggregates,
        )
    )
