"""Approximate statistics with known error, computed using sketches and bootstrap resampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import HOUR, floor_time, utc_date
from hearthlog.operators.ordering import (
    explode_range,
    running_totals,
    repartition_for_explode,
)
from hearthlog.operators.readings import filter_valid_lines
from hearthlog.sources.scratch import stage

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2 ** 14 registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
_HOUSEHOLDS_PER_BLOCK = 512
_REPLICATES_PER_TASK = 100


def estimate_temperature_quantiles(
    labelled_readings: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate temperature quantiles per site, stove type and label, with relative rank error at most `rank_error`."""
    group_keys = ["irc", "stove_type", "event"]
    estimates = F.percentile_approx(
        "temp_c", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        labelled_readings.filter("temp_c IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_readings"), estimates.alias("estimates"))
        .selectExpr(
            *group_keys,
            "n_readings",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def build_effort_sketches(lines: DataFrame, missions: DataFrame) -> DataFrame:
    """Count valid lines and build HyperLogLog sketches of their devices and device-hours, per site and month."""
    hourly_counts = (
        filter_valid_lines(lines)
        .groupBy("mission_id", floor_time("ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("n"))
    )
    return (
        hourly_counts.join(missions.filter("dot_id IS NOT NULL"), "mission_id")
        .groupBy("irc", F.trunc(utc_date("hour"), "month").alias("month_start"))
        .agg(
            *named_aggregates(
                n_readings="sum(n)",
                devices=f"hll_sketch_agg(xxhash64(dot_id), {_SKETCH_BITS})",
                device_hours=f"hll_sketch_agg(xxhash64(dot_id, hour), {_SKETCH_BITS})",
            )
        )
    )


def estimate_effort_totals(sketches: DataFrame) -> DataFrame:
    """Roll up the output of `build_effort_sketches` into estimates per site and month, per site, and overall."""
    distinct_counts = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("devices", "device_hours")
    }
    return (
        sketches.rollup("irc", "month_start")
        .agg(*named_aggregates(n_readings="sum(n_readings)", **distinct_counts))
        .filter("n_readings > 0")
    )


def bootstrap_usage_intervals(
    households: DataFrame,
    confidence_level: float = 0.95,
    replicates: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for cooking hours per monitored day, by site and stove type.

    Each replicate samples uniformly with replacement from the whole group. It first counts the draws that fall in each
    block of households and then samples that many within the block, so individual draws are never shuffled. Sampling
    is hash-based, so results are reproducible.
    """
    group_keys = ["irc", "stove_type"]
    monitored = stage(
        households.filter(
            "irc IS NOT NULL AND hhid IS NOT NULL AND monitoring_days > 0"
        )
    )
    totals = monitored.groupBy(*group_keys).agg(
        *named_aggregates(
            households="count(*)",
            hours_per_day="sum(cooking_hours) / sum(monitoring_days)",
        )
    )
    # Round to whole microseconds so that floating-point sums do not depend on row order.
    household_sql = (
        "struct(hhid, rint(cooking_hours * 3.6e9) AS micros, monitoring_days AS days)"
    )
    blocks = (
        running_totals(monitored, group_keys, ["hhid"], {"number": F.lit(1)})
        .groupBy(
            *group_keys, F.expr(f"(number - 1) div {_HOUSEHOLDS_PER_BLOCK} AS block")
        )
        .agg(*named_aggregates(members=f"sort_array(collect_list({household_sql}))"))
        .select(*group_keys, "block", "members.micros", "members.days")
    )
    replicate_seeds = totals.selectExpr(
        *group_keys, "households", f"explode(sequence(1, {replicates})) AS replicate"
    ).selectExpr("*", f"xxhash64({seed}, irc, stove_type, replicate) AS stream")
    sampled_block = F.expr(
        f"pmod(xxhash64(stream, draw), households) div {_HOUSEHOLDS_PER_BLOCK} AS block"
    )
    draw_counts = (
        explode_range(
            repartition_for_explode(replicate_seeds, "stream"),
            F.lit(1),
            F.col("households"),
            "draw",
        )
        .groupBy(*group_keys, "replicate", "stream", sampled_block)
        .agg(F.count("*").alias("n_draws"))
        .groupBy(
            *group_keys,
            "block",
            F.expr(f"replicate div {_REPLICATES_PER_TASK} AS batch"),
        )
        .agg(
            *named_aggregates(shares="collect_list(struct(replicate, stream, n_draws))")
        )
    )
    ratios = (
        repartition_for_explode(
            draw_counts.join(blocks, [*group_keys, "block"]),
            *group_keys,
            "block",
            "batch",
        )
        .selectExpr(*blocks.columns, "inline(shares)")
        .selectExpr("*", "explode(sequence(1, n_draws)) AS draw")
        .selectExpr("*", "int(pmod(xxhash64(stream, block, draw), size(days))) AS pick")
        .groupBy(*group_keys, "replicate")
        .agg(*named_aggregates(ratio="sum(micros[pick]) / 3.6e9 / sum(days[pick])"))
    )
    ci_quantiles = {
        "ci_low": (1 - confidence_level) / 2,
        "ci_high": (1 + confidence_level) / 2,
    }
    bounds = ratios.groupBy(*group_keys).agg(
        *named_aggregates(
            **{
                name: f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY ratio)"
                for name, quantile in ci_quantiles.items()
            }
        )
    )
    return totals.join(bounds, group_keys).withColumns(
        {
            name: F.expr(f"if(households = 1, hours_per_day, {name})")
            for name in ci_quantiles
        }
    )
