"""Data quality checks. `readings` has one `temp_c` per `mission_id` and `ts`; `lines` holds all parsed lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    elapsed,
    period_index,
)
from hearthlog.operators import series, shuffles
from hearthlog.operators.ordering import running_totals
from hearthlog.operators.readings import BLOCK_KEY, line_block_id, filter_valid_lines
from hearthlog.operators.signals import MAX_GAP, SCALE_MAX_C
from hearthlog.sources.scratch import stage

# Missions that share a reading are expanded into pairs only if there are at most this many.
MAX_PAIRED_HOLDERS = 32


def find_gaps(lines: DataFrame, longer_than: int = MAX_GAP) -> DataFrame:
    """Return pairs of consecutive readings that are more than `longer_than` seconds apart.

    No such gap fits inside a period of that length, so only the first and last reading of each period are kept.
    Periods are compared within each slice; only a slice's first and last periods are compared across the mission.
    """
    periods = (
        series.repartition_by_mission_slice(filter_valid_lines(lines))
        .groupBy(*series.SLICE_KEY, period_index("ts", longer_than).alias("period"))
        .agg(
            *named_aggregates(
                opens="min(struct(ts, ~line_no, temp_c))",
                closes="max(struct(ts, line_no, temp_c))",
            )
        )
    )
    slice_window = series.slice_window()
    is_boundary = F.col("before").isNull() | F.col("is_last")
    is_gap = elapsed("before.ts", "opens.ts") > longer_than
    return (
        periods.withColumn("ts", F.col("opens.ts"))
        .withColumns(
            {
                "before": F.lag("closes").over(slice_window),
                "is_last": F.lead("ts").over(slice_window).isNull(),
            }
        )
        .filter(is_boundary | is_gap)
        .withColumn("slice", F.when(~is_boundary, F.col("slice")))
        .withColumn("before", F.coalesce("before", F.lag("closes").over(slice_window)))
        .filter(is_gap)
        .select(
            "mission_id",
            F.col("before.ts").alias("gap_start"),
            F.col("opens.ts").alias("gap_end"),
            elapsed("before.ts", "opens.ts", MINUTE).alias("gap_minutes"),
            F.col("before.temp_c").alias("temp_before"),
            F.col("opens.temp_c").alias("temp_after"),
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 12, min_seconds: int = HOUR
) -> DataFrame:
    """Return runs of constant temperature that span at least `min_readings` and `min_seconds`."""
    fragments = series.summarize_fragments(
        series.number_fragments(readings, F.col("temp_c"))
    )
    return (
        series.link_fragments(
            fragments.filter(f"at_edge OR n_readings >= {min_readings}")
        )
        .groupBy(*series.RUN_KEY)
        .agg(
            *named_aggregates(
                run_start="min(first_ts)",
                run_end="max(last_ts)",
                n_readings="sum(n_readings)",
                temp_c="max(state)",
            )
        )
        .filter(
            (F.col("n_readings") >= min_readings)
            & (elapsed("run_start", "run_end") >= min_seconds)
        )
        .select("mission_id", "run_start", "run_end", "n_readings", "temp_c")
    )


def find_spikes(
    readings: DataFrame, jump_c: float = 100.0, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return readings more than `jump_c` above or below both nearby neighbours, whose mean is the replacement value."""
    direction = f"""CASE WHEN temp_c - previous_temp > {jump_c}D AND temp_c - next_temp > {jump_c}D THEN 'up'
                         WHEN previous_temp - temp_c > {jump_c}D AND next_temp - temp_c > {jump_c}D THEN 'down' END"""
    return series.filter_with_neighbours(
        readings, F.expr(direction).isNotNull(), max_gap
    ).selectExpr(
        "mission_id",
        "ts",
        "temp_c",
        f"{direction} AS direction",
        "(previous_temp + next_temp) / 2 AS replacement_c",
    )


def profile(lines: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Profile each mission: invalid lines, duplicate timestamps, out-of-range values, clock jumps and sampling interval."""
    lines = stage(lines.select("mission_id", "line_no", "ts", "temp_c"))
    counts = lines.groupBy("mission_id").agg(
        *named_aggregates(
            n_rows="count(*)",
            bad_times="count_if(ts IS NULL)",
            bad_values="count_if(temp_c IS NULL)",
            below_floor=f"count_if(temp_c < {config.temp_floor_c}D)",
            above_scale=f"count_if(temp_c > {SCALE_MAX_C}D)",
        )
    )
    timestamped_lines = lines.filter("ts IS NOT NULL")
    return (
        counts.join(_count_backward_steps(timestamped_lines), "mission_id", "left")
        .join(_compute_median_intervals(timestamped_lines), "mission_id", "left")
        .selectExpr(
            *counts.columns,
            "greatest(n_rows - bad_times - zeroifnull(n_steps) - 1, 0) AS repeated_times",
            "zeroifnull(backward_steps) AS backward_steps",
            "median_step_seconds",
        )
    )


def _count_backward_steps(timestamped_lines: DataFrame) -> DataFrame:
    previous_ts = F.lag("ts").over(Window.partitionBy(*BLOCK_KEY).orderBy("line_no"))
    blocks = (
        timestamped_lines.select("*", line_block_id())
        .withColumn("previous", previous_ts)
        .groupBy(*BLOCK_KEY)
        .agg(
            *named_aggregates(
                inside="count_if(ts < previous)",
                opens="min_by(ts, line_no)",
                closes="max_by(ts, line_no)",
            )
        )
    )
    return (
        blocks.withColumn(
            "previous",
            F.lag("closes").over(Window.partitionBy("mission_id").orderBy("block")),
        )
        .groupBy("mission_id")
        .agg(
            *named_aggregates(backward_steps="sum(inside) + count_if(opens < previous)")
        )
    )


def _compute_median_intervals(timestamped_lines: DataFrame) -> DataFrame:
    median = F.avg("step") / MICROS_PER_SECOND
    return (
        get_middle_intervals(timestamped_lines)
        .groupBy("mission_id", "n_steps")
        .agg(median.alias("median_step_seconds"))
    )


def get_middle_intervals(
    timestamped_lines: DataFrame, *segment_keys: Column
) -> DataFrame:
    """Return the middle one or two of the `n_steps` intervals between a mission's distinct timestamps, in microseconds.

    Values come from an exact histogram. `segment_keys` are expressions on `opens`, the first timestamp of a slice,
    that split the series into segments; intervals that cross segments are excluded.
    """
    timestamps = (
        timestamped_lines.select("mission_id", "ts")
        .distinct()
        .withColumn("slice", period_index("ts", series.SLICE_SECONDS))
    )
    previous_ts = F.lag("ts").over(series.slice_window())
    within_slice_intervals = timestamps.select(
        "mission_id", (F.unix_micros("ts") - F.unix_micros(previous_ts)).alias("step")
    )
    previous_slice_end = F.lag("closes").over(
        Window.partitionBy("mission_id", *segment_keys).orderBy("slice")
    )
    cross_slice_intervals = (
        timestamps.groupBy("mission_id", "slice")
        .agg(*named_aggregates(opens="min(ts)", closes="max(ts)"))
        .select(
            "mission_id",
            (F.unix_micros("opens") - F.unix_micros(previous_slice_end)).alias("step"),
        )
    )
    histogram = stage(
        within_slice_intervals.union(cross_slice_intervals)
        .dropna()
        .groupBy("mission_id", "step")
        .agg(F.count("*").alias("n"))
    )
    return (
        running_totals(histogram, ["mission_id"], ["step"], {"n_to": F.col("n")})
        .join(
            histogram.groupBy("mission_id").agg(F.sum("n").alias("n_steps")),
            "mission_id",
        )
        .filter("2 * n_to >= n_steps AND 2 * (n_to - n) <= n_steps")
        .select("mission_id", "n_steps", "step")
    )


def duplicate_recordings(
    readings: DataFrame, min_shared: int = 20, min_containment: float = 0.5
) -> DataFrame:
    """Return all mission pairs that share at least `min_shared` readings and `min_containment` of the smaller mission.

    Two optimizations avoid comparing every pair with a reading in common. First, readings shared by the same set of
    missions are grouped into one weighted bundle, so a recording uploaded many times costs one item, not one per line.
    Second, each mission probes for matches using only its rarest bundles, enough that the rest could contribute at most
    half the required overlap (prefix filtering; Chaudhuri et al., 2006). The exact overlap is computed only for pairs
    that reach the other half within this prefix, which prunes missions with occasional chance matches.

    Chance matches grow quadratically with the mission count, so only missions from `find_duplicate_candidates` are bundled.
    """
    readings = stage(readings.select("mission_id", "ts", "temp_c"))
    candidate_missions = stage(
        find_duplicate_candidates(readings, min_shared, min_containment)
    )
    bundles, candidate_pairs = duplicate_candidates(
        readings.join(candidate_missions, "mission_id", "semi"),
        min_shared,
        min_containment,
    )
    return (
        candidate_pairs.join(bundles, "mission_id")
        .join(
            bundles.selectExpr("mission_id AS other_id", "bundle"),
            ["other_id", "bundle"],
            "semi",
        )
        .groupBy(*candidate_pairs.columns)
        .agg(F.sum("weight").alias("shared_readings"))
        .filter("shared_readings >= needed")
        .selectExpr(
            "least(mission_id, other_id) AS mission_a",
            "greatest(mission_id, other_id) AS mission_b",
            "shared_readings",
            "if(mission_id < other_id, size, other_size) AS readings_a",
            "if(mission_id < other_id, other_size, size) AS readings_b",
            "shared_readings / size AS containment",
        )
    )


def find_duplicate_candidates(
    readings: DataFrame, min_shared: int = 20, min_containment: float = 0.5
) -> DataFrame:
    """Return every `mission_id` that `duplicate_recordings` would pair, with few false positives, using one shuffle.

    Matches are counted per time slice. Slices in which a pair shares less than half of `min_containment` cannot add up
    to half the required overlap, so they are pruned early and the remaining slices must supply the rest.
    If more than `MAX_PAIRED_HOLDERS` missions share a reading, they all become candidates.
    """
    reading_window = Window.partitionBy("ts", "temp_c", "slice")
    within_pair_limit = F.col("n_holders") <= MAX_PAIRED_HOLDERS
    # Self-pairs count each mission's own readings. A null `other_id` marks readings shared too widely to pair.
    paired_ids = F.when(within_pair_limit, F.col("holders")).otherwise(
        F.array("mission_id", F.lit(None))
    )
    slice_match_counts = (
        series.repartition_by_slice(readings)
        .select(
            *series.SLICE_KEY,
            "ts",
            "temp_c",
            F.count("*").over(reading_window).alias("n_holders"),
        )
        .withColumn(
            "holders",
            F.collect_list(F.when(within_pair_limit, F.col("mission_id"))).over(
                reading_window
            ),
        )
        .select(*series.SLICE_KEY, F.explode(paired_ids).alias("other_id"))
        .groupBy(*series.SLICE_KEY, "other_id")
        .agg(F.count("*").alias("shared"))
        .withColumn("size", F.max("shared").over(Window.partitionBy(*series.SLICE_KEY)))
        .filter(f"other_id IS NULL OR 2 * shared >= size * {min_containment}D")
    )
    return (
        slice_match_counts.repartition("mission_id")
        .groupBy("mission_id", "other_id")
        .agg(F.sum("shared").alias("shared"))
        .withColumn("size", F.max("shared").over(Window.partitionBy("mission_id")))
        .filter("NOT other_id <=> mission_id")
        .filter(
            f"other_id IS NULL OR 2 * shared >= greatest({min_shared}, floor(size * {min_containment}D))"
        )
        .selectExpr("explode(array(mission_id, other_id)) AS mission_id")
        .dropna()
        .distinct()
    )


def duplicate_candidates(
    readings: DataFrame, min_shared: int, min_containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return each mission's weighted bundles and the candidate pairs for `duplicate_recordings` to verify."""
    readings = stage(readings.select("mission_id", "ts", "temp_c"))
    # Fingerprint the set of missions sharing a reading by its size, min, max and a 128-bit digest to avoid collecting it.
    fingerprint_exprs = {
        "n_holders": "count(*)",
        "lowest": "min(mission_id)",
        "highest": "max(mission_id)",
        "digest_1": "bit_xor(xxhash64(1, mission_id))",
        "digest_2": "bit_xor(xxhash64(2, mission_id))",
    }
    reading_window = Window.partitionBy("ts", "temp_c")
    bundles = stage(
        shuffles.repartition_by_keys(filter_valid_lines(readings), "ts", "temp_c")
        .withColumn(
            "bundle",
            F.struct(
                *(
                    F.expr(sql).over(reading_window).alias(name)
                    for name, sql in fingerprint_exprs.items()
                )
            ),
        )
        .filter("bundle.n_holders > 1")
        .groupBy("mission_id", "bundle")
        .agg(F.count("*").alias("weight"))
    )
    mission_sizes = stage(
        readings.groupBy("mission_id")
        .agg(F.count("*").alias("size"))
        .join(
            bundles.groupBy("mission_id").agg(F.sum("weight").alias("n_common")),
            "mission_id",
        )
        .filter(F.col("n_common") >= min_shared)
        .selectExpr(
            "*", f"greatest({min_shared}, ceil(size * {min_containment}D)) AS needed"
        )
    )
    bundles_with_sizes = bundles.join(mission_sizes, "mission_id")
    prefix_bundles = running_totals(
        bundles_with_sizes.filter("n_common >= needed"),
        ["mission_id"],
        ["bundle"],
        {"weight_to": F.col("weight")},
    ).filter("n_common - weight_to + weight > needed div 2")
    other_bundles = bundles_with_sizes.selectExpr(
        "bundle", "mission_id AS other_id", "size AS other_size"
    )
    pair_columns = ["mission_id", "other_id", "size", "other_size", "needed"]
    candidate_pairs = (
        prefix_bundles.join(other_bundles, "bundle")
        .filter("size < other_size OR size = other_size AND mission_id < other_id")
        .groupBy(*pair_columns)
        .agg(F.sum("weight").alias("hits"))
        .filter("hits + needed div 2 >= needed")
    )
    return bundles, candidate_pairs.select(*pair_columns)
