"""Label each reading with its household, stove and cooking status."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import DAY, HOUR, MINUTE, period_index, add_minutes
from hearthlog.operators.events import join_minute_ranges
from hearthlog.operators.joins import join_on
from hearthlog.operators.readings import BLOCK_KEY
from hearthlog.operators.series import SLICE_KEY, SLICE_SECONDS

COOKING = "cooking"
NORMAL = "normal"


def tag(recordings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Add `hhid`, `set_no` and `stove` from every deployment with the same site and raw id that started on `dot_date`.

    Works on rows of any grain. Tagging the block index is far cheaper than tagging the lines.
    """
    join_keys = ["irc", "dot_id", "dot_date"]
    lookup = deployments.withColumnRenamed("start_date", "dot_date").select(
        *join_keys, "hhid", "set_no", "stove"
    )
    return join_on(recordings, lookup, join_keys, "left")


def mark_cooking(lines: DataFrame, covered_ranges: DataFrame) -> DataFrame:
    """Add `is_cooking` and `n_events`, the number of events overlapping the line's minute, without duplicating lines.

    Readings with a `slice` column are not reshuffled; the ranges are repartitioned by slice instead.
    """
    if "slice" in lines.columns:
        sliced_ranges = covered_ranges.withColumn(
            "slice", F.floor(F.col("hour") / (SLICE_SECONDS // HOUR))
        )
        return _mark_in_place(lines, sliced_ranges, SLICE_KEY)
    return join_minute_ranges(lines, covered_ranges, "left").withColumns(
        {
            "is_cooking": F.expr("n_events IS NOT NULL"),
            "n_events": F.zeroifnull("n_events"),
        }
    )


def mark_blocks(gathered: DataFrame, covered_ranges: DataFrame) -> DataFrame:
    """Add the same columns as `mark_cooking` to lines from `repartition_by_block`, without reshuffling them.

    Each block is joined only to the ranges of the hours in which it has lines, encoded as per-minute counts. Those
    ranges are looked up using one row per block and day, with a bitmask of its hours.
    """
    day = F.floor(F.col("hour") / (DAY // HOUR))
    hour_bit = F.expr(f"shiftleft(1, int(pmod(hour, {DAY // HOUR})))")
    hour_masks = (
        gathered.select(*BLOCK_KEY, period_index("ts", HOUR).alias("hour"))
        .groupBy(*BLOCK_KEY, day.alias("day"))
        .agg(F.bit_or(hour_bit).alias("hours"))
    )
    candidate_ranges = hour_masks.join(
        covered_ranges.withColumn("day", day), ["mission_id", "day"]
    )
    return _mark_in_place(
        gathered,
        candidate_ranges.filter(F.col("hours").bitwiseAND(hour_bit) != 0),
        BLOCK_KEY,
    )


def _mark_in_place(lines: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    hour = period_index("ts", HOUR)
    minute = F.pmod(period_index("ts", MINUTE), 60).cast("int")
    minute_counts_sql = """aggregate(sort_array(ranges), CAST(array() AS array<int>), (counts, range) -> concat(
        counts,
        array_repeat(0, int(range.first - hour * 60) - size(counts)),
        array_repeat(range.n, int(range.last - range.first) + 1)))"""
    counts_by_key = (
        ranges.repartition(*keys)
        .groupBy(*keys, "hour")
        .agg(
            *named_aggregates(
                ranges="collect_list(struct(first_minute AS first, last_minute AS last, int(n_events) AS n))"
            )
        )
        .groupBy(*keys)
        .agg(
            *named_aggregates(
                by_hour=f"map_from_entries(collect_list(struct(hour, {minute_counts_sql})))"
            )
        )
    )
    n_events = F.zeroifnull(F.get(F.try_element_at("by_hour", hour), minute))
    marked = lines.join(counts_by_key.hint("merge"), keys, "left").select(
        *lines.columns, n_events.alias("n_events")
    )
    return marked.withColumn("is_cooking", F.col("n_events") > 0)


def present(marked: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the text label `event` and clamp temperatures to the lower bound used for plotting."""
    temp = F.col("temp_c")
    return marked.withColumns(
        {
            "event": F.when(F.col("is_cooking"), COOKING).otherwise(NORMAL),
            "temp_c": F.when(temp < config.temp_floor_c, config.temp_floor_c).otherwise(
                temp
            ),
        }
    )


def explode_per_event(marked: DataFrame) -> DataFrame:
    """Explode each line into one row per event that covers it. Lines without an event are kept once."""
    return marked.withColumn(
        "_copy", F.expr("explode(array_repeat(0, int(greatest(n_events, 1))))")
    ).drop("_copy")


def compute_run_offsets(marked: DataFrame) -> DataFrame:
    """Compute each later block's run offset (`carried_run`) from the marked lines before the mission's `last_block`."""
    block_stats = (
        marked.withColumn(
            "changed", F.col("is_cooking") != F.lag("is_cooking").over(_block_window())
        )
        .groupBy(*BLOCK_KEY, "last_block")
        .agg(
            *named_aggregates(
                inner_changes="count_if(changed)",
                starts_cooking="min_by(is_cooking, line_no)",
                ends_cooking="max_by(is_cooking, line_no)",
            )
        )
    )
    mission_window = Window.partitionBy("mission_id").orderBy("block")
    changed_at_start = F.col("starts_cooking") != F.lag("ends_cooking", 1, False).over(
        mission_window
    )
    return block_stats.withColumn(
        "changes", F.col("inner_changes") + changed_at_start.cast("int")
    ).select(
        "mission_id",
        F.sum("changes").over(mission_window).alias("carried_run"),
        F.coalesce(F.lead("block").over(mission_window), "last_block").alias("block"),
    )


def assign_run_ids(marked: DataFrame, run_offsets: DataFrame) -> DataFrame:
    """Add `run_id`, the cumulative count of label changes in the mission's line order, starting from normal.

    Odd runs are cooking, so the parity of a block's run offset also gives the label preceding its first line.
    """
    prev_label = F.coalesce(
        F.lag("is_cooking").over(_block_window()),
        F.expr("carried_run % 2 = 1"),
        F.lit(False),
    )
    running_window = _block_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        marked.join(run_offsets, BLOCK_KEY, "left")
        .withColumn("_changed", F.col("is_cooking") != prev_label)
        .withColumn(
            "run_id",
            F.zeroifnull("carried_run") + F.count_if("_changed").over(running_window),
        )
        .drop("_changed", "carried_run")
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*BLOCK_KEY).orderBy("line_no")


def summarize_runs(labelled: DataFrame) -> DataFrame:
    """Return one row per run of equal labels, with its line range, reading count, time range and peak temperature."""
    return labelled.groupBy("mission_id", "run_id", "event").agg(
        *named_aggregates(
            first_line="min(line_no)",
            last_line="max(line_no)",
            n_readings="count(*)",
            run_start="min(ts)",
            run_end="max(ts)",
            peak_temp="max(temp_c)",
        )
    )


def compute_diurnal_profile(
    labelled: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate readings by site, stove type and local time-of-day bucket, using each row's `utc_offset_minutes`."""
    minute = F.pmod(
        period_index(add_minutes("ts", F.col("utc_offset_minutes")), MINUTE),
        DAY // MINUTE,
    )
    minute_of_day = (
        (minute - minute % config.overlay_minutes).cast("int").alias("minute_of_day")
    )
    return labelled.groupBy("irc", "stove_type", minute_of_day).agg(
        *named_aggregates(
            n_readings="count(*)",
            cooking_share="avg(int(is_cooking))",
            mean_temp="avg(temp_c)",
        )
    )


def evaluate_thresholds(
    marked: DataFrame, missions: DataFrame, thresholds: range = range(30, 151, 5)
) -> DataFrame:
    """Compute the confusion matrix and F1 score of `temp_c > threshold` as a cooking predictor, per site and threshold.

    Readings are pre-aggregated by whole degree, so only those counts are exploded across the thresholds.
    """
    degree = F.expr(
        f"ceil(greatest({min(thresholds)}, least(temp_c, {max(thresholds) + 1})))"
    ).alias("degree")
    histogram = (
        marked.groupBy("mission_id", degree)
        .agg(
            *named_aggregates(
                cooking="count_if(is_cooking)", normal="count_if(NOT is_cooking)"
            )
        )
        .join(missions.select("mission_id", "irc"), "mission_id")
        .groupBy("irc", "degree")
        .agg(*named_aggregates(cooking="sum(cooking)", normal="sum(normal)"))
    )
    return (
        histogram.withColumn("threshold_c", F.explode(F.lit(list(thresholds))))
        .groupBy("irc", "threshold_c")
        .agg(
            *named_aggregates(
                hot_cooking="sum(if(degree > threshold_c, cooking, 0))",
                hot_normal="sum(if(degree > threshold_c, normal, 0))",
                cold_cooking="sum(if(degree > threshold_c, 0, cooking))",
                cold_normal="sum(if(degree > threshold_c, 0, normal))",
            )
        )
        .withColumn(
            "f1",
            F.expr(
                "try_divide(2 * hot_cooking, 2 * hot_cooking + hot_normal + cold_cooking)"
            ),
        )
    )
