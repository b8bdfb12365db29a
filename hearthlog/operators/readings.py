"""Parse raw logger lines into typed readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import MINUTE, period_index, utc_date
from hearthlog.functions.parsing import parse_decimal, parse_instant, written_date
from hearthlog.operators import series, shuffles

# Line numbers are unique within a mission, so a block holds at most 2 ** BLOCK_BITS lines however long the mission is.
BLOCK_BITS = 14
BLOCK_KEY = ["mission_id", "block"]


def line_block_id() -> Column:
    """Return the block id of a line. Keying joins and windows by mission and block avoids hot keys."""
    return F.shiftright("line_no", BLOCK_BITS).alias("block")


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Add `ts` and `temp_c`, null where parsing fails, and a `problem` naming any failure: `time`, `value` or `both`."""
    parsed = F.struct(
        parse_instant(F.col("ts_text")).alias("ts"),
        parse_decimal(F.col("value_text")).alias("temp_c"),
    )
    # A generator blocks predicate pushdown. With a projection, filters are pushed down and every line is parsed twice.
    return raw_lines.select("*", F.inline(F.array(parsed))).selectExpr(
        "*",
        """CASE WHEN ts IS NULL AND temp_c IS NULL THEN 'both'
                WHEN ts IS NULL THEN 'time'
                WHEN temp_c IS NULL THEN 'value' END AS problem""",
    )


def parse_times(raw_lines: DataFrame) -> DataFrame:
    """Add only `ts`, for queries that do not need temperatures."""
    return raw_lines.withColumn(
        "ts", F.explode(F.array(parse_instant(F.col("ts_text"))))
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that have both a timestamp and a temperature."""
    return lines.filter("ts IS NOT NULL AND temp_c IS NOT NULL")


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a null timestamp or temperature."""
    return lines.filter("ts IS NULL OR temp_c IS NULL")


def nullify_valid_raw_text(lines: DataFrame) -> DataFrame:
    """Set the raw text of valid lines to null, so that lines take little more storage than readings."""
    return lines.withColumns(
        {
            name: F.expr(f"if(problem IS NULL, NULL, {name})")
            for name in ("ts_text", "value_text")
        }
    )


def deduplicate_readings(lines: DataFrame, margin: int = 0) -> DataFrame:
    """Deduplicate by mission and timestamp, keeping the last valid line. `copies` counts the valid lines per key.

    Nearly every key is unique, so lines are aggregated only after the shuffle, which leaves the readings partitioned
    as `series` requires. With a `margin`, the same shuffle also extends each slice with the readings up to that many
    seconds after it, as `series.with_slice_overlap` does.
    """
    keys = [key for key in series.SLICE_KEY if key in lines.columns]
    # This column order keeps the bytes that vary between lines close together, which improves shuffle compression.
    valid_lines = filter_valid_lines(lines).select("temp_c", "line_no", "ts", *keys)
    latest_aggregates = named_aggregates(
        line_no="max(line_no)", temp_c="max_by(temp_c, line_no)", copies="count(*)"
    )
    if margin:
        return (
            series.with_slice_overlap(valid_lines, after=margin)
            .groupBy(*series.SLICE_KEY, "is_own", "ts")
            .agg(*latest_aggregates)
        )
    deduplicated = (
        series.repartition_by_mission_slice(valid_lines)
        .groupBy(*series.SLICE_KEY, "ts")
        .agg(*latest_aggregates)
    )
    return deduplicated if "slice" in lines.columns else deduplicated.drop("slice")


def build_block_index(raw_lines: DataFrame) -> DataFrame:
    """Return one row per block of lines, with its `n_lines` and the mission's `last_block` and `dot_date`.

    `dot_date` is the date written on the mission's first line. Mission metadata is joined to this small index first,
    then added to the lines in a single join by `join_block_index`.
    """
    blocks = raw_lines.groupBy("mission_id", line_block_id()).agg(
        F.count("*").alias("n_lines"),
        F.min_by(written_date(F.col("ts_text")), "line_no").alias("dot_date"),
    )
    mission_window = Window.partitionBy("mission_id")
    return blocks.withColumns(
        {
            "dot_date": F.min_by("dot_date", "block").over(mission_window),
            "last_block": F.max("block").over(mission_window),
        }
    )


def repartition_by_block(
    lines: DataFrame, keep_line_no: bool = True, truncate_to_minute: bool = False
) -> DataFrame:
    """Repartition parsed lines by mission and block, so that later joins and windows on those keys need no shuffle.

    Spark reuses an exchange only if it is identical in each branch. Lines are therefore packed and filtered before the
    shuffle, which prevents branch-specific predicate pushdown and column pruning. Only the caller can reduce the data:
    `keep_line_no=False` drops `line_no`, and `truncate_to_minute` rounds `ts` down, which does not affect labels.
    """
    time_value = period_index("ts", MINUTE) if truncate_to_minute else F.col("ts")
    line_struct = F.struct(
        "temp_c", *(["line_no"] if keep_line_no else []), time_value.alias("ts")
    )
    packed = lines.select(
        "mission_id", line_block_id(), F.array(line_struct).alias("line")
    )
    filtered = packed.filter("mission_id IS NOT NULL AND block IS NOT NULL")
    repartitioned = shuffles.repartition_by_keys(filtered, *BLOCK_KEY).select(
        *BLOCK_KEY, F.inline_outer("line")
    )
    return (
        repartitioned.withColumn("ts", F.timestamp_seconds(F.col("ts") * MINUTE))
        if truncate_to_minute
        else repartitioned
    )


def join_block_index(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join lines to `index` on mission and block. Unmatched lines are dropped."""
    lines_with_block = (
        lines if "block" in lines.columns else lines.select("*", line_block_id())
    )
    return lines_with_block.join(index, BLOCK_KEY).drop(
        "block", "last_block", "n_lines"
    )


def get_daily_time_bounds(lines: DataFrame) -> DataFrame:
    """Return the first and last timestamp of the valid lines per mission and UTC date."""
    return (
        filter_valid_lines(lines)
        .groupBy("mission_id", utc_date("ts").alias("reading_date"))
        .agg(*named_aggregates(first_ts="min(ts)", last_ts="max(ts)"))
    )


def get_recording_spans(lines: DataFrame) -> DataFrame:
    """Return each mission's line count and its earliest and latest timestamp."""
    return lines.groupBy("mission_id").agg(
        *named_aggregates(n_readings="count(*)", first_ts="min(ts)", last_ts="max(ts)")
    )


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the reading count and the min, max and mean temperature per mission and UTC date."""
    return readings.groupBy("mission_id", utc_date("ts").alias("reading_date")).agg(
        *named_aggregates(
            n_readings="count(*)",
            min_temp="min(temp_c)",
            max_temp="max(temp_c)",
            mean_temp="avg(temp_c)",
        )
    )


def nest_by_day(readings: DataFrame) -> DataFrame:
    """Collect readings into one array per mission and UTC date, in line order. Those with a null `ts` share an array."""
    return (
        readings.groupBy("mission_id", utc_date("ts").alias("reading_date"))
        .agg(
            *named_aggregates(
                readings="sort_array(collect_list(struct(line_no, ts, temp_c)))"
            )
        )
        .withColumn("n_readings", F.size("readings").cast("long"))
    )


def unnest_readings(nested: DataFrame) -> DataFrame:
    """Explode the output of `nest_by_day` into one row per reading, repeating the other columns."""
    return nested.select("*", F.inline("readings")).drop(
        "readings", "n_readings", "reading_date"
    )
