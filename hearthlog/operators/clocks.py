"""Repair line timestamps using each line's position in the file and its mission's sampling interval."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.parsing import parse_timestamp_with_formats
from hearthlog.operators import quality
from hearthlog.operators.readings import BLOCK_KEY, line_block_id
from hearthlog.sources.scratch import stage

# A logger's clock resets to the year 2000 on power loss, so any timestamp before this cutoff is invalid.
MIN_VALID_TIMESTAMP = "TIMESTAMP '2001-01-01T00:00:00Z'"
_MIN_TIMESTAMP = "TIMESTAMP '0001-01-01T00:00:00Z'"
_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31T23:59:59.999999Z'"


def repair_resets(lines: DataFrame) -> DataFrame:
    """Return every line with its `repaired_ts` and an `outcome` of `sound`, `no_time`, `repaired` or `unrepaired`."""
    lines = stage(lines.select("mission_id", "line_no", "ts", "temp_c"))
    unchanged = lines.filter(f"ts IS NULL OR ts >= {MIN_VALID_TIMESTAMP}").selectExpr(
        "*", "ts AS repaired_ts", "if(ts IS NULL, 'no_time', 'sound') AS outcome"
    )
    return unchanged.union(
        infer_reset_timestamps(lines).selectExpr(
            "*", "if(repaired_ts IS NULL, 'unrepaired', 'repaired')"
        )
    )


def infer_reset_timestamps(lines: DataFrame) -> DataFrame:
    """Return the lines affected by a clock reset, with an inferred `repaired_ts`.

    The timestamp is extrapolated at the sampling interval from the previous valid line, falling back to the next one.
    It is null if there is no valid line or sampling interval, or if the result is itself invalid. `lines` should be
    cheap to scan twice.
    """
    is_reset = F.expr(f"ts < {MIN_VALID_TIMESTAMP}")
    return _with_candidate_timestamps(lines, is_reset, ~is_reset).selectExpr(
        *lines.columns,
        f"{_micros_to_timestamp_sql('coalesce(from_earlier, from_later)', MIN_VALID_TIMESTAMP)} AS repaired_ts",
    )


def recover_timestamps(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Return the lines without a parsed timestamp, with a `recovered_ts` and the recovery `method`.

    The method is `respelt` if the text parses with one of `formats`. Otherwise it is `inferred`, meaning extrapolated
    from the nearest timestamped lines. It is `none` if inference fails too, for example when the estimates from the
    preceding and following lines differ by half a sampling interval or more.
    """
    columns = ["mission_id", "line_no", "ts_text", "temp_c"]
    is_missing = F.col("ts").isNull()
    reparsed_columns = {
        "ts": F.coalesce("ts", parse_timestamp_with_formats(F.col("ts_text"), formats)),
        "lost": is_missing,
    }
    lines = stage(
        lines.withColumns(
            {**reparsed_columns, "ts_text": F.when(is_missing, F.col("ts_text"))}
        ).select(*columns, *reparsed_columns)
    )
    inferred_micros_sql = "if(2 * abs(from_earlier - from_later) >= step, NULL, coalesce(from_earlier, from_later))"
    inferred = (
        _with_candidate_timestamps(lines, is_missing, ~is_missing)
        .selectExpr(
            *columns,
            f"{_micros_to_timestamp_sql(inferred_micros_sql, _MIN_TIMESTAMP)} AS recovered_ts",
        )
        .selectExpr("*", "if(recovered_ts IS NULL, 'none', 'inferred') AS method")
    )
    return inferred.union(
        lines.filter("lost AND ts IS NOT NULL").selectExpr(*columns, "ts", "'respelt'")
    )


def _with_candidate_timestamps(
    lines: DataFrame, is_target: Column, is_anchor: Column
) -> DataFrame:
    """Return the target lines with their sampling interval (`step`) and timestamps extrapolated from nearest anchors.

    The interval and both candidates are in microseconds. Only blocks that contain a target line are joined to the
    anchors in preceding and following blocks.
    """
    affected = lines.join(
        stage(lines.filter(is_target).select("mission_id").distinct()),
        "mission_id",
        "semi",
    )
    middle_intervals = quality.get_middle_intervals(
        affected.filter("ts IS NOT NULL"), F.expr(f"opens < {MIN_VALID_TIMESTAMP}")
    )
    sampling_intervals = middle_intervals.groupBy("mission_id").agg(
        F.min("step").alias("step")
    )

    asc_window, desc_window = (
        Window.partitionBy(*BLOCK_KEY).orderBy(sort_fn("line_no"))
        for sort_fn in (F.asc, F.desc)
    )
    numbered_lines = stage(
        affected.select("*", line_block_id())
        .withColumn("place", F.row_number().over(asc_window).cast("long"))
        .withColumn(
            "anchor",
            F.when(is_anchor, F.struct("place", F.unix_micros("ts").alias("micros"))),
        )
        .withColumn("earlier", F.last("anchor", True).over(asc_window))
        .withColumn("is_last", F.lead("place").over(asc_window).isNull())
        .withColumn("later", F.last("anchor", True).over(desc_window))
        .filter(is_target | F.expr("place = 1 OR is_last"))
    )
    preceding_window, following_window = (
        Window.partitionBy("mission_id")
        .orderBy(sort_fn("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for sort_fn in (F.asc, F.desc)
    )
    offset_anchors = {
        name: F.col(name).withField("place", F.expr(f"{name}.place + lines_before"))
        for name in ("earlier", "later")
    }
    blocks = (
        numbered_lines.groupBy(*BLOCK_KEY)
        .agg(
            F.max("place").alias("n_lines"),
            F.max("earlier").alias("earlier"),
            F.min("later").alias("later"),
        )
        .withColumn(
            "lines_before", F.zeroifnull(F.sum("n_lines").over(preceding_window))
        )
        .select(
            *BLOCK_KEY,
            "lines_before",
            F.max(offset_anchors["earlier"])
            .over(preceding_window)
            .alias("outer_earlier"),
            F.min(offset_anchors["later"]).over(following_window).alias("outer_later"),
        )
        .join(sampling_intervals, "mission_id", "left")
    )
    candidate_columns = {
        f"from_{name}": F.expr(
            f"{name}.micros + CAST(step AS decimal(18)) * (lines_before + place - {name}.place)"
        )
        for name in offset_anchors
    }
    return (
        numbered_lines.filter(is_target)
        .join(stage(blocks), BLOCK_KEY)
        .withColumns(
            {
                name: F.coalesce(anchor, f"outer_{name}")
                for name, anchor in offset_anchors.items()
            }
        )
        .withColumns(candidate_columns)
    )


def _micros_to_timestamp_sql(micros: str, min_timestamp: str) -> str:
    in_range = f"{micros} BETWEEN unix_micros({min_timestamp}) AND unix_micros({_MAX_TIMESTAMP})"
    return f"if({in_range}, timestamp_micros(try_cast({micros} AS bigint)), NULL)"
