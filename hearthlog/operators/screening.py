"""Apply data quality checks to flag unreliable readings and identify loggers to retire."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import MINUTE, period_index
from hearthlog.functions.names import strip_device_prefix
from hearthlog.operators import clocks, quality, series
from hearthlog.operators.clocks import MIN_VALID_TIMESTAMP
from hearthlog.operators.missions import harmonize_ids
from hearthlog.operators.ordering import explode_range
from hearthlog.operators.readings import deduplicate_readings, filter_valid_lines
from hearthlog.operators.series import SLICE_KEY, SLICE_SECONDS
from hearthlog.operators.signals import SCALE_MAX_C, SCALE_MIN_C
from hearthlog.session import run_concurrently
from hearthlog.sources.scratch import stage

FAULTS = ("empty", "off_scale", "reset", "gap", "stuck", "spike")

_READING_KEY = ["mission_id", "ts"]
_IN_SENSOR_RANGE_SQL = f"BETWEEN {SCALE_MIN_C}D AND {SCALE_MAX_C}D"


def screen_readings(lines: DataFrame, missions: DataFrame) -> DataFrame:
    """Return the readings of `missions` with a `verdict`, a `clean_ts` and, where usable, a `clean_c`.

    All checks use the original timestamps and values. One shuffle by mission and slice is reused for deduplication,
    stuck runs, spikes and verdicts. Only readings in the same minute as a finding are reshuffled to join with it.
    """
    lines = _stage_typed_lines(lines)
    repaired_timestamps, duplicate_keys = run_concurrently(
        lines.sparkSession,
        lambda: stage(clocks.infer_reset_timestamps(lines).drop("temp_c")),
        lambda: stage(
            _find_duplicate_reading_keys(lines, missions).withColumn(
                "is_duplicate", F.lit(True)
            )
        ),
    )
    readings = _repartition_readings_for_reuse(lines)
    spikes = quality.find_spikes(readings).select(*_READING_KEY, "replacement_c")
    in_stuck_run = F.expr(
        "mission_id = stuck_id AND slice = stuck_slice AND ts BETWEEN run_start AND run_end"
    )
    enriched = readings.join(
        _build_slice_index(
            lines, missions, repaired_timestamps, duplicate_keys, spikes
        ).hint("merge"),
        SLICE_KEY,
    ).join(
        _explode_runs_by_slice(quality.find_stuck_runs(readings)).hint("merge"),
        in_stuck_run,
        "left",
    )
    in_flagged_minute = F.array_contains("minutes", period_index("ts", MINUTE))
    with_findings = (
        enriched.filter(in_flagged_minute)
        .join(repaired_timestamps, [*_READING_KEY, "line_no"], "left")
        .join(duplicate_keys, _READING_KEY, "left")
        .join(spikes.hint("merge"), _READING_KEY, "left")
    )
    verdict_sql = f"""CASE WHEN is_duplicate THEN 'duplicate' WHEN clean_ts IS NULL THEN 'undated'
                       WHEN stuck_id IS NOT NULL THEN 'stuck' WHEN replacement_c IS NOT NULL THEN 'spike'
                       WHEN temp_c {_IN_SENSOR_RANGE_SQL} THEN 'ok' ELSE 'off_scale' END"""
    clean_temp_sql = f"""CASE WHEN verdict = 'ok' THEN temp_c
                     WHEN verdict = 'spike' AND replacement_c {_IN_SENSOR_RANGE_SQL} THEN replacement_c END"""
    return (
        with_findings.unionByName(
            enriched.filter(~in_flagged_minute), allowMissingColumns=True
        )
        .withColumn(
            "clean_ts", F.expr(f"if(ts < {MIN_VALID_TIMESTAMP}, repaired_ts, ts)")
        )
        .withColumn("verdict", F.expr(verdict_sql))
        .select(
            *_READING_KEY,
            "line_no",
            "irc",
            "temp_c",
            "verdict",
            "clean_ts",
            F.expr(clean_temp_sql).alias("clean_c"),
        )
    )


def device_health(
    lines: DataFrame, catalog: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """For each device in the mission catalog, compute the fraction of its missions with each of the `FAULTS`."""
    lines = _stage_typed_lines(lines)
    readings = _repartition_readings_for_reuse(lines)
    findings = {
        "gap": quality.find_gaps(readings).filter(
            f"gap_start >= {MIN_VALID_TIMESTAMP}"
        ),
        "stuck": quality.find_stuck_runs(readings),
        "spike": quality.find_spikes(readings),
    }
    flags = (
        df.select("mission_id", F.lit(True).alias(fault)).distinct()
        for fault, df in findings.items()
    )
    counts = lines.groupBy("mission_id").agg(
        *named_aggregates(
            n_lines="count(*)",
            n_unreadable="count_if(ts IS NULL OR temp_c IS NULL)",
            off_scale=f"bool_or(temp_c NOT {_IN_SENSOR_RANGE_SQL})",
            reset=f"bool_or(ts < {MIN_VALID_TIMESTAMP})",
        )
    )
    catalog_devices = catalog.select(
        "id", strip_device_prefix(F.col("dot_name"), config)
    ).toDF("mission_id", "dot_id")
    devices = (
        harmonize_ids(catalog_devices, config)
        .select("mission_id", "dot_id")
        .dropna(subset="dot_id")
        .distinct()
    )
    return (
        reduce(
            lambda acc, df: acc.join(df, "mission_id", "left"),
            [counts, *flags],
            devices,
        )
        .withColumn("empty", F.expr("n_lines <=> n_unreadable"))
        .fillna(False, list(FAULTS))
        .groupBy("dot_id")
        .agg(
            *named_aggregates(
                n_missions="count(*)",
                n_lines="zeroifnull(sum(n_lines))",
                unreadable_rate="sum(n_unreadable) / sum(n_lines)",
                **{f"{fault}_rate": f"avg(int({fault}))" for fault in FAULTS},
                fault_rate=f"avg(int({' OR '.join(FAULTS)}))",
            )
        )
    )


def _stage_typed_lines(lines: DataFrame) -> DataFrame:
    """Materialize the parsed lines once for reuse across checks."""
    return stage(lines.select("mission_id", "line_no", "ts", "temp_c"))


def _repartition_readings_for_reuse(lines: DataFrame) -> DataFrame:
    """Return deduplicated readings with their `slice`, using one shuffle that all branches of a query can reuse.

    Spark reuses an exchange only if it is identical in each branch, so the null filter joins would add is applied to all.
    """
    filtered = lines.filter(
        F.col("mission_id").isNotNull() & period_index("ts", SLICE_SECONDS).isNotNull()
    )
    return series.with_slice(deduplicate_readings(filtered))


def _build_slice_index(
    lines: DataFrame, missions: DataFrame, *findings: DataFrame
) -> DataFrame:
    """Return the slices of `missions`, with their `irc` and the `minutes` that contain any of the `findings`."""
    sites = (
        series.with_slice(filter_valid_lines(lines))
        .select(*SLICE_KEY)
        .distinct()
        .join(missions, "mission_id")
    )
    flagged_minutes = (
        series.with_slice(df).select(
            *SLICE_KEY, period_index("ts", MINUTE).alias("minute")
        )
        for df in findings
    )
    return (
        sites.select(*SLICE_KEY, F.struct("irc").alias("site"))
        .unionByName(reduce(DataFrame.union, flagged_minutes), allowMissingColumns=True)
        .repartition(*SLICE_KEY)
        .groupBy(*SLICE_KEY)
        .agg(
            *named_aggregates(sites="collect_list(site)", minutes="collect_set(minute)")
        )
        .select(*SLICE_KEY, "minutes", F.inline("sites"))
    )


def _find_duplicate_reading_keys(lines: DataFrame, missions: DataFrame) -> DataFrame:
    """Return the keys of readings also found in a longer duplicate among `missions`, breaking ties by lowest mission id."""
    candidate_missions = stage(
        quality.find_duplicate_candidates(
            deduplicate_readings(series.repartition_by_slice(filter_valid_lines(lines)))
        )
    )
    readings = stage(
        deduplicate_readings(
            stage(lines.join(candidate_missions, "mission_id", "semi"))
        ).drop("line_no", "copies")
    )
    pairs = quality.duplicate_recordings(readings).selectExpr(
        "if(readings_a >= readings_b, mission_a, mission_b) AS original_id",
        "if(readings_a >= readings_b, mission_b, mission_a) AS mission_id",
    )
    pairs = stage(
        pairs.join(
            missions.selectExpr("mission_id AS original_id"), "original_id", "semi"
        )
    )
    originals = readings.withColumnRenamed("mission_id", "original_id").join(
        pairs, "original_id", "semi"
    )
    duplicates = readings.join(pairs, "mission_id").join(
        originals.hint("merge"), ["original_id", "ts", "temp_c"], "semi"
    )
    return duplicates.select(*_READING_KEY).distinct()


def _explode_runs_by_slice(runs: DataFrame) -> DataFrame:
    spans = runs.selectExpr("mission_id AS stuck_id", "run_start", "run_end")
    return explode_range(
        spans,
        period_index("run_start", SLICE_SECONDS),
        period_index("run_end", SLICE_SECONDS),
        "stuck_slice",
    )
