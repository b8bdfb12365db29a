"""Jobs that parse, clean and write logger readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.operators import readings
from hearthlog.plans.readings.daily_summary import DailySummary
from hearthlog.plans.study import INDEX_INPUTS, READINGS_INPUTS, Study
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage


def clean_missions(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter the catalog to the study's missions and normalize their site and device id."""
    return Study(spark, data_dir, config).missions


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every logger line. An invalid timestamp or value becomes null and is flagged in `problem`."""
    return Study(spark, data_dir).lines.select(
        "mission_id", "line_no", "ts", "temp_c", "problem"
    )


def load_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the parsed lines of the study's missions, enriched with site, device and mission start date.

    If `out_dir` is set, also write `block_index`. When `out_dir` is the data directory, the usage reports can read
    that index instead of scanning the lines.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    if out_dir:
        tag = study.version(INDEX_INPUTS)
        outputs.table("block_index").write(study.index, tag=tag)
    return outputs.store("load_readings", study.study_lines)


def distinct_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings deduplicated by mission and timestamp, and quarantine invalid lines with their raw text.

    When `out_dir` is the data directory, the temperature signal jobs read this table instead of the raw lines.
    """
    study = Study(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    tag = study.version(READINGS_INPUTS)
    rejected = readings.filter_invalid_lines(study.lines).select(
        "mission_id", "line_no", "ts_text", "value_text", "problem"
    )
    outputs.table("unreadable_lines").write(rejected, tag=tag)
    return outputs.table("distinct_readings").write(study.readings, tag=tag)


def nest_mission_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one sorted array of readings per mission and day, and verify the round trip by row count and checksum."""
    study = Study(spark, data_dir, config)
    missions = stage(study.missions.select("mission_id", "irc", "dot_id"))
    parsed = readings.parse_lines(
        study.table("raw_readings").join(missions, "mission_id", "semi")
    )
    nested = readings.nest_by_day(parsed).join(missions, "mission_id")
    stored = Outputs(spark, out_dir).store(
        "nest_mission_series",
        nested.select(
            "mission_id", "reading_date", "irc", "dot_id", "n_readings", "readings"
        ),
    )
    checksum_exprs = (
        F.count("*"),
        F.bit_xor(F.xxhash64("ts", "mission_id", "line_no", "temp_c")),
    )
    if (
        readings.unnest_readings(stored).agg(*checksum_exprs).first()
        != parsed.agg(*checksum_exprs).first()
    ):
        raise RuntimeError("the stored series do not unpack to the lines that went in")
    return stored


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily temperature summary in monthly batches of downloads.

    Only the days affected by a batch are recomputed. Committed batches are skipped, so an interrupted run can resume.
    """
    summary = DailySummary(Outputs(spark, out_dir))
    summary.refresh(Study(spark, data_dir).table("raw_readings"))
    return summary.days.read()
