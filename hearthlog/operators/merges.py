"""Compute upserts to the stored tables from a new delivery. Each function returns only the rows to write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.operators.forms import RECORD_KEY, VERSION_ORDER, get_latest_versions
from hearthlog.operators.joins import join_on, semi_join_on
from hearthlog.operators.readings import filter_valid_lines
from hearthlog.sources.scratch import stage

READING_KEY = ["mission_id", "ts"]


def get_reading_upserts(stored: DataFrame, incoming_lines: DataFrame) -> DataFrame:
    """Return the incoming readings that are new or differ from the stored ones, with their `outcome`.

    The delivery is deduplicated by keeping the last folder, then the last record. The stored table is first filtered to
    the incoming missions, whose ids remain small enough to broadcast even when their timestamps are far too many. Rows
    of other missions are only scanned.
    """
    incoming = stage(
        filter_valid_lines(incoming_lines)
        .groupBy(*READING_KEY)
        .agg(*named_aggregates(temp_c="max_by(temp_c, struct(folder, row_no))"))
    )
    mission_ids = stage(incoming.select("mission_id").distinct())
    existing = stored.join(mission_ids, "mission_id", "semi").selectExpr(
        *READING_KEY, "temp_c AS stored_c", "outcome"
    )
    return (
        incoming.join(existing, READING_KEY, "left")
        .filter("NOT temp_c <=> stored_c")
        .selectExpr(
            *READING_KEY,
            "temp_c",
            "if(outcome != 'inserted', 'updated', 'inserted') AS outcome",
        )
    )


def get_record_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming form records that are new or at least as recent as the stored version, with their `outcome`."""
    version_sql = f"struct({', '.join(VERSION_ORDER)})"
    existing = stored.selectExpr(
        *RECORD_KEY, f"{version_sql} AS _stored_version", "outcome"
    )
    return (
        join_on(
            get_latest_versions(incoming).drop("versions"), existing, RECORD_KEY, "left"
        )
        .filter(f"_stored_version IS NULL OR {version_sql} >= _stored_version")
        .withColumn(
            "outcome", F.expr("if(outcome != 'inserted', 'replaced', 'inserted')")
        )
        .drop("_stored_version")
    )


def keep_latest_delivery(incoming: DataFrame, key: str = "mission_id") -> DataFrame:
    """Keep the rows from the latest `folder` of each non-null `key`, since later exports supersede earlier ones."""
    latest_folders = (
        incoming.dropna(subset=[key]).groupBy(key).agg(F.max("folder").alias("folder"))
    )
    return semi_join_on(incoming, latest_folders, [key, "folder"])
