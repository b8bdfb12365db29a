"""Detect device mix-ups: overlapping placements, shared devices, and fuzzy matches between forms and recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import week_index
from hearthlog.operators.deployments import HOUSEHOLD_KEY
from hearthlog.operators.graphs import connected_components, greedy_matching
from hearthlog.operators.joins import join_on
from hearthlog.operators.missions import harmonize_ids
from hearthlog.operators.ordering import explode_range
from hearthlog.operators.reconcile import AWAITING_DOWNLOAD, MISSING_SENSOR_DATA
from hearthlog.sources.scratch import stage


def get_placements(
    deployments: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per deployment and harmonized device id, dropping rows with a null site, household or device."""
    return harmonize_ids(deployments, config).dropna(subset=[*HOUSEHOLD_KEY, "dot_id"])


def find_overlapping_placements(placements: DataFrame) -> DataFrame:
    """Find the date ranges in which a device is assigned to two households at the same site.

    Two placements overlap if and only if one starts during the other. The range join is therefore binned by week: each
    placement joins only to those that start in a week it spans, avoiding a self-join over a device's full history.
    """
    date_ranges = (
        placements.filter("start_date < last_date")
        .select(*HOUSEHOLD_KEY, "dot_id", "start_date", "last_date")
        .distinct()
    )
    starts_by_week = date_ranges.withColumn(
        "week", week_index("start_date")
    ).withColumnsRenamed(
        {
            "hhid": "other_hhid",
            "start_date": "overlap_start",
            "last_date": "other_last_date",
        }
    )
    return (
        explode_range(
            date_ranges, week_index("start_date"), week_index("last_date"), "week"
        )
        .join(starts_by_week, ["irc", "dot_id", "week"])
        .filter(
            "hhid != other_hhid AND start_date <= overlap_start AND overlap_start < last_date"
        )
        .selectExpr(
            "irc",
            "dot_id",
            "least(hhid, other_hhid) AS hhid_a",
            "greatest(hhid, other_hhid) AS hhid_b",
            "overlap_start",
            "least(last_date, other_last_date) AS overlap_end",
        )
        .distinct()
        .withColumn("overlap_days", F.datediff("overlap_end", "overlap_start"))
    )


def find_sharing_groups(placements: DataFrame) -> DataFrame:
    """Group households into connected components by shared devices. `group_id` is the group's minimum device id."""
    household_devices = placements.select(
        *HOUSEHOLD_KEY, F.col("dot_id").alias("node")
    ).distinct()
    # Linking each device to its household's minimum device id connects the graph without generating all pairs.
    households = stage(
        household_devices.groupBy(*HOUSEHOLD_KEY).agg(F.min("node").alias("root"))
    )
    components = connected_components(household_devices.join(households, HOUSEHOLD_KEY))
    members = (
        households.withColumnRenamed("root", "node")
        .join(components, "node", "left")
        .select(*HOUSEHOLD_KEY, F.coalesce("root", "node").alias("group_id"))
    )
    other_devices = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("other_devices")
    )
    group_sizes = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("group_households"))
        .join(other_devices, "group_id", "left")
        .selectExpr(
            "group_id",
            "group_households",
            "1 + zeroifnull(other_devices) AS group_devices",
        )
    )
    return join_on(members, group_sizes, ["group_id"])


def suggest_matches(reconciled: DataFrame, max_days: int = 3) -> DataFrame:
    """Suggest fuzzy matches between unmatched recordings and deployments at the same site.

    Device ids must be within edit distance 1 and start dates within `max_days`. Two ids are within one edit if and only
    if they share a pattern formed by replacing one character with a wildcard or inserting one. This allows an equi-join
    on pattern and date, with negligible false positives.
    """
    unmatched = stage(
        reconciled.filter(
            f"set_no IS NULL OR status_rank IN ({AWAITING_DOWNLOAD}, {MISSING_SENSOR_DATA})"
        )
        .dropna(subset=["irc", "dot_id", "start_date"])
        .select("irc", "dot_id", "start_date", "mission_id", "hhid", "set_no")
    )
    recordings = unmatched.filter("set_no IS NULL").select(
        "irc", "dot_id", "start_date", "mission_id"
    )
    deployments = unmatched.filter("set_no IS NOT NULL").selectExpr(
        "irc", "dot_id AS form_id", "start_date AS form_date", "hhid", "set_no"
    )
    candidates = (
        _with_wildcard_patterns(
            recordings.select("irc", "dot_id", "start_date").distinct(), "dot_id"
        )
        .selectExpr("*", f"explode(sequence(-{max_days}, {max_days})) AS days")
        .selectExpr("*", "date_add(start_date, days) AS form_date")
        .join(
            _with_wildcard_patterns(
                deployments.select("irc", "form_id", "form_date").distinct(), "form_id"
            ),
            ["irc", "form_date", "pattern"],
        )
        .drop("pattern")
        .distinct()
        .selectExpr(
            "*",
            "levenshtein(dot_id, form_id, 1) AS id_edits",
            "abs(days) AS days_apart",
        )
        .filter("id_edits >= 0")
    )
    return (
        candidates.join(recordings, ["irc", "dot_id", "start_date"])
        .join(deployments, ["irc", "form_id", "form_date"])
        .groupBy("mission_id", *HOUSEHOLD_KEY, "set_no")
        .agg(*named_aggregates(best="min(struct(id_edits, days_apart))"))
        .select("mission_id", *HOUSEHOLD_KEY, "set_no", "best.*")
    )


def _with_wildcard_patterns(df: DataFrame, column: str) -> DataFrame:
    # Even positions insert a wildcard; odd positions replace a character with one.
    pattern_hash_sql = f"xxhash64(concat(left({column}, place div 2), '?', substring({column}, (place + 1) div 2 + 1)))"
    return df.selectExpr(
        "*", f"explode(sequence(0, 2 * length({column}))) AS place"
    ).selectExpr(*df.columns, f"{pattern_hash_sql} AS pattern")


def resolve_matches(suggestions: DataFrame) -> DataFrame:
    """Greedily select one-to-one matches between recordings and deployments, closest matches first."""
    sort_order = ["id_edits", "days_apart", "mission_id", "hhid", "set_no"]
    return greedy_matching(
        suggestions, ["mission_id"], [*HOUSEHOLD_KEY, "set_no"], sort_order
    )
