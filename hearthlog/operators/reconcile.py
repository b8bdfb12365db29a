"""Reconcile the deployments listed on the forms with the recordings received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import utc_date, week_index
from hearthlog.functions.names import stove_type
from hearthlog.operators.deployments import DEPLOYMENT_KEY, compute_site_totals
from hearthlog.operators.joins import full_join_on, join_on, without_partner
from hearthlog.operators.missions import harmonize_ids
from hearthlog.operators.ordering import explode_range
from hearthlog.operators.readings import BLOCK_KEY, line_block_id
from hearthlog.sources.scratch import stage

# The values of `status_rank`.
MATCHED = 1
AWAITING_DOWNLOAD = 2
MISSING_SENSOR_DATA = 3
UNLISTED_MISSION = 4

_DEPLOYMENT_JOIN_KEY = ["irc", "side", "dot_id", "start_date"]
_DEPLOYMENT_COLUMNS = ["hhid", "set_no", "stove", "downloads", "last_date"]


def reconcile(
    deployments: DataFrame,
    recordings: DataFrame,
    strict: bool = False,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Full outer join deployments and recordings on site, device and start date, and add a `status`.

    Device ids are compared after harmonizing. With `strict`, the raw ids must also match.
    """
    harmonized_deployments = harmonize_ids(deployments, config).drop("token_no")
    join_keys = [*_DEPLOYMENT_JOIN_KEY, "old_id"] if strict else _DEPLOYMENT_JOIN_KEY
    harmonized_recordings = harmonize_ids(recordings, config).select(
        *join_keys, "mission_id"
    )
    status_rank = F.expr(f"""CASE WHEN hhid IS NULL THEN {UNLISTED_MISSION}
                 WHEN mission_id IS NOT NULL THEN {MATCHED}
                 WHEN downloads = 0 THEN {AWAITING_DOWNLOAD}
                 ELSE {MISSING_SENSOR_DATA} END""")
    return full_join_on(
        harmonized_deployments, harmonized_recordings, join_keys
    ).select(
        *_DEPLOYMENT_JOIN_KEY,
        "old_id",
        *_DEPLOYMENT_COLUMNS,
        "mission_id",
        F.element_at(F.lit(list(config.status_labels)), status_rank).alias("status"),
        status_rank.alias("status_rank"),
    )


def matched_pairs(
    deployments: DataFrame, recordings: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return distinct deployment-recording pairs for known households, matched on site, start date and any listed device."""
    harmonized_deployments = harmonize_ids(
        deployments.filter("hhid IS NOT NULL"), config
    ).filter("dot_id IS NOT NULL")
    harmonized_recordings = harmonize_ids(recordings, config).select(
        *_DEPLOYMENT_JOIN_KEY, "mission_id"
    )
    return (
        join_on(harmonized_deployments, harmonized_recordings, _DEPLOYMENT_JOIN_KEY)
        .withColumn("dot_id", F.col("old_id"))
        .select(*deployments.columns, "mission_id")
        .distinct()
    )


def serving_missions(
    pairs: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the missions in `matched_pairs` that monitored each household's gas or traditional stoves."""
    stove_type_column = stove_type(F.col("stove"), config).alias("stove_type")
    return pairs.select(
        "irc", "hhid", stove_type_column, "mission_id", "start_date"
    ).distinct()


def attach_missions(deployments: DataFrame, recordings: DataFrame) -> DataFrame:
    """Left join deployments to recordings on site, raw device id and start date."""
    return join_on(deployments, recordings, ["irc", "dot_id", "start_date"], "left")


def count_unlisted_device_recordings(
    deployments: DataFrame, recordings: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count recordings per site and device, for devices not listed on a form at any site or date."""
    unlisted = without_partner(
        harmonize_ids(recordings, config),
        harmonize_ids(deployments, config),
        ["dot_id"],
    )
    return unlisted.groupBy("irc", "dot_id").agg(F.count("*").alias("n"))


def count_by_source(deployments: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return each site's deployment totals and recording count."""
    recording_counts = recordings.groupBy("irc").agg(F.count("*").alias("n_missions"))
    return (
        compute_site_totals(deployments)
        .join(recording_counts, "irc", "left")
        .fillna({"n_missions": 0})
    )


def build_status_crosstab(
    reconciled: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a crosstab of counts with one row per status and one column per site."""
    site = F.col("irc")
    return reconciled.groupBy("status", "status_rank").agg(
        *(F.count_if(site == name).alias(name) for name in config.sites),
        F.count_if(site.isNull()).alias("no_site"),
    )


def compute_download_coverage(reconciled: DataFrame) -> DataFrame:
    """Count rows by site, whether the forms record a download, and whether the recording is missing."""
    return (
        reconciled.selectExpr(
            "irc",
            "downloads > 0 AS has_downloads",
            "mission_id IS NULL AS mission_missing",
        )
        .groupBy("irc", "has_downloads", "mission_missing")
        .agg(F.count("*").alias("n"))
    )


def compute_day_coverage(
    deployments: DataFrame, pairs: DataFrame, reading_days: DataFrame
) -> DataFrame:
    """Compute the fraction of days with a reading for each deployment that has a household and a start date."""
    mission_days = reading_days.selectExpr("mission_id AS recorded_by", "reading_date")
    coverage_counts = (
        pairs.join(
            mission_days,
            F.expr(
                "mission_id = recorded_by AND reading_date BETWEEN start_date AND last_date"
            ),
            "left",
        )
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            *named_aggregates(
                n_missions="count(DISTINCT mission_id)",
                covered_days="count(DISTINCT reading_date)",
            )
        )
    )
    dated_deployments = deployments.dropna(subset=["hhid", "start_date"]).withColumn(
        "planned_days", F.expr("datediff(last_date, start_date) + 1L")
    )
    return (
        join_on(dated_deployments, coverage_counts, DEPLOYMENT_KEY, "left")
        .fillna(0, ["n_missions", "covered_days"])
        .selectExpr(
            *DEPLOYMENT_KEY,
            "n_missions",
            "planned_days",
            "covered_days",
            "covered_days / planned_days AS coverage",
        )
    )


def assign_lines_to_deployments(
    lines: DataFrame,
    missions: DataFrame,
    deployments: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Assign each line of `missions` to the deployment that was active for its device on the line's UTC date."""
    join_keys = [*BLOCK_KEY, "reading_date"]
    dated_lines = lines.select(
        "*", line_block_id(), utc_date("ts").alias("reading_date")
    )
    days = stage(
        dated_lines.select(*join_keys)
        .distinct()
        .join(missions.select("mission_id", "irc", "dot_id"), "mission_id")
    )
    assigned_days = days.join(
        _match_device_days_to_deployments(days, deployments, config),
        ["irc", "dot_id", "reading_date"],
        "left",
    )
    lookup = assigned_days.selectExpr(
        *join_keys,
        "hhid",
        "set_no",
        "stove",
        "zeroifnull(n_candidates) AS n_candidates",
    )
    return join_on(dated_lines, stage(lookup), join_keys).drop("block", "reading_date")


def _match_device_days_to_deployments(
    days: DataFrame, deployments: DataFrame, config: StudyConfig
) -> DataFrame:
    """Return the most recently started active deployment per device and day, with the number of candidates.

    The lookup runs once per device and day, however many missions share them. The range join is bucketed by week, so
    each day is compared only with the deployments active in that week.
    """
    device_day_key = ["irc", "old_id", "reading_date"]
    device_days = harmonize_ids(
        days.select("irc", "dot_id", "reading_date").distinct(), config
    ).select(*device_day_key, "dot_id", week_index("reading_date").alias("week"))
    harmonized_deployments = harmonize_ids(
        deployments.dropna(subset=["hhid", "start_date"]), config
    )
    deployment_weeks = explode_range(
        harmonized_deployments.withColumnRenamed("old_id", "typed_id"),
        week_index("start_date"),
        week_index("last_date"),
        "week",
    )
    sort_key = "struct(-unix_date(start_date), -unix_date(last_date), hhid, set_no, stove IS NULL, stove)"
    return (
        device_days.join(deployment_weeks, ["irc", "dot_id", "week"])
        .filter("reading_date BETWEEN start_date AND last_date")
        .select(
            *device_day_key,
            "hhid",
            "typed_id",
            "set_no",
            "stove",
            "start_date",
            "last_date",
        )
        .distinct()
        .groupBy(*device_day_key)
        .agg(*named_aggregates(best=f"min({sort_key})", n_candidates="count(*)"))
        .selectExpr(
            "irc",
            "old_id AS dot_id",
            "reading_date",
            "best.hhid",
            "best.set_no",
            "best.stove",
            "n_candidates",
        )
    )
