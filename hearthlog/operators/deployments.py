"""Derive deployments from the step log. A deployment is a period in which one device monitored one stove."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import null_if_incomplete, named_aggregates
from hearthlog.operators.form_layout import STEPS
from hearthlog.operators.joins import join_on
from hearthlog.operators.missions import harmonize_ids
from hearthlog.operators.ordering import running_totals

HOUSEHOLD_KEY = ["irc", "hhid"]
SET_KEY = [*HOUSEHOLD_KEY, "dot_id", "set_no"]
DEPLOYMENT_KEY = [*SET_KEY, "stove"]

_RULE_KEY = ["irc", "dot_id", "crf_date"]


def correct_ids(steps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct misread device ids using the matching rule with the lowest `rule_no`. Corrections are not chained."""
    rules = corrections.groupBy(*_RULE_KEY).agg(
        F.min_by("new_dot_id", "rule_no").alias("new_dot_id")
    )
    return (
        steps.join(rules, _RULE_KEY, "left")
        .withColumn("dot_id", F.coalesce("new_dot_id", "dot_id"))
        .select(*steps.columns)
    )


def summarize_correction_usage(steps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count the steps and households each rule matches, and label the rule `applied`, `shadowed` or `unused`."""
    match_counts = (
        steps.join(corrections, _RULE_KEY, "semi")
        .groupBy(*_RULE_KEY)
        .agg(
            *named_aggregates(
                n_steps="count(*)", n_households="count(DISTINCT struct(hhid))"
            )
        )
    )
    top_priority_rules = corrections.groupBy(*_RULE_KEY).agg(
        F.min("rule_no").alias("winner")
    )
    return (
        corrections.join(top_priority_rules, _RULE_KEY)
        .join(match_counts, _RULE_KEY, "left")
        .fillna(0, ["n_steps", "n_households"])
        .selectExpr(
            "rule_no",
            *_RULE_KEY,
            "new_dot_id",
            "n_steps",
            "n_households",
            "CASE WHEN n_steps = 0 THEN 'unused' WHEN rule_no = winner THEN 'applied' ELSE 'shadowed' END AS state",
        )
    )


def assign_set_numbers(steps: DataFrame) -> DataFrame:
    """Add `set_no`, the running count of installs per household, ordered by device and then date."""
    sort_order = [
        F.asc_nulls_last("dot_id"),
        F.asc_nulls_last("crf_date"),
        F.array_position(F.lit(list(STEPS)), F.col("step")),
        *map(F.asc_nulls_last, ("study_event", "crf_copy", "slot")),
    ]
    return running_totals(
        steps, HOUSEHOLD_KEY, sort_order, {"set_no": F.expr("int(step = 'ins')")}
    )


def flag_expected_data(numbered_steps: DataFrame) -> DataFrame:
    """Add `expect_data`: whether the step's set includes a download."""
    downloaded_sets = (
        numbered_steps.filter("step = 'dl'")
        .selectExpr(*SET_KEY, "true AS expect_data")
        .distinct()
    )
    return join_on(numbered_steps, downloaded_sets, SET_KEY, "left").fillna(
        {"expect_data": False}
    )


def summarize_deployments(numbered_steps: DataFrame) -> DataFrame:
    """Aggregate steps to one row per set and stove, with the first and last form dates.

    By the study's convention, `downloads` counts all of a deployment's steps if its set has any download, and is 0
    otherwise. See `audit_sequences` for the actual number of download steps.
    """
    per_stove = numbered_steps.groupBy(*DEPLOYMENT_KEY).agg(
        *named_aggregates(
            n_steps="count(*)",
            downloaded="bool_or(step = 'dl')",
            start_date="min(crf_date)",
            last_date="max(crf_date)",
        )
    )
    downloads = F.when(
        F.bool_or("downloaded").over(Window.partitionBy(*SET_KEY)), F.col("n_steps")
    ).otherwise(0)
    return per_stove.select(
        *DEPLOYMENT_KEY, downloads.alias("downloads"), "start_date", "last_date"
    )


def compute_site_totals(deployments: DataFrame) -> DataFrame:
    """Compute each site's first install date, deployment count, and number of deployments with downloads."""
    return deployments.groupBy("irc").agg(
        *named_aggregates(
            first_install_date="min(start_date)",
            n_deployments="count(*)",
            with_downloads="count_if(downloads > 0)",
        )
    )


def followup_schedule(
    steps: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each household's next follow-up date and the devices installed or downloaded at its latest visit.

    If any step is undated, the latest visit is null. The household's devices are then unknown and reported as one `NA`.
    """
    devices = steps.groupBy("hhid", "dot_id").agg(
        null_if_incomplete(F.max("crf_date"), "crf_date").alias("last_seen"),
        *named_aggregates(
            first_seen="min(crf_date)",
            last_active="max(crf_date) FILTER (WHERE step != 'stop')",
            ever_active="bool_or(step != 'stop')",
        ),
    )
    visits = devices.groupBy("hhid").agg(
        F.min("first_seen").alias("first_visit"),
        null_if_incomplete(F.max("last_seen"), "last_seen").alias("most_recent"),
    )
    known_ids_sql = (
        "sort_array(collect_list(dot_id) FILTER (WHERE last_active = most_recent))"
    )
    has_unknown_sql = "bool_or(if(most_recent IS NULL, ever_active, dot_id IS NULL AND last_active <=> most_recent))"
    return (
        join_on(devices, visits, ["hhid"])
        .groupBy("hhid", "first_visit", "most_recent")
        .agg(
            *named_aggregates(
                active=f"if({has_unknown_sql}, array_append({known_ids_sql}, 'NA'), {known_ids_sql})"
            )
        )
        .selectExpr(
            "hhid",
            "first_visit",
            "most_recent",
            f"date_add(most_recent, {config.followup_days}) AS next_check",
            "bigint(size(active)) AS active_devices",
            "array_join(active, '; ') AS device_list",
        )
    )


def overdue_devices(
    numbered_steps: DataFrame,
    export_dates: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Find devices that the forms show as still deployed past their due date, as of their site's latest export.

    A device's status comes from its latest step by step date and time; a stop without a time sorts last in its day.
    That step's `dot_continue` determines whether the device was removed; without it, only a stop counts as a removal.
    A device seen later in another household at the same site must have been collected, so it is not overdue.
    """
    latest_step_sql = """max(struct(
        crf_date AS last_seen, coalesce(step_date, crf_date) AS day,
        coalesce(lpad(step_time, 5, '0'), if(step = 'stop', '24:00', '')) AS time, set_no,
        CASE dot_continue WHEN '0' THEN true WHEN '1' THEN false ELSE step = 'stop' END AS taken_away))"""
    latest_steps = (
        harmonize_ids(
            numbered_steps.dropna(subset=[*HOUSEHOLD_KEY, "crf_date"]), config
        )
        .filter("dot_id IS NOT NULL")
        .groupBy(*HOUSEHOLD_KEY, "dot_id")
        .agg(*named_aggregates(latest=latest_step_sql))
        .select(*HOUSEHOLD_KEY, "dot_id", "latest.*")
    )
    device_last_seen = latest_steps.groupBy("irc", "dot_id").agg(
        F.max("last_seen").alias("last_seen")
    )
    return (
        join_on(
            latest_steps.filter("NOT taken_away"),
            device_last_seen,
            device_last_seen.columns,
            "semi",
        )
        .join(export_dates.groupBy("irc").agg(F.max("file_date").alias("as_of")), "irc")
        .selectExpr(
            *HOUSEHOLD_KEY,
            "dot_id",
            "last_seen",
            f"datediff(as_of, last_seen) - {config.followup_days} AS days_overdue",
        )
        .filter("days_overdue > 0")
    )


def audit_sequences(numbered_steps: DataFrame) -> DataFrame:
    """Count each set's steps by type, count out-of-order or inconsistent steps, and flag whether it is `in_order`."""
    first_stops = (
        numbered_steps.filter("step = 'stop'")
        .groupBy(*SET_KEY)
        .agg(F.min("crf_date").alias("first_stop"))
    )
    return (
        join_on(numbered_steps, first_stops, SET_KEY, "left")
        .groupBy(*SET_KEY)
        .agg(
            *named_aggregates(
                installs="count_if(step = 'ins')",
                download_steps="count_if(step = 'dl')",
                stops="count_if(step = 'stop')",
                after_stop="count_if(crf_date > first_stop)",
                undated="count_if(crf_date IS NULL)",
                date_mismatches="count_if(step_date != crf_date)",
                stove_values="count(DISTINCT stove) + int(bool_or(stove IS NULL))",
            )
        )
        .withColumn(
            "in_order", F.expr("installs = 1 AND stops <= 1 AND after_stop = 0")
        )
    )
