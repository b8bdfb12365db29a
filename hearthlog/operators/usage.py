"""The study's published usage metrics: tagged cooking hours divided by the monitoring days recorded on the forms."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import null_if_incomplete, named_aggregates
from hearthlog.functions.names import STOVE_TYPES, stove_type
from hearthlog.functions.quoting import identifier, literal
from hearthlog.operators.joins import join_on

# Maps columns of `aggregate_by_site` to their display labels, in the row order of the published table.
REPORT_METRICS = {
    "monitored_households": "Monitored households (n)",
    "with_events": "Households with events (n)",
    "monitoring_days": "Monitoring days (n)",
    "cooking_hours_per_day": "Cooking per day (hours/day)",
}


def aggregate_by_household(
    reconciled: DataFrame,
    mission_totals: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Aggregate monitoring days, cooking events and hours by household and stove type. Days include deployment gaps."""
    included = (
        reconciled if config.count_unlisted else reconciled.filter("hhid IS NOT NULL")
    )
    start = null_if_incomplete(F.min("start_date"), "start_date")
    end = null_if_incomplete(F.max("last_date"), "last_date")
    return (
        join_on(
            included,
            mission_totals.filter("mission_id IS NOT NULL"),
            ["mission_id"],
            "left",
        )
        .groupBy("irc", "hhid", stove_type(F.col("stove"), config).alias("stove_type"))
        .agg(
            start.alias("monitoring_start"),
            end.alias("monitoring_end"),
            F.datediff(end, start).cast("long").alias("monitoring_days"),
            *named_aggregates(
                cooking_events="zeroifnull(sum(cooking_events))",
                cooking_hours="zeroifnull(sum(cooking_hours))",
            ),
        )
    )


def aggregate_by_site(households: DataFrame) -> DataFrame:
    """Aggregate usage by site and stove type. Hours per day is a ratio of sums, so it is weighted by monitoring days."""
    sum_exprs = {
        name: f"zeroifnull(sum({name}))"
        for name in ("monitoring_days", "cooking_events", "cooking_hours")
    }
    return (
        households.groupBy("irc", "stove_type")
        .agg(
            *named_aggregates(
                monitored_households="count(*)",
                with_events="count(cooking_hours)",
                with_cooking="count_if(cooking_events > 0)",
                **sum_exprs,
            )
        )
        .withColumn(
            "cooking_hours_per_day", F.try_divide("cooking_hours", "monitoring_days")
        )
    )


def compute_sensitivity(
    strict: DataFrame,
    harmonized: DataFrame,
    tagged_totals: DataFrame,
    merged_totals: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute cooking hours per day as published, then again as each assumption is cumulatively dropped.

    `strict` and `harmonized` are the two reconciliations; the totals are per mission, before and after merging events.
    """
    listed = harmonized.filter("hhid IS NOT NULL")
    deduplicated = listed.select(
        "irc", "hhid", "stove", "start_date", "last_date", "mission_id"
    ).distinct()
    variants = {
        "as_published": (strict, tagged_totals),
        "harmonized_ids": (harmonized, tagged_totals),
        "listed_households_only": (listed, tagged_totals),
        "paired_devices_once": (deduplicated, tagged_totals),
        "overlaps_merged": (deduplicated, merged_totals),
    }
    unfiltered_config = replace(config, count_unlisted=True)
    variant_results = (
        aggregate_by_site(
            aggregate_by_household(reconciled, totals, unfiltered_config)
        ).selectExpr(
            "irc",
            "stove_type",
            f"{variant_no} AS variant_no",
            f"'{name}' AS variant",
            "monitoring_days",
            "cooking_hours",
            "cooking_hours_per_day",
        )
        for variant_no, (name, (reconciled, totals)) in enumerate(
            variants.items(), start=1
        )
    )
    return reduce(DataFrame.union, variant_results)


def report(sites: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pivot `aggregate_by_site` output to a row per metric and a column per site and stove type, rounded to one decimal."""

    def build_row_sql(metric_no: int, metric: str) -> str:
        columns_sql = ", ".join(
            f"bround(max(double({metric})) FILTER (WHERE irc = {literal(site)} AND stove_type = '{type_name}'), 1)"
            f" AS {identifier(f'{site}_{type_name}')}"
            for site in config.sites
            for type_name in STOVE_TYPES
        )
        return f"struct({metric_no} AS metric_no, {literal(REPORT_METRICS[metric])} AS metric, {columns_sql})"

    rows_sql = ", ".join(
        build_row_sql(metric_no, metric)
        for metric_no, metric in enumerate(REPORT_METRICS, start=1)
    )
    return sites.agg(F.expr(f"array({rows_sql}) AS metrics")).select(
        F.inline("metrics")
    )
