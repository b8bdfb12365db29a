"""Rank missions by deviation from their peer group to prioritize misplaced and failing probes for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.models import traces
from hearthlog.operators.clocks import MIN_VALID_TIMESTAMP
from hearthlog.operators.ordering import running_totals
from hearthlog.sources.scratch import stage

# Metrics to compare, each with a lower bound on its spread. Without the bound, a metric with near-zero variance
# among peers would turn tiny differences into huge z-scores.
MIN_SPREAD = {
    "hot_share": 0.03,
    "hot_mean": 15.0,
    "idle_mean": 1.5,
    "heating_rate": 0.5,
    "cooling_rate": 0.005,
    "flat_share": 0.05,
    "off_scale_share": 0.01,
    "untagged_heat_share": 0.03,
    "cold_tag_share": 0.03,
    "gap_share": 0.05,
    "unreadable_share": 0.01,
    "reset_share": 0.01,
}

_PEER_KEY = ["irc", "stove_type"]
# Compared site-wide: these metrics are independent of the stove, and a bad clock itself causes an unknown stove type.
_LOGGER_METRICS = ("gap_share", "unreadable_share", "reset_share")
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_tagged_trace_metrics(
    labeled_points: DataFrame, threshold_c: float
) -> DataFrame:
    """Compute trace metrics, plus the fractions of time in gaps and where temperature and cooking tags disagree."""
    valid_ts_filter = f"FILTER (WHERE ts >= {MIN_VALID_TIMESTAMP})"
    span_seconds = f"unix_seconds(max(ts) {valid_ts_filter}) - unix_seconds(min(ts) {valid_ts_filter})"
    observed_seconds = f"zeroifnull(sum(unix_seconds(ts) - unix_seconds(previous_ts)) {valid_ts_filter})"
    return traces.compute_trace_metrics(
        labeled_points,
        threshold_c,
        untagged_heat_share=f"avg(int(temp_c > {threshold_c}D AND NOT is_cooking))",
        cold_tag_share=f"avg(int(temp_c <= {threshold_c}D AND is_cooking))",
        gap_share=f"1 - try_divide({observed_seconds}, {span_seconds})",
    )


def compute_line_metrics(lines: DataFrame) -> DataFrame:
    """Compute per-mission fractions of unreadable lines and reset-clock timestamps, which traces do not capture."""
    return lines.groupBy("mission_id").agg(
        *named_aggregates(
            unreadable_share="count(problem) / count(*)",
            reset_share=f"avg(int(ts < {MIN_VALID_TIMESTAMP}))",
        )
    )


def rank_outliers(mission_metrics: DataFrame) -> DataFrame:
    """Score missions against peers with the same `irc` and `stove_type`, and rank them within each site.

    Each metric is converted to a robust z-score using the peer median and IQR. `score` is the L2 norm of the z-scores.
    `reason` names the metric with the largest one, alongside the mission's `value` and the peer median `usual_value`.
    """
    metric_values = stage(
        mission_metrics.unpivot(
            ["mission_id", *_PEER_KEY], list(MIN_SPREAD), "reason", "value"
        )
        .dropna(subset=["value"])
        .withColumn("value", F.round("value", 6))
    )
    group_keys = ["irc", "peer_type", "reason"]
    metric_values = metric_values.withColumn(
        "peer_type", F.expr(f"if(reason IN {_LOGGER_METRICS}, 'any', stove_type)")
    )
    peer_stats = metric_values.groupBy(*group_keys).agg(
        *named_aggregates(
            n_peers="count(*)",
            quartiles="percentile_approx(value, array(0.25, 0.5, 0.75))",
        )
    )
    min_spreads_sql = ", ".join(
        f"'{name}', {min_spread}D" for name, min_spread in MIN_SPREAD.items()
    )
    spread_sql = f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}D, map({min_spreads_sql})[reason])"
    scores = (
        metric_values.join(peer_stats, group_keys)
        .selectExpr(
            "*",
            "quartiles[1] AS usual_value",
            f"abs(value - quartiles[1]) / {spread_sql} AS deviation",
        )
        .groupBy("mission_id", *_PEER_KEY)
        .agg(
            *named_aggregates(
                n_peers="max_by(n_peers, struct(deviation, reason))",
                score="round(sqrt(sum(deviation * deviation)), 6)",
                worst="max(struct(deviation, reason, value, usual_value))",
            )
        )
        .select(
            "mission_id",
            *_PEER_KEY,
            "n_peers",
            "score",
            "worst.reason",
            "worst.value",
            "worst.usual_value",
        )
    )
    return running_totals(
        stage(scores), ["irc"], [F.desc("score"), "mission_id"], {"rank_no": F.lit(1)}
    )
