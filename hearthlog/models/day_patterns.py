"""Find typical daily cooking patterns by k-means clustering of hourly stove usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.clock import HOUR, MICROS_PER_SECOND, period_index, add_minutes
from hearthlog.models.training import repartition_deterministically
from hearthlog.operators import intervals
from hearthlog.operators.events import filter_valid_events
from hearthlog.operators.ordering import sort_with_row_number

_HOURS = range(24)
_SEEDS = range(10)


def build_daily_profiles(events: DataFrame) -> DataFrame:
    """Compute the fraction of each local hour spent cooking, per mission and date. Requires `utc_offset_minutes`."""
    hour_micros = HOUR * MICROS_PER_SECOND
    local_events = filter_valid_events(events).select(
        "mission_id",
        *(
            add_minutes(name, F.col("utc_offset_minutes")).alias(name)
            for name in ("start_time", "stop_time")
        ),
    )
    overlap_sql = (
        f"least(unix_micros(stop_time), (hour + 1) * {hour_micros})"
        f" - greatest(unix_micros(start_time), hour * {hour_micros})"
    )
    shares_sql = ", ".join(
        f"sum(if(pmod(hour, 24) = {hour}, covered, 0)) / {hour_micros}"
        for hour in _HOURS
    )
    return (
        intervals.merge_within_days(local_events.distinct(), ["mission_id"])
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    period_index("start_time", HOUR), period_index("stop_time", HOUR)
                )
            ),
        )
        .withColumn("covered", F.expr(overlap_sql))
        .groupBy("mission_id", "day")
        .agg(*named_aggregates(profile=f"array({shares_sql})"))
        .selectExpr(
            "mission_id", "date_from_unix_date(int(day)) AS local_date", "profile"
        )
    )


def assign_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Add a 1-based `cluster_no` for `k` non-empty clusters, or one per distinct profile if there are fewer."""
    profile_counts = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    n_profiles = profile_counts.count()
    if n_profiles <= k:
        return profiles.join(
            sort_with_row_number(
                profile_counts.select("profile"), ["profile"], "cluster_no"
            ),
            "profile",
        ).select(*profiles.columns, F.col("cluster_no").cast("int"))

    vector = array_to_vector(F.col("profile"))
    training = repartition_deterministically(
        profile_counts, ["profile"], n_profiles
    ).withColumn("features", vector)
    for seed in _SEEDS:
        model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=500, tol=2e-4).fit(
            training
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            assignments = model.transform(profiles.withColumn("features", vector))
            return assignments.select(
                *profiles.columns, (F.col("prediction") + 1).alias("cluster_no")
            )
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starting points"
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the size and mean profile of each cluster."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return assignments.groupBy("cluster_no").agg(
        *named_aggregates(n_days="count(*)", centre=f"array({means_sql})")
    )


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the Euclidean `distance` from each daily profile to its cluster centroid."""
    sum_squares_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return assignments.join(centroids, "cluster_no").selectExpr(
        *assignments.columns, f"sqrt({sum_squares_sql}) AS distance"
    )
