"""Fit models to the temperature traces."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.models import cooking, day_patterns, outliers, stove_types, traces
from hearthlog.models.training import is_held_out
from hearthlog.operators import labels
from hearthlog.plans.study import Study
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage


def learn_cooking_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train a classifier on the tagged events to detect cooking from temperatures, and score every reading.

    The model is saved and reloaded for scoring. Its held-out accuracy is reported with the `guide_c` threshold baseline.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    features = cooking.with_features(study.readings, config.guide_c)
    labelled = stage(
        labels.mark_cooking(features, study.covered_ranges).drop("n_events", "slice")
    )
    cell_counts = stage(cooking.count_cells(labelled))
    model = DecisionTreeClassificationModel.load(
        outputs.publish("cooking_model", cooking.fit(cell_counts).save)
    )
    scores = stage(cooking.score_cells(cell_counts, model))
    outputs.report(
        "cooking_model_accuracy", cooking.evaluate(cell_counts, scores), ["method"]
    )
    return labelled.join(scores, cooking.FEATURES).select(
        "mission_id",
        "ts",
        "is_cooking",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
    )


def learn_stove_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train a gas vs. traditional stove classifier on the traces, to label unlisted recordings and cross-check the forms.

    The model is saved and reloaded for scoring. Its held-out recall is reported per stove type.
    """
    study = Study(spark, data_dir, config)
    outputs = Outputs(spark, out_dir)
    trace_metrics = traces.compute_trace_metrics(
        traces.resample_to_five_minutes(study.lines), config.guide_c
    )
    form_types = stove_types.get_form_types(study.matched_pairs, config)
    examples = stage(
        stove_types.build_examples(
            trace_metrics.join(study.recordings, "mission_id"), form_types
        )
    )
    model = LogisticRegressionModel.load(
        outputs.publish("stove_type_model", stove_types.fit(examples).save)
    )
    predictions = stove_types.predict(examples, model)
    outputs.report(
        "stove_type_model_accuracy", stove_types.evaluate(predictions), ["form_type"]
    )
    return predictions


def cluster_cooking_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Cluster cooking days into four patterns by their hourly usage in local time, and store the centroids."""
    study = Study(spark, data_dir, config)
    utc_offsets = study.with_utc_offset(study.missions).select(
        "mission_id", "utc_offset_minutes"
    )
    clustered = day_patterns.assign_clusters(
        stage(
            day_patterns.build_daily_profiles(
                study.events.join(utc_offsets, "mission_id")
            )
        )
    )
    centroids = Outputs(spark, out_dir).store(
        "cooking_day_centres", day_patterns.compute_centroids(clustered)
    )
    return day_patterns.with_distance(clustered, centroids)


def score_unusual_missions(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank each site's recordings by deviation from the typical trace of their stove type, and report how they deviate.

    Every mission of the study that has lines is ranked, even if they cannot be parsed. Missions with a missing or
    ambiguous stove type on the forms are compared with each other, as type `unknown`.
    """
    study = Study(spark, data_dir, config)
    labelled_points = labels.mark_cooking(
        traces.resample_to_five_minutes(study.lines), study.covered_ranges
    )
    mission_metrics = (
        outliers.compute_line_metrics(study.lines)
        .join(
            outliers.compute_tagged_trace_metrics(labelled_points, config.guide_c),
            "mission_id",
            "left",
        )
        .join(study.missions, "mission_id")
        .join(
            stove_types.get_form_types(study.matched_pairs, config),
            "mission_id",
            "left",
        )
        .withColumn("stove_type", F.coalesce("form_type", F.lit("unknown")))
    )
    return outliers.rank_outliers(mission_metrics)
