"""Classify stoves as LPG or traditional from their traces. LPG stoves log lower temperatures and cool faster."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.names import LPG, TRADITIONAL, stove_type
from hearthlog.models.training import is_held_out, build_training_set, with_probability

# Each reference lies between the two stove types' typical values. Also used to impute nulls if a stove was never lit.
_REFERENCE_VALUES = {
    "hot_mean": 120.0,
    "hot_spread": 45.0,
    "heating_rate": 2.0,
    "cooling_rate": 0.025,
}
FEATURES = [*_REFERENCE_VALUES, "never_lit"]


def get_form_types(pairs: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derive each mission's `form_type` from matched pairs. It is null if the reported stoves differ in type."""
    type_col = stove_type(F.col("stove"), config)
    return (
        pairs.filter("stove IS NOT NULL")
        .groupBy("mission_id")
        .agg(
            F.when(F.min(type_col) == F.max(type_col), F.min(type_col)).alias(
                "form_type"
            )
        )
    )


def build_examples(trace_metrics: DataFrame, form_types: DataFrame) -> DataFrame:
    """Build one example per trace, with its `form_type` (if known) and `FEATURES` as clipped log ratios."""
    features = (
        F.expr(
            f"round(ln(least(greatest(coalesce({name} / {reference}D, 1), 0.1D), 10)), 6) AS {name}"
        )
        for name, reference in _REFERENCE_VALUES.items()
    )
    never_lit = F.expr("int(hot_mean IS NULL) AS never_lit")
    return trace_metrics.join(form_types, "mission_id", "left").select(
        "mission_id", "form_type", is_held_out().alias("held_out"), *features, never_lit
    )


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labeled missions in the training split, with balanced class weights."""
    training = examples.filter("form_type IS NOT NULL AND NOT held_out").withColumn(
        "label", F.col("form_type") == LPG
    )
    n_lpg, n_traditional = training.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    weight = F.when(F.col("label"), (n_traditional + 1) / (n_lpg + 1)).otherwise(1.0)
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, family="binomial"
    )
    return regression.fit(
        build_training_set(training.withColumn("weight", weight), FEATURES)
    )


def predict(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `lpg_score` and `predicted_type`, and drop the feature columns."""
    scored = with_probability(examples, model, FEATURES, "lpg_score").drop(*FEATURES)
    return scored.withColumn(
        "predicted_type", F.when(F.col("lpg_score") >= 0.5, LPG).otherwise(TRADITIONAL)
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute held-out recall for each stove type."""
    return (
        predictions.filter("held_out AND form_type IS NOT NULL")
        .groupBy("form_type")
        .agg(
            *named_aggregates(
                n_missions="count(*)", recall="avg(int(predicted_type = form_type))"
            )
        )
    )
