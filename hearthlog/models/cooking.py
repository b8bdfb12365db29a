"""Detect cooking from temperature readings.

A fixed threshold gives false positives while a stove cools down and false negatives just after it is lit. The decision
tree therefore also uses how far the temperature has fallen and risen over the last half hour. All three features are
coarsely binned, so any number of readings aggregates to a few thousand weighted cells for training and scoring.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.models.training import is_held_out, build_training_set, with_probability
from hearthlog.operators import series
from hearthlog.operators.signals import MAX_GAP

FEATURES = ["heat_band", "fall_band", "rise_band"]


def with_features(readings: DataFrame, threshold_c: float) -> DataFrame:
    """Add `FEATURES`: temperature in 10-degree bins relative to `threshold_c`, and its fall and rise in log2 bins."""
    windowed = series.with_trailing_window(
        readings.select("mission_id", "ts", "temp_c"),
        MAX_GAP,
        {"high": F.max, "low": F.min},
    )
    return windowed.selectExpr(
        *series.SLICE_KEY,
        "ts",
        f"int(ceil(greatest(-5, least((temp_c - {threshold_c}D) / 10, 25)))) AS heat_band",
        "int(least(log2(1 + (high - temp_c)), 11)) AS fall_band",
        "int(least(log2(1 + (temp_c - low)), 11)) AS rise_band",
    )


def count_cells(labeled: DataFrame) -> DataFrame:
    """Count readings by feature bins, label and train/test split. Returns at most 31 * 12 * 12 * 4 rows."""
    return labeled.groupBy(
        *FEATURES, "is_cooking", is_held_out().alias("held_out")
    ).agg(F.count("*").alias("n"))


def fit(cells: DataFrame) -> DecisionTreeClassificationModel:
    """Fit a decision tree on the training split.

    The F1-optimal decision threshold is half the best achievable F1 (Lipton et al., 2014). The positive class is
    weighted to move that threshold to 0.5. Achievable F1 is estimated from the better of two baselines: the
    temperature threshold, and always predicting cooking.
    """
    training = cells.filter("NOT held_out")
    baseline_f1 = (
        training.selectExpr(
            f"greatest({_f1_sql('heat_band > 0')}, {_f1_sql('true')})"
        ).first()[0]
        or 1.0
    )
    examples = training.selectExpr(
        "*",
        "is_cooking AS label",
        f"n * if(is_cooking, {2 / baseline_f1 - 1}D, 1) AS weight",
    )
    tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=8, minWeightFractionPerNode=1e-4, seed=0
    )
    return tree.fit(build_training_set(examples, FEATURES))


def score_cells(cells: DataFrame, model: DecisionTreeClassificationModel) -> DataFrame:
    """Return the `score` and `predicted` label for each distinct feature combination."""
    scored = with_probability(
        cells.select(*FEATURES).distinct(), model, FEATURES, "score"
    )
    return scored.withColumn("predicted", F.col("score") >= 0.5)


def evaluate(cells: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute held-out precision, recall and F1 for the model and the temperature threshold baseline."""
    metric_structs = ", ".join(
        f"""struct('{method}' AS method,
                   try_divide({_count_sql(f'is_cooking AND {prediction}')}, {_count_sql(prediction)}) AS precision,
                   try_divide({_count_sql(f'is_cooking AND {prediction}')}, {_count_sql('is_cooking')}) AS recall,
                   {_f1_sql(prediction)} AS f1)"""
        for method, prediction in (
            ("model", "predicted"),
            ("guide_line", "heat_band > 0"),
        )
    )
    return (
        cells.filter("held_out")
        .join(scores, FEATURES)
        .selectExpr(f"array({metric_structs}) AS rows")
        .select(F.inline("rows"))
    )


def _count_sql(condition: str) -> str:
    return f"sum(if({condition}, n, 0))"


def _f1_sql(prediction: str) -> str:
    return f"try_divide(2 * {_count_sql(f'is_cooking AND {prediction}')}, {_count_sql('is_cooking')} + {_count_sql(prediction)})"
