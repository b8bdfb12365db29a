"""Training and scoring utilities shared by the cooking and stove type classifiers."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_PARTITION = 100_000


def is_held_out() -> Column:
    """Return a predicate for the 20% of missions held out for testing.

    The split is by mission because adjacent readings are highly correlated and would leak into the test set.
    """
    return F.pmod("mission_id", F.lit(5)) == 1


def build_training_set(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Build estimator input from `feature_cols`, a boolean `label` and a `weight`.

    A weak prior of one low-weight example per class keeps the fit defined early in a study, when one or both classes
    may be missing.
    """
    prior = examples.sparkSession.range(2).selectExpr(
        *(f"0 AS {name}" for name in feature_cols), "id = 1 AS label", "1e-3 AS weight"
    )
    training = (
        examples.select(*prior.columns)
        .union(prior)
        .withColumn("label", F.col("label").cast("double"))
    )
    return _with_feature_vector(
        repartition_deterministically(training, prior.columns), feature_cols
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition and sort by row content alone. Estimators sample per partition, so reproducible fits require this."""
    n_partitions = 1 + (df.count() if n_rows is None else n_rows) // _ROWS_PER_PARTITION
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def with_probability(
    df: DataFrame, model: Model, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the positive-class probability, rounded to six decimals to remove noise from summation order."""
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(_with_feature_vector(df, feature_cols)).select(
        *df.columns, probability.alias(output_col)
    )


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
