"""Repartitioning helpers that size partitions by row count.

Readings compress so well that a partition sized by file or shuffle bytes holds many millions of rows, and its task
spills as soon as it sorts or groups them.
"""

import math
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from hearthlog.sources.files import escape_glob

# Approximate in-memory size of one reading.
_ROW_BYTES = 64
_MIN_TASK_ROWS = 100_000


def rows_per_task(spark: SparkSession) -> int:
    """Estimate how many uncompressed rows fit in the session's advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    return max(
        int(number) * 1024 ** "bkmgtp".index(unit or "b") // _ROW_BYTES, _MIN_TASK_ROWS
    )


def count_source_rows(df: DataFrame) -> int:
    """Count the rows in the Parquet input files of `df` using their footer metadata."""
    files = [
        escape_glob(unquote(uri)) for uri in df.inputFiles() if uri.endswith(".parquet")
    ]
    return (
        df.sparkSession.read.schema("_no_column int").parquet(*files).count()
        if files
        else 0
    )


def task_count(df: DataFrame, n_rows: int | None = None) -> int | None:
    """Return the task count for `n_rows` (by default `count_source_rows`), or None if default parallelism is enough."""
    spark = df.sparkSession
    n_tasks = math.ceil(
        (count_source_rows(df) if n_rows is None else n_rows) / rows_per_task(spark)
    )
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer partitions than the other side of a later join, the rows would be shuffled again.
    return max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, n_rows: int | None = None
) -> DataFrame:
    """Hash partition by `keys`, so that later aggregations and windows that include those keys need no shuffle."""
    n_tasks = task_count(df, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def repartition_by_range(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Like `repartition_by_keys`, but with evenly sized ranges. Sampling the range bounds reads `df` an extra time."""
    n_tasks = task_count(df)
    return (
        df.repartitionByRange(n_tasks, *sort_keys)
        if n_tasks
        else df.repartitionByRange(*sort_keys)
    )
