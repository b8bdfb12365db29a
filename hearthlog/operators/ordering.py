"""Skew-resistant running totals, row numbering and row generation that avoid processing a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.operators import shuffles
from hearthlog.operators.joins import join_on
from hearthlog.sources.scratch import checkpoint_reliably, stage

# Maximum number of rows in a group that a single task may sort.
MAX_GROUP_ROWS = 500_000

_MAX_ARRAY_LENGTH = 4_096
# Spark pads the partition number in a file name to five digits, so more files than this would not sort by name.
_MAX_SORTED_PARTITIONS = 100_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum of each of `measures`, partitioned by `keys`, up to and including the current row.

    Measures must not be null, and `order` should have no ties. Group sizes are computed first, so `df` should be cheap
    to read twice. If all groups are small, this uses a plain window. Otherwise the rows are range-partitioned evenly,
    and each partition is summed independently and then offset by the totals of the preceding partitions.
    """
    group_sizes = df.groupBy(*keys).count()
    max_group_size, n_rows = group_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    if max_group_size <= MAX_GROUP_ROWS:
        n_tasks = shuffles.task_count(df, n_rows)
        return _add_window_running_totals(
            df.repartition(n_tasks, *keys) if keys and n_tasks else df,
            keys,
            order,
            measures,
        )

    range_keys = [*keys, "_range"]
    partitioned = stage(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_cols = {name: f"_carried_{name}" for name in measures}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(
            *(
                F.sum(measures[name]).alias(offset_col)
                for name, offset_col in offset_cols.items()
            )
        )
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(preceding_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    return (
        join_on(
            _add_window_running_totals(partitioned, range_keys, order, measures),
            stage(offsets),
            range_keys,
            "left",
        )
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(offset_col)
                for name, offset_col in offset_cols.items()
            }
        )
        .drop("_range", *offset_cols.values())
    )


def _add_window_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )


def sort_globally(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort all rows into partitions that are small enough to sort in memory and few enough to sort by file name."""
    n_tasks = shuffles.task_count(df)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not n_tasks and shuffle_partitions <= _MAX_SORTED_PARTITIONS:
        return df.orderBy(*order)
    return df.repartitionByRange(
        min(n_tasks or shuffle_partitions, _MAX_SORTED_PARTITIONS), *order
    ).sortWithinPartitions(*order)


def sort_with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort all rows and prepend a 1-based row number column, using a single shuffle.

    The result is ordered by that number across and within partitions. Only one summary row per partition is collected.
    """
    sorted_df = sort_globally(df, order)
    indexed = checkpoint_reliably(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += n_rows
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    return indexed.select((F.col("_place") + offset).alias(name), *df.columns)


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. Requires `first <= last`.

    The integers are generated in batches, so memory use stays low even for very long ranges.
    """
    return (
        df.select(
            "*",
            last.alias("_last"),
            F.explode(F.sequence(first, last, F.lit(_MAX_ARRAY_LENGTH))).alias("_from"),
        )
        .withColumn(
            name,
            F.expr(
                f"explode(sequence(_from, least(_from + {_MAX_ARRAY_LENGTH - 1}, _last)))"
            ),
        )
        .drop("_from", "_last")
    )


def repartition_for_explode(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores before a step that multiplies the row count.

    AQE sizes tasks by their input and would otherwise coalesce a small input into a single task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
