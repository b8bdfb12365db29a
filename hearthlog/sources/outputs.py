"""Manage the tables and reports in a job's output directory."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlog.sources.dated_tables import DatePartitionedTable
from hearthlog.sources.files import write_csv
from hearthlog.sources.scratch import new_scratch_path
from hearthlog.sources.tables import Table


class Outputs:
    """Named tables under `out_dir`. Defaults to a scratch directory, which is useful for trial runs."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = out_dir or new_scratch_path(spark)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def dated_table(
        self, name: str, schema: str, date: Column, order_by: Sequence[str]
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, date, order_by
        )

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table `name` and return the stored data."""
        return self.table(name).write(df, partition_by)

    def report(self, name: str, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Overwrite the table like `store`, and also write a CSV copy sorted by `order_by`."""
        return self.table(name).write(df, csv_order=order_by)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write artifacts (e.g. a model) to a new folder via `write_fn`, then point the one-row table `name` at it."""
        folder = f"files-{uuid.uuid4().hex}"
        write_fn(f"{self.folder}/{name}/{folder}")
        self.store(
            name,
            self.spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder")),
        )
        return f"{self.folder}/{name}/{folder}"

    def published(self, name: str) -> str:
        """Return the path of the folder most recently published under `name`."""
        return f"{self.folder}/{name}/{self.table(name).read().first().folder}"

    def export(self, name: str, df: DataFrame) -> str:
        """Publish `df` as CSV only, with one file per partition."""
        return self.publish(name, lambda folder: write_csv(df, folder))

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the row count of each named table."""
        counts = (
            self.table(name)
            .read()
            .agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
            for name in names
        )
        return reduce(DataFrame.union, counts)
