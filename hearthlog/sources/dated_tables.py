"""Date-partitioned tables, in which a batch reads and rewrites only the partitions that it affects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlog.operators.joins import join_on, without_partner
from hearthlog.sources.files import HadoopPath
from hearthlog.sources.scratch import stage
from hearthlog.sources.tables import Commit, Table

_DATE_PARTITION_COLUMN = "_date"
_NULL_DATE_PARTITION = "none"


class DatePartitionedTable(Table):
    """A table partitioned by the expression `date` and sorted by `order` within each file.

    Commits list each partition directory individually, so a plain `Table` can also read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date: Column,
        order: Sequence[str],
        max_layers: int = 32,
    ):
        super().__init__(spark, path, schema, max_layers)
        self._schema = StructType.fromDDL(schema)
        self._date = date
        self._order = order

    def near(
        self,
        batch: DataFrame,
        date: Column | None = None,
        before: int = 0,
        after: int = 0,
        without: str | None = None,
    ) -> DataFrame:
        """Read the null-date partition and the partitions for the batch's dates, extended by `before` and `after` days.

        No other files are listed or opened. `date` is the batch's date expression if its columns differ from the
        table's, and `without` is the tag of a commit to exclude, as in `read_before`.
        """
        batch_dates = batch.select(
            (self._date if date is None else date).alias("date")
        ).distinct()
        date_offsets = batch_dates.selectExpr(
            "date", f"explode(sequence({-before}, {after})) AS days"
        )
        dates = {
            _NULL_DATE_PARTITION,
            *_collect_partition_values(date_offsets, F.date_add("date", "days")),
        }
        commit = self._commit_before(without)
        paths = (
            [path for path in commit.layers[0] if _parse_partition_value(path) in dates]
            if commit
            else []
        )
        return self._scan(paths, self._schema)

    def on_dates_of(self, tag: str) -> DataFrame:
        """Read the current rows for the dates written by the latest commit tagged `tag`. No other files are opened."""
        (paths,) = self._required().layers
        for version in range(self._version, 0, -1):
            if self._load(version).tag == tag:
                dates = {
                    *map(
                        _parse_partition_value,
                        self._names_at(version) - self._names_at(version - 1),
                    )
                }
                return self._scan(
                    [path for path in paths if _parse_partition_value(path) in dates],
                    self._schema,
                )
        raise KeyError(f"no change of {self.path} is tagged {tag}")

    def last_changed(self) -> DataFrame:
        """Read the partition directories that the latest commit added or removed."""
        (paths,) = self._required().layers
        return self._scan(
            sorted(set(paths) ^ self._names_at(self._version - 1)), self._schema
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        touched: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Upsert as in `Table`, but match and rewrite only the partitions for the dates in `df` and `touched`."""
        if self.is_at(tag) or not self.exists():
            self.write(df, tag=tag)
            return
        df = stage(df)
        dates = _collect_partition_values(df, self._date) | (
            set() if touched is None else _collect_partition_values(touched, self._date)
        )
        (paths,) = self._commit.layers
        existing = self._scan(
            [path for path in paths if _parse_partition_value(path) in dates],
            self._schema,
        )
        new_paths = self._store(
            _exclude_replaced_rows(
                existing, df if touched is None else touched, key
            ).unionByName(df)
        )
        unchanged_paths = [
            path for path in paths if _parse_partition_value(path) not in dates
        ]
        self._record(
            Commit(self._commit.schema, [[*unchanged_paths, *new_paths]], tag=tag)
        )

    def _names_at(self, version: int) -> set[str]:
        return set(self._load(version).layers[0]) if version else set()

    def _store(
        self, df: DataFrame, partition_by: Sequence[str] = (), tier: int = 0
    ) -> list[str]:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced = df.withColumn(
            _DATE_PARTITION_COLUMN, _to_partition_value(self._date)
        ).hint("rebalance", _DATE_PARTITION_COLUMN)
        (folder,) = super()._store(
            rebalanced.sortWithinPartitions(_DATE_PARTITION_COLUMN, *self._order),
            [_DATE_PARTITION_COLUMN],
            tier,
        )
        children = HadoopPath(self.spark, f"{self.path}/{folder}").children()
        return [
            f"{folder}/{child}"
            for child in sorted(children)
            if child.startswith(f"{_DATE_PARTITION_COLUMN}=")
        ]


def _exclude_replaced_rows(
    existing: DataFrame, replaced: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join `existing` with `replaced` on `key`, comparing full keys only where the first key column matches."""
    if len(key) == 1:
        return without_partner(existing, replaced, key)
    key_prefixes = stage(replaced.select(key[0]).distinct())
    candidates, unmatched = (
        join_on(existing, key_prefixes, key[:1], how) for how in ("semi", "anti")
    )
    return unmatched.union(without_partner(candidates, replaced, key))


def _to_partition_value(date: Column) -> Column:
    return F.coalesce(date.cast("string"), F.lit(_NULL_DATE_PARTITION))


def _collect_partition_values(df: DataFrame, date: Column) -> set[str]:
    return {
        value
        for (value,) in df.select(date.alias("date"))
        .distinct()
        .select(_to_partition_value(F.col("date")))
        .collect()
    }


def _parse_partition_value(name: str) -> str:
    return name.rpartition("=")[2]
