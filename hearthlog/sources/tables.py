"""Output tables stored as Parquet directories with atomic commits.

Every write goes to a new directory inside the table and then adds a numbered JSON file under `_commits` that lists the
directories in the new version. Readers use the latest commit, so partial writes are never visible, and nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlog.sources.files import HadoopPath, escape_glob, write_csv, write_parquet

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """The manifest of one table version. `replaced[i]` holds the keys whose rows in `layers[: i + 1]` are superseded."""

    schema: dict
    layers: list[list[str]]
    replaced: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    csv: str | None = None
    tag: str | None = None
    appended: list[str] = field(default_factory=list)


class Table:
    """A versioned table that supports a single writer at a time.

    A write may have a `tag`, such as a batch ID. A write with the same tag as the latest commit is skipped, which makes
    retries idempotent. Pass `schema` to read the table as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        max_layers: int = 32,
    ):
        self.spark = spark
        self.path = path
        self._declared_schema = schema
        self._max_layers = max_layers
        self._version = 0
        self._commit: Commit | None = None

    def exists(self) -> bool:
        return self._current() is not None

    def is_at(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag."""
        return tag is not None and self.exists() and self._commit.tag == tag

    def tags(self) -> list[str]:
        """Return all commit tags, oldest first."""
        self._current()
        return [
            tag
            for version in range(1, self._version + 1)
            if (tag := self._load(version).tag)
        ]

    def folders(self) -> list[str]:
        """Return the directories of the current version. All others in the table, except `_commits`, are historical."""
        commit = self._required()
        names = [
            *(name for layer in commit.layers for name in layer),
            *commit.replaced,
            commit.csv,
        ]
        return [f"{self.path}/{name}" for name in dict.fromkeys(names) if name]

    def pattern(self) -> str:
        """Return a glob for the current data directories. They still contain rows superseded by later upserts."""
        return f"{escape_glob(self.path)}/{{{','.join(name for layer in self._required().layers for name in layer)}}}"

    def csv_folder(self) -> str | None:
        """Return the path of the current version's CSV export, if it has one."""
        name = self._required().csv
        return f"{self.path}/{name}" if name else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if self._declared_schema is not None and not self.exists():
            return self._empty(self._declared_schema)
        return self._rows(self._required())

    def read_before(self, tag: str) -> DataFrame | None:
        """Read the snapshot before the write tagged `tag`, committed yet or not. Return None if there is none."""
        commit = self._commit_before(tag)
        return self._rows(commit) if commit else None

    def last_appended(self) -> DataFrame:
        """Return the rows appended by the latest commit."""
        commit = self._required()
        return self._scan(commit.appended, StructType.fromJson(commit.schema))

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        csv_order: Sequence[str] = (),
        tag: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return it. `csv_order` adds a human-readable CSV export sorted by those columns."""
        if not self.is_at(tag):
            layer = self._store(df, partition_by)
            csv_dir = f"csv-{uuid.uuid4().hex}" if csv_order else None
            if csv_dir:
                sorted_df = self._scan(layer, df.schema).orderBy(
                    *map(F.asc_nulls_last, csv_order)
                )
                write_csv(sorted_df, f"{self.path}/{csv_dir}")
            self._record(Commit(df.schema.jsonValue(), [layer], csv=csv_dir, tag=tag))
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows that match the table's schema, and return only those rows, read back from storage."""
        if not self.is_at(tag):
            commit = self._current() or Commit(df.schema.jsonValue(), [[]])
            *older_layers, latest_layer = commit.layers
            new_dirs = self._store(df)
            layers = [
                *older_layers,
                [
                    *self._compacted(latest_layer, StructType.fromJson(commit.schema)),
                    *new_dirs,
                ],
            ]
            self._record(
                Commit(
                    commit.schema,
                    layers,
                    commit.replaced,
                    commit.key,
                    tag=tag,
                    appended=new_dirs,
                )
            )
        return self.last_appended()

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        touched: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows that match on `key_cols` under null-safe equality.

        Pass `touched` to list the keys to replace explicitly; those with no rows in `df` are deleted. New columns are
        added to the schema and are null in older rows. Only the delta is written until the table reaches `max_layers`
        layers, at which point it is compacted in a full rewrite.
        """
        if self.is_at(tag):
            return
        commit, key_cols = self._current(), list(key_cols)
        if commit is None:
            self.write(df, tag=tag)
            return
        df = self._empty(StructType.fromJson(commit.schema)).unionByName(
            df, allowMissingColumns=True
        )
        if len(commit.layers) >= self._max_layers or commit.key not in ([], key_cols):
            unchanged = _merge_layers(
                [self.read()], [df if touched is None else touched], key_cols
            )
            self.write(unchanged.unionByName(df, allowMissingColumns=True), tag=tag)
            return
        layer = self._store(df)
        # The deduplicated keys are usually small enough to broadcast, which avoids a shuffle when reading the table.
        key_dirs = self._store(
            (self._scan(layer, df.schema) if touched is None else touched)
            .select(*key_cols)
            .distinct()
        )
        self._record(
            Commit(
                df.schema.jsonValue(),
                [*commit.layers, layer],
                [*commit.replaced, *key_dirs],
                key_cols,
                tag=tag,
            )
        )

    def _compacted(self, dir_names: list[str], schema: StructType) -> list[str]:
        """Compact `max_layers` directories of one tier into one of the next, so their count grows logarithmically."""
        groups = defaultdict(list)
        for name in dir_names:
            tier, subdir = re.fullmatch(r"data(\d*)-\w+(.*)", name).groups()
            groups[int(tier or 0), subdir].append(name)
        full_groups = [
            (tier, group)
            for (tier, _), group in sorted(groups.items())
            if len(group) >= self._max_layers
        ]
        if not full_groups:
            return dir_names
        lowest_tier = full_groups[0][0]
        to_compact = {
            name for tier, group in full_groups if tier == lowest_tier for name in group
        }
        compacted = self._store(
            self._scan(sorted(to_compact), schema), tier=lowest_tier + 1
        )
        return [*(name for name in dir_names if name not in to_compact), *compacted]

    def _empty(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _rows(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        *older_layers, latest_layer = (
            self._scan(layer, schema) for layer in commit.layers
        )
        if not older_layers:
            return latest_layer
        key_schema = StructType([schema[name] for name in commit.key])
        replaced_keys = [self._scan([name], key_schema) for name in commit.replaced]
        return _merge_layers(older_layers, replaced_keys, commit.key).union(
            latest_layer
        )

    def _store(
        self, df: DataFrame, partition_by: Sequence[str] = (), tier: int = 0
    ) -> list[str]:
        name = f"data{tier or ''}-{uuid.uuid4().hex}"
        write_parquet(df, f"{self.path}/{name}", partition_by)
        return [name]

    def _scan(self, dir_names: Sequence[str], schema: StructType) -> DataFrame:
        if not dir_names:
            return self._empty(schema)
        df = self.spark.read.schema(schema).parquet(
            *(escape_glob(f"{self.path}/{name}") for name in dir_names)
        )
        # Spark lists partition columns last.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._commit_file(version).read_text()))

    def _current(self) -> Commit | None:
        # Versions are contiguous, so an exponential search finds the latest one without listing the directory.
        version, step = self._version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            self._version, self._commit = version, self._load(version)
        return self._commit

    def _commit_before(self, tag: str | None) -> Commit | None:
        if not self.is_at(tag):
            return self._current()
        return self._load(self._version - 1) if self._version > 1 else None

    def _required(self) -> Commit:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._commit

    def _record(self, commit: Commit) -> None:
        if self._commit is None:
            self._current()
        self._commit_file(self._version + 1).create_text(json.dumps(asdict(commit)))
        self._version, self._commit = self._version + 1, commit
        _log.info("stored version %d of %s", self._version, self.path)


def _merge_layers(
    layers: Sequence[DataFrame],
    replaced_keys: Sequence[DataFrame],
    key_cols: Sequence[str],
) -> DataFrame:
    """Union the layers, dropping rows of `layers[i]` whose key appears in `replaced_keys[i:]`."""

    def union_with_layer_index(dfs: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(dfs)),
        )

    last_replaced = (
        union_with_layer_index(replaced_keys)
        .groupBy(*key_cols)
        .agg(F.max("_layer").alias("_layer"))
    )
    superseded = " AND ".join(
        [
            *(f"old.{name} <=> new.{name}" for name in key_cols),
            "old._layer <= new._layer",
        ]
    )
    return (
        union_with_layer_index(layers)
        .alias("old")
        .join(last_replaced.alias("new"), F.expr(superseded), "anti")
        .drop("_layer")
    )
