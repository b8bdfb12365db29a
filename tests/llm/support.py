"""Helpers for the corpus tests. All text is synthetic, generated from nonsense syllables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "id",
    "host",
    "block",
    "count",
    "line",
    "version",
    "digest",
    "_listed_key",
    "a.b",
)


def make_words(
    seed: int,
    count: int,
    syllables: str = "ka lo mi nu pe ra si tu ve zo ba de fi go hu",
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns to check that operators handle name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_cols = {
        name: F.lit("extra") for name in CLASHING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_cols)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def run_reference_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(query))
