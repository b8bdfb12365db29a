"""List and read a directory tree on the executors.

Spark's file sources hold all paths on the driver, skip names that start with a dot or an underscore, and cannot open
only the files listed in another table. A delivery has one file per recording and is affected by all three limitations.
"""

import io
import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog.operators.ordering import repartition_for_explode
from hearthlog.sources.scratch import stage
from hearthlog.workers import resolve_arrow_path, map_batches

_BATCH_BYTES = 8 * 2**20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative `file_path` and `length` of every file under `root`. Each level is listed in parallel."""

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_path(root)
        for folder in (
            folder for batch in batches for folder in batch["file_path"].to_pylist()
        ):
            entries = [
                {
                    "file_path": posixpath.join(folder, entry.base_name),
                    "length": entry.size if entry.is_file else -1,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(posixpath.join(root_path, folder))
                )
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    while not folders.isEmpty():
        levels.append(
            stage(
                map_batches(
                    repartition_for_explode(folders),
                    list_folders,
                    "file_path string, length bigint",
                )
            )
        )
        folders = levels[-1].where("length < 0")
    return reduce(DataFrame.union, levels).where("length >= 0")


def map_files(
    files: DataFrame,
    root: str,
    map_fn: Callable[[BinaryIO, dict], tuple],
    columns_ddl: str,
) -> DataFrame:
    """Open each row's `file_path` and append the result of `map_fn(stream, row)` as the columns in `columns_ddl`."""
    added_schema = StructType.fromDDL(columns_ddl)
    output_schema = StructType([*files.schema, *added_schema]).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_path(root)
        for batch in batches:
            rows, n_bytes = [], 0
            for row in batch.to_pylist():
                with io.BufferedReader(
                    filesystem.open_input_file(f"{root_path}/{row['file_path']}")
                ) as stream:
                    values = map_fn(stream, row)
                rows.append(row | dict(zip(added_schema.names, values)))
                n_bytes += sum(
                    len(value) for value in values if isinstance(value, bytes)
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(repartition_for_explode(files), process_batches, output_schema)


def read_texts(
    files: DataFrame, root: str, read_fn: Callable[[BinaryIO, dict], bytes]
) -> DataFrame:
    """Read each row's file with `read_fn` and add the result as UTF-8 `file_text`, replacing invalid bytes."""
    contents = map_files(
        files, root, lambda stream, row: (read_fn(stream, row),), "file_text binary"
    )
    return contents.withColumn(
        "file_text", F.expr("make_valid_utf8(string(file_text))")
    )
