"""Direct binary file I/O from Spark tasks, on any filesystem Arrow supports: a local mount, HDFS, S3 or GCS."""

import posixpath
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from hearthlog.sources.files import HadoopPath
from hearthlog.workers import resolve_arrow_path


def resolve_new_output_dir(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of an output directory, raising `FileExistsError` if it already exists."""
    output_path = HadoopPath(spark, folder)
    if output_path.exists():
        raise FileExistsError(f"{folder} exists already")
    return output_path.absolute()


def part_file_name(file_index: int, extension: str) -> str:
    """Build a part file name from the current partition id and `file_index`. Names are stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{extension}"


def publish(path: str, chunks: Iterable[bytes]) -> int:
    """Write `chunks` to `path` and return the number of bytes written.

    Writes to a hidden temporary file and then renames it, so a failed task never leaves a partial file at `path`.
    """
    filesystem, target_path = resolve_arrow_path(path)
    parent_dir = posixpath.dirname(target_path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        n_bytes = sum(stream.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, target_path)
    return n_bytes


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = resolve_arrow_path(path)
    return filesystem.open_input_file(resolved_path)
