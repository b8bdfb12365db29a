"""File operations for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Parquet v2 delta-encodes timestamps and line numbers, whose deltas are nearly constant in a time series.
_SERIES_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_TIMESTAMP_ENCODING = "spark.sql.parquet.outputTimestampType"
# Maps each session with writes in progress to its writer count and the encoding to restore after the last write.
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_active_writers_lock = threading.Lock()


class HadoopPath:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file by renaming a temporary one, so readers never see a partial write. Fails if it exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self.absolute()}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Parquet to a directory that must not already exist.

    Timestamps are stored as 64-bit microseconds. Unlike Spark's default encoding, this provides min/max statistics, so
    time filters can skip row groups. Tables with timestamp columns use write options tuned for time series.
    """
    options = (
        _SERIES_OPTIONS if any(dtype == "timestamp" for _, dtype in df.dtypes) else {}
    )
    with _microsecond_timestamps(df.sparkSession):
        df.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )


@contextmanager
def _microsecond_timestamps(spark: SparkSession) -> Iterator[None]:
    # The encoding can only be set at session level, so restore the original value for other users of the session.
    with _active_writers_lock:
        n_writers, original_encoding = _active_writers.get(spark) or (
            0,
            spark.conf.get(_TIMESTAMP_ENCODING),
        )
        _active_writers[spark] = (n_writers + 1, original_encoding)
        spark.conf.set(_TIMESTAMP_ENCODING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        with _active_writers_lock:
            n_writers, original_encoding = _active_writers.pop(spark)
            if n_writers > 1:
                _active_writers[spark] = (n_writers - 1, original_encoding)
            else:
                spark.conf.set(_TIMESTAMP_ENCODING, original_encoding)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header per partition, preserving row order. Timestamps are written in UTC."""
    df.write.options(**_CSV_OPTIONS).csv(path)
