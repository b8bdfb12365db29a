"""Helpers for running this package's Python code and opening files on executors."""

import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_ARROW_SCHEMES = {"s3a": "s3"}
_ship_package_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so that executors do not need it installed."""
    with _ship_package_lock:
        _ship_package(df.sparkSession.sparkContext)

    def run_with_system_allocator(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Arrow's default allocator retains freed memory. The system one lets NumPy and Arrow reuse each other's memory.
        pa.set_memory_pool(pa.system_memory_pool())
        return func(batches)

    return df.mapInArrow(run_with_system_allocator, schema)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system (local, HDFS, S3, GCS or Azure) and the path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(//[^/]*)?)?(.*)", path, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(fs_path)}"
    )


def _ship_package(sc: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parent
    # Spark owns this directory for the lifetime of the context, and serves the added file to executors that join later.
    archive = Path(SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip")
    if archive.exists() or not package_dir.is_dir():
        return
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    sc.addPyFile(str(archive))
