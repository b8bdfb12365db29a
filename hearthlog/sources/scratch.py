"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` so that they outlive executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthlog.sources.files import HadoopPath, escape_glob, write_parquet

_folder_name = ContextVar("scratch_folder", default=f"hearthlog-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{_get_checkpoint_dir(spark)}/{_folder_name.get()}/{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the scratch directory and read the result back.

    This truncates the lineage and gives the planner accurate size statistics. A staged lookup table is broadcast only
    if it is under `spark.sql.autoBroadcastJoinThreshold`; larger ones use a shuffle join.
    """
    path = new_scratch_path(rows.sparkSession)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of `rows`. Unlike `stage`, this preserves partitions and the row order within them."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within a `with` block, and delete it on exit.

    DataFrames staged inside the block must not be used after it exits.
    """
    name = f"hearthlog-{uuid.uuid4().hex}"
    scratch_dir = HadoopPath(spark, f"{_get_checkpoint_dir(spark)}/{name}")
    token = _folder_name.set(name)
    try:
        yield
    finally:
        _folder_name.reset(token)
        scratch_dir.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthlog-"))
    return sc.getCheckpointDir()
