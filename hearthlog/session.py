"""Spark session configuration. Results do not depend on these settings, including the time zone and ANSI mode."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run has hundreds of stages, many of which can reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_WORKLOAD_DEFAULTS = {
    # Most joins feed an aggregate. Splitting a hot key is worth the extra shuffle that this may add.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A logger line takes about four bytes in Parquet, so even a few megabytes are worth splitting across many cores.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # By default, Arrow batches send Python up to 64 MB of strings. The JVM and Python each keep several copies off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3_500_000),
}

READINGS_DEFAULTS = {
    # A default 128 MB partition holds over 30 million lines, enough to spill during a large shuffle write.
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hearthlog").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_session_defaults(builder.getOrCreate())


def apply_session_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the logger workload defaults and any `extra_defaults` without overriding explicitly set values."""
    for key, value in {**_WORKLOAD_DEFAULTS, **(extra_defaults or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small step does not leave the cluster idle.

    Results are returned in input order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
