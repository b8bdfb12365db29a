"""Helpers for running NumPy text processing inside Spark tasks."""

import gc
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlog.workers import map_batches

# Approximate bytes of text per slice, sized to keep the working arrays in the CPU cache.
SLICE_BYTES = 256 * 1024
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 128

_model_cache: dict[tuple, object] = {}
_usage_counts: Counter[str] = Counter()


def text_or_empty(column_name: str = "text") -> Column:
    """Return a string column as valid UTF-8, aliased to `text`, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit(""))).alias("text")


def map_text_metrics(
    df: DataFrame,
    compute_metrics: Callable[[list[str]], Sequence],
    metrics_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the `text` column, which must not contain nulls, with the columns declared in `metrics_ddl`.

    `compute_metrics` receives a list of texts and returns one array per declared column.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(metrics_ddl)])
    column_names = schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            with _evict_model_if_unused():
                metrics = compute_metrics(batch["text"].to_pylist())
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *metrics], column_names
            )

    return map_batches(df, process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries. Each slice has at most `slice_bytes` of `text`, excluding its first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def get_cached_model[Model](factory: Callable[..., Model], *args: Hashable) -> Model:
    """Return `factory(*args)`, cached on the worker across tasks.

    Each worker caches a single model, so memory usage does not accumulate across pipeline stages.
    """
    cache_key = (factory, *args)
    _usage_counts["model"] += 1
    if cache_key not in _model_cache:
        _evict_model()
        _model_cache[cache_key] = factory(*args)
    return _model_cache[cache_key]


@contextmanager
def _evict_model_if_unused() -> Iterator[None]:
    """Free the model cached by an earlier stage if the wrapped block does not access it."""
    initial_count = _usage_counts["model"]
    yield
    if _model_cache and _usage_counts["model"] == initial_count:
        _evict_model()


def _evict_model() -> None:
    _model_cache.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
