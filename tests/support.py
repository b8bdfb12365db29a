"""Test helpers for writing small study datasets to disk and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthlog.definitions import build_query
from hearthlog.sources.inputs import INPUT_COLUMNS

SLOT_FIELDS = "dot stove area ins_date ins_time dl_date dl_time stop_date stop_time dot_continue dot_problem".split()
FORM_FIELDS = [
    f"h40_{field}{suffix}".replace("continue1_v2", "countinue1_v2")
    for suffix in ("", "_v2")
    for field in (
        "date",
        "visit",
        "notes",
        *(f"{name}{slot}" for slot in (1, 2) for name in SLOT_FIELDS),
    )
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write the rows of an input table to one Parquet file."""
    columns = INPUT_COLUMNS[table_name] | (
        dict.fromkeys(FORM_FIELDS, "string") if table_name == "form_records" else {}
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_study(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `folder` and return its path. Tables missing from `tables` are written empty."""
    for table_name in INPUT_COLUMNS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_files(folder: Path, files: Iterable[tuple[str, str]]) -> None:
    for path, text in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for the named result in DuckDB."""
    with duckdb.connect() as conn:
        for table_name in INPUT_COLUMNS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(conn.sql(build_query(name)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(_normalize_column(column) for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    if not isinstance(expected, Sequence):
        assert actual.schema.names == expected.schema.names
        expected = collect_rows(expected)
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    for actual_row, expected_row in zip_longest(unexpected, missing):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({actual_counts.total()} of {expected_counts.total()} rows)"


def _normalize_column(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).to_numpy().tolist()
    return (
        [_normalize_value(value) for value in column.to_pylist()]
        if pa.types.is_nested(column.type)
        else column.to_pylist()
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, list | dict):
        return tuple(
            _normalize_value(item)
            for item in (value.values() if isinstance(value, dict) else value)
        )
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
