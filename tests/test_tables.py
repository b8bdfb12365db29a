"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthlog.session import run_concurrently
from hearthlog.sources import scratch
from hearthlog.sources.dated_tables import DatePartitionedTable
from hearthlog.sources.tables import Table
from tests.support import assert_rows_equal

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_overwrite_replaces_table_and_preserves_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("mine")
    original_df = Table(spark, str(tmp_path)).write(rows(("a", 1)))
    Table(spark, str(tmp_path)).write(rows(("007", 2)), partition_by=["key"])
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("007", 2)])
    assert_rows_equal(original_df, [("a", 1)])
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert len(Table(spark, str(tmp_path)).folders()) == 1


def test_table_path_is_not_treated_as_glob(spark, tmp_path, rows):
    assert_rows_equal(
        Table(spark, str(tmp_path / "run [1] {a}*")).write(
            rows(("a", 1)), csv_order=["key"]
        ),
        [("a", 1)],
    )


def test_partial_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS key", "if(id = 3, raise_error('lost'), 2) AS value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert not table.exists()
    table.write(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["key"])
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 1)])


@pytest.mark.parametrize("max_layers", [2, 32])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, rows, max_layers):
    table = Table(spark, str(tmp_path), SCHEMA, max_layers)
    assert_rows_equal(table.read(), [])
    table.upsert(
        rows(("a", 1), ("a", 1), ("b", 1), (None, 1), ("c", 1), ("c", 1)), ["key"]
    )
    table.upsert(rows(("a", 2), (None, 2)), ["key"])
    table.append(rows(("a", 3), ("b", 3)))
    table.upsert(rows(("d", 4)), ["key"], touched=rows(("b", 0), ("d", 0)))
    table.upsert(rows((None, 5)).selectExpr("'new' AS remark", "*"), ["key"])
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(),
        [
            ("a", 2, None),
            ("a", 3, None),
            ("c", 1, None),
            ("c", 1, None),
            ("d", 4, None),
            (None, 5, "new"),
        ],
    )


def test_append_is_idempotent_per_tag(spark, tmp_path, rows):
    for tag in ("one", "one", "two", "two"):
        assert_rows_equal(
            Table(spark, str(tmp_path)).append(rows((tag, 1)), tag), [(tag, 1)]
        )
    table = Table(spark, str(tmp_path))
    assert_rows_equal(table.read(), [("one", 1), ("two", 1)])
    assert_rows_equal(table.read_before("two"), [("one", 1)])
    assert table.tags() == ["one", "two"]


def make_date_partitioned_table(
    spark, path: Path, max_layers: int = 32
) -> DatePartitionedTable:
    """Create a table partitioned by `value`, interpreted as days since the Unix epoch."""
    return DatePartitionedTable(
        spark, str(path), SCHEMA, F.date_from_unix_date("value"), ["key"], max_layers
    )


@pytest.mark.parametrize(
    ("days", "margin"),
    [([], 0), ([-3, 5, 6, 100], 0), ([5, 8, 100], 2), (range(0, 100, 2), 0)],
)
def test_near_prunes_partitions_to_batch_dates(spark, tmp_path, rows, days, margin):
    table = make_date_partitioned_table(spark, tmp_path)
    table.write(rows(("a", None), *(("a", day) for day in range(-10, 110))))
    pruned_df = table.near(
        rows(*(("b", day) for day in days)), before=margin, after=margin
    )
    expected_days = {
        None,
        *(day + offset for day in days for offset in range(-margin, margin + 1)),
    }
    assert_rows_equal(pruned_df, [("a", day) for day in expected_days])
    assert len(pruned_df.inputFiles()) == len(expected_days)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = make_date_partitioned_table(spark, tmp_path, max_layers=2)
    table.write(rows(("a", 1), ("a", 2), ("b", 2), ("a", 3)))
    first_day_files = table.near(rows(("a", 1))).inputFiles()
    for key in "bcd":
        table.upsert(rows((key, 2)), ["key", "value"])
    table.upsert(rows(), ["key", "value"], touched=rows(("a", 3)))
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(),
        [("a", 1), ("a", 2), ("b", 2), ("c", 2), ("d", 2)],
    )
    assert table.near(rows(("a", 1))).inputFiles() == first_day_files
    assert len(table.folders()) == 2


@pytest.mark.parametrize("dated", [False, True])
def test_appends_are_compacted(spark, tmp_path, rows, dated):
    table = (
        make_date_partitioned_table(spark, tmp_path, 2)
        if dated
        else Table(spark, str(tmp_path), SCHEMA, 2)
    )
    for n in range(9):
        assert_rows_equal(table.append(rows((str(n), 1))), [(str(n), 1)])
    assert_rows_equal(table.read(), [(str(n), 1) for n in range(9)])
    assert len(table.folders()) <= 4


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path, rows):
    stale_writer = Table(spark, str(tmp_path))
    stale_writer.write(rows(("a", 1)))
    Table(spark, str(tmp_path)).write(rows(("a", 2)))
    with pytest.raises(FileExistsError):
        stale_writer.write(rows(("a", 3)))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 2)])


def test_temporary_scope_cleans_up_only_its_own_scratch_files(spark, rows):
    def get_file_path(staged_df):
        return Path(urlparse(staged_df.inputFiles()[0]).path)

    with scratch.temporary(spark):
        outer_path = get_file_path(scratch.stage(rows(("a", 1))))
        with scratch.temporary(spark):
            (inner_path,) = run_concurrently(
                spark, lambda: get_file_path(scratch.stage(rows(("b", 2))))
            )
            assert inner_path.exists()
        assert outer_path.exists() and not inner_path.exists()
    assert not outer_path.exists()


def test_concurrent_writes_preserve_session_config(spark, rows):
    session = spark.newSession()
    original_value = session.conf.get("spark.sql.parquet.outputTimestampType")
    run_concurrently(session, *[lambda: scratch.stage(session.range(3))] * 4)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == original_value


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.new_scratch_path(configured_session).startswith("hdfs:///shared/")
