"""Jobs that persist tables must produce the same rows after failures, restarts and reruns."""

import csv
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from hearthlog.catalog import JOBS
from hearthlog.plans.readings.daily_summary import DailySummary
from hearthlog.plans.study import Study
from hearthlog.sources.inputs import MissingColumnsError
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.tables import Table
from hearthlog.streaming.runner import Pace
from tests import awkward_study
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    collect_rows,
    write_study,
    write_table,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@contextmanager
def stopped_at(table_name: str, committed: bool = False, skip: int = 0):
    """Inject a failure just before a commit to `table_name`, or just after it if `committed` is set."""
    original_record = Table._record
    completed_commits = []

    def record_with_failure(table, commit):
        is_target = Path(table.path).name == table_name
        should_fail = is_target and len(completed_commits) >= skip
        if committed or not should_fail:
            original_record(table, commit)
        if should_fail:
            raise RuntimeError("stopped by the test")
        completed_commits.extend([table] * is_target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_record", record_with_failure)
        yield


def count_commits(folder: Path) -> int:
    return len(list(folder.glob("*/_commits/*.json")))


def test_quality_control_run_detects_changed_inputs(spark, tmp_path):
    data_dir = tmp_path / "data"
    tables = awkward_study.tables()
    with stopped_at("build_deployments"):
        JOBS["quality_control_run"](spark, write_study(data_dir, tables), str(tmp_path))
    write_table(
        data_dir / "form_records.parquet", "form_records", tables["form_records"][:9]
    )
    with stopped_at("build_deployments"):
        JOBS["quality_control_run"](spark, str(data_dir), str(tmp_path))
    assert_rows_equal(
        Table(spark, str(tmp_path / "tidy_forms")).read(),
        run_reference_query("tidy_forms", str(data_dir)),
    )


@pytest.mark.parametrize(
    ("stored", "table", "derived"),
    [
        ("distinct_readings", "raw_readings", "readings"),
        ("build_deployments", "form_records", "deployments"),
    ],
)
def test_materialized_table_is_reused_until_inputs_change(
    spark, tmp_path, stored, table, derived
):
    tables = awkward_study.tables()
    data_dir = write_study(tmp_path, tables)
    JOBS[stored](spark, data_dir, data_dir)
    assert {
        Path(file).parts[-3]
        for file in getattr(Study(spark, data_dir), derived).inputFiles()
    } == {stored}
    write_table(tmp_path / f"{table}.parquet", table, tables[table][:20])
    assert_rows_equal(
        getattr(Study(spark, data_dir), derived), run_reference_query(stored, data_dir)
    )


def test_block_index_is_persisted_for_downstream_jobs(spark, tmp_path):
    data_dir = write_study(tmp_path, awkward_study.tables())
    JOBS["load_readings"](spark, data_dir, data_dir)
    assert {
        Path(file).parts[-3] for file in Study(spark, data_dir).index.inputFiles()
    } == {"block_index"}


@pytest.mark.parametrize(
    ("table", "column"),
    [("device_events", "stop_time"), ("form_records", "h40_date_v2")],
)
def test_missing_columns_fail_before_any_write(spark, tmp_path, table, column):
    data_dir = write_study(tmp_path / "data", {})
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnsError, match=f"{table}.*{column}"):
        JOBS["quality_control_run"](spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "name", ["upsert_readings", "upsert_form_records", "replace_mission_events"]
)
def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, name):
    with stopped_at(name, skip=1):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    outcomes = {
        row[-1] for row in collect_rows(Table(spark, str(tmp_path / name)).read())
    }
    assert outcomes in ({"unchanged"}, {"kept"}, {"stored"})
    for _ in range(2):
        assert_rows_equal(
            JOBS[name](spark, awkward_dir, str(tmp_path)),
            run_reference_query(name, awkward_dir),
        )


def test_daily_summary_resumes_from_first_incomplete_batch(
    spark, awkward_dir, tmp_path
):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_readings.parquet")
    expected = run_reference_query("refresh_daily_summary", awkward_dir)
    with stopped_at("refresh_daily_summary", skip=1):
        DailySummary(Outputs(spark, str(tmp_path))).refresh(raw_df)
    summary = DailySummary(Outputs(spark, str(tmp_path)))
    assert [name[:7] for name in summary.refresh(raw_df)] == ["2018-10", "2018-11"]
    assert summary.refresh(raw_df) == []
    assert_rows_equal(summary.days.read(), expected)
    summary.apply(raw_df.filter("loaded_at < '2018-10-01'"), "2018-09/again")
    assert_rows_equal(summary.days.read(), expected)


def test_daily_summary_reflects_updated_and_deleted_lines(spark, tmp_path):
    january, february = (datetime(2019, month, 9, tzinfo=UTC) for month in (1, 2))
    unchanged_line = (1, 1, "2019-01-01T00:00:00Z", "10", january)
    for revision in (
        [("01", "20")],
        [("01", "99")],
        [("01", "20")],
        [("02", "20")],
        [],
    ):
        lines = [
            unchanged_line,
            *(
                (1, 2, f"2019-01-{day}T00:00:00Z", value, february)
                for day, value in revision
            ),
        ]
        data_dir = write_study(tmp_path / "data", {"raw_readings": lines})
        summary_df = JOBS["refresh_daily_summary"](
            spark, data_dir, str(tmp_path / "out")
        )
        assert_rows_equal(
            summary_df, run_reference_query("refresh_daily_summary", data_dir)
        )


def test_daily_summary_refresh_reads_only_affected_partitions(spark, tmp_path):
    january, february = (datetime(2019, month, 9, tzinfo=UTC) for month in (1, 2))
    schema = "mission_id long, line_no long, ts_text string, value_text string, loaded_at timestamp"
    summary = DailySummary(Outputs(spark, str(tmp_path)))

    def refresh(day: str, value: str) -> None:
        lines = [
            (1, 1, "2019-01-01T00:00:00Z", "10", january),
            (1, 2, f"2019-02-{day}T00:00:00Z", value, february),
        ]
        summary.refresh(spark.createDataFrame(lines, schema))

    refresh("01", "20")
    original_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/*/_date=2019-01-01/*.parquet")
    }
    assert len(original_files) == 2
    # Deliberately corrupt January's files so that any attempt to read them fails.
    for path in original_files:
        path.write_bytes(b"not Parquet")
    refresh("02", "99")
    for path, content in original_files.items():
        path.write_bytes(content)
    daily_df = summary.days.read().selectExpr("string(reading_date)", "max_temp")
    assert_rows_equal(daily_df, [("2019-01-01", 10.0), ("2019-02-02", 99.0)])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    tables = awkward_study.tables()
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    write_table(data_dir / "missions.parquet", "missions", tables["missions"])

    def write_batch(batch_id: int) -> None:
        for table in ("raw_readings", "device_events", "form_records"):
            rows = Random(7).sample(tables[table], len(tables[table]))
            write_table(
                data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
                table,
                rows[batch_id::3],
            )

    def run_stream():
        return JOBS[name](spark, str(data_dir), out_dir, pace=Pace(files_per_batch=1))

    write_batch(0)
    with stopped_at(name, committed=True):
        run_stream()
    write_batch(1)
    with stopped_at(name):
        run_stream()
    write_batch(2)
    assert_rows_equal(run_stream(), run_reference_query(name, awkward_dir))


def test_late_arriving_line_merges_multi_day_sessions(spark, tmp_path):
    timestamps = [awkward_study.START + timedelta(minutes=30 * n) for n in range(400)]
    lines = [(1, n, ts.isoformat(), "60", ts) for n, ts in enumerate(timestamps)]
    for batch_id, (batch, expected_sizes) in enumerate(
        [(lines[:250] + lines[251:], [250, 149]), (lines[250:251], [400])]
    ):
        write_table(
            tmp_path / "raw_readings.parquet" / f"{batch_id}.parquet",
            "raw_readings",
            batch,
        )
        sessions_df = JOBS["stream_heat_sessions"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_rows_equal(
            sessions_df.select("n_lines"), [(size,) for size in expected_sizes]
        )


def test_stream_with_trigger_interval_ingests_new_files_while_running(spark, tmp_path):
    name = "stream_mission_status"
    line = (1, "2019-01-01T00:00:00Z", "20", awkward_study.START)
    (tmp_path / "raw_readings.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS[name],
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            pace=Pace(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for mission_id in (1, 2):
                write_table(tmp_path / "upload", "raw_readings", [(mission_id, *line)])
                (tmp_path / "upload").rename(
                    tmp_path / "raw_readings.parquet" / f"{mission_id}.parquet"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result().select("mission_id", "n_lines"), [(1, 1), (2, 1)])


def test_stream_raises_on_missing_source_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_readings"):
        JOBS["stream_heat_sessions"](spark, str(tmp_path))


def test_schedule_drops_household_when_its_steps_are_deleted(spark, tmp_path):
    populated_values = awkward_study.tables()["form_records"][0][4:]
    for file_date, values, expected_count in (
        ("20190102", populated_values, 1),
        ("20190103", [None] * len(populated_values), 0),
        ("20190101", populated_values, 0),
    ):
        record = (f"peru_{file_date}.csv", 1, "A", "baseline", *values)
        write_table(
            tmp_path / "form_records.parquet" / f"{file_date}.parquet",
            "form_records",
            [record],
        )
        assert (
            JOBS["stream_followup_schedule"](
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
            == expected_count
        )


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path):
    valid_ts = "2019-01-01T00:00:00Z"
    lines = [
        (1, 1, valid_ts, "20"),
        (1, 2, "noon", "20"),
        (1, 3, valid_ts, "ERR"),
        (1, 4, None, None),
        (9, 1, valid_ts, "20"),
    ]
    lines.append((2, 1, valid_ts, "20"))
    missions = [(1, "Peru", "1", "", ""), (2, "Kiln", "2", "", "")]
    tables = {
        "missions": missions,
        "raw_readings": [(*line, awkward_study.START) for line in lines],
    }
    data_dir = write_study(tmp_path / "data", tables)
    outputs = Outputs(spark, str(tmp_path / "out"))
    malformed_rows = [
        (*line, reason) for line, reason in zip(lines[1:], ("time", "value", "both"))
    ]
    JOBS["distinct_readings"](spark, data_dir, outputs.folder)
    assert_rows_equal(outputs.table("unreadable_lines").read(), malformed_rows)
    JOBS["stream_load_readings"](spark, data_dir, outputs.folder)
    assert_rows_equal(
        outputs.table("quarantined_lines").read(),
        [*malformed_rows, (*lines[4], "unknown_mission"), (*lines[5], "other_study")],
    )
