"""Tests for the number and partitioning of shuffles when no input is small enough to broadcast."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hearthlog.catalog import JOBS
from hearthlog.functions.clock import utc_date
from hearthlog.models import cooking, traces
from hearthlog.operators import labels, ordering, panels, quality, screening, shuffles
from hearthlog.plans.study import Study
from hearthlog.sources import dated_tables
from hearthlog.sources.files import write_parquet
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage
from hearthlog.sources.tables import Table
from hearthlog.streaming import updates
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    write_study,
    write_table,
)

N_MISSIONS, N_LINES, N_TASKS = 4, 400, 5


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory) -> str:
    """Write a synthetic study with readings every ten minutes, plus spikes and a stuck run at slice boundaries."""
    start = datetime(2019, 1, 1, tzinfo=UTC)
    anomalies = {36: 400, 71: 400, **dict.fromkeys(range(100, 150), 21)}
    lines = [
        (
            mission_id,
            n,
            f"{start + timedelta(minutes=10 * n, seconds=mission_id // 2):%FT%TZ}",
            f"{temp}",
            start,
        )
        for mission_id in range(1, N_MISSIONS + 1)
        for n in range(N_LINES)
        for temp in [anomalies.get(n, 90 - n % 60)]
    ]
    tables = {
        "raw_readings": lines,
        "missions": [
            (mission_id, "Peru", f"{mission_id}", "kitchen", "tester")
            for mission_id in range(1, N_MISSIONS + 1)
        ],
        "device_events": [
            (1, "cooking", start + timedelta(hours=5), start + timedelta(hours=7))
        ],
    }
    return write_study(tmp_path_factory.mktemp("steady"), tables)


@pytest.fixture
def large(spark, monkeypatch) -> SparkSession:
    """Return a session that plans queries as for a large study. AQE is disabled so plans show reused exchanges."""
    monkeypatch.setattr(shuffles, "task_count", lambda rows, n_rows=None: N_TASKS)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def shuffles_of(capsys):
    def get_partitionings(df: DataFrame, column_pattern: str) -> list[str]:
        """Return the partitioning of each shuffle with an input column matching `column_pattern`."""
        df.explain("formatted")
        matches = re.findall(
            rf"\) Exchange\nInput .*\b(?:{column_pattern})#.*\nArguments: (.*\)), ",
            capsys.readouterr().out,
        )
        return [re.sub(r"#\d+L?", "", partitioning) for partitioning in matches]

    return get_partitionings


@pytest.fixture
def gathered_lines(monkeypatch) -> list[DataFrame]:
    """Capture the shuffled lines passed to `labels.mark_blocks`."""
    captured_dfs = []
    original_mark_blocks = labels.mark_blocks
    monkeypatch.setattr(
        labels,
        "mark_blocks",
        lambda *args: captured_dfs.append(args[0]) or original_mark_blocks(*args),
    )
    return captured_dfs


def match_slice_partitionings(partitionings: list[str]) -> list[bool]:
    return [
        bool(
            re.match(
                r"hashpartitioning\(mission_id, (slice|FLOOR.*21600[^,]*), \d+\)", p
            )
        )
        for p in partitionings
    ]


def make_ambient_readings(spark: SparkSession, n_missions: int) -> DataFrame:
    """Generate synthetic readings with frequent coincidental matches. Mission 1 duplicates mission 0."""
    return spark.range(288 * n_missions, numPartitions=1).selectExpr(
        "id div 288 AS mission_id",
        "timestamp_seconds(id % 288 * 300) AS ts",
        "18D + pmod(xxhash64(greatest(mission_id, 1), ts), 24) / 4 AS temp_c",
    )


def test_task_count_is_derived_from_file_row_counts(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "some rows")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    session.range(20 * 2**17).selectExpr("0 AS n").write.parquet(path)
    assert shuffles.task_count(session.read.parquet(path)) == 20
    assert shuffles.task_count(session.range(10)) is None
    assert shuffles.rows_per_task(spark) == 2**20


def test_regular_timestamps_compress_to_under_one_byte_per_row(spark, tmp_path):
    write_parquet(
        spark.range(100_000).selectExpr("timestamp_seconds(id * 300) AS ts"),
        f"{tmp_path}/times",
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows - file.stat().st_size
            for file in Path(tmp_path).glob("*/*.parquet")
        )
        > 0
    )


def test_screening_shuffles_readings_by_slice_once(large, steady_dir, shuffles_of):
    study = Study(large, steady_dir)
    screened_df = screening.screen_readings(study.lines, study.missions)
    assert sum(match_slice_partitionings(shuffles_of(screened_df, "line_no"))) == 1
    expected = run_reference_query("screen_study_readings", steady_dir)
    assert set(expected["verdict"].to_pylist()) == {"ok", "duplicate", "stuck", "spike"}
    assert_rows_equal(screened_df, expected)


def test_detects_spikes_at_slice_boundaries(large, steady_dir):
    assert_rows_equal(
        JOBS["temperature_spikes"](large, steady_dir),
        run_reference_query("temperature_spikes", steady_dir),
    )


@pytest.mark.parametrize(("max_holders", "n_suspects"), [(32, 2), (1, 60)])
def test_coincidental_matches_are_duplicate_candidates_only_above_pairing_limit(
    spark, monkeypatch, max_holders, n_suspects
):
    monkeypatch.setattr(quality, "MAX_PAIRED_HOLDERS", max_holders)
    assert_rows_equal(
        quality.find_duplicate_candidates(make_ambient_readings(spark, 60)),
        [(n,) for n in range(n_suspects)],
    )


def test_duplicate_detection_compares_only_candidate_missions(spark, monkeypatch):
    captured_dfs = []
    original_duplicate_candidates = quality.duplicate_candidates
    monkeypatch.setattr(
        quality,
        "duplicate_candidates",
        lambda *args: captured_dfs.append(args[0])
        or original_duplicate_candidates(*args),
    )
    assert_rows_equal(
        quality.duplicate_recordings(make_ambient_readings(spark, 60)),
        [(0, 1, 288, 288, 288, 1.0)],
    )
    assert [df.count() for df in captured_dfs] == [2 * 288]


def test_trailing_windows_share_a_shuffle(large, steady_dir, shuffles_of):
    result_df = JOBS["rolling_baseline"](large, steady_dir)
    assert match_slice_partitionings(shuffles_of(result_df, "temp_c")) == [True, True]
    assert_rows_equal(result_df, run_reference_query("rolling_baseline", steady_dir))


def test_upsert_compares_only_rows_of_incoming_missions(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_anti_join = dated_tables.without_partner
    monkeypatch.setattr(
        dated_tables,
        "without_partner",
        lambda *args: captured_dfs.append(args[0]) or original_anti_join(*args),
    )
    readings_df = make_ambient_readings(spark, 10)
    key_columns = ["mission_id", "ts"]
    table = dated_tables.DatePartitionedTable(
        spark, str(tmp_path), readings_df.schema.toDDL(), utc_date("ts"), key_columns
    )
    table.write(readings_df)
    updated_df = readings_df.selectExpr(
        *key_columns,
        "if(mission_id = 3 AND unix_seconds(ts) < 900, 99, temp_c) AS temp_c",
    )
    table.upsert(updated_df.filter("temp_c = 99"), key_columns)
    assert_rows_equal(table.read(), updated_df)
    assert [df.count() for df in captured_dfs] == [288]


def test_table_read_avoids_shuffle_after_large_upsert_of_few_keys(
    large, tmp_path, shuffles_of
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    table = Table(large, str(tmp_path))
    df = large.range(50_000).selectExpr("id % 4 AS key", "xxhash64(id) AS value")
    table.write(df)
    table.upsert(df.filter("key < 2"), ["key"])
    assert shuffles_of(table.read(), "value") == []
    assert table.read().count() == 50_000


def test_device_health_checks_share_one_shuffle_of_lines(
    large, steady_dir, shuffles_of
):
    study = Study(large, steady_dir)
    health_df = screening.device_health(study.lines, study.table("missions"))
    # The second shuffle contains only spikes and rows at slice boundaries.
    assert match_slice_partitionings(shuffles_of(health_df, "temp_c")) == [True, True]
    assert match_slice_partitionings(shuffles_of(health_df, "line_no")) == [True]
    assert_rows_equal(health_df, run_reference_query("device_health", steady_dir))


def test_labelling_does_not_shuffle_features(large, steady_dir, shuffles_of):
    study = Study(large, steady_dir)
    labelled_df = labels.mark_cooking(
        cooking.with_features(study.readings, 50), study.covered_ranges
    )
    assert shuffles_of(labelled_df, "heat_band") == []
    assert labelled_df.filter("is_cooking").count() == 13


def test_large_sort_uses_computed_task_count(large):
    numbered_df = ordering.sort_with_row_number(large.range(1000), ["id"], "n")
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() == N_TASKS
    assert_rows_equal(numbered_df, [(n + 1, n) for n in range(1000)])


def test_cooling_pairs_are_built_before_second_shuffle(large, steady_dir, shuffles_of):
    result_df = JOBS["fit_cooling_rates"](large, steady_dir)
    assert (
        len(shuffles_of(result_df, "temp_c"))
        - len(shuffles_of(result_df, "_previous|previous_temp"))
        == 1
    )
    assert_rows_equal(result_df, run_reference_query("fit_cooling_rates", steady_dir))


def test_trace_points_are_partitioned_by_slice(large, steady_dir, shuffles_of):
    study = Study(large, steady_dir)
    points_df = labels.mark_cooking(
        traces.resample_to_five_minutes(study.lines), study.covered_ranges
    )
    assert match_slice_partitionings(shuffles_of(points_df, "ts")) == [True, True]
    counts_df = points_df.selectExpr("count(*)", "count(slope)", "count_if(is_cooking)")
    assert_rows_equal(
        counts_df, [(N_MISSIONS * N_LINES, N_MISSIONS * (N_LINES - 1), 13)]
    )


def test_lines_are_not_aggregated_before_shuffle(large, steady_dir, shuffles_of):
    readings_df = Study(large, steady_dir).readings
    assert match_slice_partitionings(shuffles_of(readings_df, "ts")) == [True]
    assert shuffles_of(readings_df, "count") == []
    assert_rows_equal(readings_df, run_reference_query("distinct_readings", steady_dir))


def test_panel_sort_uses_computed_task_count(large, shuffles_of):
    df = large.range(10).selectExpr(
        *(f"id AS {name}" for name in (*panels.PANEL_KEY, "ts", "line_no"))
    )
    (partitioning,) = shuffles_of(panels.cluster_by_panel(df), "ts")
    assert partitioning.endswith(f", {N_TASKS})")


def test_resampling_partitions_readings_by_slice(large, steady_dir, shuffles_of):
    result_df = JOBS["resample_readings"](large, steady_dir)
    assert match_slice_partitionings(shuffles_of(result_df, "ts")) == [True]
    assert_rows_equal(result_df, run_reference_query("resample_readings", steady_dir))


def test_block_labelling_does_not_explode_minute_ranges(large, capsys):
    lines_df = large.range(60).selectExpr(
        "1L AS mission_id", "0L AS block", "timestamp_seconds(id * 60 - 3600) AS ts"
    )
    schema = (
        "mission_id long, hour long, first_minute long, last_minute long, n_events long"
    )
    ranges_df = large.createDataFrame(
        [(1, -1, -50, -49, 2), (1, -1, -58, -51, 1), (1, -1, -10, -10, 3)], schema
    )
    labelled_df = labels.mark_blocks(lines_df, ranges_df).selectExpr(
        "unix_seconds(ts) div 60 + 60", "n_events"
    )
    labelled_df.explain("formatted")
    assert "sequence(" not in capsys.readouterr().out
    assert_rows_equal(
        labelled_df,
        list(enumerate([0] * 2 + [1] * 8 + [2] * 2 + [0] * 38 + [3] + [0] * 9)),
    )


def test_incoming_lines_are_deduplicated_within_slices(
    large, steady_dir, tmp_path, monkeypatch, shuffles_of
):
    appended_dfs, study = [], Study(large, steady_dir)
    monkeypatch.setattr(
        dated_tables.DatePartitionedTable,
        "append",
        lambda table, rows, tag: appended_dfs.append(rows),
    )
    duplicated_df = study.lines.union(study.lines)
    updates.append_new_readings(
        duplicated_df,
        Outputs(large, str(tmp_path)),
        "first",
        study.table("missions"),
        study.missions,
    )
    assert match_slice_partitionings(shuffles_of(appended_dfs[0], "ts")) == [True]
    assert_rows_equal(
        appended_dfs[0], run_reference_query("stream_load_readings", steady_dir)
    )


def test_event_temperature_features_shuffle_readings_once(
    large, steady_dir, shuffles_of
):
    result_df = JOBS["event_temperature_features"](large, steady_dir)
    assert match_slice_partitionings(shuffles_of(result_df, "temp_c")) == [True]
    assert_rows_equal(
        result_df, run_reference_query("event_temperature_features", steady_dir)
    )


def test_blocks_join_events_by_day_and_keep_only_matching_hours(
    large, shuffles_of, monkeypatch
):
    captured_dfs = []
    original_mark_in_place = labels._mark_in_place
    monkeypatch.setattr(
        labels,
        "_mark_in_place",
        lambda *args: captured_dfs.append(args[1]) or original_mark_in_place(*args),
    )
    lines_df = large.range(-30, 30).selectExpr(
        "1L AS mission_id", "id & 1 AS block", "timestamp_seconds(id * 3600) AS ts"
    )
    ranges_df = large.range(-40, 26).selectExpr(
        "1L AS mission_id",
        "id AS hour",
        "id * 60 AS first_minute",
        "id * 60 AS last_minute",
        "id + 50 AS n_events",
    )
    labelled_df = labels.mark_blocks(stage(lines_df), stage(ranges_df)).selectExpr(
        "unix_seconds(ts) div 3600", "n_events"
    )
    assert shuffles_of(labelled_df, "hours") == ["hashpartitioning(mission_id, day, 2)"]
    assert_rows_equal(
        captured_dfs[0].select("block", "hour"),
        [(hour & 1, hour) for hour in range(-30, 26)],
    )
    assert_rows_equal(
        labelled_df, [(hour, hour + 50 if hour < 26 else 0) for hour in range(-30, 30)]
    )


@pytest.mark.parametrize(("own_choice", "n_splits"), [(None, 2), ("128m", 1)])
def test_lines_are_read_in_small_splits_unless_overridden_by_session_config(
    spark, tmp_path, own_choice, n_splits
):
    for n in range(4):
        write_table(
            tmp_path / f"raw_readings.parquet/{n}.parquet",
            "raw_readings",
            [(1, n, None, None, None)],
        )
    session = spark.newSession()
    # Count each file as 8 MB and stop Spark from creating extra splits to fill idle cores.
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    if own_choice:
        session.conf.set("spark.sql.files.maxPartitionBytes", own_choice)
    assert Study(session, str(tmp_path)).lines.rdd.getNumPartitions() == n_splits


def test_shuffle_uses_best_column_order_for_compression(large, steady_dir, capsys):
    Study(large, steady_dir).readings.explain("formatted")
    (columns,) = re.findall(r"\) Exchange\nInput .*: (.*)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", columns) == ["temp_c", "line_no", "ts", "mission_id"]


def test_resampling_applies_corrections_across_slice_boundary_in_one_shuffle(
    large, tmp_path, shuffles_of
):
    # Synthetic lines around the 06:00 slice boundary: a correction, a malformed value, and a gap just over the limit.
    samples = [
        (1, "05:45:00", "10"),
        (1, "06:15:00", "99"),
        (1, "06:15:00", "70"),
        (1, "06:15:00", "ERR"),
        (2, "05:55:00", "20"),
        (2, "06:25:01", "30"),
    ]
    start = datetime(2019, 1, 1, 5, 45)
    lines = [
        (mission_id, n, f"2019-01-01T{time}Z", value, start)
        for n, (mission_id, time, value) in enumerate(samples)
    ]
    data_dir = write_study(tmp_path, {"raw_readings": lines})
    interpolated_rows = [
        (1, start + timedelta(minutes=5 * n), 10.0 + 10 * n, 0 < n < 6)
        for n in range(7)
    ]
    from_raw_df = JOBS["resample_readings"](large, data_dir)
    JOBS["distinct_readings"](large, data_dir, data_dir)
    for result_df in (from_raw_df, JOBS["resample_readings"](large, data_dir)):
        assert match_slice_partitionings(shuffles_of(result_df, "ts")) == [True]
        assert_rows_equal(
            result_df,
            [*interpolated_rows, (2, start + timedelta(minutes=10), 20.0, False)],
        )
