"""End-to-end tests that import synthetic CSV exports and refresh the reports after a second delivery."""

from pathlib import Path

import pytest

from hearthlog.catalog import JOBS
from hearthlog.plans.quality_control.jobs import OUTPUTS
from hearthlog.sources.outputs import Outputs
from tests.support import assert_rows_equal, write_files

FORM_HEADER = (
    "HHID,study_event,h40_date,h40_dot1,h40_stove1,h40_ins_time1,"
    "h40_date_v2,h40_dot1_v2,h40_stove1_v2,h40_dl_time1_v2\n"
)
CATALOG = "id,campaign,dot_name\n"
EVENTS = "mission,event_kind,start_time,stop_time\n"
LINES = "timestamp,value\n"


def record(hhid: str, dot_id: int, download_day: int) -> str:
    return f"{hhid},baseline,2019-01-01,{dot_id},gas,08:00,2019-01-0{download_day},{dot_id},gas,09:00\n"


def make_cooking_event(mission_id: int | str, duration_hours: int) -> str:
    return f"{mission_id},cooking,2019-01-01T10:00:00Z,2019-01-01T1{duration_hours}:00:00Z\n"


def lines(count: int) -> str:
    return LINES + "".join(
        f"2019-01-01T1{hour}:00:00Z,6{hour}\n" for hour in range(count)
    )


FIRST_DELIVERY = {
    "form_files/peru_20190110.csv": FORM_HEADER + record("A", 1, 3) + record("B", 2, 3),
    "logger_files/1/missions.csv": CATALOG + "1,Peru,1\n2,Peru,2\n",
    "logger_files/1/events.csv": EVENTS
    + make_cooking_event(1, 1)
    + make_cooking_event(2, 2),
    "logger_files/1/1.csv": lines(5),
    "logger_files/1/2.csv": lines(2),
}
SECOND_DELIVERY = {
    "form_files/_peru_20190120.csv": FORM_HEADER
    + record("A", 1, 5)
    + record("C", 3, 2)
    + ",,\n",
    "form_files/peru_20190105.csv": FORM_HEADER + record("B", 2, 9),
    "logger_files/2/missions.csv": CATALOG
    + "1,Peru,1\n2,Peru,2\n3,Peru,3\n4,Peru,4\nfive,Peru,5\n6,Kiln,6\n",
    "logger_files/2/events.csv": EVENTS
    + make_cooking_event(1, 3)
    + make_cooking_event(3, 4)
    + make_cooking_event("?", 1),
    "logger_files/2/1.csv": lines(3),
    "logger_files/2/2.csv": LINES,
    "logger_files/2/3.csv": lines(1) + "cut off\n",
    "logger_files/2/6.csv": lines(1),
    "logger_files/2/notes.txt": "hello",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("deliveries")
    write_files(base_dir / "first", FIRST_DELIVERY.items())
    write_files(base_dir / "both", (FIRST_DELIVERY | SECOND_DELIVERY).items())
    for name in ("first", "both"):
        JOBS["import_exports"](
            spark, str(base_dir / name), str(base_dir / f"{name} tables")
        )
    return base_dir


def test_import_preserves_missions_and_reports_all_excluded_data(spark, folder):
    store = Outputs(spark, str(folder / "both tables"))
    assert_rows_equal(
        store.table("raw_readings").read().groupBy("mission_id").count(),
        [(1, 3), (2, 2), (3, 2)],
    )
    assert_rows_equal(
        store.table("delivery_problems").read(),
        [
            ("1/1.csv", None, "superseded_file", False),
            ("1/events.csv", 1, "superseded_record", False),
            *(
                ("1/missions.csv", row_no, "superseded_record", False)
                for row_no in (1, 2)
            ),
            ("2/2.csv", None, "empty_file", False),
            ("2/3.csv", 2, "ragged_record", True),
            ("2/4.csv", None, "missing_file", False),
            ("2/6.csv", None, "other_study", False),
            ("2/events.csv", 3, "unreadable_id", False),
            ("2/missions.csv", 5, "unreadable_id", False),
            ("2/notes.txt", None, "stray_file", False),
            ("_peru_20190120.csv", 3, "blank_record", False),
        ],
    )


def test_streaming_job_runs_on_imported_tables(spark, folder):
    status = JOBS["stream_mission_status"](spark, str(folder / "both tables"))
    assert_rows_equal(status.select("mission_id", "n_lines"), [(1, 3), (2, 2), (3, 2)])


def test_incremental_merge_matches_full_import_and_is_idempotent(spark, folder):
    write_files(folder / "first tables", SECOND_DELIVERY.items())
    merged = Outputs(spark, str(folder / "merged"))
    rebuilt = Outputs(spark, str(folder / "fresh"))
    JOBS["quality_control_run"](spark, str(folder / "both tables"), rebuilt.folder)
    for _ in range(2):
        usage = JOBS["refresh_study_reports"](
            spark, str(folder / "first tables"), merged.folder
        )
        assert_rows_equal(
            usage.select(
                "hhid",
                "monitoring_days",
                "cooking_hours",
                "labelled_readings",
                "previous_hours",
            ),
            [("A", 4, 3.0, 3, 1.0), ("B", 2, 2.0, 2, 2.0), ("C", 1, 4.0, 2, None)],
        )
    for name in OUTPUTS:
        assert_rows_equal(merged.table(name).read(), rebuilt.table(name).read())
    superseded = (
        merged.table("delivery_problems").read().filter("problem = 'superseded_record'")
    )
    assert_rows_equal(
        superseded.select("file_path", "row_no"), [("peru_20190105.csv", 1)]
    )
