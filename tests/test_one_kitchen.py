"""Check jobs based on observed days against hand-computed results for a synthetic household (gas stove and fire)."""

from datetime import date, datetime

import pytest

from hearthlog.catalog import JOBS
from hearthlog.session import run_concurrently
from tests.support import FORM_FIELDS, assert_rows_equal, write_study


def make_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2019, 1, day, hour, minute)


def make_date(day: int) -> date:
    return date(2019, 1, day)


FORM = {
    **{
        "h40_date": "2019-01-01",
        "h40_dot1": "1",
        "h40_dot2": "Z",
        "h40_ins_time1": "06:00",
        "h40_ins_time2": "06:00",
    },
    **{
        "h40_date_v2": "2019-01-03",
        "h40_dot1_v2": "1",
        "h40_dot2_v2": "2",
        "h40_dot_continue2_v2": "0",
    },
    **{"h40_dl_time1_v2": "09:00", "h40_dl_time2_v2": "09:00"},
    **{
        "h40_stove1": "gas",
        "h40_stove2": "fire",
        "h40_stove1_v2": "gas",
        "h40_stove2_v2": "fire",
    },
}
TRACES = {
    1: [
        (make_timestamp(1), 20),
        (make_timestamp(1, 12, 30), 80),
        (make_timestamp(1, 13, 1), 90),
        (make_timestamp(2), 20),
        (make_timestamp(5), 21),
    ],
    2: [(make_timestamp(1), 70), (make_timestamp(3), 22)],
}
EVENTS = [
    *[(1, make_timestamp(1, 12, 10), make_timestamp(1, 12, 40))] * 2,
    (1, make_timestamp(1, 12, 25), make_timestamp(1, 12, 55)),
    (2, make_timestamp(1, 12, 40), make_timestamp(1, 13, 40)),
    # Half of this event falls before local midnight.
    (2, make_timestamp(2, 4, 30), make_timestamp(2, 5, 30)),
    (9, make_timestamp(1), None),
]

# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "daily_household_cooking": (
        "stove_type local_date cooking_hours",
        [
            ("lpg", make_date(1), 0.75),
            ("lpg", make_date(2), 0),
            ("lpg", make_date(5), 0),
        ]
        + [("traditional", make_date(1), 1.5), ("traditional", make_date(3), 0)],
    ),
    "simultaneous_stove_use": (
        "overlap_start overlap_end overlap_minutes",
        [(make_timestamp(1, 12, 40), make_timestamp(1, 12, 55), 15)],
    ),
    "rolling_usage_trend": (
        "local_date stove_days households hours_per_day",
        [
            (make_date(1), 1, 1, 0.75),
            *((make_date(day), 2, 1, 0.375) for day in (2, 3, 4)),
            (make_date(5), 3, 1, 0.25),
        ]
        + [
            (make_date(1), 1, 1, 1.5),
            (make_date(2), 1, 1, 1.5),
            (make_date(3), 2, 1, 0.75),
        ],
    ),
    "deployment_coverage": (
        "dot_id n_missions planned_days covered_days",
        [("1", 1, 3, 2), ("2", 1, 3, 2)],
    ),
    "assign_readings_by_window": (
        "mission_id stove n_candidates",
        [(1, "gas", 1)] * 4 + [(1, None, 0)] + [(2, "fire", 1)] * 2,
    ),
    "reading_gaps": (
        "mission_id gap_minutes temp_before temp_after",
        [(1, 31, 80, 90), (1, 1379, 90, 20), (1, 4320, 20, 21), (2, 2880, 70, 22)],
    ),
    "event_quality_audit": (
        "mission_id copies open_ended unknown_mission outside_recording overlapping",
        [(1, copies, False, False, False, True) for copies in (1, 2)]
        + [(2, 1, False, False, False, False)] * 2
        + [(9, 1, True, True, True, False)],
    ),
    "untagged_heat_events": (
        "mission_id event_start peak_temp",
        [(1, make_timestamp(1, 13, 1), 90), (2, make_timestamp(1), 70)],
    ),
    "id_correction_audit": (
        "rule_no n_steps state",
        [(1, 1, "applied"), (2, 1, "shadowed"), (3, 0, "unused")],
    ),
    "usage_sensitivity": (
        "stove_type variant_no monitoring_days cooking_hours",
        [("lpg", n, 2, 0.75 if n == 5 else 1.5) for n in range(1, 6)]
        + [("traditional", n, 2, 2) for n in range(1, 6)],
    ),
    "overdue_devices": ("dot_id last_seen days_overdue", [("0001", make_date(3), 12)]),
    "household_visit_log": (
        "crf_copy installs download_steps days_since_previous days_late",
        [(1, 2, 0, None, None), (2, 0, 2, 2, 0)],
    ),
    "device_health": (
        "dot_id n_missions n_lines empty_rate gap_rate spike_rate fault_rate",
        [("0001", 2, 5, 0.5, 0.5, 0, 1), ("0002", 1, 2, 0, 1, 0, 1)],
    ),
    "ingest_mission_catalog": (
        "folder id campaign dot_name",
        [("a", 7, "Peru", None), ("a", 8, None, None)],
    ),
    "separate_probe_readings": (
        "probe temp_c copies extra_cells",
        [
            ("1", 22, 2, (("note", "x"), ("probe", "1"))),
            ("01", 21, 1, (("probe", "01"),)),
            (None, 23, 1, ()),
        ],
    ),
}


@pytest.fixture(scope="module")
def kitchen(tmp_path_factory) -> str:
    probe_lines = "".join(
        f"2019-01-01T00:00:00Z,{cells}\n"
        for cells in ("20,1", "21,01", "22,1,x", "23", "ERR,1")
    )
    tables = {
        "missions": [
            (1, "Peru", "DOT-1", "", ""),
            (2, "Peru", "DOT-0002", "", ""),
            (3, "Kiln", "R-1/L-1", "", ""),
        ],
        "raw_readings": [
            (mission, line, ts.isoformat(), str(temp), make_timestamp(9))
            for mission, trace in TRACES.items()
            for line, (ts, temp) in enumerate(trace)
        ],
        "device_events": [(mission, "cooking", *span) for mission, *span in EVENTS],
        "form_records": [
            ("peru_20190130.csv", 1, "A", "baseline", *map(FORM.get, FORM_FIELDS))
        ],
        "id_corrections": [
            (1, "peru", "Z", make_date(1), "2"),
            (2, "peru", "Z", make_date(1), "3"),
            (3, "peru", "Z", make_date(3), "4"),
        ],
        "site_clocks": [("peru", -300)],
        "logger_files": [
            ("a/missions.csv", "ID,campaign\n007,Peru\n7,India\nseven,Peru\n8,NA\n"),
            ("a/7.csv", f"timestamp,value,Probe,note\n{probe_lines}"),
        ],
    }
    return write_study(tmp_path_factory.mktemp("kitchen"), tables)


@pytest.fixture(scope="module")
def results(spark, kitchen) -> dict:
    actions = (
        lambda name=name: JOBS[name](spark, kitchen).toArrow() for name in EXPECTED
    )
    return dict(zip(EXPECTED, run_concurrently(spark, *actions)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows_equal(results[name].select(columns.split()), expected_rows)
