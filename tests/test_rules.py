"""Edge-case tests for individual rules, using small inputs and hand-computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from hearthlog import DEFAULT_CONFIG
from hearthlog.operators import (
    clocks,
    deployments,
    devices,
    events,
    merges,
    observed,
    quality,
    signals,
    visits,
)
from hearthlog.operators.readings import parse_lines
from tests.support import assert_rows_equal

MIDNIGHT = datetime(2019, 1, 1)


def make_timestamp(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def make_date(day: int) -> date:
    return date(2019, 1, day)


@pytest.fixture
def table(spark):
    def create_df(schema: str, *rows: tuple):
        utc_rows = [
            [
                value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
                for value in row
            ]
            for row in rows
        ]
        return spark.createDataFrame(utc_rows, schema).coalesce(1)

    return create_df


@pytest.fixture
def trace(table):
    """Build readings for mission 1 from a mapping of minutes since midnight to temperatures."""
    return lambda temps: table(
        "mission_id long, ts timestamp, temp_c double",
        *((1, make_timestamp(minute), float(temp)) for minute, temp in temps.items()),
    )


@pytest.fixture
def tagged(table):
    """Build events for mission 1 from (start, stop) pairs in minutes since midnight."""
    return lambda *intervals: table(
        "mission_id long, start_time timestamp, stop_time timestamp",
        *(
            (1, make_timestamp(start), make_timestamp(stop))
            for start, stop in intervals
        ),
    )


def test_heat_event_continues_while_warm_and_ends_at_gap(trace):
    readings_df = trace(
        {
            -50: 45,
            -40: 50,
            -30: 51,
            0: 40,
            10: 90,
            20: 39,
            30: 45,
            40: 60,
            71: 45,
            72: 70,
        }
    )
    assert_rows_equal(
        signals.find_heat_events(readings_df, 50),
        [
            (1, make_timestamp(-30), make_timestamp(10), 3, 90.0),
            (1, make_timestamp(40), make_timestamp(40), 1, 60.0),
            (1, make_timestamp(72), make_timestamp(72), 1, 70.0),
        ],
    )


def test_stuck_run_can_span_multiple_slices_and_gaps(trace):
    readings_df = trace(
        {
            **{200 * n: 21 for n in range(12)},
            2201: 22,
            **{2300 + n: 21 for n in range(60)},
        }
    )
    assert_rows_equal(
        quality.find_stuck_runs(readings_df),
        [(1, make_timestamp(0), make_timestamp(2200), 12, 21.0)],
    )


def test_trailing_window_bounds_are_inclusive(trace):
    baseline_df = signals.rolling_baseline(trace({-1440: 5, -30: 10, 0: 20, 0.5: 60}))
    assert_rows_equal(
        baseline_df.select("ts", "smooth_c", "baseline_c"),
        [
            (make_timestamp(-1440), 5.0, 5.0),
            (make_timestamp(-30), 10.0, 5.0),
            (make_timestamp(0), 15.0, 5.0),
            (make_timestamp(0.5), 40.0, 10.0),
        ],
    )


def test_heat_threshold_iterates_until_convergence(trace):
    # Starting from 50, the midpoint moves to 82.5, then 115, and converges at 152.5.
    assert_rows_equal(
        signals.compute_heat_thresholds(
            trace(dict(enumerate((0, 60, 90, 190, 320)))), 50
        ),
        [(1, 152.5, 50.0, 255.0, 3, 2)],
    )
    assert_rows_equal(
        signals.compute_heat_thresholds(trace({0: 20, 1: 3000}), 50),
        [(1, 50.0, 20.0, None, 1, 0)],
    )


def test_cooling_fit_excludes_transition_out_of_event(trace, tagged):
    readings_df = trace({0: 1000, **{5 * n: 20 + 400 * 0.8**n for n in range(1, 12)}})
    slope = -0.2 / 0.9 / 5
    assert_rows_equal(
        signals.cooling_rates(readings_df, events.covered_ranges(tagged((-20, 0)))),
        [(1, 10, slope, -20 * slope, math.log(2) / -slope)],
    )


def test_reading_is_counted_once_per_containing_event(trace, tagged):
    features_df = events.compute_temperature_features(
        tagged((0, 15), (0, 40), (1, 2)), trace({0: 30, 15: 80, 30: 80, 41: 99})
    )
    assert_rows_equal(
        features_df.drop("mission_id", "start_time"),
        [
            (make_timestamp(15), 2, 1, 55.0, 80.0, 15.0, 50.0),
            (make_timestamp(40), 3, 2, 190 / 3, 80.0, 15.0, 50.0),
            (make_timestamp(2), 0, 0, None, None, None, None),
        ],
    )


def test_gas_only_streak_requires_consecutive_gas_only_days(table):
    hours_by_day = {
        1: (1, 0),
        2: (1, 0),
        3: (1, 1),
        4: (1, 0),
        5: (1, 0),
        6: (1, 0),
        8: (1, 0),
        9: (0, 0),
        10: (0, 2),
    }
    daily_df = table(
        "irc string, hhid string, stove_type string, local_date date, cooking_hours double",
        ("peru", "A", "lpg", make_date(7), 5.0),
        *(
            ("peru", "A", stove_type, make_date(day), float(hours))
            for day in hours_by_day
            for stove_type, hours in zip(("lpg", "traditional"), hours_by_day[day])
        ),
    )
    assert_rows_equal(
        observed.summarize_stove_stacking(daily_df), [("peru", "A", 6, 1, 1, 1, 0.7, 3)]
    )


def test_followup_schedule_handles_null_dates_and_ids(table):
    steps_df = table(
        "hhid string, dot_id string, step string, crf_date date",
        *[
            ("A", "old", "ins", make_date(1)),
            ("A", "z", "dl", make_date(5)),
            ("A", "z", "stop", make_date(5)),
            ("A", None, "ins", make_date(5)),
        ],
        *[("B", "1", "ins", make_date(1)), ("B", "2", "stop", None)],
        *[("C", "1", "stop", None)],
        *[(None, "1", "ins", make_date(1)), (None, "1", "stop", make_date(2))],
    )
    assert_rows_equal(
        deployments.followup_schedule(steps_df),
        [
            ("A", make_date(1), make_date(5), make_date(20), 2, "z; NA"),
            ("B", make_date(1), None, None, 1, "NA"),
            ("C", None, None, None, 0, ""),
            (None, make_date(1), make_date(2), make_date(17), 0, ""),
        ],
    )


def test_same_day_handover_is_not_an_overlap(table):
    placements = [("A", 1, 20), ("B", 20, 25), ("C", 18, 21), ("A", 2, 3), ("D", 5, 5)]
    placements_df = table(
        "irc string, dot_id string, hhid string, start_date date, last_date date",
        *(
            ("peru", "0001", hhid, make_date(first_day), make_date(last_day))
            for hhid, first_day, last_day in placements
        ),
    )
    assert_rows_equal(
        devices.find_overlapping_placements(placements_df).drop("irc", "dot_id"),
        [
            ("A", "C", make_date(18), make_date(20), 2),
            ("B", "C", make_date(20), make_date(21), 1),
        ],
    )


def test_suggested_matches_are_within_one_edit_and_three_days(table):
    start_day_by_device = {
        "1234": 13,
        "1235": 10,
        "12340": 7,
        "01234": 10,
        "234": 10,
        "1243": 10,
        "123400": 10,
        "1236": 14,
    }
    reconciled_df = table(
        "irc string, dot_id string, start_date date, mission_id long, hhid string, set_no long, status_rank int",
        ("peru", "1234", make_date(10), 1, None, None, 4),
        ("india", "1234", make_date(10), None, "elsewhere", 1, 3),
        *(
            ("peru", device_id, make_date(day), None, device_id, 1, 3)
            for device_id, day in start_day_by_device.items()
        ),
    )
    assert_rows_equal(
        devices.suggest_matches(reconciled_df).select("hhid", "id_edits", "days_apart"),
        [
            ("1234", 0, 3),
            ("1235", 1, 0),
            ("12340", 1, 3),
            ("01234", 1, 0),
            ("234", 1, 0),
        ],
    )


def test_incoming_record_is_upserted_unless_existing_is_newer(table):
    schema = "irc string, hhid string, study_event string, file_date date, file_path string, row_no long"
    existing_df = table(
        schema, *((None, hhid, None, make_date(2), "f", 1) for hhid in "ABC")
    ).selectExpr("*", "'kept' AS outcome")
    file_dates = {"A": make_date(2), "B": make_date(1), "C": None, "D": None}
    incoming_df = table(
        schema,
        *(
            (None, hhid, None, file_date, "f", 1)
            for hhid, file_date in file_dates.items()
        ),
    )
    assert_rows_equal(
        merges.get_record_upserts(existing_df, incoming_df).select("hhid", "outcome"),
        [("A", "replaced"), ("D", "inserted")],
    )


def test_device_is_overdue_only_if_still_deployed_after_last_step(table):
    steps = {
        "taken after a download": [("dl", "09:00", "0")],
        "stopped": [("ins", "08:00", None), ("stop", "9:00", None)],
        "stopped at no given time": [("dl", "10:00", None), ("stop", None, None)],
        "reinstalled": [("stop", "9:00", None), ("ins", "10:00", None)],
        "stopped but left": [("stop", "09:00", "1")],
    }
    step_log_df = table(
        "irc string, hhid string, dot_id string, crf_date date, step_date date, set_no long,"
        " step string, step_time string, dot_continue string",
        *(
            ("peru", hhid, str(n), make_date(1), None, 1, *step)
            for n, hhid in enumerate(steps)
            for step in steps[hhid]
        ),
    )
    overdue_df = deployments.overdue_devices(
        step_log_df, table("irc string, file_date date", ("peru", make_date(20)))
    )
    assert_rows_equal(
        overdue_df.select("hhid", "days_overdue"),
        [("reinstalled", 4), ("stopped but left", 4)],
    )


@pytest.fixture(
    params=[1, 10_000, 50_000], ids=["one block", "small blocks", "a block per line"]
)
def logged(request, table):
    """Build parsed lines from one list of raw timestamp strings per mission."""
    return lambda *missions: parse_lines(
        table(
            "mission_id long, line_no long, ts_text string, value_text string",
            *(
                (mission_id, n * request.param, ts_text, "20")
                for mission_id, ts_texts in enumerate(missions)
                for n, ts_text in enumerate(ts_texts)
            ),
        )
    )


def test_clock_reset_repair_uses_previous_valid_line_or_falls_back_to_next(logged):
    reset_times = [f"2000-01-01T00:{minute}0:00" for minute in range(3)]
    lines_df = logged(
        [
            reset_times[0],
            str(make_timestamp(0)),
            str(make_timestamp(15)),
            None,
            reset_times[1],
            str(make_timestamp(500)),
        ],
        reset_times,
        [str(make_timestamp(0)), reset_times[0]],
    )
    # The first mission has gaps of 10, 15 and 485 minutes.
    assert_rows_equal(
        clocks.repair_resets(lines_df)
        .filter("outcome != 'sound'")
        .select("mission_id", "repaired_ts", "outcome"),
        [
            (0, make_timestamp(-15), "repaired"),
            (0, None, "no_time"),
            (0, make_timestamp(45), "repaired"),
        ]
        + [(mission_id, None, "unrepaired") for mission_id in (1, 1, 1, 2)],
    )


def test_invalid_timestamps_are_reparsed_or_inferred_unless_neighbours_conflict(logged):
    ts_texts = [
        "?",
        str(make_timestamp(0)),
        "20190101001000",
        " 2019/01/01 01.20.00+01:00",
        None,
        str(make_timestamp(44)),
        "x",
        str(make_timestamp(69)),
    ]
    recovered_df = clocks.recover_timestamps(
        logged(ts_texts, [str(make_timestamp(0)), "alone"]),
        DEFAULT_CONFIG.time_spellings,
    )
    assert_rows_equal(
        recovered_df.select("recovered_ts", "method"),
        [
            (make_timestamp(-10), "inferred"),
            (make_timestamp(10), "respelt"),
            (make_timestamp(20), "respelt"),
            (make_timestamp(30), "inferred"),
        ]
        + [(None, "none")] * 2,
    )


def test_detailed_step_log_includes_arbitrary_slot_fields(table):
    fields = {
        "date": "2019-01-01",
        "visit": "3",
        "ins_time1": "08:00",
        "dot_hue1": "red",
        "check_date1": "2019-01-02",
    }
    schema = ", ".join(
        f"{name} string"
        for name in (
            "irc",
            "hhid",
            "study_event",
            *(f"h40_{field}" for field in fields),
        )
    )
    steps_df = visits.build_detailed_step_log(
        table(schema, ("peru", "A", None, *fields.values()))
    )
    assert_rows_equal(
        steps_df.select("step", "visit", "dot_hue", "check_date"),
        [("ins", "3", "red", make_date(2))],
    )
