"""Tests for column expressions on hand-picked strings. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hearthlog import StudyConfig
from hearthlog.functions import clock, parsing
from hearthlog.operators import forms, missions
from hearthlog.operators.form_layout import parse_device_columns
from tests.support import assert_rows_equal, collect_rows

VALID_TIMESTAMPS = {
    "2018-09-28T05:58:10Z": datetime(2018, 9, 28, 5, 58, 10),
    "  2018-09-28 05:58:10 ": datetime(2018, 9, 28, 5, 58, 10),
    "2018-09-28T05:58:10.5Z ": datetime(2018, 9, 28, 5, 58, 10, 500_000),
    "2018-09-28T01:00:00.000001+05:30": datetime(2018, 9, 27, 19, 30, 0, 1),
    "2018-09-28T06:00:00-18:00": datetime(2018, 9, 29),
    "1500-03-01T00:00:00Z": datetime(1500, 3, 1),
}
INVALID_TIMESTAMPS = [
    "2018-09-28",
    "2018-09-28T05:58",
    "2018-9-28T05:58:10Z",
    "2018-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2018-09-28T24:00:00Z",
    "2018-09-28T23:59:60Z",
    "2018-09-28T05:58:10.Z",
    "2018-09-28T05:58:10.1234567Z",
    "2018-09-28T05:58:10+18:01",
    "2018-09-28T05:58:10+05:60",
    "2018-09-28T05:58:10+0530",
    "2018-09-28T05:58:10 Z",
    "2018-09-28T05:58:10Z\n",
    "２０１８-09-28T05:58:10Z",
]
VALID_DECIMALS = {
    "23.75": 23.75,
    " -4 ": -4.0,
    "+.5": 0.5,
    "7.": 7.0,
    "2.5E1": 25.0,
    "007": 7.0,
    "1e-999": 0.0,
}
INVALID_DECIMALS = [
    "NaN",
    "Inf",
    "-Infinity",
    "23,5",
    "1e999",
    "1e",
    ".",
    "12d",
    "1f",
    "0x1p3",
    "1_0",
    "1 2",
    "\t5",
    "5\n",
    "1２3",
]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (parsing.parse_instant, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (parsing.parse_decimal, VALID_DECIMALS, INVALID_DECIMALS),
        (
            parsing.written_date,
            {" 2018-09-28T01:00:00+05:30": date(2018, 9, 28)},
            ["2018-09-28T25:00:00Z"],
        ),
        (
            parsing.parse_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2019-2-9", " 2019-02-09", "2019-02-09T"],
        ),
        (
            parsing.parse_date_stamp,
            {"2019_01-30": date(2019, 1, 30)},
            ["2019-01-30_1015", "20190230", "190130"],
        ),
        (
            parsing.parse_id,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "1.0", "1 "],
        ),
    ],
)
def test_parsers(shuffling_spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", "NA", None])
    df = shuffling_spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(collect_rows(df.select("text", parse(F.col("text"))))) == expected


def test_pre_epoch_timestamps_are_floored(shuffling_spark):
    df = shuffling_spark.range(1).selectExpr("timestamp_micros(-1) AS ts")
    floored = df.select(clock.utc_date("ts"), clock.floor_time("ts", clock.HOUR))
    assert collect_rows(floored) == [(date(1969, 12, 31), datetime(1969, 12, 31, 23))]


def test_device_ids_are_split_and_normalized(spark):
    cases = {
        "119": [(None, "0119")],
        "12345": [(None, "12345")],
        "R-12 / L-345": [("r", "0012"), ("l", "0345")],
        "7 & 7": [(None, "0007"), (None, "0007")],
        "12,": [(None, "0012"), (None, None)],
        "12r 13l": [(None, "12r13l")],
        "r": [(None, "000r")],
        "LBC": [(None, None)],
        "lbc": [("l", "00bc")],
        "１２": [(None, None), (None, None)],
        "": [(None, None)],
        None: [(None, None)],
    }
    harmonized = missions.harmonize_ids(
        spark.createDataFrame([(text,) for text in cases], "dot_id string")
    )
    assert_rows_equal(
        harmonized,
        [
            (text, n, *token)
            for text, tokens in cases.items()
            for n, token in enumerate(tokens, 1)
        ],
    )


def test_catalog_cleaning(spark):
    catalog = spark.createDataFrame(
        [
            (1, "TRIAL-Guatemala", "DOT-119", "crew.peru.a"),
            (2, "Guatemala", "Dot119", "peru.desk"),
            (3, "TRIAL-Guatemala", None, "crew.Peru.a"),
            (4, "trial-India", "DOT-7 & dot_8", "crew.peru.a"),
            (5, "TRIAL-PERU", "1", None),
            (6, None, "1", None),
        ],
        "id long, campaign string, dot_name string, creator_username string",
    )
    assert_rows_equal(
        missions.clean_catalog(catalog).drop("creator_username"),
        [
            (1, "peru", "119"),
            (2, "peru.desk", "dot119"),
            (3, "guatemala", None),
            (4, "india", "7 & 8"),
        ],
    )
    single_site_config = StudyConfig(sites=("guatemala",))
    assert_rows_equal(
        missions.clean_catalog(catalog, single_site_config).select("irc").distinct(),
        [("guatemala",)],
    )


@pytest.mark.parametrize(
    "text", ['{"sites": "peru"}', '{"status_labels": ["ok"]}', '{"followup_days": 0}']
)
def test_invalid_config_is_rejected(text):
    with pytest.raises(ValueError):
        StudyConfig.from_json(text)


def test_form_column_names_are_parsed():
    names = [
        "hhid",
        "h40_date_v2",
        "h40_dot_problem1",
        "h40_visit",
        "h40_dot_countinue12_v2",
        "h40_dot1_2",
    ]
    assert [
        (col.field_name, col.field, col.slot, col.crf_copy)
        for col in parse_device_columns(names)
    ] == [
        ("h40_visit_v1", "visit", None, 1),
        ("h40_dot_continue12_v2", "dot_continue", 12, 2),
        ("h40_dot1_2_v1", None, None, None),
    ]


def test_step_log_supports_any_slot_and_form_code(spark):
    cells = {
        "irc": "peru",
        "hhid": "A",
        "study_event": "baseline",
        "s_date": "2019-01-01",
        "s_date_v2": "2019-01-31",
        "s_dot17": "8",
        "s_ins_time17": "09:00",
        "s_stove4": "gas",
        "s_stop_date4_v2": "soon",
    }
    steps = forms.build_step_log(
        spark.createDataFrame([cells]), StudyConfig(form_code="s")
    )
    assert_rows_equal(
        steps.select(
            "crf_copy", "slot", "step", "crf_date", "dot_id", "stove", "step_date"
        ),
        [
            (1, 17, "ins", date(2019, 1, 1), "8", None, None),
            (2, 4, "stop", date(2019, 1, 31), None, None, None),
        ],
    )
