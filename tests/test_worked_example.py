"""End-to-end CLI tests on CSV exports from a synthetic four-household study, with hand-calculated expected results."""

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from hearthlog import StudyConfig
from hearthlog.catalog import JOBS
from hearthlog.cli import main
from hearthlog.sources.outputs import Outputs
from tests.support import assert_rows_equal, write_files

SETTINGS = {"campaign_prefix": "demo-", "header_aliases": [["stage", "study_event"]]}
CONFIG = StudyConfig.from_json(json.dumps(SETTINGS))

EXPORTS = {
    "form_files/GUATEMALA_H40_20190129.csv": (
        "HHID,stage,h40_date,h40_visit,h40_dot1,h40_stove1,h40_ins_date1,h40_ins_time1,h40_dot2,h40_stove2,"
        "h40_ins_date2,h40_date_v2,h40_dot1_v2,h40_stove1_v2,h40_dl_date1_v2,h40_stop_date1_v2,h40_dot_problem1\n"
        "G1,baseline,2018-09-28,1,LBC,gas,2018-09-28,09:00,0200,open fire,2018-09-28,"
        "2018-10-08,0119,gas,2018-10-08,2018-10-08,none\n"
        "G2,baseline,2018-10-01,1,R-12/L-13,plancha,2018-10-01,10:00,,,,2018-10-06,R-12/L-13,plancha,2018-10-06,,\n"
    ),
    "form_files/PERU_H40_20190130.csv": (
        "stage,HHID,h40_date,h40_dot1,h40_stove1,h40_ins_date1,h40_date_v2,h40_dot1_v2,h40_stove1_v2,h40_dl_date1_v2\n"
        "baseline,P1,2018-10-02,0045,gas,2018-10-02,2018-10-06,0045,gas,2018-10-06\n"
        "baseline,P2,2018-10-03,12345,NA,2018-10-03,2018-10-05,12345,NA,2018-10-05\n"
    ),
    "logger_files/missions.csv": (
        "id,campaign,dot_name,mission_name,creator_username\n"
        "1,DEMO-Guatemala,DOT-0119,kitchen,field.gt\n"
        "2,DEMO-Guatemala,R-12/L-13,two devices,field.gt\n"
        "3,DEMO-Guatemala,DOT 45,wrong campaign,team.peru.a\n"
        "4,DEMO-Peru,DOT-0777,on no form,team.peru.a\n"
        "5,DEMO-Guatemala,DOT-0119,before first install,field.gt\n"
        "6,Pilot,DOT-0001,other study,lab\n"
    ),
    "logger_files/events.csv": (
        "mission,event_kind,start_time,stop_time\n"
        "1,cooking,2018-09-28T06:00:30Z,2018-09-28T06:30:30Z\n"
        "1,cooking,2018-09-29T12:00:00Z,2018-09-29T14:30:00Z\n"
        "1,other,2018-09-28T05:00:00Z,2018-09-28T05:59:00Z\n"
        "2,cooking,2018-10-01T12:05:00Z,2018-10-01T13:05:00Z\n"
        "3,cooking,2018-10-02T12:00:00Z,2018-10-02T13:00:00Z\n"
        "3,cooking,2018-10-02T11:30:00Z,2018-10-02T12:30:00Z\n"
    ),
    "logger_files/1.csv": (
        "timestamp,value\n2018-09-28T05:58:10Z,0.5\n2018-09-28T06:00:10Z,80\n"
        "2018-09-28T06:30:50Z,120\n2018-09-28T06:31:10Z,bad\n"
    ),
    "logger_files/2.csv": "timestamp,value\n2018-10-01T12:00:00Z,25\n2018-10-01T12:05:00Z,90\n",
    "logger_files/3.csv": "timestamp,value\n2018-10-02T12:00:30Z,60\n",
    "logger_files/4.csv": "timestamp,value\n2018-10-04T12:00:00Z,20\n",
    "logger_files/5.csv": "timestamp,value\n2018-09-01T12:00:00Z,21\n",
    "logger_files/6.csv": "timestamp,value\n2018-10-01T00:00:00Z,22\n",
    "id_corrections.csv": "rule_no,irc,dot_id,crf_date,new_dot_id\n1,guatemala,LBC,2018-09-28,0119\n",
    "site_clocks.csv": "irc,utc_offset_minutes\nguatemala,-300\n",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("example")
    write_files(folder / "exports", EXPORTS.items())
    (folder / "study.json").write_text(json.dumps(SETTINGS))
    options = ["--config", str(folder / "study.json"), "--show", "0"]
    assert (
        main(
            [
                "import_exports",
                str(folder / "exports"),
                "--out-dir",
                str(folder / "tables"),
                *options,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "quality_control_run",
                str(folder / "tables"),
                "--out-dir",
                str(folder / "out"),
                *options,
            ]
        )
        == 0
    )
    return folder


@pytest.fixture
def outputs(spark, folder) -> Outputs:
    return Outputs(spark, str(folder / "out"))


def test_load_readings_excludes_other_studies_and_corrects_mission_site(outputs):
    reading_counts_df = (
        outputs.table("load_readings").read().groupBy("mission_id", "irc").count()
    )
    assert_rows_equal(
        reading_counts_df,
        [
            (1, "guatemala", 4),
            (2, "guatemala", 2),
            (3, "peru", 1),
            (4, "peru", 1),
            (5, "guatemala", 1),
        ],
    )


def test_followup_schedule(outputs):
    assert_rows_equal(
        outputs.table("followup_schedule")
        .read()
        .select("hhid", "next_check", "device_list"),
        [
            ("G1", date(2018, 10, 23), "0119"),
            ("G2", date(2018, 10, 21), "R-12/L-13"),
            ("P1", date(2018, 10, 21), "0045"),
            ("P2", date(2018, 10, 20), "12345"),
        ],
    )


def test_deployments(outputs):
    assert_rows_equal(
        outputs.table("build_deployments").read(),
        [
            (
                "guatemala",
                "G1",
                "0119",
                1,
                "gas",
                3,
                date(2018, 9, 28),
                date(2018, 10, 8),
            ),
            (
                "guatemala",
                "G1",
                "0200",
                2,
                "open fire",
                0,
                date(2018, 9, 28),
                date(2018, 9, 28),
            ),
            (
                "guatemala",
                "G2",
                "R-12/L-13",
                1,
                "plancha",
                2,
                date(2018, 10, 1),
                date(2018, 10, 6),
            ),
            ("peru", "P1", "0045", 1, "gas", 2, date(2018, 10, 2), date(2018, 10, 6)),
            ("peru", "P2", "12345", 1, None, 2, date(2018, 10, 3), date(2018, 10, 5)),
        ],
    )


def test_unlisted_devices(outputs):
    assert_rows_equal(
        outputs.table("unlisted_device_report").read(), [("peru", "0777", 1)]
    )


def read_report_rows(outputs: Outputs, name: str) -> list[dict]:
    files = sorted(Path(outputs.table(name).csv_folder()).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_crosstab_is_written_in_status_order(outputs):
    report_rows = read_report_rows(outputs, "reconciliation_crosstab")
    assert [(row["status"], row["guatemala"], row["peru"]) for row in report_rows] == [
        ("matched", "3", "1"),
        ("awaiting_download", "1", "0"),
        ("missing_sensor_data", "0", "1"),
        ("unlisted_mission", "0", "1"),
    ]


def test_usage_report_is_written_in_metric_order(outputs):
    columns = (
        "metric",
        "guatemala_lpg",
        "guatemala_traditional",
        "peru_traditional",
        "india_lpg",
    )
    assert [
        tuple(row[column] for column in columns)
        for row in read_report_rows(outputs, "usage_report")
    ] == [
        ("Monitored households (n)", "1.0", "3.0", "2.0", ""),
        ("Households with events (n)", "1.0", "3.0", "2.0", ""),
        ("Monitoring days (n)", "10.0", "5.0", "2.0", ""),
        ("Cooking per day (hours/day)", "0.3", "0.4", "1.0", ""),
    ]


def test_usage_can_match_on_harmonized_ids_and_exclude_unlisted_missions(spark, folder):
    config = replace(CONFIG, strict_usage_match=False, count_unlisted=False)
    usage_df = JOBS["site_usage"](spark, str(folder / "tables"), config=config)
    assert_rows_equal(
        usage_df.select(
            "irc", "stove_type", "monitored_households", "cooking_hours_per_day"
        ),
        [
            ("guatemala", "lpg", 1, 0.3),
            ("guatemala", "traditional", 2, 0.4),
            ("peru", "lpg", 1, 0.5),
            ("peru", "traditional", 1, 0.0),
        ],
    )


def test_cli_writes_and_prints_result_when_job_does_not_write_output(
    spark, folder, tmp_path, capsys
):
    assert (
        main(
            ["mission_event_totals", str(folder / "tables"), "--out-dir", str(tmp_path)]
        )
        == 0
    )
    assert "cooking_hours" in capsys.readouterr().out
    assert_rows_equal(
        Outputs(spark, str(tmp_path)).table("mission_event_totals").read(),
        [(1, 2, 3.0), (2, 1, 1.0), (3, 2, 2.0)],
    )


def test_cli_reports_missing_input_table(spark, tmp_path, capsys):
    assert main(["clean_missions", str(tmp_path)]) == 1
    assert "missions" in capsys.readouterr().err
