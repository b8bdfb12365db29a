"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from hearthlog.catalog import JOBS
from hearthlog.plans.study import Study


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_readings", 0),
        ("unpivot_form_fields", 0),
        ("assign_readings_by_window", 0),
        ("temperature_spikes", 2),
        ("resample_readings", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    spark, awkward_dir, plan_of, name, shuffles
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert count(plan, "Exchange") == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_readings_are_parsed_once_and_unused_columns_are_pruned(
    spark, awkward_dir, plan_of
):
    plan = plan_of(Study(spark, awkward_dir).readings)
    assert plan.count("(?!0000)") == 1
    assert "loaded_at" not in plan


def test_event_kind_filter_is_pushed_down(spark, awkward_dir, plan_of):
    assert "EqualTo(event_kind,cooking)" in plan_of(
        JOBS["mission_event_totals"](spark, awkward_dir)
    )


@pytest.mark.parametrize("panels", [False, True])
def test_labelling_scans_and_shuffles_readings_once_after_indexing(
    shuffling_spark, awkward_dir, plan_of, panels
):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Disable AQE so that the plan shows exchange reuse before execution.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    study = Study(session, awkward_dir)
    plan = plan_of(
        study.panel_points(arranged=True) if panels else study.labelled_readings
    )
    assert "Broadcast" not in plan
    assert plan.count("ts_text:string") == 1
    (partition_keys,) = re.findall(
        r"\) Exchange\nInput .*\bline(?:_no)?#.*\nArguments: hashpartitioning\((.*)",
        plan,
    )
    assert "block" in partition_keys
