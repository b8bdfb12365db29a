"""Tests comparing approximate distinct counts and bootstrap intervals with reference results."""

from collections import defaultdict

import numpy as np
import pytest

from hearthlog.catalog import JOBS
from hearthlog.operators import estimates
from tests.support import run_reference_query, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(shuffling_spark, data_dir):
    hours_by_group = defaultdict(list)
    for irc, device, ts, _ in collect_rows(
        run_reference_query("load_readings", data_dir)
        .select(["irc", "dot_id", "ts", "temp_c"])
        .drop_null()
    ):
        for group in ((irc, ts.date().replace(day=1)), (irc, None), (None, None)):
            hours_by_group[group].append((device, ts.date(), ts.hour))
    actual = collect_rows(JOBS["approx_monitored_hours"](shuffling_spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(hours) for group, hours in hours_by_group.items()
    }
    for irc, month, _, n_devices, device_hours in actual:
        assert n_devices == pytest.approx(
            len({hour[0] for hour in hours_by_group[irc, month]}), rel=0.05, abs=2
        )
        assert device_hours == pytest.approx(
            len(set(hours_by_group[irc, month])), rel=0.05, abs=2
        )


def assert_bootstrap_intervals(intervals: list[tuple], households: list[tuple]) -> None:
    groups = defaultdict(list)
    for irc, hhid, stove_type, days, hours in households:
        if irc is not None and hhid is not None and (days or 0) > 0:
            groups[irc, stove_type].append((days, hours))
    assert {row[:2]: row[2] for row in intervals} == {
        key: len(members) for key, members in groups.items()
    }
    for irc, stove_type, n, hours_per_day, low, high in intervals:
        days, hours = np.array(groups[irc, stove_type]).T
        sample_idx = np.random.default_rng(0).integers(n, size=(10_000, n))
        percentiles = np.percentile(
            hours[sample_idx].sum(axis=1) / days[sample_idx].sum(axis=1), [1, 5, 95, 99]
        )
        assert hours_per_day == pytest.approx(hours.sum() / days.sum())
        assert percentiles[0] - 1e-9 <= low <= percentiles[1] + 1e-9
        assert percentiles[2] - 1e-9 <= high <= percentiles[3] + 1e-9


def test_usage_intervals_are_accurate_and_deterministic_across_group_sizes(spark):
    rng = np.random.default_rng(1)
    rows = [
        (
            f"site of {size}",
            str(household_no),
            "lpg",
            int(rng.integers(1, 30)),
            float(rng.exponential(20)),
        )
        for size in (1, 2, 5, 1500)
        for household_no in range(size)
    ]
    households = spark.createDataFrame(
        rows,
        "irc string, hhid string, stove_type string, monitoring_days long, cooking_hours double",
    )
    intervals = sorted(collect_rows(estimates.bootstrap_usage_intervals(households)))
    assert_bootstrap_intervals(intervals, rows)
    rerun_intervals = sorted(
        collect_rows(estimates.bootstrap_usage_intervals(households.repartition(3)))
    )
    assert [row[4:] for row in rerun_intervals] == [row[4:] for row in intervals]
