"""Tests for model holdout accuracy, label leakage and determinism."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from hearthlog.catalog import JOBS
from hearthlog.models import day_patterns
from hearthlog.sources.outputs import Outputs
from tests import awkward_study
from tests.support import (
    FORM_FIELDS,
    assert_rows_equal,
    run_reference_query,
    collect_rows,
    write_study,
)


def f1_score(y_true, y_pred) -> float:
    return 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())


def test_cooking_model_outperforms_threshold_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    scored = JOBS["learn_cooking_labels"](spark, sample_dir, str(tmp_path))
    labelled = run_reference_query("marked_readings", sample_dir)
    assert_rows_equal(
        scored.select("mission_id", "ts", "is_cooking"), labelled.drop_columns("temp_c")
    )

    scores = scored.drop("ts").toArrow().to_pandas()
    readings = labelled.to_pandas().query("mission_id % 5 == 1")
    assert (scores.held_out == (scores.mission_id % 5 == 1)).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    holdout = scores[scores.held_out]
    model_f1 = f1_score(holdout.is_cooking, holdout.predicted)
    baseline_f1 = f1_score(readings.is_cooking, readings.temp_c > 50)
    assert model_f1 > baseline_f1 + 0.1
    report = Outputs(spark, str(tmp_path)).table("cooking_model_accuracy").read()
    assert_rows_equal(
        report.select("method", "f1"),
        [("model", float(model_f1)), ("guide_line", float(baseline_f1))],
    )


def test_holdout_events_do_not_affect_scores(
    spark, shuffling_spark, awkward_dir, tmp_path
):
    tables = awkward_study.tables()
    tables["device_events"] = [
        event for event in tables["device_events"] if (event[0] or 0) % 5 != 1
    ]
    tables["raw_readings"].reverse()
    job = JOBS["learn_cooking_labels"]
    assert_rows_equal(
        job(shuffling_spark, write_study(tmp_path, tables)).drop("is_cooking"),
        job(spark, awkward_dir).drop("is_cooking"),
    )


def simulate_study(get_reported_stove) -> dict[str, list[tuple]]:
    """Simulate 80 two-day recordings: gas stoves for even mission IDs, slower and hotter wood stoves for odd ones."""
    rng = Random(8)
    start = awkward_study.START
    tables = defaultdict(list)
    for mission in range(80):
        flame_temp = rng.uniform(90, 170)
        rate = rng.uniform(0.03, 0.07)
        if mission % 2:
            flame_temp = rng.uniform(140, 300)
            rate = rng.uniform(0.012, 0.035)
        temp = 20.0
        for line in range(288):
            target_temp = flame_temp if line % 48 in range(6, 12) else 20
            temp = target_temp + (temp - target_temp) * math.exp(-10 * rate)
            ts = start + timedelta(minutes=10 * line)
            tables["raw_readings"].append(
                (
                    mission,
                    line,
                    ts.isoformat(),
                    f"{temp + rng.gauss(0, 0.4):.2f}",
                    start,
                )
            )
            if line % 48 == 6:
                tables["device_events"].append(
                    (mission, "cooking", ts, ts + timedelta(minutes=50))
                )
        cells = {
            "h40_date": f"{start:%F}",
            "h40_ins_time1": "08:00",
            "h40_dot1": str(mission),
            "h40_stove1": get_reported_stove(mission),
        }
        tables["form_records"].append(
            (
                "peru_20190101.csv",
                mission,
                f"H{mission}",
                "baseline",
                *map(cells.get, FORM_FIELDS),
            )
        )
        tables["missions"].append((mission, "TRIAL-Peru", f"DOT-{mission}", None, None))
    return tables


def true_stove(mission: int) -> str:
    return "wood" if mission % 2 else "gas"


def test_stove_classifier_is_accurate_without_label_leakage(spark, tmp_path):
    def flip_holdout_label(mission):
        return true_stove(mission + 1) if mission % 5 == 1 else true_stove(mission)

    job = JOBS["learn_stove_type"]
    predictions = job(
        spark,
        write_study(tmp_path / "honest", simulate_study(true_stove)),
        str(tmp_path / "out"),
    )
    holdout = predictions.where("held_out").toPandas()
    recall = (
        (holdout.predicted_type == holdout.form_type).groupby(holdout.form_type).mean()
    )
    assert len(holdout) == 16 and recall.min() >= 0.85
    report = (
        Outputs(spark, str(tmp_path / "out")).table("stove_type_model_accuracy").read()
    )
    assert_rows_equal(report.select("form_type", "recall"), list(recall.items()))
    flipped_label_predictions = job(
        spark, write_study(tmp_path / "misled", simulate_study(flip_holdout_label))
    )
    assert_rows_equal(
        flipped_label_predictions.drop("form_type"), predictions.drop("form_type")
    )


def test_all_missions_with_readings_are_classified_but_labelled_only_if_forms_agree(
    spark, awkward_dir
):
    labels = defaultdict(set)
    for row in run_reference_query("reconcile_canonical", awkward_dir).to_pylist():
        if (
            row["status"] == "matched"
            and row["dot_id"] is not None
            and row["stove"] is not None
        ):
            labels[row["mission_id"]].add(
                "lpg" if "gas" in row["stove"] else "traditional"
            )
    assert {len(stove_types) for stove_types in labels.values()} == {1, 2}
    study_ids, ids_with_readings = (
        set(run_reference_query(name, awkward_dir)["mission_id"].to_pylist())
        for name in ("study_missions", "distinct_readings")
    )
    assert_rows_equal(
        JOBS["learn_stove_type"](spark, awkward_dir).select("mission_id", "form_type"),
        [
            (mission, min(labels[mission]) if len(labels[mission]) == 1 else None)
            for mission in study_ids & ids_with_readings
        ],
    )


def test_faulty_probes_rank_first(spark, tmp_path):
    tables = simulate_study(true_stove)
    faults = {
        10: lambda line, value: "21.5",
        11: lambda line, value: "2047.75" if line > 200 else value,
    }
    tables["raw_readings"] = [
        (
            mission,
            line,
            ts,
            faults[mission](line, value) if mission in faults else value,
            loaded_at,
        )
        for mission, line, ts, value, loaded_at in tables["raw_readings"]
    ]
    ranked = (
        JOBS["score_unusual_missions"](spark, write_study(tmp_path, tables))
        .orderBy("rank_no")
        .collect()
    )
    assert [row.rank_no for row in ranked] == list(range(1, 81))
    assert {(row.mission_id, row.reason) for row in ranked[:2]} == {
        (10, "flat_share"),
        (11, "off_scale_share"),
    }
    assert ranked[1].score > 3 * ranked[2].score


def test_probes_with_unusable_traces_rank_first(spark, tmp_path):
    tables = simulate_study(true_stove)
    faults = {
        10: lambda line, ts, value: (ts, "ERR"),
        11: lambda line, ts, value: (ts, "ERR" if line > 48 else value),
        12: lambda line, ts, value: (f"2000{ts[4:]}", value),
        13: lambda line, ts, value: (ts if line else "cut off", value),
    }
    tables["raw_readings"] = [
        (
            mission,
            line,
            *(faults[mission](line, ts, value) if mission in faults else (ts, value)),
            loaded_at,
        )
        for mission, line, ts, value, loaded_at in tables["raw_readings"]
    ]
    ranked = (
        JOBS["score_unusual_missions"](spark, write_study(tmp_path, tables))
        .orderBy("rank_no")
        .collect()
    )
    assert len(ranked) == 80
    reasons = {row.mission_id: row.reason for row in ranked[:3]}
    assert reasons == {
        10: "unreadable_share",
        11: "unreadable_share",
        12: "reset_share",
    }


def expected_profiles(data_dir: str, offsets: dict[str, int]) -> list[tuple]:
    sites = {
        mission: irc
        for mission, irc, *_ in collect_rows(
            run_reference_query("clean_missions", data_dir)
        )
    }
    profiles = defaultdict(lambda: [0.0] * 24)
    hour = timedelta(hours=1)
    for mission, start, end, *_ in collect_rows(
        run_reference_query("merge_cooking_events", data_dir)
    ):
        if mission in sites:
            cursor, end = (
                ts + timedelta(minutes=offsets.get(sites[mission], -360))
                for ts in (start, end)
            )
            while cursor < end:
                segment_end = min(
                    end, cursor.replace(minute=0, second=0, microsecond=0) + hour
                )
                profiles[mission, cursor.date()][cursor.hour] += (
                    segment_end - cursor
                ) / hour
                cursor = segment_end
    return [(*key, tuple(profile)) for key, profile in profiles.items()]


@pytest.mark.parametrize("study", ["sample_dir", "awkward_dir"])
def test_days_are_assigned_to_nearest_centroid(
    spark, shuffling_spark, request, tmp_path, study
):
    data_dir = request.getfixturevalue(study)
    clustered = JOBS["cluster_cooking_days"](spark, data_dir, str(tmp_path))
    offsets = dict(collect_rows(spark.read.parquet(f"{data_dir}/site_clocks.parquet")))
    assert_rows_equal(
        clustered.select("mission_id", "local_date", "profile"),
        expected_profiles(data_dir, offsets),
    )

    days = clustered.toPandas()
    profiles = np.stack(days.profile)
    labels = days.cluster_no.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(days.distance, distances[np.arange(len(labels)), labels])
    assert (days.distance <= distances.min(axis=1) + 0.001).mean() >= 0.99
    assert_rows_equal(
        Outputs(spark, str(tmp_path)).table("cooking_day_centres").read(),
        [
            (
                cluster + 1,
                int((labels == cluster).sum()),
                tuple(centroids[cluster].tolist()),
            )
            for cluster in range(4)
        ],
    )
    assert_rows_equal(
        JOBS["cluster_cooking_days"](shuffling_spark, data_dir), clustered
    )


def test_fewer_than_k_distinct_profiles_get_separate_clusters(spark):
    days = spark.createDataFrame(
        [(n, [float(n % 3)] * 24) for n in range(7)], "day int, profile array<double>"
    )
    assert_rows_equal(
        day_patterns.assign_clusters(days).select("day", "cluster_no"),
        [(n, n % 3 + 1) for n in range(7)],
    )
