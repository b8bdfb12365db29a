"""Tests comparing skew-handling operators with brute force. Size limits are lowered to force groups to split."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthlog.catalog import JOBS
from hearthlog.operators import graphs, intervals, ordering, quality
from hearthlog.sources.scratch import stage
from tests.support import assert_rows_equal, run_reference_query, collect_rows


@pytest.fixture
def every_group_is_hot(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 1)


def test_running_totals_carry_across_range_partitions(
    shuffling_spark, every_group_is_hot
):
    rng, totals, expected = Random(0), Counter(), []
    for position in range(400):
        key = rng.choice((None, None, None, "a", "b"))
        amount = rng.randrange(-3, 9)
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))
    df = shuffling_spark.createDataFrame(
        [row[:3] for row in expected], "key string, place int, amount int"
    )
    assert_rows_equal(
        ordering.running_totals(df, ["key"], ["place"], {"total": F.col("amount")}),
        expected,
    )


@pytest.mark.parametrize(
    "name",
    [
        "label_steps",
        "form_record_changes",
        "mission_quality_profile",
        "mission_heat_thresholds",
        "duplicate_recordings",
    ],
)
def test_jobs_match_reference_when_groups_are_split(
    shuffling_spark, awkward_dir, every_group_is_hot, name
):
    assert_rows_equal(
        JOBS[name](shuffling_spark, awkward_dir), run_reference_query(name, awkward_dir)
    )


def test_rows_are_numbered_across_partitions(shuffling_spark):
    values = [*Random(1).choices(range(50), k=300), None]
    df = shuffling_spark.createDataFrame([(value,) for value in values], "value int")
    numbered = ordering.sort_with_row_number(df, [F.asc_nulls_last("value")], "n")
    assert numbered.select(F.spark_partition_id()).distinct().count() == 3
    assert collect_rows(numbered) == list(enumerate([*sorted(values[:-1]), None], 1))


def test_explode_range_does_not_truncate_long_ranges(spark):
    df = spark.createDataFrame(
        [(-5, 10_000), (7, 7), (None, None)], "low long, high long"
    )
    exploded = ordering.explode_range(df, F.col("low"), F.col("high"), "n").select("n")
    assert_rows_equal(exploded, [(n,) for n in (*range(-5, 10_001), 7)])


def test_intervals_merge_across_days(shuffling_spark):
    def make_timestamp(hour, tz=None):
        return datetime(1969, 12, 25, tzinfo=tz) + timedelta(hours=hour)

    rng = Random(2)
    spans = [
        (rng.randrange(4), start, start + rng.choice((2, 4, 6, 60)))
        for start in rng.choices(range(0, 500, 2), k=90)
    ]
    merged = []
    for key, start, stop in sorted(spans):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2:] = max(stop, merged[-1][2]), merged[-1][3] + 1
        else:
            merged.append([key, start, stop, 1])
    df = shuffling_spark.createDataFrame(
        [
            (key, make_timestamp(start, UTC), make_timestamp(stop, UTC), 1)
            for key, start, stop in spans
        ],
        "key int, start_time timestamp, stop_time timestamp, n long",
    )
    assert_rows_equal(
        intervals.merge_intervals(df, ["key"], {"n": F.sum}),
        [
            (key, make_timestamp(start), make_timestamp(stop), n)
            for key, start, stop, n in merged
        ],
    )


def test_connected_components_of_long_chains_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_TASK_EDGES", 3)
    rng = Random(4)
    nodes = [f"{node_id:04}" for node_id in rng.sample(range(1000), 300)]
    chain, other_chain, (hub, *spokes) = nodes[:150], nodes[150:200], nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(other_chain, other_chain[1:]),
        *((hub, spoke) for spoke in spokes),
        ("x", "x"),
    ]
    rng.shuffle(edges)
    expected = [
        (node, min(group))
        for group in (chain, other_chain, nodes[200:])
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(
        graphs.connected_components(
            spark.createDataFrame(edges, "node string, root string")
        ),
        expected,
    )


@pytest.mark.parametrize("task_edges", [1, 5, 1000])
def test_greedy_matching_equals_sequential_algorithm(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graphs, "MAX_TASK_EDGES", task_edges)
    rng = Random(5)
    path_edges = [(cost, 100 + (cost + 1) // 2, 100 + cost // 2) for cost in range(9)]
    edges = sorted(
        {
            *path_edges,
            *(
                (rng.randrange(3), rng.randrange(25), rng.randrange(25))
                for _ in range(120)
            ),
        }
    )
    expected = []
    for edge in edges:
        if all(edge[1] != matched[1] and edge[2] != matched[2] for matched in expected):
            expected.append(edge)
    df = spark.createDataFrame(edges, "cost int, a long, b long")
    assert_rows_equal(
        graphs.greedy_matching(df, ["a"], ["b"], ["cost", "a", "b"]), expected
    )


def test_duplicate_detection_matches_all_pairs_comparison(spark):
    rng = Random(6)
    common_items = set(range(-8, 0))
    items = {
        mission: common_items | set(rng.sample(range(60), rng.randrange(5, 45)))
        for mission in range(40)
    }
    items |= {mission: items[0] | {1000 + mission} for mission in range(40, 50)}
    expected = [
        (a, b, n_shared, len(items[a]), len(items[b]), n_shared / min_size)
        for a, b in combinations(items, 2)
        for n_shared, min_size in [
            (len(items[a] & items[b]), min(len(items[a]), len(items[b])))
        ]
        if n_shared >= 20 and 2 * n_shared >= min_size
    ]
    df = spark.createDataFrame(
        [(mission, item) for mission in items for item in items[mission]],
        "mission_id long, item long",
    )
    readings = stage(
        df.selectExpr("mission_id", "timestamp_seconds(item) AS ts", "20D AS temp_c")
    )
    assert 100 < len(expected) < 1000
    assert_rows_equal(quality.duplicate_recordings(readings), expected)


@pytest.mark.parametrize("n_missions", [200, 400, 800])
def test_duplicate_candidates_exclude_coincidental_matches(spark, n_missions):
    # Room temperatures at shared timestamps. Every hundredth mission is duplicated under the next mission ID.
    readings = spark.range(500 * n_missions).selectExpr(
        "id div 500 AS mission_id",
        "timestamp_seconds(id % 500 * 300) AS ts",
        "18D + pmod(xxhash64(mission_id - int(mission_id % 100 = 1), ts), 24) / 4 AS temp_c",
    )
    _, candidates = quality.duplicate_candidates(readings, 20, 0.5)
    assert_rows_equal(
        candidates.select("mission_id", "other_id"),
        [(n, n + 1) for n in range(0, n_missions, 100)],
    )
