"""Tests for temperature-based data mixing: sampling exponent, token quotas and training order."""

import math
from collections import Counter

import pytest

from hearthlog.llm.mixing import (
    MixConfig,
    resample,
    build_training_schedule,
    compute_source_weights,
)
from tests.llm.support import make_df, make_text
from tests.support import assert_rows_equal, collect_rows

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SOURCES = {"web": 900, "books": 90, None: 10}
ROWS = [
    (n, source, 6 + n % 2 * 8) for n, source in enumerate(Counter(SOURCES).elements())
]


def collect_source_weights(spark, config: MixConfig) -> dict:
    return {
        row.source: row
        for row in compute_source_weights(
            make_df(spark, ROWS, TOKEN_COUNT_SCHEMA), config
        ).collect()
    }


def test_exponent_achieves_target_entropy(spark):
    expected_weights = {
        source: math.sqrt(n) / sum(map(math.sqrt, SOURCES.values()))
        for source, n in SOURCES.items()
    }
    weights = collect_source_weights(
        spark,
        MixConfig(
            target_bits=-sum(p * math.log2(p) for p in expected_weights.values()),
            max_epochs=99,
        ),
    )
    assert weights["web"].exponent == pytest.approx(0.5, abs=1e-6)
    assert {source: row.weight for source, row in weights.items()} == pytest.approx(
        expected_weights, abs=1e-6
    )


def test_max_epochs_overrides_target_entropy(spark):
    smallest_source = collect_source_weights(
        spark, MixConfig(flattening=1, max_epochs=3)
    )[None]
    assert smallest_source.quota == 3 * smallest_source.source_tokens


def test_token_budget_is_capped_by_max_epochs(spark):
    weights = collect_source_weights(
        spark, MixConfig(budget_tokens=10**9, max_epochs=2)
    )
    assert all(row.quota == 2 * row.source_tokens for row in weights.values())


def test_schedule_fills_quotas_evenly_and_deterministically(spark, shuffling_spark):
    config = MixConfig(block_tokens=50, max_epochs=3.5)
    schedule = (
        build_training_schedule(make_df(spark, ROWS, TOKEN_COUNT_SCHEMA), config)
        .orderBy("step", "place")
        .collect()
    )
    assert len({(row.step, row.place) for row in schedule}) == len(schedule)
    sample_counts = Counter(row.doc_id for row in schedule)
    for source, allocation in collect_source_weights(spark, config).items():
        assert (
            abs(
                sum(row.n_tokens for row in schedule if row.source == source)
                - allocation.quota
            )
            <= 7
        )
        counts = [
            sample_counts[doc_id]
            for doc_id, doc_source, _ in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
        first_half_tokens = sum(
            row.n_tokens
            for row in schedule[: len(schedule) // 2]
            if row.source == source
        )
        assert first_half_tokens == pytest.approx(allocation.quota / 2, abs=150)
    first_epoch, second_epoch = (
        [row.doc_id for row in schedule if (row.source, row.epoch) == ("books", n)]
        for n in (0, 1)
    )
    assert first_epoch[: len(second_epoch)] != second_epoch
    assert_rows_equal(
        build_training_schedule(
            make_df(shuffling_spark, ROWS[::-1], TOKEN_COUNT_SCHEMA), config
        ),
        [*map(tuple, schedule)],
    )


def test_schedule_excludes_rows_without_tokens(spark):
    rows = [(1, "a", None), (2, "a", 0), (3, "a", 5), (3, "a", 5), (None, "a", 10**7)]
    assert_rows_equal(
        build_training_schedule(make_df(spark, rows, TOKEN_COUNT_SCHEMA)).select(
            "doc_id"
        ),
        [(3,), (3,), (None,)],
    )
    assert build_training_schedule(make_df(spark, [], TOKEN_COUNT_SCHEMA)).isEmpty()


def test_resampling_repeats_whole_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "same", "a"),
        (3, "same", "a"),
        (None, make_text(1, 30_000), None),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, source string")
    resampled_df = resample(docs_df, MixConfig(budget_tokens=10**9, max_epochs=2))
    assert resampled_df.columns == docs_df.columns
    assert_rows_equal(resampled_df, 2 * collect_rows(docs_df))
