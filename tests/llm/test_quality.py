"""Tests for quality filtering: text metrics, the label model on simulated votes, and predictions against labels."""

import random
from collections import Counter

import pytest

from hearthlog.llm import jobs
from hearthlog.llm.quality import (
    BAD,
    BASE_COUNTS_SQL,
    LabelModel,
    score_quality,
    compute_text_metrics,
)
from tests.llm.support import run_reference_sql, documents, make_text, make_words
from tests.support import assert_rows_equal

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_job_matches_reference_counts_and_sample_labels(spark, sample_dir):
    scored_df = jobs.quality_verdicts(spark, sample_dir).drop("quality")
    assert_rows_equal(
        scored_df.select(COUNT_COLUMNS), run_reference_sql(BASE_COUNTS_SQL, sample_dir)
    )
    labelled_df = scored_df.filter("NOT base_failed").join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_edge_case_rows_have_expected_counts_and_are_rejected(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c x a b\tc b c"),
        (4, "#é😀 <\n \n \n#é😀 <\n#é😀 < "),
        *[(5, "a\xa0b")] * 2,
    ]
    scored_df, _ = score_quality(documents(spark, [*rows, (None, "on " * 100_000)]))
    assert_rows_equal(
        scored_df.filter("base_failed AND NOT kept").select(COUNT_COLUMNS),
        [
            (1, 0, 0, 0, 0, 0),
            (2, 0, 0, 0, 0, 0),
            (3, 9, 9, 0, 0, 6),
            (4, 6, 12, 6, 1, 6),
        ]
        + [
            (5, 1, 3, 0, 0, 0),
            (5, 1, 3, 0, 0, 0),
            (None, 100_000, 200_000, 0, 0, 100_000),
        ],
    )
    assert score_quality(documents(spark, []))[0].isEmpty()


@pytest.mark.parametrize("n_junk", [0, 30])
def test_single_bad_vote_does_not_reject_document(spark, n_junk):
    good_rows = [(n, make_text(n, 80) + ("." if n % 10 else "")) for n in range(200)]
    junk_rows = [(-1 - n, "### ".join(make_words(n, 80))) for n in range(n_junk)]
    scored_rows = score_quality(documents(spark, good_rows + junk_rows))[0].collect()
    assert all(row.kept == (row.doc_id >= 0) for row in scored_rows)
    assert any(row.kept and BAD in row.votes for row in scored_rows)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(30_000)]
    vote_patterns = Counter(
        tuple(
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = LabelModel.fit(vote_patterns, len(accuracies))
    assert [model.good_share, *model.accuracies()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    compute_text_metrics(jobs.read_table(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
