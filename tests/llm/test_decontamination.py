"""Tests for benchmark decontamination: each step against brute force, and injected passages end to end."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthlog.llm import jobs
from hearthlog.llm.decontamination import (
    ItemIndex,
    DecontaminationConfig,
    find_best_passage,
    drop_contaminated,
    find_contamination,
)
from hearthlog.llm.simhash import HammingIndex, WindowHasher
from hearthlog.llm.words import mix64
from tests.llm.support import documents, make_df, make_text, make_words
from tests.support import assert_rows_equal, collect_rows

BENCHMARK_ITEMS = [
    (1, make_text(1, 54)),
    (2, make_text(2, 400)),
    *[(3, "Quid est veritas?")] * 2,
    (4, None),
    (5, "?!"),
]
CONTAMINATED_DOCS = [
    (10, make_text(1, 54)),
    (10, make_text(1, 54)),
    (
        11,
        f"{make_text(7, 40_000)}\n{', '.join(make_words(2, 400)).upper()}. {make_text(8, 9)}",
    ),
    (12, f"{make_text(9, 10)} {make_text(1, 44)} cut"),
    (None, "quid EST veritas"),
]
CLEAN_DOCS = [
    (20, None),
    (21, ""),
    (22, f"{make_text(1, 43)} cut"),
    (23, " ".join(sorted(make_words(1, 54)))),
    (10, "quid est"),
]


@pytest.mark.parametrize("width", [1, 9, 301])
def test_sliding_window_fingerprints_match_bitwise_majority(width):
    features = mix64(np.arange(1, 900, dtype=np.uint64))
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    expected = [
        sum(
            1 << bit
            for bit, n in enumerate(bits[start : start + width].sum(axis=0))
            if 2 * n > width
        )
        for start in range(len(features) - width + 1)
    ]
    assert WindowHasher(features, width).fingerprints(width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 3, 5, 7])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = mix64(np.arange(1, 60, dtype=np.uint64))
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        for _ in range(30 * len(fingerprints))
    ]
    queries = np.tile(fingerprints, 30) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == {*zip(*expected)}


def test_best_passage_score_matches_brute_force():
    rng = np.random.default_rng(0)
    config = DecontaminationConfig(threshold=0.6, shingle_words=2)
    for _ in range(200):
        text, item = (mix64(rng.integers(1, 4, size, np.uint64)) for size in (25, 9))
        item_shingles = Counter(zip(item, item[1:]))
        spans = (
            Counter(zip(text[start:], text[start + 1 : stop]))
            for stop in range(26)
            for start in range(stop)
        )
        best_score = max(
            (span & item_shingles).total() / (span | item_shingles).total()
            for span in spans
        )
        assert (find_best_passage(text, item, config) or [None])[0] == (
            best_score if best_score >= config.threshold else None
        )


def test_detects_edited_copies_with_high_recall():
    rng = random.Random(0)
    items = [make_words(seed, 50 + seed % 40) for seed in range(300)]
    texts = []
    for seed, item in enumerate(items):
        edit_pos = rng.randrange(len(item))
        texts.append(
            " ".join(
                [
                    *make_words(1_000 + seed, 30),
                    *item[:edit_pos],
                    "edited",
                    *item[edit_pos + 1 :],
                    "end",
                ]
            )
        )
    matches = (
        ItemIndex(tuple(enumerate(map(" ".join, items))), DecontaminationConfig())
        .matches(texts)
        .to_pylist()
    )
    assert sum(
        [match["item_id"] for match in doc_matches] == [n]
        for n, doc_matches in enumerate(matches)
    ) >= 0.95 * len(items)


@pytest.mark.parametrize(
    "search",
    [DecontaminationConfig(), DecontaminationConfig(block_bytes=500)],
    ids=["one block", "several blocks"],
)
def test_finds_and_drops_contamination_in_edge_case_rows(spark, search):
    docs_df = documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df, search),
        [(10, 1, 1.0, 0, 54)] * 2
        + [(11, 2, 1.0, 40_000, 40_400), (12, 1, 0.8, 10, 54), (None, 3, 1.0, 0, 3)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df, search), documents(spark, CLEAN_DOCS)
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    for rows, items in ((CONTAMINATED_DOCS, []), ([], BENCHMARK_ITEMS)):
        assert find_contamination(
            documents(spark, rows), make_df(spark, items, "item_id bigint, text string")
        ).isEmpty()


def test_job_finds_all_verbatim_items_in_sample(spark, sample_dir):
    docs = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    items = collect_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    assert verbatim_matches and verbatim_matches <= {
        row[:2] for row in collect_rows(jobs.benchmark_leaks(spark, sample_dir))
    }
