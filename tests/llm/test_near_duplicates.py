"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hearthlog.llm import columns
from hearthlog.llm.bagminhash import Bags, compute_signatures
from hearthlog.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_clusters,
    deduplicate_documents,
)
from hearthlog.llm.words import (
    NON_WHITESPACE,
    RaggedArray,
    hash_words,
    lengths_to_offsets,
    mix64,
)
from tests.llm.support import documents, make_text, make_words
from tests.support import assert_rows_equal

LONG_TEXT = make_text(1, 50_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two\n WORDS"),
        (6, "two other words"),
    ],
    *[
        (7, LONG_TEXT),
        (None, f"{LONG_TEXT} more"),
        (8, "sent twice"),
        (8, "sent twice"),
        (8, "the same id again"),
    ],
]


def cluster_by_brute_force(texts: list[str]) -> list[tuple[int, int, int]]:
    bags = [
        Counter(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = sum(
            min(bags[i][shingle], bags[j][shingle])
            for shingle in bags[i].keys() & bags[j].keys()
        )
        if 5 * overlap >= 4 * (bags[i].total() + bags[j].total() - overlap):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_overlapping_texts() -> list[str]:
    rng = random.Random(0)
    base_words = make_words(1, 120)
    chain_words = make_words(2, 300)
    prefix_words = make_words(3, 80)
    variants = []
    for n in range(90):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(0, 4))
        variants.append(
            [
                f"edit{n}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            ]
        )
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    shared_prefix_docs = [
        prefix_words + make_words(100 + n // 2, 25) + [f"end{n}"] for n in range(60)
    ]
    threshold_cases = [
        make_words(4, 104),
        make_words(4, 84),
        make_words(5, 104),
        make_words(5, 83),
    ]
    repeated_phrases = [make_words(6, 10) * n_repeats for n_repeats in (3, 9, 10)]
    return [
        " ".join(words)
        for words in (
            *variants,
            *sliding_windows,
            *shared_prefix_docs,
            *threshold_cases,
            *repeated_phrases,
        )
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=10, band_slots=1)],
    ids=["standard", "crowded"],
)
def test_clusters_match_brute_force(shuffling_spark, similarity):
    texts = make_overlapping_texts()
    assert_rows_equal(
        find_duplicate_clusters(
            documents(shuffling_spark, enumerate(texts)), similarity
        ),
        cluster_by_brute_force(texts),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [1, 1, 0, 1]),
        ([5, 3, 100], [6, 1, 70]),
        ([1], [3]),
        ([900] * 50, [720] * 50),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    elements = mix64(np.arange(1, 40 * len(one) + 1, dtype=np.uint64)).reshape(40, -1)
    multisets = [
        np.repeat(trial, weights) for trial in elements for weights in (one, other)
    ]
    signatures = compute_signatures(
        Bags.of(
            RaggedArray(
                np.concatenate(multisets), lengths_to_offsets([*map(len, multisets)])
            )
        ),
        256,
    )
    exact_jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        exact_jaccard, abs=0.015
    )


def test_word_hash_is_independent_of_position():
    texts = ["", "Été x", LONG_TEXT, "y" * 300_000, " éTÉ "]
    hashes = hash_words(texts, NON_WHITESPACE)
    words = [word for text in texts for word in text.lower().split()]
    assert hashes.lengths().tolist() == [len(text.split()) for text in texts]
    assert (
        len({*zip(words, hashes.values.tolist())})
        == len({*words})
        == len({*hashes.values.tolist()})
    )


def test_clusters_edge_case_rows(spark):
    assert_rows_equal(
        find_duplicate_clusters(documents(spark, EDGE_CASE_ROWS)),
        [
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 1),
            (4, 4, 2),
            (5, 4, 2),
            (6, 6, 1),
            (7, 7, 2),
            (None, 7, 2),
        ]
        + [(8, 8, 2), (8, 8, 2), (8, 8, 1)],
    )
    assert find_duplicate_clusters(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("max_broadcast", [columns.MAX_BROADCAST_KEYS, 0])
def test_deduplication_keeps_one_row_per_cluster(
    shuffling_spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", max_broadcast)
    deduplicated_df = deduplicate_documents(documents(shuffling_spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        deduplicated_df,
        documents(shuffling_spark, [EDGE_CASE_ROWS[i] for i in (0, 2, 3, 5, 6, 8, 10)]),
    )
