"""Tests for token counts and token shards, using the `tokenizers` library as the reference."""

import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hearthlog.llm import encoder, jobs, pieces, token_counts
from hearthlog.llm.encoder import Encoder
from hearthlog.llm.pieces import read_tokenizer_json
from hearthlog.llm.token_counts import TokenCounter, count_tokens
from hearthlog.llm.token_shards import Shard, write_shards
from hearthlog.llm.wavelet import WaveletMatrix
from tests.llm.support import documents, make_text
from tests.support import assert_rows_equal, collect_rows

FRAGMENTS = [
    *"''''  \n\t\r\x0b\x1c\x85\xa0 　\0stmdrvelSaé1²٣!?.-_語😀́\U00011f04",
    *("'re", "'ll", " the", "ing", "<|endoftext|>", "<|endof", "====", "aaaa", "0000"),
]
EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (5, "same"),
    (5, "same"),
    (None, "no id"),
    (-1, make_text(1, 60_000)),
    (4, "x" * 30_000),
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(8_000)]


@pytest.mark.parametrize("max_transitions", [token_counts.MAX_TRANSITIONS, 50])
def test_token_counter_matches_reference_tokenizer(
    library_ids, monkeypatch, max_transitions
):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", max_transitions)
    texts = make_edge_case_texts()
    assert TokenCounter(read_tokenizer_json()).count(texts).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_encoder_matches_reference_tokenizer(library_ids):
    texts = make_edge_case_texts()
    encoded = Encoder(read_tokenizer_json(), 0).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        [*library_ids(text), 0] for text in texts
    ]


def test_chunking_long_texts_preserves_token_ids_and_counts(library_ids, monkeypatch):
    monkeypatch.setattr(pieces, "STRETCH_CHARS", 20)
    monkeypatch.setattr(encoder, "MAX_REMEMBERED_PIECES", 30)
    texts = [
        *make_edge_case_texts()[:300],
        "".join(make_edge_case_texts()[300:900]),
        "",
    ]
    expected = [[*library_ids(text), 0] for text in texts]
    assert [
        ids.tolist()
        for ids in Encoder(read_tokenizer_json(), 0).encode(pa.array(texts))
    ] == expected
    assert TokenCounter(read_tokenizer_json()).count(texts).tolist() == [
        len(ids) - 1 for ids in expected
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_counts_tokens_in_edge_case_rows(spark, library_ids):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(count_tokens(documents(spark, EDGE_CASE_ROWS)), expected)
    assert count_tokens(documents(spark, [])).isEmpty()


def test_count_and_shard_jobs_match_reference_tokenizer(spark, sample_dir, library_ids):
    expected_counts = []
    expected_shard_rows = []
    start = 0
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    for doc_id, text in sorted(collect_rows(table)):
        ids = [*library_ids(text), 0]
        expected_counts.append(
            (doc_id, len((text or "").encode()), len(ids) - 1, len(ids) - 1 > 1024)
        )
        expected_shard_rows.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(jobs.token_counts(spark, sample_dir), expected_counts)
    assert_rows_equal(jobs.token_shards(spark, sample_dir), expected_shard_rows)


@pytest.mark.parametrize(
    ("size", "n_ids"), [(1, 1), (64, 2), (1_000, 7), (4_096, 300), (70_001, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(size, n_ids):
    ids = np.random.default_rng(size).integers(n_ids, size=size)
    matrix = WaveletMatrix.of(ids)
    query_ids = np.array([*ids[:20], n_ids, 2**40, -1])
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for stop in (0, size // 2, size):
        assert matrix.rank(query_ids, stop).tolist() == [
            np.sum(ids[:stop] == token_id) for token_id in query_ids
        ]
    for token_id in query_ids.tolist():
        positions = np.flatnonzero(ids == token_id)
        assert (
            matrix.select(token_id, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_shards_round_trip_edge_case_rows_and_support_search(
    shuffling_spark, tmp_path, library_ids
):
    rows = [*EDGE_CASE_ROWS, *((100 - n, make_text(n, 30)) for n in range(20))]
    shards = write_shards(
        documents(shuffling_spark, rows),
        str(tmp_path / "my [shards]"),
        shard_tokens=200,
    )
    stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        expected.append((doc_id, len(stream), (*library_ids(text), 0)))
        stream += expected[-1][2]

    assert shards.manifest.count() > 5
    assert_rows_equal(shards.documents(), expected)
    assert_rows_equal(
        shards.access(len(stream) - 500, len(stream) + 9),
        list(enumerate(stream))[-500:],
    )
    assert_rows_equal(
        shards.count([0, stream[5], 60_000]),
        [(token_id, stream.count(token_id)) for token_id in (0, stream[5], 60_000)],
    )
    assert_rows_equal(
        shards.occurrences(0),
        [(start + len(ids) - 1, doc, len(ids) - 1) for doc, start, ids in expected],
    )


def test_write_shards_handles_empty_corpus_and_rejects_existing_directory(
    spark, tmp_path
):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"))
        .checksums()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), str(tmp_path / "shards"))


def test_rejects_truncated_or_corrupted_shard(tmp_path: Path):
    serialized = b"".join(
        Shard([1], np.array([0, 500]), WaveletMatrix.of(np.arange(500))).serialize()
    )
    # Simulate corruption by truncating the shard or flipping one bit.
    for corrupted in (
        serialized[:-8],
        serialized[:-20] + bytes([serialized[-20] ^ 1]) + serialized[-19:],
    ):
        (tmp_path / "shard.wm").write_bytes(corrupted)
        with pytest.raises(ValueError, match="damaged"):
            Shard.read(str(tmp_path / "shard.wm"))
