"""Tests for the memory that Python workers retain between batches and between stages."""

import random
import sys
import weakref
from string import ascii_lowercase

import pyarrow as pa
from tokenizers import Tokenizer

from hearthlog.llm import pieces, token_counts
from hearthlog.llm.tasks import get_cached_model
from hearthlog.session import apply_session_defaults
from hearthlog.workers import map_batches


def make_random_text(n_words: int) -> str:
    rng = random.Random(0)
    return " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_words))


def test_tasks_use_arrow_system_memory_pool(spark):
    def report_backend(batches):
        for _ in batches:
            yield pa.record_batch([[pa.default_memory_pool().backend_name]], ["name"])

    assert (
        map_batches(spark.range(1), report_backend, "name string").collect()[0]["name"]
        == "system"
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def report_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[len(batch)], [batch.nbytes]], ["n_rows", "n_bytes"])

    texts_df = (
        apply_session_defaults(spark.newSession())
        .range(2_000, numPartitions=1)
        .selectExpr("rpad(string(id), 10000, 'x') AS text")
    )
    batch_sizes = map_batches(
        texts_df, report_batch_sizes, "n_rows bigint, n_bytes bigint"
    ).collect()
    assert sum(batch.n_rows for batch in batch_sizes) == 2_000
    assert max(batch.n_bytes for batch in batch_sizes) < 4_000_000


def test_token_counter_does_not_retain_objects_per_word():
    counter = token_counts.TokenCounter(pieces.read_tokenizer_json())
    text = make_random_text(10_000)
    counter.count([text[:1_000]])
    blocks_before = sys.getallocatedblocks()
    counter.count([text])
    assert sys.getallocatedblocks() - blocks_before < 2_000


def test_token_counts_are_exact_despite_cache_collisions(monkeypatch):
    monkeypatch.setattr(token_counts, "_PAIR_SLOTS", 7)
    monkeypatch.setattr(token_counts, "_TABLE_SLOTS", 5_003)
    tokenizer_json = pieces.read_tokenizer_json()
    text = make_random_text(500)
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert token_counts.TokenCounter(tokenizer_json).count([text]).tolist() == [
        len(expected)
    ]


def test_cached_model_is_evicted_before_next_is_built():
    model_ref = weakref.ref(get_cached_model(set, "abc"))
    assert get_cached_model(set, "abc") is model_ref()
    assert get_cached_model(lambda: model_ref() is None)


def test_pretokenizer_output_is_independent_of_scan_size(monkeypatch):
    texts = ["it's a  made-up text\n\n for 12 tests ", "", "語 <s> and so on"]

    def pretokenize():
        return [
            (pretokens.to_pylist(), offsets.tolist())
            for pretokens, offsets in pieces.PreTokenizer(["<s>"]).split(texts)
        ]

    expected = pretokenize()
    monkeypatch.setattr(pieces, "SCAN_CHARS", 3)
    assert pretokenize() == expected
