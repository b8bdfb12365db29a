"""Benchmark decontamination: find documents that contain an exact or near copy of a benchmark item.

An item-sized window slides over each document one word at a time, and its SimHash is looked up in an index of the
items' window fingerprints. Around each candidate, an exact search finds the passage most similar to the item by the
weighted Jaccard similarity of word shingles. Case, punctuation and whitespace are ignored.

An item's window width is the length of the shortest passage that could reach the threshold, rounded down to a fixed
series of widths so that a few passes cover all items. An exact copy of that much of an item is always detected. An
edited copy is detected if one of its windows is within the Hamming radius.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import KeySet
from hearthlog.llm.simhash import HammingIndex, WindowHasher
from hearthlog.llm.tasks import map_text_metrics, get_cached_model, text_or_empty
from hearthlog.llm.words import (
    LETTERS_AND_DIGITS,
    RaggedArray,
    hash_words,
    lengths_to_offsets,
    hash_shingles,
)
from hearthlog.operators.ordering import running_totals
from hearthlog.sources.scratch import stage

_WINDOW_GROWTH_RATIO = 1.25
_WINDOW_BATCH_SIZE = 16_384
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_MATCHES_SCHEMA = "matches array<struct<item_id: bigint, similarity: double, start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination match settings. The benchmark is indexed in blocks of `block_bytes`, with one corpus scan each."""

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 5
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.radius < 0
            or min(self.shingle_words, self.block_bytes) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `similarity` and the word span [`start`, `stop`).

    The span is the most similar passage; ties go to the earliest. Documents and items whose text is null or has no words
    never match. An item shorter than a shingle must appear in full. Duplicate documents are each reported, duplicate
    items are deduplicated, null ids are preserved, and other columns are ignored. The corpus is never shuffled.
    """
    items = stage(
        benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    )
    cumulative_sizes = running_totals(
        items, [], ["item_id", "text"], {"total": F.octet_length("text") + 1}
    )
    blocks = stage(
        cumulative_sizes.select(
            "item_id",
            "text",
            F.floor(F.col("total") / config.block_bytes).alias("block"),
        )
    )
    block_ids = [
        block_id for (block_id,) in blocks.select("block").distinct().collect()
    ] or [0]
    texts = docs.select("doc_id", text_or_empty())
    return reduce(
        DataFrame.union,
        (
            _scan(texts, blocks.filter(F.col("block") == block_id), config)
            for block_id in block_ids
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    join_key = F.xxhash64("text")
    matches = find_contamination(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, config
    )
    return KeySet(stage(matches.select("doc_id").distinct())).drop(docs, join_key)


def _scan(
    texts: DataFrame, block: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        tuple(map(tuple, block.select("item_id", "text").collect()))
    )
    doc_matches = map_text_metrics(
        texts,
        lambda batch: [
            get_cached_model(ItemIndex, broadcast_items.value, config).matches(batch)
        ],
        _MATCHES_SCHEMA,
    )
    matches = stage(doc_matches.select("doc_id", F.inline("matches")))
    broadcast_items.destroy()
    return matches


class ItemIndex:
    """An index of benchmark items' window fingerprints, with one Hamming index per window width."""

    def __init__(
        self, items: tuple[tuple[int | None, str], ...], config: DecontaminationConfig
    ):
        self._ids = [item_id for item_id, _ in items]
        self._search = config
        self._words = hash_words([text for _, text in items], LETTERS_AND_DIGITS)
        items_by_width = defaultdict(list)
        for item_idx, n_words in enumerate(self._words.lengths().tolist()):
            if n_words:
                items_by_width[window_width(n_words, config)].append(item_idx)
        self._indexes = {}
        for width, item_indices in items_by_width.items():
            fingerprints = [
                WindowHasher(self._words.of(item_idx), width).fingerprints(width)
                for item_idx in item_indices
            ]
            entry_to_item = np.repeat(item_indices, [*map(len, fingerprints)])
            self._indexes[width] = (
                HammingIndex(np.concatenate(fingerprints), config.radius),
                entry_to_item,
            )

    def matches(self, texts: list[str]) -> pa.ListArray:
        words = hash_words(texts, LETTERS_AND_DIGITS)
        matches_by_text = [[] for _ in texts]
        for (text_idx, item_idx), positions in sorted(self._candidates(words).items()):
            item_words = self._words.of(item_idx)
            max_length = math.ceil(len(item_words) / self._search.threshold)
            offset = max(min(positions) - max_length, 0)
            if best := find_best_passage(
                words.of(text_idx)[offset : max(positions) + 2 * max_length],
                item_words,
                self._search,
            ):
                similarity, start, stop = best
                matches_by_text[text_idx].append(
                    (self._ids[item_idx], similarity, offset + start, offset + stop)
                )
        return pa.array(matches_by_text, pa.list_(_MATCH_TYPE))

    def _candidates(self, words: RaggedArray) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each candidate (text index, item index) pair to the positions of its first and last matching windows."""
        spans = {}
        for window_starts, item_indices in self._near_windows(words.values):
            text_indices = (
                np.searchsorted(words.offsets, window_starts, side="right") - 1
            )
            for text_idx, item_idx, pos in zip(
                text_indices.tolist(),
                item_indices.tolist(),
                (window_starts - words.offsets[text_indices]).tolist(),
            ):
                min_pos, max_pos = spans.get((text_idx, item_idx), (pos, pos))
                spans[text_idx, item_idx] = min(min_pos, pos), max(max_pos, pos)
        return spans

    def _near_windows(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        max_width = max(self._indexes, default=1)
        for offset in range(0, len(words), _WINDOW_BATCH_SIZE):
            hasher = WindowHasher(
                words[offset : offset + _WINDOW_BATCH_SIZE + max_width - 1], max_width
            )
            for width, (index, entry_to_item) in self._indexes.items():
                for window_starts, entries in index.search(hasher.fingerprints(width)):
                    yield offset + window_starts, entry_to_item[entries]


def window_width(n_words: int, config: DecontaminationConfig) -> int:
    """Return the window width for an item of `n_words` words. Widths are odd to avoid ties in SimHash bit votes."""
    shingle_overlap = min(config.shingle_words, n_words) - 1
    min_match_words = (
        max(math.floor(config.threshold * (n_words - shingle_overlap)), 1)
        + shingle_overlap
    )
    width = 1
    while (
        next_width := max(int(width * _WINDOW_GROWTH_RATIO), width + 1) | 1
    ) <= min_match_words:
        width = next_width
    return width


def find_best_passage(
    words: np.ndarray, item_words: np.ndarray, config: DecontaminationConfig
) -> tuple[float, int, int] | None:
    """Return (similarity, start, stop) for the span of `words` most similar to the item, or None if below threshold."""
    width = min(config.shingle_words, len(item_words))
    if len(words) < width:
        return None
    shingles, item_shingles = (
        hash_shingles(
            RaggedArray(seq, lengths_to_offsets([len(seq)])), width
        ).values.tolist()
        for seq in (words, item_words)
    )
    item_counts = Counter(item_shingles)
    max_length = math.ceil(len(item_shingles) / config.threshold)
    # The best passage always starts and ends with a shingle that occurs in the item.
    hits = [pos for pos, shingle in enumerate(shingles) if shingle in item_counts]
    best = (0.0, 0, 0)
    for hit_idx, start in enumerate(hits):
        hits_in_range = [
            pos
            for pos in hits[hit_idx : hit_idx + max_length]
            if pos < start + max_length
        ]
        upper_bound = min(len(hits_in_range) / len(item_shingles), 1)
        if upper_bound < config.threshold or upper_bound <= best[0]:
            continue
        passage_counts, overlap = Counter(), 0
        for pos in hits_in_range:
            passage_counts[shingles[pos]] += 1
            overlap += passage_counts[shingles[pos]] <= item_counts[shingles[pos]]
            similarity = overlap / (len(item_shingles) + pos + 1 - start - overlap)
            if similarity > best[0]:
                best = (similarity, start, pos + width)
    return best if best[0] >= config.threshold else None
