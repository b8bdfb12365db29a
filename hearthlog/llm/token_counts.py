"""Exact token counts from a tokenizer compiled to two deterministic transducers, without materialising tokens.

The first, in the `pieces` module, finds piece boundaries with a prefix scan over per-chunk state maps. The second
consumes the bytes of each piece, and each of its transitions is annotated with the change in token count.
"""

import json
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.pieces import (
    BYTE_TO_UNICODE,
    PIECE_SLICE_BYTES,
    TEXT_END,
    PreTokenizer,
    read_tokenizer_json,
)
from hearthlog.llm.tasks import map_text_metrics, get_cached_model, text_or_empty
from hearthlog.llm.words import lengths_to_offsets

# Limit on cached transitions per worker. Once reached, the cache is cleared and transitions are recompiled on demand.
MAX_TRANSITIONS = 700_000
# Hash table size: a prime well above `MAX_TRANSITIONS`. Each slot holds a key, the next state and the count delta.
_TABLE_SLOTS = 2_097_143
# Size of the direct-mapped token pair cache: a prime. Each slot holds its latest pair and whether it is compatible.
_PAIR_SLOTS = 524_287
# Maximum piece length and batch size for the vectorised path. Longer pieces are rare and are processed individually.
_SHORT_PIECE_BYTES = 24
_PIECE_BATCH_SIZE = 4_096


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns plus `n_bytes` and `n_tokens` for its full `text`, without a shuffle.

    Counts match the `tokenizers` library with no tokens added; a special token in the text counts as one token. Null
    text is treated as empty. Rows are not deduplicated, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )
    texts_df = docs.select(*carry, text_or_empty()).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )

    def count_batch_tokens(texts: list[str]) -> list[np.ndarray]:
        return [get_cached_model(TokenCounter, tokenizer_broadcast.value).count(texts)]

    return map_text_metrics(
        texts_df, count_batch_tokens, "n_tokens bigint", PIECE_SLICE_BYTES
    )


class _StateTable:
    """Interns states (lists of integers) in a flat array to avoid the overhead of one Python object per state."""

    def __init__(self) -> None:
        self._values = array("i")
        self._offsets = array("i", [0])
        self._slots = array("i", [-1]) * _TABLE_SLOTS

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, number: int) -> list[int]:
        return self._values[self._offsets[number] : self._offsets[number + 1]].tolist()

    def number(self, state: list[int]) -> int:
        """Return the id of `state`, assigning the next sequential id if it is new."""
        slot = hash(tuple(state)) % _TABLE_SLOTS
        while (state_id := self._slots[slot]) >= 0:
            if self[state_id] == state:
                return state_id
            slot = (slot + 1) % _TABLE_SLOTS
        self._slots[slot] = state_id = len(self)
        self._values.fromlist(state)
        self._offsets.append(len(self._values))
        return state_id

    def clear(self) -> None:
        del self._values[:], self._offsets[1:]
        np.asarray(self._slots).fill(-1)


class MergeTransducer:
    """BPE merges as a deterministic byte-level automaton whose transitions emit token count deltas.

    A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of its own bytes
    (Berglund et al., 2024). After each byte, exactly one suffix token is therefore compatible with the last token of
    the preceding text. A state holds the trailing bytes that may still extend into a token and, for each position in
    them, the last token and the token count relative to the current count. The state space is finite but large, so
    states are compiled lazily.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        # States reference tokens and token prefixes by id. In both cases, id 0 is the empty string.
        self._tokens = [
            b"",
            *(bytes([byte]) for byte in range(256)),
            *(left + right for left, right in merges),
        ]
        self._beginnings = list(
            dict.fromkeys(
                token[:n] for token in self._tokens for n in range(len(token))
            )
        )
        self._token_numbers = {
            token: token_id for token_id, token in enumerate(self._tokens)
        }
        self._beginning_numbers = {
            prefix: prefix_id for prefix_id, prefix in enumerate(self._beginnings)
        }
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._verdicts = array("q", [-1]) * _PAIR_SLOTS
        self._states = _StateTable()
        self._table = np.empty((_TABLE_SLOTS, 3), np.int32)
        self._cells = memoryview(self._table.reshape(-1))
        self._forget()

    def count(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the number of tokens in each piece."""
        offsets = np.frombuffer(
            pieces.buffers()[1], np.int64, len(pieces) + 1, 8 * pieces.offset
        )
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        lengths = np.diff(offsets)
        counts = np.empty(len(pieces), np.int64)
        is_short = lengths <= _SHORT_PIECE_BYTES
        counts[~is_short] = [
            self._walk_alone(piece) for piece in pieces.filter(~is_short).to_pylist()
        ]
        longest_first = np.flatnonzero(is_short)[np.argsort(-lengths[is_short])]
        for start in range(0, len(longest_first), _PIECE_BATCH_SIZE):
            batch_indices = longest_first[start : start + _PIECE_BATCH_SIZE]
            counts[batch_indices] = self._walk_together(
                data, offsets[batch_indices], lengths[batch_indices]
            )
        return counts

    def _walk_alone(self, piece: bytes) -> int:
        state_id = total = 0
        for chunk in batched(piece, _PIECE_BATCH_SIZE):
            state_id = self._make_room(state_id)
            for byte in chunk:
                state_id, delta = self._step(state_id << 8 | byte)
                total += delta
        return total

    def _walk_together(
        self, data: np.ndarray, starts: np.ndarray, lengths_desc: np.ndarray
    ) -> np.ndarray:
        self._make_room(0)
        state_ids, totals = np.zeros((2, len(starts)), np.int32)
        for pos, n_active in enumerate(
            np.searchsorted(-lengths_desc, -np.arange(lengths_desc[0]))
        ):
            keys = state_ids[:n_active] << 8 | data[starts[:n_active] + pos]
            transitions = self._table.take(keys % _TABLE_SLOTS, axis=0)
            if len(misses := np.flatnonzero(transitions[:, 0] != keys)):
                transitions[misses] = [
                    (key, *self._step(key)) for key in keys[misses].tolist()
                ]
            state_ids = transitions[:, 1]
            totals[:n_active] += transitions[:, 2]
        return totals

    def _step(self, key: int) -> tuple[int, int]:
        """Return the next state id and the token count delta for `key`, packed as `state_id << 8 | byte`."""
        cells = self._cells
        offset = key % _TABLE_SLOTS * 3
        # Resolve collisions with double hashing: the probe stride depends on the key.
        while (stored_key := cells[offset]) != key and stored_key >= 0:
            offset = (offset + 3 * (1 + key % 1009)) % len(cells)
        if stored_key < 0:
            cells[offset], cells[offset + 1], cells[offset + 2] = key, *self._compile(
                key >> 8, key & 0xFF
            )
            self._n_transitions += 1
        return cells[offset + 1], cells[offset + 2]

    def _make_room(self, number: int) -> int:
        """Reset the state and transition tables if the cache is full. Return the given state's possibly new id."""
        state = self._states[number]
        if self._n_transitions >= MAX_TRANSITIONS:
            self._forget()
        return self._states.number(state)

    def _forget(self) -> None:
        self._states.clear()
        self._states.number([0, 0, 0])
        self._n_transitions = 0
        self._table.fill(-1)

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        # State layout: the tail's prefix id, then a flattened (last token id, relative count) pair per position.
        prefix_id, *history = self._states[number]
        tail = self._beginnings[prefix_id] + bytes([byte])
        start = prefix_start = 0
        while not (
            (token_id := self._token_numbers.get(tail[start:]))
            and self._fits(history[2 * start], token_id)
        ):
            start += 1
        while (prefix_id := self._beginning_numbers.get(tail[prefix_start:])) is None:
            prefix_start += 1
        delta = history[2 * start + 1] + 1
        history[1::2] = [count - delta for count in history[1::2]]
        next_state = [prefix_id, *[*history, token_id, 0][2 * prefix_start :]]
        return self._states.number(next_state), delta

    def _fits(self, last: int, token_id: int) -> bool:
        key = last * len(self._tokens) + token_id
        slot = key % _PAIR_SLOTS
        if self._verdicts[slot] >> 1 != key:
            self._verdicts[slot] = key << 1 | _is_compatible_pair(
                self._ranks, self._tokens[last], self._tokens[token_id]
            )
        return self._verdicts[slot] & 1 == 1


def _is_compatible_pair(
    ranks: dict[tuple[bytes, bytes], int], last: bytes, token: bytes
) -> bool:
    """Return whether BPE encodes `last + token` as those same tokens. `last` is empty at the start of a piece."""
    parts = [bytes([byte]) for byte in last + token]
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(parts)) if pair in ranks
    ]:
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts == ([last, token] if last else [token])


class TokenCounter:
    """Counts tokens by combining a tokenizer's pre-tokenization and BPE merge transducers."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        unicode_to_byte = {
            code_point: byte for byte, code_point in enumerate(BYTE_TO_UNICODE)
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            tuple(token.translate(unicode_to_byte).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        self._splitter = PreTokenizer(special_tokens)
        self._merger = MergeTransducer(merges)
        self._standalone = pa.array(
            [TEXT_END, *map(str.encode, special_tokens)], pa.large_binary()
        )

    def count(self, texts: list[str]) -> np.ndarray:
        token_offsets = np.zeros(len(texts) + 1, np.int64)
        for pieces, piece_offsets in self._splitter.split(texts):
            counts = np.where(
                pc.is_in(pieces.dictionary, self._standalone),
                1,
                self._merger.count(pieces.dictionary),
            )
            token_offsets += lengths_to_offsets(counts.take(pieces.indices.to_numpy()))[
                piece_offsets
            ]
        # Exclude the end-of-text sentinel from each count.
        return np.diff(token_offsets) - 1
