"""Byte-level BPE pre-tokenization, compiled to a finite-state transducer and run as a parallel prefix scan.

Pre-tokenization splits a text into pieces: English contractions, runs of letters, digits or other symbols with one
leading space, and runs of whitespace. Tokens never cross a piece boundary.

Each chunk of text defines a map from the transducer's entry state to its exit state. Only a few dozen such maps are
possible, so each gets an id and composing two is a table lookup. An up-sweep composes chunks pairwise, and a down-sweep
propagates the states (Ladner and Fischer, 1980). This avoids a sequential dependency between characters.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from hearthlog.llm.words import N_CODE_POINTS, code_points, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Sentinel piece that terminates every text. This byte never occurs in UTF-8.
TEXT_END = b"\xff"
# Each distinct piece is looked up once per slice, so larger slices are more efficient.
PIECE_SLICE_BYTES = 2 * 1024 * 1024
# Approximate segment length for very long texts. Splitting where whitespace begins does not affect tokenization.
STRETCH_CHARS = 2 * PIECE_SLICE_BYTES
# The scan uses about 40 bytes per character, so each segment is scanned in parts of about this length.
SCAN_CHARS = 128 * 1024
_SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \n])")

# Vocabulary code point for each byte: printable bytes map to themselves, the rest to U+0100 and up, in order.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]

Symbol = IntEnum(
    "Symbol",
    "STANDALONE LETTER DIGIT SIGN SPACE BLANK APOSTROPHE S_T_M_D R_V E L",
    start=0,
)
State = IntEnum(
    "State",
    "BETWEEN LETTERS DIGITS SIGNS SPACE BLANK APOSTROPHE WANTS_E WANTS_L",
    start=0,
)

# Transition output flags: split before the current character, before the previous one, or both.
_CUT_HERE, _CUT_BEHIND = 1, 2
_UNCLASSIFIED = 255

# The characters of the contractions 's 't 'm 'd 're 've and 'll, and a piece's optional leading space.
_LITERAL_SYMBOLS = {
    "'": Symbol.APOSTROPHE,
    "stmd": Symbol.S_T_M_D,
    "rv": Symbol.R_V,
    "e": Symbol.E,
    "l": Symbol.L,
    " ": Symbol.SPACE,
}
_APOSTROPHE_TRANSITIONS = {
    Symbol.S_T_M_D: State.BETWEEN,
    Symbol.R_V: State.WANTS_E,
    Symbol.L: State.WANTS_L,
}
_EXPECTED_SYMBOLS = {State.WANTS_E: Symbol.E, State.WANTS_L: Symbol.L}
_RUN_STATES = {
    Symbol.DIGIT: State.DIGITS,
    Symbol.SIGN: State.SIGNS,
    Symbol.APOSTROPHE: State.SIGNS,
    Symbol.SPACE: State.SPACE,
    Symbol.BLANK: State.BLANK,
}


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate a plain byte-level BPE tokenizer's JSON (default: `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        *(config.get(step) for step in ("normalizer", "truncation", "padding")),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
        *(
            _SAFE_SPLIT_PATTERN.search(token["content"])
            for token in config["added_tokens"]
        ),
    ]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class PreTokenizer:
    """Splits texts into pieces. Each of the `special_tokens` always forms a separate piece."""

    def __init__(self, special_tokens: Sequence[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")
        self._symbols = np.full(N_CODE_POINTS, _UNCLASSIFIED, np.uint16)
        for characters, symbol in _LITERAL_SYMBOLS.items():
            self._symbols[code_points(characters)] = symbol

    def split(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """Yield the UTF-8 pieces of all texts in segments of bounded size, terminating each text with `TEXT_END`.

        Each segment is paired with the piece offsets of all texts, clipped to the segment's bounds.
        """
        text_ends = lengths_to_offsets([len(text) + 1 for text in texts])[1:] - 1
        n_completed = 0
        for segment, segment_text_ends in _iter_segments(
            "\0".join([*texts, ""]), text_ends, STRETCH_CHARS
        ):
            pieces, end_offsets = self._split_stretch(segment, segment_text_ends)
            padding = (n_completed + 1, len(text_ends) - n_completed - len(end_offsets))
            yield pieces, np.pad(end_offsets, padding, constant_values=(0, len(pieces)))
            n_completed += len(end_offsets)

    def _split_stretch(
        self, stream: str, text_ends: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pieces and the cumulative piece count up to and including each terminator in `text_ends`."""
        parts, end_offsets = zip(
            *(
                self._scan(*part)
                for part in _iter_segments(stream, text_ends, SCAN_CHARS)
            )
        )
        part_offsets = lengths_to_offsets([len(part) for part in parts])
        pieces = pa.concat_arrays(parts).dictionary_encode()
        return pieces, np.concatenate(
            [offsets + base for offsets, base in zip(end_offsets, part_offsets)]
        )

    def _scan(
        self, stream: str, text_ends: np.ndarray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        data = np.frombuffer(bytearray(stream, "utf-8"), np.uint8)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self._classify(code_points(stream))
        terminator_offsets = char_offsets[text_ends]
        symbols[text_ends], data[terminator_offsets] = Symbol.STANDALONE, ord(TEXT_END)
        if special_spans := [match.span() for match in self._special.finditer(stream)]:
            symbols[[start for start, _ in special_spans]] = Symbol.STANDALONE
            continuation_indices = [
                index
                for start, stop in special_spans
                for index in range(start + 1, stop)
            ]
            symbols = np.delete(symbols, continuation_indices)
            char_offsets = np.delete(char_offsets, continuation_indices)

        split_flags = _compile().cuts.take(
            symbols * len(State) + _compute_entry_states(symbols)
        )
        is_boundary = (split_flags & _CUT_HERE) != 0
        is_boundary[:-1] |= split_flags[1:] >= _CUT_BEHIND
        boundaries = np.append(char_offsets.compress(is_boundary), len(data))
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return pieces, np.searchsorted(boundaries, terminator_offsets) + 1

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        symbols = self._symbols.take(codes)
        new_codes = np.unique(codes[symbols == _UNCLASSIFIED])
        self._symbols[new_codes] = [
            _classify_character(chr(code)) for code in new_codes
        ]
        return self._symbols.take(codes) if len(new_codes) else symbols


def _iter_segments(
    stream: str, text_ends: np.ndarray, length: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield segments of about `length` characters, split at piece boundaries, each with its relative `text_ends`."""
    start = 0
    while start < len(stream):
        match = _SAFE_SPLIT_PATTERN.search(stream, start + length)
        stop = match.end() if match else len(stream)
        first, last = np.searchsorted(text_ends, [start, stop])
        yield stream[start:stop], text_ends[first:last] - start
        start = stop


def _classify_character(character: str) -> Symbol:
    # Unicode adds characters every year. Probe the tokenizers library so the classes match its Unicode version.
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, symbol in (
        ("a", Symbol.LETTER),
        ("1", Symbol.DIGIT),
        ("!", Symbol.SIGN),
    ):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return symbol
    return Symbol.BLANK


def _transition(state: State, symbol: Symbol) -> tuple[State, int]:
    if state in _EXPECTED_SYMBOLS:
        if symbol == _EXPECTED_SYMBOLS[state]:
            return State.BETWEEN, 0
        next_state, split_flags = _transition(State.LETTERS, symbol)
        return next_state, split_flags | _CUT_BEHIND
    if symbol == Symbol.STANDALONE:
        return State.BETWEEN, _CUT_HERE
    if state == State.APOSTROPHE:
        return (
            (_APOSTROPHE_TRANSITIONS[symbol], 0)
            if symbol in _APOSTROPHE_TRANSITIONS
            else _transition(State.SIGNS, symbol)
        )
    run_state = _RUN_STATES.get(symbol, State.LETTERS)
    if state == run_state or {state, run_state} == {State.SPACE, State.BLANK}:
        return run_state, 0
    # Split off the last character of a whitespace run: a space joins the next piece, anything else is its own piece.
    if state == State.SPACE:
        return run_state, _CUT_BEHIND
    new_piece_state = State.APOSTROPHE if symbol == Symbol.APOSTROPHE else run_state
    return new_piece_state, _CUT_HERE | (_CUT_BEHIND if state == State.BLANK else 0)


class _TransitionTables(NamedTuple):
    """Lookup tables for split flags by (symbol, state), exit state by (map, state), and the composition of two maps."""

    cuts: np.ndarray
    exits: np.ndarray
    composed: np.ndarray


@cache
def _compile() -> _TransitionTables:
    """Build the tables by closing the per-symbol state maps under composition. A symbol's map id is its enum value."""

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    maps = [
        tuple(_transition(state, symbol)[0] for state in State) for symbol in Symbol
    ]
    for state_map in maps:
        maps.extend(
            {
                compose(state_map, symbol_map) for symbol_map in maps[: len(Symbol)]
            }.difference(maps)
        )
    return _TransitionTables(
        np.array(
            [[_transition(state, symbol)[1] for state in State] for symbol in Symbol],
            np.uint8,
        ),
        np.array(maps, np.uint8),
        np.array(
            [[maps.index(compose(first, second)) for second in maps] for first in maps],
            np.uint16,
        ),
    )


def _compute_entry_states(map_ids: np.ndarray) -> np.ndarray:
    """Return the transducer's entry state for each chunk, given the ids of the chunks' state maps."""
    states = np.full(len(map_ids), State.BETWEEN, np.uint8)
    if len(map_ids) > 1:
        tables, n_pairs = _compile(), len(map_ids) // 2
        left = map_ids[: 2 * n_pairs : 2]
        right = map_ids[1::2]
        pair_map_ids = tables.composed.take(left * len(tables.composed) + right)
        pair_entry_states = _compute_entry_states(
            np.append(pair_map_ids, map_ids[2 * n_pairs :])
        )
        states[::2] = pair_entry_states
        states[1::2] = tables.exits.take(
            left * len(State) + pair_entry_states[:n_pairs]
        )
    return states
