"""Multi-pattern glob matching with the bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern uses one start bit plus one bit per character, and all patterns are packed into a single vector of 64-bit
words. A bit is set while the input read so far matches the corresponding pattern prefix, so one shift and two masks
advance every pattern by one character. Texts are processed in vectorised batches, with one column of words per text.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from hearthlog.llm.words import N_CODE_POINTS, code_points, lengths_to_offsets

_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\\.|.", re.DOTALL)
# Number of state words held in memory, which determines how many texts fit in a batch.
_STATE_WORDS = 2**16


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the string is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Matches entire strings against a list of glob patterns.

    `?` matches one character and `*` matches zero or more, both excluding slashes. `**` also matches slashes, and
    `\\` escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        char_masks = defaultdict(int, {"/": 0})
        start_mask = wildcard_mask = loop_mask = slash_loop_mask = 0
        bit, final_bits = 1, []
        for pattern in patterns:
            start_mask |= bit
            for token in _GLOB_TOKEN_PATTERN.findall(pattern):
                if token[0] == "*":
                    loop_mask |= bit
                    slash_loop_mask |= bit if len(token) > 1 else 0
                    continue
                bit <<= 1
                if token == "?":
                    wildcard_mask |= bit
                else:
                    char_masks[token[-1]] |= bit
            final_bits.append(bit.bit_length() - 1)
            # Start bits are in no character mask, so shifting cannot leak state into the next pattern.
            bit <<= 1

        self._n_words = bit.bit_length() // 64 + 1
        self._final_bits = np.array(final_bits, np.int64)
        self._starts, self._finals = self._pack([start_mask]), self._pack(
            [sum(1 << pos for pos in final_bits)]
        )
        # Character class 0 covers all characters that do not appear in any pattern.
        self._classes = np.zeros(N_CODE_POINTS, np.min_scalar_type(len(char_masks)))
        self._classes[code_points("".join(char_masks))] = np.arange(len(char_masks)) + 1
        self._enter = self._pack(
            [
                wildcard_mask,
                *(
                    mask | wildcard_mask * (char != "/")
                    for char, mask in char_masks.items()
                ),
            ]
        )
        self._stay = self._pack(
            [
                loop_mask,
                *(slash_loop_mask if char == "/" else loop_mask for char in char_masks),
            ]
        )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.empty(len(texts), np.int64)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = _STATE_WORDS // self._n_words + 1
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            matches[batch_indices] = self._first_accepted(
                self._run([texts[index] for index in batch_indices])
            )
        return matches

    def _run(self, texts_longest_first: list[str]) -> np.ndarray:
        char_classes = self._classes.take(code_points("".join(texts_longest_first)))
        offsets = lengths_to_offsets([len(text) for text in texts_longest_first])
        active_counts = np.searchsorted(
            -np.diff(offsets), -np.arange(len(texts_longest_first[0]))
        )
        states = np.repeat(self._starts, len(texts_longest_first), axis=1)
        for pos, n_active in enumerate(active_counts):
            current_classes = char_classes[offsets[:n_active] + pos]
            active_states = states[:, :n_active]
            shifted = active_states << 1
            shifted[1:] |= active_states[:-1] >> 63
            active_states &= self._stay.take(current_classes, axis=1)
            active_states |= shifted & self._enter.take(current_classes, axis=1)
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._finals
        word_indices = np.argmax(accepted != 0, axis=0)
        words = accepted[word_indices, np.arange(len(word_indices))]
        lowest_bits = 64 * word_indices + np.bitwise_count(~words & (words - 1))
        return np.where(words != 0, np.searchsorted(self._final_bits, lowest_bits), -1)

    def _pack(self, masks: Sequence[int]) -> np.ndarray:
        return np.stack(
            [
                np.frombuffer(mask.to_bytes(8 * self._n_words, "little"), "<u8")
                for mask in masks
            ],
            axis=1,
        )
