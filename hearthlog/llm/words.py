"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

NON_WHITESPACE = r"\S"
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

N_CODE_POINTS = 0x110000
# 2^64 divided by the golden ratio: the increment of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT_CHARS = 100_000
_WHITESPACE_PATTERN = regex.compile(r"\s")


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array, one per text. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.ListArray:
        """Convert the hashes to an Arrow list array matching Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each row's start offset, followed by the last row's end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each `n` in `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_casefolded_segments(
    texts: Sequence[str], alphabet: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate the texts and yield (character codes, text offsets) in segments that never split a word.

    Characters in `alphabet` map to a positive case-folded code and all others to zero. Each segment starts and ends
    with a zero. The offsets cover all texts, relative to the segment and clipped to its bounds.
    """
    joined_text = " ".join(["", *texts, ""])
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    start, last_index = 0, len(joined_text) - 1
    while start < last_index:
        stop = _WHITESPACE_PATTERN.search(
            joined_text, min(start + _SEGMENT_CHARS, last_index)
        ).start()
        yield _build_casefold_table(alphabet).take(
            code_points(joined_text[start : stop + 1])
        ), offsets.clip(start, stop) - start
        start = stop


def hash_words(texts: Sequence[str], alphabet: str) -> RaggedArray:
    """Compute a case-insensitive hash of each word, defined as a maximal run of characters from `alphabet`."""
    hashes = [np.empty(0, np.uint64)]
    offsets = np.zeros(len(texts) + 1, np.int64)
    for codes, text_offsets in iter_casefolded_segments(texts, alphabet):
        is_word_char = codes != 0
        word_starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1
        powers, inverse_powers = _compute_hash_powers(
            1 << max(len(codes), _SEGMENT_CHARS).bit_length()
        )
        hashes.append(
            mix64(
                np.add.reduceat(codes * powers[: len(codes)], word_starts)
                * inverse_powers[word_starts]
            )
        )
        offsets += np.searchsorted(word_starts, text_offsets)
    return RaggedArray(np.concatenate(hashes), offsets)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` consecutive words. Shorter texts yield one shingle, or none if they have no words."""
    lengths = words.lengths()
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded_hashes = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    n_windows = max(len(padded_hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded_hashes[offset : offset + n_windows]
        )
    counts = np.maximum(lengths + padding - width + 1, 0)
    shingle_starts = np.repeat(
        lengths_to_offsets(lengths + padding)[:-1], counts
    ) + ragged_arange(counts)
    return RaggedArray(mix64(window_hashes[shingle_starts]), lengths_to_offsets(counts))


@cache
def _build_casefold_table(alphabet: str) -> np.ndarray:
    all_chars = (
        np.arange(N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    codes = np.zeros(N_CODE_POINTS, np.uint32)
    for match in regex.finditer(f"{alphabet}+", all_chars):
        codes[match.start() : match.end()] = np.arange(*match.span()) + 1
    for upper_match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
        codes[upper_match.start()] = codes[ord(upper_match[0].lower()[0])]
    return codes


@lru_cache(maxsize=1)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    return np.cumprod(np.full(count, GOLDEN_GAMMA)), np.cumprod(np.full(count, inverse))
