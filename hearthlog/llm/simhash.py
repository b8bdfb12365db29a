"""Sliding-window SimHash fingerprints (Charikar, 2002) and an index for exact Hamming radius search."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from hearthlog.llm.words import ragged_arange

# Bit offsets that split a 64-bit fingerprint into blocks.
_BLOCK_EDGES = (0, 21, 42, 64)
# Bounds search memory even when thousands of fingerprints are similar, as happens with templated items.
_PAIR_BATCH_SIZE = 2**20


class WindowHasher:
    """Per-bit prefix sums over feature hashes. A window's bit counts are the difference of two prefix sums."""

    def __init__(self, features: np.ndarray, max_width: int):
        # Several counters are packed into each 64-bit word. Carries between them cancel out on subtraction.
        self._tally_type = np.min_scalar_type(max_width)
        bits = np.unpackbits(
            np.append(np.uint64(0), features).view(np.uint8), bitorder="little"
        )
        words = (
            bits.astype(self._tally_type, copy=False)
            .view(np.uint64)
            .reshape(len(features) + 1, -1)
        )
        self._running = np.cumsum(words, axis=0)

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of every window of `width` features."""
        bit_counts = (self._running[width:] - self._running[:-width]).view(
            self._tally_type
        )
        return np.packbits(bit_counts.ravel() > width // 2, bitorder="little").view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012).

    If two fingerprints are within the radius, at least one of their three blocks differs by at most `radius // 3` bits.
    Each fingerprint is indexed under all such block variants, so a search takes three lookups with no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        block_radius = radius // (len(_BLOCK_EDGES) - 1)
        self._blocks = [
            _BlockIndex(fingerprints, low, high - low, block_radius)
            for low, high in pairwise(_BLOCK_EDGES)
        ]

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) for all pairs within the radius.

        Results are not deduplicated: a pair can appear up to three times, once per block.
        """
        for block in self._blocks:
            for query_indices, candidate_indices in block.search(queries):
                is_match = (
                    np.bitwise_count(
                        queries[query_indices] ^ self._fingerprints[candidate_indices]
                    )
                    <= self._radius
                )
                if is_match.any():
                    yield query_indices[is_match], candidate_indices[is_match]


class _BlockIndex:
    def __init__(self, fingerprints: np.ndarray, shift: int, n_bits: int, radius: int):
        self._shift, self._mask = shift, 2**n_bits - 1
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n in range(radius + 1)
            for bits in combinations(range(n_bits), n)
        ]
        variants = (self._values(fingerprints)[:, None] ^ np.array(flip_masks)).ravel()
        order = np.argsort(variants)
        self._owners = (order // len(flip_masks)).astype(np.int32)
        self._keys, self._starts, self._sizes = np.unique(
            variants[order], return_index=True, return_counts=True
        )
        self._is_filed = np.zeros(2**n_bits, bool)
        self._is_filed[self._keys] = True
        self._queries_at_once = _PAIR_BATCH_SIZE // self._sizes.max() + 1

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        block_values = self._values(queries)
        hits = np.flatnonzero(self._is_filed.take(block_values))
        for start in range(0, len(hits), self._queries_at_once):
            query_indices = hits[start : start + self._queries_at_once]
            buckets = np.searchsorted(self._keys, block_values[query_indices])
            sizes = self._sizes[buckets]
            yield np.repeat(query_indices, sizes), self._owners[
                np.repeat(self._starts[buckets], sizes) + ragged_arange(sizes)
            ]

    def _values(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.int64) >> self._shift & self._mask
