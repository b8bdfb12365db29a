"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): an ID sequence stored as bit planes with rank and select.

Plane 0 holds the most significant bit of every ID. The IDs are then stably sorted by that bit, plane 1 holds their next
bit, and so on. The planes use as many bits as the original IDs and support access, rank and select queries in one step
per plane.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from hearthlog.llm.words import lengths_to_offsets

# Sort this many IDs at a time so the working set fits in the CPU cache.
_BLOCK_BITS = 2**15


class BitPlane:
    """A bit vector in little-endian 64-bit words, with a lazily built rank index of the set bits before each word."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size

    def sort_order(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the stable sort permutation for these bits as (source block, indices in block, target slice)."""
        packed = np.frombuffer(self.packed, np.uint8)
        target_offsets = [0, self.n_zeros]
        for start in range(0, self.size, _BLOCK_BITS):
            bits = np.unpackbits(
                packed[start // 8 :],
                count=min(_BLOCK_BITS, self.size - start),
                bitorder="little",
            )
            for bit, target_start in enumerate(target_offsets):
                indices = np.flatnonzero(bits == bit)
                target_offsets[bit] += len(indices)
                yield slice(start, start + _BLOCK_BITS), indices, slice(
                    target_start, target_offsets[bit]
                )

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(self.packed.ljust((self.size // 64 + 1) * 8, b"\0"), "<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def n_zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & masks
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = np.unpackbits(
            self._words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        running_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word_indices + np.argmax(
            running_counts > (ranks - prefix_counts[word_indices])[:, None], axis=1
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, following the zero or one branch given by `bits`."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletMatrix:
    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.size = planes[0].size

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        sorted_ids = np.empty_like(ids)
        for shift in reversed(range(max_id.bit_length())):
            planes.append(
                BitPlane(
                    np.packbits((ids & (1 << shift)) != 0, bitorder="little").tobytes(),
                    len(ids),
                )
            )
            for block, indices, target in planes[-1].sort_order():
                sorted_ids[target] = ids[block].take(indices)
            ids, sorted_ids = sorted_ids, ids
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, last plane first. Much faster than a full `access`."""
        decoded, buffer = np.zeros(
            (2, self.size), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            decoded[plane.n_zeros :] |= 1 << shift
            for block, indices, target in plane.sort_order():
                buffer[block][indices] = decoded[target]
            buffer, decoded = decoded, buffer
        return decoded

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def rank(self, ids: np.ndarray, stop: int) -> np.ndarray:
        """Count the occurrences of each ID before position `stop`."""
        starts, ends = self._final_range(ids, stop)
        return ends - starts

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `token_id` for each zero-based k in `ranks`. All must exist."""
        positions = self._final_range(np.array([token_id]), 0)[0] + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _final_range(self, ids: np.ndarray, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the contiguous range that each ID's occurrences before `stop` occupy after the final sort."""
        starts = np.zeros(len(ids), np.int64)
        ends = np.where(ids >> len(self.planes) == 0, stop, 0)
        for level, plane in enumerate(self.planes, 1):
            bits = ids >> (len(self.planes) - level) & 1
            starts = plane.descend(starts, bits)
            ends = plane.descend(ends, bits)
        return starts, ends
