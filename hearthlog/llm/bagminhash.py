"""BagMinHash (Ertl, 2018): signatures whose slots match with probability equal to the weighted Jaccard similarity.

Weights are discretised into unit levels. Each (element, level) pair has an independent Poisson process whose points are
assigned to random slots. Each slot keeps the earliest point among the levels covered by the bag's weights. Two bags
match on a slot if and only if the earliest point of their union comes from a level that both cover.

Levels are grouped hierarchically to keep high-weight elements cheap: each octave (1, 2, 3-4, 5-8, ...) runs as a single
superposed process, and a point is assigned to a level within its octave by random bisection. A process stops once its
time exceeds every slot's minimum, so a bag of n elements needs about n + m log m points for m slots rather than n * m.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hearthlog.llm.words import GOLDEN_GAMMA, RaggedArray, ragged_arange, mix64


class Bags(NamedTuple):
    """A batch of multisets, stored as each bag's distinct elements and their counts."""

    elements: RaggedArray
    weights: np.ndarray

    @classmethod
    def of(cls, items: RaggedArray) -> "Bags":
        sorted_values = items.values.copy()
        for start, stop in pairwise(items.offsets.tolist()):
            sorted_values[start:stop].sort()
        is_boundary = np.zeros(len(sorted_values) + 1, bool)
        is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_boundary[items.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            RaggedArray(
                sorted_values[boundaries[:-1]],
                np.searchsorted(boundaries, items.offsets),
            ),
            np.diff(boundaries),
        )

    def units(self) -> np.ndarray:
        """Return one hash per (element, level) pair. The number two bags share is their multiset intersection size."""
        return (
            np.repeat(self.elements.values, self.weights)
            + ragged_arange(self.weights).astype(np.uint64) * GOLDEN_GAMMA
        )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return `n_slots` hashes per bag, each identifying the earliest point in its slot. Empty bags get all zeros."""
    n_bags = len(bags.elements.lengths())
    n_octaves = np.frexp(bags.weights - 1)[1] + 1
    octave = ragged_arange(n_octaves)
    levels_below = (1 << octave) >> 1
    n_levels = np.maximum(levels_below, 1)
    levels_covered = np.repeat(bags.weights, n_octaves) - levels_below
    bag_idx = np.repeat(
        np.repeat(np.arange(n_bags), bags.elements.lengths()), n_octaves
    )
    seed = mix64(np.repeat(bags.elements.values, n_octaves) + octave.astype(np.uint64))
    last_arrival = np.zeros(len(seed))

    min_times = np.full(n_bags * n_slots, np.inf)
    signatures = np.zeros(n_bags * n_slots, np.uint64)
    n_drawn = 0
    while len(seed):
        # Small bags need many points from few processes, so the number of draws grows with each iteration.
        draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        n_drawn += len(draw_indices)
        points = mix64(seed + draw_indices[:, None] * GOLDEN_GAMMA)
        times = np.log(((points >> 32).view(np.int64) + 0.5) * 2.0**-32) / -n_levels
        for row in times:
            row += last_arrival
            last_arrival = row.copy()
        partial_idx = np.flatnonzero(levels_covered < n_levels)
        level = mix64(points[:, partial_idx]).view(np.int64) & (
            n_levels[partial_idx] - 1
        )
        times[:, partial_idx] = np.where(
            level < levels_covered[partial_idx], times[:, partial_idx], np.inf
        )

        slots = (
            bag_idx * n_slots + ((points & 0xFFFFFFFF) * n_slots >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_idx = np.flatnonzero(times.ravel() == min_times[slots])
        signatures[slots[min_idx]] = points.ravel()[min_idx]

        active_idx = np.flatnonzero(
            last_arrival < min_times.reshape(n_bags, n_slots).max(axis=1)[bag_idx]
        )
        bag_idx, seed, last_arrival, n_levels, levels_covered = (
            array[active_idx]
            for array in (bag_idx, seed, last_arrival, n_levels, levels_covered)
        )
    return signatures.reshape(n_bags, n_slots)
