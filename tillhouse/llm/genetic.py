"""The grouping genetic algorithm for bin packing (Falkenauer, 1996), for one island of an island model.

A *packing* maps each item to its bin index. Genes are whole bins rather than items: a child inherits full
bins unchanged, and only the displaced items are repacked.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 12
_DISSOLVED_BINS = 4


@dataclass(frozen=True)
class Island:
    """One island's item ``lengths``, bin ``capacity`` and random number generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that prefers fewer bins, then uneven fills, since a nearly empty bin is easier to eliminate."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def founder(self, noise_scale: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, sorting on lengths perturbed by relative Gaussian noise."""
        noisy_lengths = self.lengths * (
            1 + noise_scale * self.random.standard_normal(len(self.lengths))
        )
        return self._best_fit(
            np.full(len(self.lengths), _UNPLACED),
            np.argsort(-noisy_lengths, kind="stable"),
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that share their items, and repack displaced items."""
        receiver_fills = self.fills(receiver)
        donor_fills = self.fills(donor)
        # A donor bin scores highest when its items are in much emptier bins in the receiver.
        gains = np.bincount(
            donor, self.lengths * (donor_fills[donor] - receiver_fills[receiver])
        )
        scores = (
            (1 + np.maximum(gains, 0))
            * (donor_fills >= np.median(donor_fills))
            * self.random.random(len(gains))
        )
        is_injected = self._marks(
            np.argsort(-scores)[: self.random.integers(_INJECTED_BINS) + 1], len(gains)
        )[donor]

        child = np.where(
            self._marks(receiver[is_injected], len(receiver_fills))[receiver],
            _UNPLACED,
            receiver,
        )
        child[is_injected] = len(receiver_fills) + donor[is_injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, biased towards emptier ones, and repack their items."""
        free_space = self.capacity - self.fills(packing)
        removed_bins = np.argsort(-free_space * self.random.random(len(free_space)))[
            :_DISSOLVED_BINS
        ]
        return self._repair(
            np.where(
                self._marks(removed_bins, len(free_space))[packing], _UNPLACED, packing
            )
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the top packings, best first. Stop early at the bin lower bound."""
        min_bins = max(
            -(-int(self.lengths.sum()) // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            best_costs = sorted(population)[:population_size]
            if best_costs[0][0] <= min_bins:
                break
            population = {cost: population[cost] for cost in best_costs}
            parents = [
                population[best_costs[rank]]
                for rank in sorted(self.random.permutation(len(best_costs))[:2])
            ]
            child = self.crossover(parents[0], parents[-1])
            # If the child is worse than the fitter parent, discard it and mutate that parent instead.
            child = self.mutate(min(child, parents[0], key=self.cost))
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[:population_size]]

    @staticmethod
    def _marks(indices: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(indices, minlength=size) > 0

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items in for shorter ones where that fills a bin better, then place the rest by best fit."""
        free_space = np.append(self.capacity - self.fills(packing), 0)
        swappable = np.flatnonzero(free_space[packing] > 0)
        lengths = self.lengths[swappable]
        bins = packing[swappable]
        slot_sizes = lengths + free_space[bins]
        for item in np.flatnonzero(packing == _UNPLACED).tolist():
            length = self.lengths[item]
            candidates = np.flatnonzero((lengths < length) & (slot_sizes >= length))
            if len(candidates):
                best = candidates[
                    np.argmin(
                        slot_sizes[candidates] * self.capacity + lengths[candidates]
                    )
                ]
                packing[item], packing[swappable[best]] = bins[best], _UNPLACED
                gain, swappable[best], lengths[best] = (
                    length - lengths[best],
                    item,
                    length,
                )
                slot_sizes[bins == bins[best]] -= gain
                slot_sizes[best] += gain
        displaced = np.flatnonzero(packing == _UNPLACED)
        return self._best_fit(
            packing, displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place each item in the tightest bin that fits, or in a new bin if none does, then renumber the bins."""
        fills = self.fills(packing)
        min_length = self.lengths[items].min(initial=self.capacity)
        usable = np.flatnonzero((fills > 0) & (fills + min_length <= self.capacity))
        open_bins = sorted(
            zip((self.capacity - fills[usable]).tolist(), usable.tolist())
        )
        next_bin_id = len(fills)
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing[items] = assignments
        return np.cumsum(self._marks(packing, next_bin_id))[packing] - 1
