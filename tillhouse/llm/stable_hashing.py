"""Locality-sensitive hashing (LSH) by Gaussian projections (Datar et al., 2004), with multi-probe (Lv et al., 2007).

The hash tables find near neighbours in Euclidean space. An extra coordinate maps all indexed vectors onto a sphere,
which reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.vectors import row_norms

_MAX_PROJECTIONS = 24
_BUCKET_WIDTHS = (1.5, 2.0, 3.0, 4.0)
_PROBE_OFFSETS = np.array([0, -1, 1])


@dataclass(frozen=True)
class StableHashing:
    """Multi-probe LSH in which a bucket is one slot of size ``width`` on each of a table's ``projections``.

    A query probes ``probes`` buckets per table. ``longest`` is the maximum norm of the indexed vectors.
    """

    longest: float
    tables: int
    projections: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    def lift_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
        scaled = vectors / self.longest
        return np.hstack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))]
        )

    @staticmethod
    def lift_queries(queries: np.ndarray) -> np.ndarray:
        """Map queries onto the unit sphere by normalizing them and appending a zero coordinate."""
        return np.pad(queries / row_norms(queries), ((0, 0), (0, 1)))

    def _positions(
        self, points: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's bucket id, its fractional offset in each slot, and each projection's bucket id stride."""
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((points.shape[1], self.projections))
        positions = points @ directions / self.width + rng.random(self.projections)
        origin, *strides = rng.integers(-(2**63), 2**63, self.projections + 1)
        slots = np.floor(positions)
        strides = np.array(strides, np.int64)
        return origin + slots.astype(np.int64) @ strides, positions - slots, strides

    def buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each lifted point. Different tables use different bucket ids."""
        return self._positions(points, table)[0]

    def probe_sequences(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets to probe for each lifted query, most likely first.

        The farther a query is from an adjacent slot, the less likely that slot is to contain a neighbour, so a
        perturbed bucket is ranked by the sum of squared distances to the boundaries it crosses. These sums never
        decrease, so pruning to the best ``probes`` after each projection still gives the exact result.
        """
        base_buckets, offsets, strides = self._positions(points, table)
        buckets = base_buckets[:, None]
        costs = np.zeros((len(points), 1))
        for offset, stride in zip(offsets.T, strides):
            boundary_costs = np.stack(
                [np.zeros_like(offset), offset**2, (1 - offset) ** 2], axis=1
            )
            costs = (boundary_costs[:, :, None] + costs[:, None, :]).reshape(
                len(points), -1
            )
            buckets = (
                (_PROBE_OFFSETS * stride)[None, :, None] + buckets[:, None, :]
            ).reshape(len(points), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            costs = np.take_along_axis(costs, best, 1)
            buckets = np.take_along_axis(buckets, best, 1)
        return buckets

    def _first_visits(
        self, queries: np.ndarray, query_idx: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return, per table and point, the 1-based rank of its query's first matching probe, or infinity if none."""
        ranks = []
        for table in range(self.tables):
            hits = (
                self.probe_sequences(queries, table)[query_idx]
                == self.buckets(points, table)[:, None]
            )
            ranks.append(np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf))
        return np.array(ranks)

    def tuned(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        num_rows: int,
        recall: float,
    ) -> StableHashing:
        """Return the cheapest configuration that reaches the target ``recall`` with at most ``self.probes`` probes.

        ``query_idx`` maps each true neighbour to its query. Cost is the probe count plus the expected candidate
        count among ``num_rows`` vectors, estimated from how often a query collides with other queries' neighbours.
        Falls back to a single bucket if no configuration reaches the target.
        """
        queries = self.lift_queries(queries)
        points = self.lift_rows(neighbours)
        distance = max(
            np.quantile(np.linalg.norm(queries[query_idx] - points, axis=1), 0.9), 1e-6
        )
        permuted_idx = np.random.default_rng(self.seed).permutation(query_idx)
        options = [(np.inf, replace(self, tables=1, projections=0, probes=1))]
        for width in _BUCKET_WIDTHS:
            for projections in range(2, _MAX_PROJECTIONS + 1, 2):
                trial = replace(
                    self, projections=projections, width=float(width * distance)
                )
                ranks = trial._first_visits(
                    queries,
                    np.append(query_idx, permuted_idx),
                    np.vstack([points, points]),
                )
                positive_ranks, negative_ranks = np.split(ranks, 2, axis=1)
                probes = np.quantile(
                    positive_ranks.min(axis=0), recall, method="higher"
                )
                if probes > self.probes:
                    break
                options.append(
                    (
                        probes + num_rows * np.mean(negative_ranks <= probes),
                        replace(trial, probes=int(probes)),
                    )
                )
        return min(options, key=lambda option: option[0])[1]
