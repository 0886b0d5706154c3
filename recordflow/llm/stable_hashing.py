"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections.

The hash functions are from Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004),
and the probing sequence from Lv et al., "Multi-Probe LSH" (2007).
"""

import heapq

import numpy as np


def perturbations(num_hashes: int, count: int) -> np.ndarray:
    """Return the top ``count`` perturbation sets as rows of 0 and 1, most likely first.

    Each set marks the slot boundaries a neighbour has crossed. Boundaries are indexed from nearest to farthest, so
    ``j`` and ``2 * num_hashes - 1 - j`` bound the same slot. A set's probability decreases with the sum of its expected
    squared distances. The first set is empty.
    """
    ranks = np.arange(1, num_hashes + 1)
    squared_distances = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = np.concatenate(
        [squared_distances, (1 - ranks / (num_hashes + 1) + squared_distances)[::-1]]
    ).tolist()
    selected = [()]
    heap = [(costs[0], (0,))] if num_hashes else []
    while heap and len(selected) < count:
        cost, boundaries = heapq.heappop(heap)
        last = boundaries[-1]
        is_valid = len(costs) - 1 - last not in boundaries
        if is_valid:
            selected.append(boundaries)
        if last + 1 < len(costs):
            heapq.heappush(
                heap,
                (cost - costs[last] + costs[last + 1], (*boundaries[:-1], last + 1)),
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    masks = np.zeros((len(selected), len(costs)), np.int64)
    for row, boundaries in zip(masks, selected):
        row[list(boundaries)] = 1
    return masks


class PStableLSHTables:
    """LSH tables that bucket vectors by quantising ``num_hashes`` random projections into slots of size ``width``.

    A bucket key is a random linear function of its slots, so crossing a slot boundary changes it by a known delta.
    """

    def __init__(
        self,
        dimension: int,
        num_tables: int,
        num_hashes: int,
        width: float,
        probes: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._lines = rng.normal(size=(num_tables, dimension, num_hashes)) / width
        self._shifts = rng.random((num_tables, 1, num_hashes))
        self._steps = rng.integers(1 << 62, size=(num_tables, 1, num_hashes))
        self._crossed = perturbations(num_hashes, probes)
        self.tables = num_tables

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys of ``vectors``, indexed by table and vector."""
        return (
            np.floor(vectors @ self._lines + self._shifts).astype(np.int64)
            * self._steps
        ).sum(axis=2)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per table and vector, by decreasing probability of containing a neighbour."""
        slot_offsets = (vectors @ self._lines + self._shifts) % 1
        nearest_first = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=2), axis=2
        )
        deltas = np.take_along_axis(
            np.concatenate([-self._steps, self._steps], axis=2), nearest_first, axis=2
        )
        return self.buckets(vectors)[:, :, None] + deltas @ self._crossed.T

    def recall(self, queries: np.ndarray, neighbours: np.ndarray) -> float:
        """Return the fraction of ``queries`` that probe a bucket containing the corresponding row of ``neighbours``."""
        return (
            (self.probes(queries) == self.buckets(neighbours)[:, :, None])
            .any(axis=(0, 2))
            .mean()
        )
