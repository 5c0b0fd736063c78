"""Find 64-bit fingerprints within a small Hamming distance using pivot-based filtering.

By the triangle inequality, two fingerprints at most ``d`` bits apart have distances to any
reference fingerprint (a *pivot*) that differ by at most ``d``. A pair is therefore pruned when its
distances to any pivot differ by more than ``d``.

That filter alone would still compare every pair, so the pivots are chosen such that the distances
also yield blocking keys. Pivots are grouped into *families*, whose members differ from each other
only in one block of bits. If two fingerprints match in that block, their distances to the whole
family differ by a constant: they have the same *signature*. A close pair differs in at most ``d``
blocks, so its signatures match in all other families and hash to a shared bucket (a *cell*).
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
PIVOTS_PER_FAMILY = 12

# Shuffling a fingerprint to one more cell costs about as much as comparing this many pairs.
_PAIRS_PER_SHUFFLED_ROW = 200
_BLOCK_ROWS = 64


def choose_family_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of pivot families with the lowest estimated cost.

    More families produce smaller but more numerous cells. Any count finds the same pairs.
    """

    def estimate_cost(num_families: int) -> float:
        cell_size = num_fingerprints / 2 ** (
            FINGERPRINT_BITS * (num_families - max_distance) / num_families
        )
        return math.comb(num_families, max_distance) * (
            _PAIRS_PER_SHUFFLED_ROW + cell_size
        )

    return min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)


def min_cell_size_to_refine(max_distance: int) -> int:
    """Return the cell size at which another set of pivots starts to reduce comparisons.

    Even the densest cell of ``n`` fingerprints varies in ``log2(n)`` bits. Adding ``d + 1``
    families replicates it ``d + 1`` times and shrinks each copy by a factor of
    ``n ** (1 / (d + 1))``.
    """
    return (max_distance + 1) ** (max_distance + 1)


class Pivots:
    """Reference fingerprints for a search within ``max_distance`` bits. Fingerprints are uint64.

    Each ``seed`` assigns bits to blocks differently, giving a different partitioning into cells.
    """

    def __init__(self, max_distance: int, num_families: int, seed: int = 0):
        if not 0 <= max_distance < num_families <= FINGERPRINT_BITS:
            raise ValueError(f"Need 0 <= max_distance < families <= {FINGERPRINT_BITS}")
        self.max_distance = max_distance
        rng = np.random.default_rng(seed)
        bits = np.uint64(1) << rng.permutation(FINGERPRINT_BITS).astype(np.uint64)
        masks = np.array(
            [[block.sum()] for block in np.array_split(bits, num_families)]
        )
        bases = rng.integers(
            2**FINGERPRINT_BITS, size=(num_families, 1), dtype=np.uint64
        )
        flips = rng.integers(
            2**FINGERPRINT_BITS, size=(num_families, PIVOTS_PER_FAMILY), dtype=np.uint64
        )
        self._pivots = bases ^ (flips & masks)
        self._multipliers = rng.integers(
            2**FINGERPRINT_BITS, size=(*flips.shape, 1), dtype=np.uint64
        )
        self._agreeing = np.array(
            list(combinations(range(num_families), num_families - max_distance))
        )

    def distance_table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances, with one row per pivot and one column per fingerprint."""
        return np.bitwise_count(self._pivots.reshape(-1, 1) ^ fingerprints).astype(
            np.int8
        )

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of cell ids per fingerprint. Close fingerprints share at least one cell."""
        distances = self.distance_table(fingerprints).reshape(
            *self._pivots.shape, len(fingerprints)
        )
        signatures = (distances - distances[:, :1] + FINGERPRINT_BITS).astype(np.uint64)
        signature_hashes = (signatures * self._multipliers).sum(axis=1)
        return signature_hashes[self._agreeing].sum(axis=1).view(np.int64).T

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``left`` and ``right`` indices of all close pairs, in bounded batches."""
        left_distances = self.distance_table(left)
        right_distances = self.distance_table(right)
        for start in range(0, len(left), _BLOCK_ROWS):
            left_batch = left_distances[:, start : start + _BLOCK_ROWS, None]
            lower_bounds = np.abs(left_batch - right_distances[:, None, :]).max(axis=0)
            rows, columns = np.nonzero(lower_bounds <= self.max_distance)
            rows += start
            is_match = (
                np.bitwise_count(left[rows] ^ right[columns]) <= self.max_distance
            )
            yield rows[is_match], columns[is_match]
