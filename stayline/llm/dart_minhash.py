"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the positive weight-rank quadrant.
A dart hits a set if its weight is below that element's weight in the set. Each dart maps to one signature
coordinate, which keeps the hit with the minimum rank. Two sets then agree in a coordinate with probability equal
to their weighted Jaccard similarity, at a cost of about n + k log k steps for n elements and k coordinates.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from stayline.llm.arrays import combine_hashes, expand_row_positions, mix64

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(14)]) * 2.0**64
).astype(np.uint64)


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    n_hashes: int,
) -> np.ndarray:
    """Return the ``(n_sets, n_hashes)`` matrix of minimum dart ranks.

    A rank identifies its dart. The signature of an empty set is infinite in every coordinate.

    Args:
        set_ids: the index of the set that each element belongs to.
        elements: 64-bit hashes, distinct within a set.
        weights: positive numbers; the algorithm is fastest when they are close to 1.
    """
    total_weights = np.bincount(set_ids, weights, n_sets)
    signatures = np.full((n_sets, n_hashes), np.inf)
    expected_hits = n_hashes * (math.log(n_hashes) + 3)
    while len(set_ids):
        for element_idx, ranks, dart_hashes in _generate_darts(
            elements, weights, expected_hits / total_weights[set_ids]
        ):
            coordinate = (dart_hashes % np.uint64(n_hashes)).astype(np.int64)
            np.minimum.at(
                signatures.ravel(), set_ids[element_idx] * n_hashes + coordinate, ranks
            )
        is_incomplete = np.isinf(signatures).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        expected_hits *= 2
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per region, the element index, rank and hash of each dart below its element's weight and rank limit.

    Regions double in size along both axes, and each is a grid of unit-area cells.
    """
    for weight_level, candidates in _iter_levels(weights, np.arange(len(elements))):
        for rank_level, active in _iter_levels(rank_limits, candidates):
            n_cols, n_rows = 2**rank_level, 2**weight_level
            min_weight = n_rows - 1
            min_rank = n_cols - 1
            cell_width = n_rows / n_cols
            cell_height = n_cols / n_rows
            col_counts = np.minimum(
                np.ceil((weights[active] - min_weight) / cell_width), n_cols
            ).astype(np.int64)
            row_counts = np.minimum(
                np.ceil((rank_limits[active] - min_rank) / cell_height), n_rows
            ).astype(np.int64)
            active_idx, position = expand_row_positions(col_counts * row_counts)
            row, col = np.divmod(position, col_counts[active_idx])
            region_hashes = combine_hashes(
                elements[active], weight_level * 64 + rank_level
            )
            cell_hashes = combine_hashes(region_hashes[active_idx], row * n_cols + col)

            cell_idx, position = expand_row_positions(
                _POISSON_CDF.searchsorted(cell_hashes)
            )
            rank_hashes = combine_hashes(cell_hashes[cell_idx], position)
            element_idx = active[active_idx[cell_idx]]
            dart_hashes = mix64(rank_hashes)
            ranks = (
                min_rank + (row[cell_idx] + _hash_to_uniform(rank_hashes)) * cell_height
            )
            below_weight = (
                min_weight
                + (col[cell_idx] + _hash_to_uniform(dart_hashes)) * cell_width
                < weights[element_idx]
            )
            is_hit = below_weight & (ranks < rank_limits[element_idx])
            yield element_idx[is_hit], ranks[is_hit], dart_hashes[is_hit]


def _iter_levels(
    limits: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region level along one axis, with the element indices whose limit exceeds its lower bound."""
    for level in count():
        indices = indices[limits[indices] > 2**level - 1]
        if not len(indices):
            return
        yield level, indices


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).astype(np.int64) * 2.0**-53
