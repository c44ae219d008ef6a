"""Multi-pattern search for equal-length patterns in a stream of word ids (Wu and Manber, 1994)."""

from dataclasses import dataclass

import numpy as np

from stayline.llm.arrays import expand_row_positions, window_hashes

BLOCK_WORDS = 3
SLOTS_PER_PATTERN = 8
# The stream is split into lanes whose cursors all advance in one vectorised step.
LANE_WORDS = 128
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class PatternTable:
    """An index of distinct patterns, each a slice of ``width`` words of ``source`` at an offset in ``starts``.

    ``shifts`` maps a block's hash to the distance that a window ending in it can advance without skipping a match.
    Patterns are sorted by ``keys``: the suffix block's hash, which defines the bucket, then the prefix block's hash.
    """

    source: np.ndarray
    starts: np.ndarray
    width: int
    shifts: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(
        cls, source: np.ndarray, starts: np.ndarray, width: int
    ) -> tuple["PatternTable", np.ndarray]:
        """Return a table of the deduplicated patterns and the index of each input pattern in it."""
        keys = _suffix_prefix_keys(source, starts, width)
        order = np.lexsort([window_hashes(source, starts, width), keys])
        is_new = np.append(
            True,
            ~_windows_equal(
                source, starts[order[1:]], source, starts[order[:-1]], width
            ),
        )
        pattern_ids = np.empty(len(starts), np.int64)
        pattern_ids[order] = np.cumsum(is_new) - 1
        distinct = order[is_new]

        block_size = _block(width)
        shifts = np.full(
            SLOTS_PER_PATTERN * (len(distinct) + width),
            min(width - block_size + 1, 255),
            np.uint8,
        )
        for shift in reversed(range(shifts[0])):
            shifts[
                _hash_slots(
                    source, starts[distinct] + width - shift, block_size, len(shifts)
                )
            ] = shift
        return cls(source, starts[distinct], width, shifts, keys[distinct]), pattern_ids

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        positions = self._stops(words) - self.width
        keys = _suffix_prefix_keys(words, positions, self.width)
        key_starts = self.keys.searchsorted(keys)
        window_idx, key_offsets = expand_row_positions(
            self.keys.searchsorted(keys, "right") - key_starts
        )
        positions = positions[window_idx]
        pattern_ids = key_starts[window_idx] + key_offsets
        is_match = _windows_equal(
            words, positions, self.source, self.starts[pattern_ids], self.width
        )
        return positions[is_match], pattern_ids[is_match]

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end offsets of the candidate windows that the shift table cannot rule out."""
        ends = np.arange(self.width, len(words) + 1, LANE_WORDS)
        limits = np.minimum(ends + LANE_WORDS, len(words) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[
                _hash_slots(words, ends, _block(self.width), len(self.shifts))
            ]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)


def _block(width: int) -> int:
    return min(BLOCK_WORDS, (width + 1) // 2)


def _hash_slots(
    words: np.ndarray, ends: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    return window_hashes(words, ends - block_size, block_size) % np.uint64(n_slots)


def _suffix_prefix_keys(
    words: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    block_size = _block(width)
    return (
        window_hashes(words, starts + width - block_size, block_size) << _HALF_BITS
        | window_hashes(words, starts, block_size) >> _HALF_BITS
    )


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    return np.logical_and.reduce(
        [left[left_starts + i] == right[right_starts + i] for i in range(width)]
    )
