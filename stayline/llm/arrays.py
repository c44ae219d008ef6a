"""Utilities for ragged arrays stored as flat values and ``offsets``; row i spans ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> np.uint64(30)
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one more integer into each hash."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the window of ``width`` values at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = combine_hashes(hashes, values[starts + position])
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_row_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start index of every window of ``width`` values that fits within one row."""
    row_indices, positions = expand_row_positions(
        np.maximum(np.diff(offsets) - width + 1, 0)
    )
    return row_indices, offsets[row_indices] + positions


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def as_lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Build an Arrow list array from values that are sorted by row index."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(np.int32),
        values,
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of each row as an Arrow binary array, without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_binary(array: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array without nulls; the inverse of ``as_binary``."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
