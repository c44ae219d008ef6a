"""Build weighted sets of word shingles and compute their exact Jaccard similarity within a bounded-size tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stayline.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    expand_row_positions,
    factorize,
    offsets_to_row_indices,
    window_hashes,
    sliding_windows,
)
from stayline.llm.texts import ALPHANUMERIC, split_words

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


def weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each text's distinct shingles, ordered by row index.

    Words are lower-cased and stripped of ASCII punctuation. Fewer than ``shingle_size`` words form one shingle.
    """
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_counts = np.diff(words.bounds)
    offsets = sizes_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    row_indices, positions = expand_row_positions(word_counts)
    padded_hashes[offsets[row_indices] + positions] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
    )[words.ids]

    row_indices, starts = sliding_windows(offsets, shingle_size)
    shingles = window_hashes(padded_hashes, starts, shingle_size)
    _, codes = factorize(combine_hashes(shingles, row_indices))
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return row_indices[is_first], shingles[is_first], np.bincount(codes)


def hash_shingle_occurrences(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each numbered shingle occurrence, so set Jaccard equals weighted Jaccard."""
    row_indices, shingles, counts = weighted_shingles(texts, shingle_size)
    shingle_indices, occurrence_numbers = expand_row_positions(counts)
    return row_indices[shingle_indices], combine_hashes(
        shingles[shingle_indices], occurrence_numbers
    ).view(np.int64)


def find_exclusive_owners(
    shingles: np.ndarray, owners: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct shingles and their owners. The owner is null if a shingle occurs more than once."""
    distinct, codes = factorize(shingles)
    indices = np.empty(len(distinct), np.int64)
    indices[codes] = np.arange(len(codes))
    return distinct, owners.take(pa.array(indices, mask=np.bincount(codes) > 1))


def merge_similar_clusters(
    shingle_sets: pa.Array, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge clusters linked by a similar pair of non-empty sets, and return the minimum label of each set's cluster.

    Each set in turn is compared with all others, starting from the smallest cluster. The loop exits once all
    unprocessed sets belong to one cluster, which happens almost immediately for a group of near duplicates.
    """
    sizes = shingle_sets.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    distinct, codes = factorize(shingle_sets.flatten().to_numpy())
    is_shared = np.bincount(codes)[codes] > 1
    shared_codes = codes[is_shared]
    owners = offsets_to_row_indices(offsets)[is_shared]
    labels, pending = labels.copy(), np.arange(len(labels))
    while True:
        _, first_indices, counts = np.unique(
            labels[pending], return_index=True, return_counts=True
        )
        if len(counts) < 2:
            return labels
        probe = pending[first_indices[counts.argmin()]]
        in_probe = np.zeros(len(distinct), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        intersection_sizes = np.bincount(
            owners[in_probe[shared_codes]], minlength=len(sizes)
        )
        is_similar = intersection_sizes + FLOAT_TOLERANCE >= threshold * (
            sizes + sizes[probe] - intersection_sizes
        )
        labels_to_merge = np.append(labels[is_similar], labels[probe])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        pending = pending[pending != probe]
