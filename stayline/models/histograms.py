"""NumPy kernels for histogram-based gradient boosting with second-order splits (Chen and Guestrin, 2016).

Each feature is discretised into at most 32 bins, and a *cell* is the flat histogram index ``32 * feature + bin``.
A node's split is stored as the last cell that goes to its left (low) child. Nodes within a level are numbered so
that the children of ``n`` are ``2n`` and ``2n + 1``, which lets the trees of several models grow in one batch.

A row's gradient and Hessian are the real and imaginary parts of one complex number, so both are summed in one
pass. They are multiples of 2^-20, which makes their sums exact: the trees do not depend on row order or on how a
client was sharded. A club's sums are small enough to be *packed*: as fixed-point values in units of 2^-20, they
fit the two halves of one 64-bit integer, which gives the same trees with half the memory.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from stayline.schemas import FEATURES

BINS = 32
CELLS = BINS * len(FEATURES)
NO_SPLIT = CELLS - 1
SIGNIFICANT_BITS = 9
PACKED_ROW_DTYPE = np.dtype("<u8")

LEAF_PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0
MIN_GAIN = 1e-6
_FIXED_POINT_SCALE = 2.0**20
_PACKED, _HALF = np.dtype("<i8"), np.dtype("<i4")
# Batch size for scoring splits, small enough for the nodes' arrays to stay in the CPU cache.
_NODES_PER_STEP = 192

# For each split, a packed row holding the highest cell of each feature that goes to the left child.
_LAST_LOW = np.full((CELLS, len(FEATURES)), NO_SPLIT, np.uint8)
_LAST_LOW[np.arange(CELLS), np.arange(CELLS) // BINS] = np.arange(CELLS)
_LAST_LOW = _LAST_LOW.view(PACKED_ROW_DTYPE).ravel()

Sweep = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def quantize(values: np.ndarray) -> np.ndarray:
    """Round down to nine significant bits to bound a feature's cardinality."""
    mantissas, exponents = np.frexp(values)
    return np.ldexp(
        np.floor(mantissas * 2**SIGNIFICANT_BITS), exponents - SIGNIFICANT_BITS
    )


def bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return upper bin edges for sorted distinct values: one bin per value if they fit, otherwise quantile bins."""
    bins = (
        np.arange(len(values))
        if len(values) <= BINS
        else (np.cumsum(counts) - counts) * BINS // counts.sum()
    )
    edges = values[1:][np.diff(bins) > 0]
    return np.append(edges, np.full(BINS - len(edges), np.inf))


def to_cells(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin each row and pack its eight cells, one byte per feature, into a word for fast indexing and comparison."""
    per_feature = enumerate(zip(np.reshape(edges, (-1, BINS)), values.T))
    cells = [
        BINS * i + upper_edges.searchsorted(column, "right")
        for i, (upper_edges, column) in per_feature
    ]
    return (
        np.column_stack(cells)
        .astype(np.uint8, order="C")
        .view(PACKED_ROW_DTYPE)
        .ravel()
    )


def prior_margin(
    churners: ArrayLike, non_churners: ArrayLike, churner_weight: ArrayLike
) -> np.ndarray:
    """Return the initial log-odds for boosting, smoothed with a pseudocount of 0.5."""
    return np.log((churner_weight * churners + 0.5) / (non_churners + 0.5))


def can_pack(churners: int, non_churners: int, churner_weight: float) -> bool:
    """Return whether all gradient sums fit in 32 bits. Their magnitude is bounded by the larger total class weight."""
    return (
        max(
            churners * np.ceil(churner_weight * _FIXED_POINT_SCALE),
            non_churners * _FIXED_POINT_SCALE,
        )
        <= np.iinfo(_HALF).max
    )


def gradients(
    margins: np.ndarray, churned: np.ndarray, weights: np.ndarray, packed: bool = False
) -> np.ndarray:
    """Compute each row's gradient and Hessian of the weighted logistic loss."""
    probabilities = 1 / (1 + np.exp(-margins))
    scaled_weights = weights * _FIXED_POINT_SCALE
    result = np.empty(len(margins), _PACKED if packed else complex)
    gradient, hessian, _ = _gradient_hessian_views(result)
    gradient[:] = np.rint(scaled_weights * (probabilities - churned))
    hessian[:] = np.ceil(scaled_weights * probabilities * (1 - probabilities))
    if not packed:
        result.view(float)[:] *= 1 / _FIXED_POINT_SCALE
    return result


def _gradient_hessian_views(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return views of the gradients and Hessians, and their scale factor."""
    if sums.dtype != _PACKED:
        return sums.real, sums.imag, 1.0
    halves = sums.view(_HALF)
    return halves[..., 1::2], halves[..., ::2], _FIXED_POINT_SCALE


def _unpack_sums(sums: np.ndarray) -> np.ndarray:
    if sums.dtype != _PACKED:
        return sums
    gradient, hessian, scale = _gradient_hessian_views(np.ascontiguousarray(sums))
    result = np.empty(sums.shape, complex)
    result.real, result.imag = gradient / scale, hessian / scale
    return result


def build_histogram(
    cells: np.ndarray, nodes: np.ndarray, row_gradients: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum the row gradients into a matrix of shape ``(n_nodes, CELLS)``."""
    sums = np.zeros(n_nodes * CELLS, row_gradients.dtype)
    flat_indices = (nodes * CELLS).astype("<i8", copy=False)
    # A node has 256 cells, so the cell is the least significant byte of the flat index.
    cell_bytes = flat_indices.view(np.uint8)[:: flat_indices.itemsize]
    for feature_cells in cells.view(np.uint8).reshape(-1, len(FEATURES)).T:
        cell_bytes[:] = feature_cells
        np.add.at(sums, flat_indices, row_gradients)
    return sums.reshape(-1, CELLS)


def build_node_histograms(
    cells: np.ndarray,
    nodes: np.ndarray,
    row_gradients: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
) -> np.ndarray:
    """Build histograms for selected nodes. ``slots`` maps each node to its output index, or -1 to skip it."""
    if not n_slots:
        return np.zeros((0, CELLS), row_gradients.dtype)
    (rows,) = (slots >= 0).take(nodes).nonzero()
    return build_histogram(
        cells.take(rows),
        slots.take(nodes.take(rows)),
        row_gradients.take(rows),
        n_slots,
    )


def build_child_histograms(
    parent_hists: np.ndarray,
    child_sums: np.ndarray,
    cells: np.ndarray,
    nodes: np.ndarray,
    row_gradients: np.ndarray,
) -> np.ndarray:
    """Build the histograms for the next tree level.

    Uses histogram subtraction while nodes hold more rows than cells: only the child with the smaller Hessian sum
    is built from rows, and its sibling is derived by subtracting it from the parent.
    """
    if len(cells) < parent_hists.size:
        return build_histogram(cells, nodes, row_gradients, len(child_sums))
    smaller = np.arange(0, len(child_sums), 2) + (
        child_sums.imag[1::2] < child_sums.imag[::2]
    )
    is_smaller = np.zeros(len(child_sums), bool)
    is_smaller[smaller] = True
    rows = np.flatnonzero(is_smaller.take(nodes))
    smaller_hists = build_histogram(
        cells.take(rows),
        nodes.take(rows) >> 1,
        row_gradients.take(rows),
        len(parent_hists),
    )
    child_hists = np.empty((len(child_sums), CELLS), complex)
    child_hists[smaller], child_hists[~is_smaller] = (
        smaller_hists,
        parent_hists - smaller_hists,
    )
    return child_hists


def find_best_splits(hists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and its children's gradient sums. An unsplit node routes all rows left."""
    splits, child_sums = _find_best_splits(_cumulative_sums(hists))
    return splits, child_sums.ravel()


def grow_trees(
    root_hists: np.ndarray, depth: int, advance_level: Sweep
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree per root histogram and return the splits and leaf sums, each with one row per tree.

    Only active nodes are searched: those whose parent was split and whose Hessian sum is enough for two children.
    Only the sibling with the smaller Hessian sum is built from rows; the other comes from histogram subtraction.
    ``advance_level(splits, slots, n_slots)`` routes the rows down a level and returns their histograms, as
    ``build_node_histograms`` does.
    """
    cumulative = _cumulative_sums(root_hists)
    active_nodes = np.arange(len(root_hists))
    levels = []
    totals = _unpack_sums(cumulative[:, -1])
    for level in range(1, depth + 1):
        splits = np.full(len(totals), NO_SPLIT, np.uint8)
        child_sums = np.zeros((len(totals), 2), complex)
        child_sums[:, 0] = totals
        active_splits, active_child_sums = _find_best_splits(cumulative)
        splits[active_nodes], child_sums[active_nodes] = (
            active_splits,
            active_child_sums,
        )
        totals = child_sums.ravel()
        levels.append(splits.reshape(len(root_hists), -1))

        is_splittable = totals.imag >= 2 * MIN_CHILD_HESSIAN
        smaller = 2 * active_nodes + (
            active_child_sums.imag[:, 1] < active_child_sums.imag[:, 0]
        )
        (parents,) = np.nonzero(
            (active_splits != NO_SPLIT) & is_splittable[smaller ^ 1] & (level < depth)
        )
        smaller = smaller[parents]
        slots = np.full(len(totals), -1)
        slots[smaller] = np.arange(len(smaller))
        smaller_cumulative = _cumulative_sums(
            advance_level(splits, slots, len(smaller))
        )
        (splittable,) = np.nonzero(is_splittable[smaller])
        active_nodes = np.concatenate([smaller ^ 1, smaller[splittable]])
        next_cumulative = np.empty((len(active_nodes), CELLS), cumulative.dtype)
        larger_cumulative = cumulative.take(
            parents, axis=0, out=next_cumulative[: len(smaller)], mode="clip"
        )
        larger_cumulative -= smaller_cumulative
        smaller_cumulative.take(
            splittable, axis=0, out=next_cumulative[len(smaller) :], mode="clip"
        )
        cumulative = next_cumulative
    return np.hstack(levels), totals.reshape(len(root_hists), -1)


def _cumulative_sums(hists: np.ndarray) -> np.ndarray:
    """Return per-feature prefix sums, which are the left child's sums for each candidate split."""
    return hists.reshape(-1, BINS).cumsum(axis=1).reshape(-1, CELLS)


def _find_best_splits(cumulative: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    best = np.empty(len(cumulative), np.intp)
    for start in range(0, len(cumulative), _NODES_PER_STEP):
        batch = slice(start, start + _NODES_PER_STEP)
        _approx_split_scores(cumulative[batch]).argmax(axis=1, out=best[batch])
    totals = _unpack_sums(cumulative[:, -1])
    left = _unpack_sums(cumulative[np.arange(len(best)), best])
    right = totals - left
    gain = _leaf_score(left) + _leaf_score(right) - _leaf_score(totals)
    should_split = (gain > MIN_GAIN) & (
        np.minimum(left.imag, right.imag) >= MIN_CHILD_HESSIAN
    )
    child_sums = np.empty((len(best), 2), complex)
    child_sums[:, 0] = np.where(should_split, left, totals)
    child_sums[:, 1] = totals - child_sums[:, 0]
    return np.where(should_split, best, NO_SPLIT).astype(np.uint8), child_sums


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums.real**2 / (sums.imag + LEAF_PENALTY)


def _approx_split_scores(cumulative: np.ndarray) -> np.ndarray:
    """Sum both children's ``_leaf_score`` in single precision, which is enough to rank splits.

    A split scores 0 if either child is below ``MIN_CHILD_HESSIAN``.
    """
    gradient, hessian, scale = _gradient_hessian_views(cumulative)
    gradient = gradient.astype(np.float32)
    hessian = hessian.astype(np.float32)
    right_gradient = gradient[:, -1:] - gradient
    right_hessian = hessian[:, -1:] - hessian
    is_valid = np.minimum(hessian, right_hessian) >= MIN_CHILD_HESSIAN * scale
    for score, divisor in ((gradient, hessian), (right_gradient, right_hessian)):
        divisor += LEAF_PENALTY * scale
        score *= score
        score /= divisor
    gradient += right_gradient
    gradient *= is_valid
    return gradient


def route_to_children(
    cells: np.ndarray, nodes: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Apply each node's split and return the child node index for every row."""
    exceeds_split = cells.view(np.uint8) > _LAST_LOW.take(splits).take(nodes).view(
        np.uint8
    )
    children = nodes + nodes
    children += exceeds_split.view(PACKED_ROW_DTYPE) != 0
    return children


def compute_leaf_weights(sums: np.ndarray) -> np.ndarray:
    """Compute each leaf's Newton step, before applying the learning rate."""
    return -sums.real / (sums.imag + LEAF_PENALTY)


def serialize_trees(
    splits: np.ndarray,
    leaf_sums: np.ndarray,
    edges: np.ndarray,
    learning_rate: float,
    offsets: np.ndarray,
) -> pa.Array:
    """Serialise trees to the ``nodes`` format of ``boosted_trees``, adding each tree's offset to its leaves.

    Each row of ``splits`` holds one tree in level order, and each row of ``leaf_sums`` holds its last level.
    """
    levels = [leaf_sums]
    while levels[0].shape[1] > 1:
        levels.insert(0, levels[0][:, ::2] + levels[0][:, 1::2])
    sums = np.hstack(levels)
    node_exists = np.hstack(
        [np.ones((len(splits), 1), bool), np.repeat(splits != NO_SPLIT, 2, axis=1)]
    )
    output_indices = node_exists.cumsum(axis=1, dtype=np.int32) - 1
    tree, node = np.nonzero(node_exists)
    split = np.hstack([splits, np.full(leaf_sums.shape, NO_SPLIT)])[tree, node]
    is_leaf = split == NO_SPLIT
    left = np.where(is_leaf, 0, 2 * node + 1)
    fields = {
        "feature": pa.array(FEATURES).take(pa.array(split // BINS, mask=is_leaf)),
        "threshold": pa.array(edges[split], mask=is_leaf),
        "low_child": pa.array(output_indices[tree, left], mask=is_leaf),
        "high_child": pa.array(output_indices[tree, left + 1], mask=is_leaf),
        "missing_low": pa.array(
            sums[tree, left].imag >= sums[tree, left + 1].imag, mask=is_leaf
        ),
        "cover": pa.array(sums.imag[tree, node]),
        "leaf_value": pa.array(
            learning_rate * compute_leaf_weights(sums[tree, node]) + offsets[tree],
            mask=~is_leaf,
        ),
    }
    list_offsets = np.append(0, node_exists.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
