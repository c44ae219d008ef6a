"""Score and explain members with tree ensembles that follow the ``boosted_trees`` table schema.

Joining members to trees would multiply the row count by a hundred. Instead, each shard of a client's members
is cogrouped with one copy of its trees. Scoring traverses all trees at once.

For explanations, a leaf is a bounding box in feature space. A member's *pattern* for a leaf is a bitmask with one bit
per feature, set if the member is within that feature's bounds. A leaf's Shapley values depend only on the pattern.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayline.models.scores import with_scores
from stayline.models.shards import ShardFunction, to_feature_matrix, map_shards
from stayline.schemas import FEATURES
from stayline.session import task_count

MIN_SHARD_ROWS = 4_000
MAX_SHARD_ROWS = 200_000

_NUM_PATTERNS = 2 ** len(FEATURES)
_LEAVES_PER_STEP = 64
# Member-tree pairs traversed per batch, sized so that their arrays fit in the CPU cache.
_TRAVERSALS_PER_STEP = 12_000
# Member-leaf Shapley value lookups per batch, also sized for the CPU cache.
_LOOKUPS_PER_STEP = 4_096
_GAUSS_POINTS, _GAUSS_WEIGHTS = np.polynomial.legendre.leggauss(len(FEATURES) // 2)

# A small table of nodes or leaves: one array per column.
Arrays = dict[str, np.ndarray]


def score(members: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the rows of clients that have trees, adding ``margin``, ``churn_probability`` and ``risk_level``.

    Incomplete rows are scored too: each node has a default direction for missing values.
    """
    return _apply_trees(members, trees, _score_shard, "margin double")


def explain(members: DataFrame, trees: DataFrame) -> DataFrame:
    """Score rows and add ``contributions``: each feature's exact Shapley value, in log-odds from ``base_margin``.

    An unknown feature is marginalized out using each branch's training weight (cover), as in path-dependent
    Tree SHAP (Lundberg et al., 2020).
    """
    return _apply_trees(
        members,
        trees,
        _explain_shard,
        "margin double, base_margin double, contributions array<double>",
    )


def _apply_trees(
    members: DataFrame, trees: DataFrame, function: ShardFunction, added_schema: str
) -> DataFrame:
    # Shards stay small until a client has several per task, then grow in size to limit tree replication.
    shard_count_expr = (
        f"greatest(least(ceil(count(*) / {MIN_SHARD_ROWS}), {8 * task_count(members.sparkSession)}), "
        f"ceil(count(*) / {MAX_SHARD_ROWS})) AS shards"
    )
    shard_counts = (
        members.groupBy("client_id")
        .agg(expr(shard_count_expr))
        .join(trees, "client_id", "left_semi")
    )
    input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in members.dtypes)
    return with_scores(
        map_shards(
            members, trees, shard_counts, function, f"{input_schema}, {added_schema}"
        )
    )


def _score_shard(rows: pa.Table, trees: pa.Table) -> pa.Table:
    margins = _predict_margins(to_feature_matrix(rows), *_flatten_trees(trees))
    return rows.drop_columns("shard").append_column("margin", pa.array(margins))


def _explain_shard(rows: pa.Table, trees: pa.Table) -> pa.Table:
    values, (nodes, roots) = to_feature_matrix(rows), _flatten_trees(trees)
    all_leaves = _extract_leaves(nodes, roots)
    margins = _predict_margins(values, nodes, roots)
    contributions = np.zeros(values.shape)
    for leaves, patterns in _iter_leaf_patterns(values, all_leaves):
        _add_shapley_values(contributions, leaves, patterns)
    base_margin = np.sum(all_leaves["value"] * all_leaves["share"].prod(axis=1))
    contribution_lists = pa.FixedSizeListArray.from_arrays(
        contributions.ravel(), len(FEATURES)
    )
    return (
        rows.drop_columns("shard")
        .append_column("margin", pa.array(margins))
        .append_column("base_margin", pa.repeat(base_margin, len(values)))
        .append_column("contributions", contribution_lists.cast(pa.list_(pa.float64())))
    )


def _flatten_trees(trees: pa.Table) -> tuple[Arrays, np.ndarray]:
    """Return the globally indexed nodes of all trees, with ``feature`` as an index (-1 for leaves), and the roots."""
    node_lists = trees.sort_by("tree_id")["nodes"].combine_chunks()
    flat_nodes = node_lists.flatten()
    tree_sizes = node_lists.value_lengths().to_numpy()
    roots = np.cumsum(tree_sizes) - tree_sizes
    nodes = {
        name: flat_nodes.field(name).fill_null(0).to_numpy()
        for name in ("threshold", "cover", "leaf_value")
    }
    for child in ("low_child", "high_child"):
        nodes[child] = flat_nodes.field(child).fill_null(0).to_numpy() + np.repeat(
            roots, tree_sizes
        )
    nodes["feature"] = (
        pc.index_in(flat_nodes.field("feature"), pa.array(FEATURES))
        .fill_null(-1)
        .to_numpy()
    )
    nodes["missing_low"] = (
        flat_nodes.field("missing_low").fill_null(False).to_numpy(zero_copy_only=False)
    )
    return nodes, roots


def _predict_margins(
    values: np.ndarray, nodes: Arrays, roots: np.ndarray
) -> np.ndarray:
    """Sum each member's leaf values. Leaves point to themselves, so all traversals can run to the maximum depth."""
    is_split = nodes["feature"] >= 0
    children = np.column_stack([nodes["high_child"], nodes["low_child"]]).astype(
        np.intp
    )
    children[~is_split] = np.flatnonzero(~is_split)[:, None]
    feature_indices = np.maximum(nodes["feature"], 0).astype(np.intp)
    depth, level = 0, roots
    while len(level := children[level[is_split[level]]].ravel()):
        depth += 1

    margins = np.empty(len(values))
    batch_size = max(_TRAVERSALS_PER_STEP // len(roots), 1)
    start_nodes = np.tile(roots, (batch_size, 1))
    row_offsets = np.arange(batch_size).repeat(len(roots)).reshape(
        start_nodes.shape
    ) * len(FEATURES)
    for start in range(0, len(values), batch_size):
        batch = values[start : start + batch_size]
        current_nodes = start_nodes[: len(batch)]
        has_missing = np.isnan(batch).any()
        for _ in range(depth):
            feature_values = batch.take(
                feature_indices.take(current_nodes) + row_offsets[: len(batch)]
            )
            goes_low = feature_values < nodes["threshold"].take(current_nodes)
            if has_missing:
                goes_low |= np.isnan(feature_values) & nodes["missing_low"].take(
                    current_nodes
                )
            current_nodes = children.take(current_nodes + current_nodes + goes_low)
        margins[start : start + batch_size] = (
            nodes["leaf_value"].take(current_nodes).sum(axis=1)
        )
    return margins


def _extract_leaves(nodes: Arrays, roots: np.ndarray) -> Arrays:
    """Traverse all trees breadth-first and return each leaf's ``value`` and per-feature bounds.

    The bounds cover values in [``lower``, ``upper``) (NaN means unbounded), plus nulls if ``missing`` is set.
    ``share`` is the fraction of training weight that follows the leaf's path at the splits on that feature.
    """
    defaults = {"lower": -np.inf, "upper": np.nan, "missing": True, "share": 1.0}
    level = {"node": roots} | {
        name: np.full((len(roots), len(FEATURES)), default)
        for name, default in defaults.items()
    }
    leaves_by_level = []
    while len(level["node"]):
        is_split = nodes["feature"][level["node"]] >= 0
        leaves_by_level.append(_select_rows(level, ~is_split))
        parents = _select_rows(nodes, level["node"][is_split])
        low = _select_rows(level, is_split)
        high = _select_rows(level, is_split)
        low["node"], high["node"] = parents["low_child"], parents["high_child"]
        split_index = (np.arange(is_split.sum()), parents["feature"])
        low["upper"][split_index] = np.fmin(
            low["upper"][split_index], parents["threshold"]
        )
        high["lower"][split_index] = np.fmax(
            high["lower"][split_index], parents["threshold"]
        )
        low["missing"][split_index] &= parents["missing_low"]
        high["missing"][split_index] &= ~parents["missing_low"]
        low_cover = nodes["cover"][low["node"]]
        high_cover = nodes["cover"][high["node"]]
        low["share"][split_index] *= low_cover / (low_cover + high_cover)
        high["share"][split_index] *= high_cover / (low_cover + high_cover)
        level = _concat_arrays([low, high])
    leaves = _concat_arrays(leaves_by_level)
    return leaves | {"value": nodes["leaf_value"][leaves["node"]]}


def _select_rows(arrays: Arrays, indexer: np.ndarray | slice) -> Arrays:
    return {name: column[indexer] for name, column in arrays.items()}


def _concat_arrays(parts: list[Arrays]) -> Arrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _iter_leaf_patterns(
    values: np.ndarray, all_leaves: Arrays
) -> Iterator[tuple[Arrays, np.ndarray]]:
    """Yield batches of leaves, each with its members-by-leaves pattern matrix.

    Values between two adjacent thresholds are equivalent, so bounds are checked against one representative value
    per interval, and each member's bits are looked up by interval.
    """
    interval_starts = [
        np.append(np.unique(np.append(lower, -np.inf)), np.nan)
        for lower in all_leaves["lower"].T
    ]
    interval_indices = [
        np.searchsorted(starts, column, "right") - 1
        for starts, column in zip(interval_starts, values.T)
    ]
    for offset in range(0, len(all_leaves["value"]), _LEAVES_PER_STEP):
        leaves = _select_rows(all_leaves, slice(offset, offset + _LEAVES_PER_STEP))
        patterns = np.zeros((len(values), len(leaves["value"])), np.uint8)
        for feature, starts in enumerate(interval_starts):
            in_bounds = ~(
                (starts[:, None] < leaves["lower"][:, feature])
                | (starts[:, None] >= leaves["upper"][:, feature])
            )
            in_bounds[-1] = leaves["missing"][:, feature]
            patterns |= (in_bounds.astype(np.uint8) << feature).take(
                interval_indices[feature], axis=0
            )
        yield leaves, patterns


def _add_shapley_values(
    contributions: np.ndarray, leaves: Arrays, patterns: np.ndarray
) -> None:
    """Add these leaves' Shapley values to ``contributions`` in place, computing each observed pattern only once."""
    n_members, n_leaves = patterns.shape
    offsets = _NUM_PATTERNS * np.arange(n_leaves)
    batch_size = max(_LOOKUPS_PER_STEP // n_leaves, 1)
    batches = [
        slice(start, start + batch_size) for start in range(0, n_members, batch_size)
    ]
    is_observed = np.zeros(n_leaves * _NUM_PATTERNS, bool)
    for batch in batches:
        is_observed[patterns[batch] + offsets] = True
    (observed_indices,) = is_observed.nonzero()
    lookup_table = np.empty((len(is_observed), len(FEATURES)))
    ones = np.ones(n_leaves)
    lookup_table[observed_indices] = _compute_shapley_values(
        leaves, *np.divmod(observed_indices, _NUM_PATTERNS)
    ).T
    for batch in batches:
        contributions[batch] += ones @ lookup_table.take(
            patterns[batch] + offsets, axis=0
        )


def _compute_shapley_values(
    leaves: Arrays, leaf_indices: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Return Shapley values with one row per feature and one column per (leaf, pattern) pair.

    A leaf's payoff is its value times a product with one factor per feature: the pattern's bit if the
    feature is known, otherwise its ``share``. The Shapley values of such a game are integrals of a polynomial of
    degree 7 (Owen, 1972), which four-point Gauss-Legendre quadrature evaluates exactly.
    """
    cover_fraction = leaves["share"].T.take(leaf_indices, axis=1)
    delta = ((patterns >> np.arange(len(FEATURES))[:, None]) & 1) - cover_fraction
    integral = np.zeros(cover_fraction.shape)
    for point, weight in zip((_GAUSS_POINTS + 1) / 2, _GAUSS_WEIGHTS / 2):
        factors = cover_fraction + point * delta
        integral += weight * factors.prod(axis=0) / factors
    return leaves["value"][leaf_indices] * delta * integral
