"""Fit L2-regularised logistic regressions for many clients, hyperparameter settings and folds in the same Spark jobs.

The input is a table of *trials*: ``client_id``, its ``train_rows``, ``setting_no``, ``c``,
``class_weight`` and the held-out fold ``left_out``. Each trial is scaled and fitted on the other folds.
It minimises ``c`` times the weighted logistic loss plus half the squared feature coefficients.

Newton's method needs only sums over rows. A client that fits in one shard is solved within a single task. For a
larger client, the first shard's fit is only a warm start. Each further iteration is a Spark job
that aggregates the partial sums of all shards, which are packed once and not shuffled again.

A *search* is a trial's solver state: its scaling, the current coefficients in ``point`` (intercept first), and the
last accepted point and loss. For a small club, the searches of a fold are solved in vectorised batches.
"""

from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stayline.models.metrics import CONFUSION_COLUMNS
from stayline.models.scaling import compute_feature_stats
from stayline.models.shards import (
    SHARD_ID_EXPR,
    Record,
    cogroup,
    compute_confusion_counts,
    to_feature_matrix,
    compute_partial_sums,
    map_shards,
    sum_shards,
)
from stayline.models.splits import expand_training_folds
from stayline.operators.skew import Lookup, join_lookup
from stayline.schemas import FEATURES
from stayline.session import materialize

SHARD_ROWS = 50_000
MAX_ITERATIONS = 1000
# Convergence threshold on the step size. Convergence is quadratic, so the remaining error is about 1e-12.
TOLERANCE = 1e-6
# Batch size, in rows times searches: large enough to amortise the overhead of each array operation.
STACKED_ROWS = 10_000

_TRIAL_KEY = ["client_id", "setting_no", "left_out"]
_KEY_SCHEMA = "client_id string, setting_no int, left_out int"
_FIT_SCHEMA = (
    f"{_KEY_SCHEMA}, c double, class_weight string, shards bigint, "
    "means array<double>, scales array<double>, point array<double>, outcomes array<bigint>"
)
_SOLVER_STATE_SCHEMA = f"{_FIT_SCHEMA}, n_rows bigint, churners bigint, last_point array<double>, last_loss double, converged boolean"
_BLOCK_SCHEMA = "client_id string, shard int, packed binary"
_LOSS_TOLERANCE = 1e-9
_NUM_COEFFICIENTS = len(FEATURES) + 1
_L2_PENALTY = np.array([0.0] + [1.0] * len(FEATURES))


def train(
    rows: DataFrame, trials: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Fit one trial per client and return rows in the ``linear_models`` schema."""
    return _fit(rows, trials, shard_rows).selectExpr(
        "client_id",
        "point[0] AS intercept",
        "means",
        "scales",
        f"slice(point, 2, {len(FEATURES)}) AS weights",
    )


def evaluate(
    rows: DataFrame, trials: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Fit every trial and return its confusion counts on the held-out fold."""
    count_exprs = (
        f"outcomes[{i}] AS {name}" for i, name in enumerate(CONFUSION_COLUMNS)
    )
    return _fit(rows, trials, shard_rows).selectExpr(*_TRIAL_KEY, *count_exprs)


def _fit(rows: DataFrame, trials: DataFrame, shard_rows: int) -> DataFrame:
    rows = rows.select("client_id", "row_id", *FEATURES, "churned", "fold")
    trials = trials.withColumn("shards", expr(f"ceil(train_rows / {shard_rows})"))
    shard_counts = Lookup.of(trials.select("client_id", "shards").distinct())
    first_shards = (
        join_lookup(rows, shard_counts)
        .withColumn("shard", expr(SHARD_ID_EXPR))
        .filter("shard = 0")
    )
    fits = cogroup(
        first_shards,
        trials.withColumn("shard", lit(0)),
        "shard",
        _fit_in_task,
        _FIT_SCHEMA,
    )
    large_clients = shard_counts.table.filter("shards > 1")
    if large_clients.isEmpty():
        return fits
    fits = materialize(fits)
    distributed_fits = _fit_distributed(rows, fits.filter("shards > 1"), large_clients)
    return fits.filter("shards = 1").unionByName(distributed_fits.select(*fits.columns))


def _fit_in_task(rows: pa.Table, trials: pa.Table) -> list[Record]:
    rows = rows.sort_by("row_id")
    features = to_feature_matrix(rows)
    churned = rows["churned"].to_numpy()
    folds = rows["fold"].to_numpy()
    fits, warm_starts = [], {}
    for held_out_fold, fold_trials in groupby(
        trials.sort_by("left_out").to_pylist(), itemgetter("left_out")
    ):
        train_mask = folds != held_out_fold
        train_features = features[train_mask]
        is_constant = train_features.min(axis=0) == train_features.max(axis=0)
        initial_state = {
            "means": np.where(
                is_constant, train_features[0], train_features.mean(axis=0)
            ),
            "scales": np.where(is_constant, 1.0, train_features.std(axis=0)),
            "n_rows": len(train_features),
            "churners": churned[train_mask].sum(),
            "last_loss": np.inf,
        }
        design = _build_design_matrix(features, initial_state)
        # The optimum is unique, so warm-starting from another fold saves iterations without changing the result.
        searches = [
            trial
            | initial_state
            | {
                "point": warm_starts.get(
                    trial["setting_no"], np.zeros(_NUM_COEFFICIENTS)
                )
            }
            for trial in fold_trials
        ]
        batch_size = max(STACKED_ROWS // len(features), 1)
        for start in range(0, len(searches), batch_size):
            for search in _run_until_converged(
                design, churned, train_mask, searches[start : start + batch_size]
            ):
                warm_starts[search["setting_no"]] = search["point"]
                fits.append(search)
    return fits


def _run_until_converged(
    design: np.ndarray, churned: np.ndarray, used: np.ndarray, searches: list[Record]
) -> list[Record]:
    """Run batched Newton iterations until each search converges. ``used`` is their shared training row mask."""
    weights = np.array(
        [_compute_sample_weights(churned, used, search) for search in searches]
    )
    points, losses = (
        np.array([search[name] for search in searches])
        for name in ("point", "last_loss")
    )
    accepted_points = points.copy()
    active = np.arange(len(searches))
    for _ in range(MAX_ITERATIONS):
        sums = _compute_loss_sums(
            design, churned, weights[active], _compute_margins(design, points[active])
        )
        *state, converged = _apply_newton_steps(
            points[active], accepted_points[active], losses[active], sums
        )
        points[active], accepted_points[active], losses[active] = state
        active = active[~converged]
        if not len(active):
            break
    predictions = _compute_margins(design, accepted_points)[:, ~used] > 0
    held_out_labels = churned[~used]
    return [
        search
        | {
            "point": point,
            "outcomes": compute_confusion_counts(predicted_labels, held_out_labels),
        }
        for search, point, predicted_labels in zip(searches, points, predictions)
    ]


def _fit_distributed(
    rows: DataFrame, initial_fits: DataFrame, shard_counts: DataFrame
) -> DataFrame:
    blocks = materialize(
        map_shards(
            rows, shard_counts.drop("shards"), shard_counts, _pack_block, _BLOCK_SCHEMA
        )
    )
    fold_key = ["client_id", "left_out"]
    stats = compute_feature_stats(
        expand_training_folds(rows, initial_fits),
        expr("count_if(churned = 1) AS churners"),
        by=fold_key,
    )
    (max_shards,) = shard_counts.selectExpr("max(shards)").first()
    searches = (
        initial_fits.drop("means", "scales")
        .join(stats, fold_key)
        .withColumn("last_loss", lit(float("inf")))
    )
    converged_fits = []
    for _ in range(MAX_ITERATIONS):
        client_searches = searches.groupBy("client_id").agg(
            expr("collect_list(struct(*)) AS searches")
        )
        partial_sums = compute_partial_sums(
            join_lookup(blocks, client_searches, spread_by=["shard"]),
            _compute_block_sums,
            _TRIAL_KEY,
            _SOLVER_STATE_SCHEMA,
        )
        updated_searches = materialize(
            sum_shards(
                partial_sums,
                _TRIAL_KEY,
                max_shards,
                _apply_newton_step,
                _SOLVER_STATE_SCHEMA,
            )
        )
        converged_fits.append(updated_searches.filter("converged"))
        searches = updated_searches.filter("NOT converged")
        if searches.isEmpty():
            break
    return reduce(DataFrame.union, converged_fits, searches)


def _pack_block(rows: pa.Table, shard: pa.Table) -> list[Record]:
    packed = np.column_stack([to_feature_matrix(rows), rows["churned"], rows["fold"]])
    return [shard.to_pylist()[0] | {"packed": packed.tobytes()}]


def _compute_block_sums(block: Record) -> list[Record]:
    packed = np.frombuffer(block["packed"]).reshape(-1, len(FEATURES) + 2)
    features = packed[:, :-2]
    churned = packed[:, -2].astype(int)
    folds = packed[:, -1]
    search_by_fold = {search["left_out"]: search for search in block["searches"]}
    inputs = {
        fold: (_build_design_matrix(features, search), churned, folds != fold)
        for fold, search in search_by_fold.items()
    }
    return [
        search
        | {
            "shard": block["shard"],
            "sums": _compute_loss_and_confusion_sums(
                *inputs[search["left_out"]], search
            ),
        }
        for search in block["searches"]
    ]


def _build_design_matrix(features: np.ndarray, search: Record) -> np.ndarray:
    """Build the transposed design matrix: a row of ones for the intercept, then one row per standardised feature."""
    return np.vstack(
        [
            np.ones(len(features)),
            np.ascontiguousarray(((features - search["means"]) / search["scales"]).T),
        ]
    )


def _compute_sample_weights(
    churned: np.ndarray, used: np.ndarray, search: Record
) -> np.ndarray:
    class_weights = np.ones(2)
    if search["class_weight"] == "balanced":
        class_counts = np.maximum(
            [search["n_rows"] - search["churners"], search["churners"]], 1
        )
        class_weights = search["n_rows"] / (2 * class_counts)
    return (search["c"] * class_weights).take(churned) * used


def _compute_margins(design: np.ndarray, points: np.ndarray) -> np.ndarray:
    # Use a separate matrix product per search, here and below, so rounding does not depend on the rest of the batch.
    return (points[:, None] @ design)[:, 0]


def _compute_loss_sums(
    design: np.ndarray, churned: np.ndarray, weights: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the concatenated loss, gradient and Hessian for each search's row of ``weights`` and ``margins``."""
    exp_neg_abs = np.exp(-np.abs(margins))
    probabilities = np.maximum(margins > 0, exp_neg_abs) / (1 + exp_neg_abs)
    loss = (
        weights[:, None]
        @ (np.maximum(margins, 0) + np.log1p(exp_neg_abs) - churned * margins)[
            ..., None
        ]
    )
    gradient = design @ (weights * (probabilities - churned))[..., None]
    hessian = (
        design * (weights * probabilities * (1 - probabilities))[:, None]
    ) @ design.T
    return np.concatenate(
        [part.reshape(len(margins), -1) for part in (loss, gradient, hessian)], axis=1
    )


def _compute_loss_and_confusion_sums(
    design: np.ndarray, churned: np.ndarray, used: np.ndarray, search: Record
) -> np.ndarray:
    """Concatenate one search's loss sums on the training rows and confusion counts on the held-out rows."""
    margins = _compute_margins(design, np.array([search["point"]]))
    (sums,) = _compute_loss_sums(
        design, churned, _compute_sample_weights(churned, used, search)[None], margins
    )
    return np.concatenate(
        [sums, compute_confusion_counts(margins[0][~used] > 0, churned[~used])]
    )


def _apply_newton_steps(
    points: np.ndarray,
    last_points: np.ndarray,
    last_losses: np.ndarray,
    sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Take a Newton step for each search, or backtrack by halving its last step if the loss increased.

    ``sums`` must be evaluated at ``points``. Returns the next points, the last accepted points and losses,
    and a convergence mask.
    """
    losses = sums[:, 0] + (_L2_PENALTY * points**2).sum(axis=1) / 2
    accepted = ~(losses > last_losses * (1 + _LOSS_TOLERANCE))
    gradients = (
        sums[accepted, 1 : 1 + _NUM_COEFFICIENTS] + _L2_PENALTY * points[accepted]
    )
    hessians = sums[accepted, 1 + _NUM_COEFFICIENTS :].reshape(
        -1, _NUM_COEFFICIENTS, _NUM_COEFFICIENTS
    ) + np.diag(_L2_PENALTY + _LOSS_TOLERANCE)
    steps = np.zeros(points.shape)
    steps[accepted] = np.linalg.solve(hessians, gradients[..., None])[..., 0]
    return (
        np.where(accepted[:, None], points - steps, (points + last_points) / 2),
        np.where(accepted[:, None], points, last_points),
        np.where(accepted, losses, last_losses),
        accepted & ~(np.abs(steps).max(axis=1) > TOLERANCE),
    )


def _apply_newton_step(search: Record) -> Record:
    """Run ``_apply_newton_steps`` for a single search, using its sums aggregated across all shards."""
    sums, confusion_counts = np.split(
        np.frombuffer(search["sums"]), [-len(CONFUSION_COLUMNS)]
    )
    state = (
        search["point"],
        search.get("last_point") or search["point"],
        search["last_loss"],
        sums,
    )
    (point,), (last_point,), (last_loss,), (converged,) = _apply_newton_steps(
        *(np.array([part]) for part in state)
    )
    accepted = np.array_equal(last_point, search["point"], equal_nan=True)
    return search | {
        "point": point,
        "last_point": last_point,
        "last_loss": last_loss,
        "outcomes": (
            confusion_counts.astype(np.int64) if accepted else search["outcomes"]
        ),
        "converged": bool(converged),
    }
