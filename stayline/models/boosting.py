"""Fit gradient-boosted trees for many clients, hyperparameter settings and folds in the same Spark jobs.

The input is a table of *trials*: ``client_id``, its ``train_rows``, ``setting_no``, ``max_depth``,
``n_trees``, ``learning_rate``, ``churner_weight`` and the held-out fold, ``left_out``. Trials that differ
only in ``n_trees`` are prefixes of the same *sequence* of trees, which is trained once.

The partitioning strategy depends on the client's size:

* Small clients' sequences are stacked with other clients' and trained together in one task, each on its own rows.
* Medium clients' sequences are spread over several tasks, each with a copy of the rows as ten bytes of bins and flags.
* Large clients' rows are sharded and binned by Spark. One task per sequence then scans the binned shards.
* Above ``MAX_TASK_ROWS``, Spark also sums each level's histograms.

All four produce the same trees. See ``stayline.models.sharded_boosting`` for the last two.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter
from threading import Event

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, explode, expr, lit

from stayline.models import histograms, sharded_boosting
from stayline.models.metrics import CONFUSION_COLUMNS
from stayline.models.shards import (
    Record,
    ShardFunction,
    cogroup,
    compute_confusion_counts,
    to_feature_matrix,
)
from stayline.operators.skew import join_lookup
from stayline.schemas import FEATURES, TREE_NODES_TYPE
from stayline.session import materialize, run_concurrently, task_count

# Maximum training rows per task: the number of binned rows that fit in 300 MB of working memory.
MAX_TASK_ROWS = 300 * 2**20 // sharded_boosting.IN_TASK_ROW_BYTES

# Target stack size in rows times sequences: large enough to amortise the overhead of each array operation.
STACKED_ROWS = 100_000
# Client parts are hashed into bundles of about this many stacks, so stacks fill up even for the smallest clients.
STACKS_PER_BUNDLE = 4

_COUNTS_SCHEMA = f"client_id string, setting_no int, left_out int, {', '.join(f'{name} bigint' for name in CONFUSION_COLUMNS)}"
_TREES_SCHEMA = f"client_id string, tree_no int, nodes {TREE_NODES_TYPE}"
_BINNED_SCHEMA = "client_id string, fold int, parts array<int>, edges binary, cells binary, churned binary, used binary"


def train(
    rows: DataFrame, trials: DataFrame, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Fit one trial per client and return rows with the ``boosted_trees`` schema."""
    trees = _dispatch_by_client_size(
        rows,
        trials,
        task_rows,
        _train_in_task,
        _TREES_SCHEMA,
        sharded_boosting.train,
        waves=5,
    )
    return trees.selectExpr(
        "xxhash64(client_id, tree_no) AS tree_id", "client_id", "nodes"
    )


def evaluate(
    rows: DataFrame, trials: DataFrame, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Fit every trial and return its confusion counts on its held-out fold."""
    return _dispatch_by_client_size(
        rows,
        trials,
        task_rows,
        _evaluate_in_task,
        _COUNTS_SCHEMA,
        sharded_boosting.evaluate,
        waves=5,
    )


def _dispatch_by_client_size(
    rows: DataFrame,
    trials: DataFrame,
    task_rows: int,
    task_fn: ShardFunction,
    schema: str,
    sharded_fn: Callable[
        [DataFrame, DataFrame, int, int, Callable[[], None]], DataFrame
    ],
    waves: int,
) -> DataFrame:
    rows = rows.select("client_id", "row_id", *FEATURES, "churned", "fold")
    client_window = Window.partitionBy("client_id")
    sequence_window = client_window.orderBy(
        "max_depth", "left_out", "learning_rate", "churner_weight"
    )
    trials = materialize(
        trials.withColumn("sequence_no", dense_rank().over(sequence_window) - 1)
        .withColumn("sequences", F.max("sequence_no").over(client_window) + 1)
        .withColumn(
            "parts",
            expr(f"least(sequences, ceil(train_rows * sequences / {STACKED_ROWS}))"),
        )
        .selectExpr(
            "* EXCEPT (sequences, parts)",
            "int(sequence_no * parts DIV sequences) AS part",
        )
    )
    shard_rows = min(task_rows, sharded_boosting.SHARD_ROWS)
    small_trials = trials.filter(f"train_rows <= {shard_rows}")
    folds = small_trials.selectExpr("client_id", "0 AS whole", "left_out", "part")
    small_client_rows = join_lookup(
        rows,
        small_trials.filter("sequence_no = 0").select("client_id"),
        how="left_semi",
    )
    binned = cogroup(
        small_client_rows.withColumn("whole", lit(0)),
        folds,
        "whole",
        _bin_rows,
        _BINNED_SCHEMA,
    )
    (total_rows,) = (
        small_trials.dropDuplicates(["client_id", "sequence_no"])
        .selectExpr("coalesce(sum(train_rows), 0)")
        .first()
    )
    # Give every task the same number of bundles, and use no more task waves than full bundles require.
    n_tasks = task_count(rows.sparkSession)
    bundles_per_slot = max(
        ceil(total_rows / (STACKS_PER_BUNDLE * STACKED_ROWS * n_tasks)), 1
    )
    waves = min(waves, bundles_per_slot)
    n_bundles = ceil(bundles_per_slot / waves) * waves * n_tasks
    bundle = expr(f"pmod(hash(client_id, part), {n_bundles})")
    replicated = binned.withColumn("part", explode("parts")).withColumn(
        "bundle", bundle
    )
    result = cogroup(
        replicated,
        small_trials.withColumn("bundle", bundle),
        "bundle",
        task_fn,
        schema,
        waves,
        per_client=False,
    )
    large_trials = trials.filter(f"train_rows > {shard_rows}").drop("part")
    if large_trials.isEmpty():
        return result
    # Spark schedules jobs FIFO. Queued behind small clients, a large client's few long tasks would become stragglers.
    large_clients_ready = Event()

    def fit_small_clients() -> DataFrame:
        large_clients_ready.wait()
        return materialize(result)

    def fit_large_clients() -> DataFrame:
        try:
            return sharded_fn(
                rows, large_trials, shard_rows, task_rows, large_clients_ready.set
            )
        finally:
            large_clients_ready.set()

    small_result, large_result = run_concurrently(
        rows.sparkSession, fit_small_clients, fit_large_clients
    )
    return small_result.unionByName(large_result.select(*result.columns))


def _bin_rows(rows: pa.Table, trials: pa.Table) -> list[Record]:
    """Bin a client's rows into packed cells. Return one record per held-out fold, listing the parts that need it."""
    features = to_feature_matrix(rows)
    churned = rows["churned"].to_numpy()
    folds = rows["fold"].to_numpy()

    def bin_for_fold(fold: int) -> Record:
        edges = _feature_bin_edges(features, folds != fold)
        cells = histograms.to_cells(features, edges)
        arrays = {
            "edges": edges,
            "cells": cells,
            "churned": churned == 1,
            "used": folds != fold,
        }
        parts = np.unique(
            trials["part"].to_numpy()[trials["left_out"].to_numpy() == fold]
        )
        metadata = {
            "client_id": rows["client_id"][0].as_py(),
            "fold": fold,
            "parts": parts,
        }
        return metadata | {name: array.tobytes() for name, array in arrays.items()}

    return list(map(bin_for_fold, trials["left_out"].unique().to_pylist()))


def _train_in_task(binned: pa.Table, trials: pa.Table) -> pa.Table:
    tree_tables = []
    for stack in _iter_stacks(binned, trials):
        tree_numbers = np.arange(stack.n_trees, dtype=np.int32)
        splits, leaf_sums = (
            np.stack(per_tree, axis=1) for per_tree in zip(*stack.grow())
        )
        for i, (trial,) in enumerate(stack.trials):
            offsets = np.where(tree_numbers == 0, stack.priors[i], 0.0)
            edges = stack.edges[i]
            nodes = histograms.serialize_trees(
                splits[i], leaf_sums[i], edges, trial["learning_rate"], offsets
            )
            client_ids = pa.repeat(trial["client_id"], len(tree_numbers))
            tree_tables.append(
                pa.table(
                    {"client_id": client_ids, "tree_no": tree_numbers, "nodes": nodes}
                )
            )
    return pa.concat_tables(tree_tables)


def _evaluate_in_task(binned: pa.Table, trials: pa.Table) -> list[Record]:
    return [
        trial | dict(zip(CONFUSION_COLUMNS, stack.outcomes(sequence_idx)))
        for stack in _iter_stacks(binned, trials)
        for n_trees, _ in enumerate(stack.grow(), 1)
        for sequence_idx, sequence_trials in enumerate(stack.trials)
        for trial in sequence_trials
        if trial["n_trees"] == n_trees
    ]


def _iter_stacks(binned: pa.Table, trials: pa.Table) -> Iterator["_Stack"]:
    """Yield a bundle's sequences in stacks of about ``STACKED_ROWS`` rows, counting histogram cells as rows."""
    folds = {
        (record["client_id"], record["fold"]): record for record in binned.to_pylist()
    }
    sorted_trials = sorted(
        trials.to_pylist(), key=itemgetter("client_id", "sequence_no", "n_trees")
    )
    by_shape = {}
    for _, (*shorter, longest) in groupby(
        sorted_trials, itemgetter("client_id", "sequence_no")
    ):
        class_sizes = _class_sizes(folds[longest["client_id"], longest["left_out"]])
        packed = histograms.can_pack(*class_sizes, longest["churner_weight"])
        by_shape.setdefault(
            (longest["max_depth"], longest["n_trees"], packed), []
        ).append([*shorter, longest])
    for shape, sequences in by_shape.items():
        total_rows = sum(
            sequence[0]["train_rows"] + histograms.CELLS for sequence in sequences
        )
        n_stacks = min(ceil(total_rows / STACKED_ROWS), len(sequences))
        for stack_idx in range(n_stacks):
            yield _Stack(folds, sequences[stack_idx::n_stacks], *shape)


def _class_sizes(binned: Record) -> tuple[int, int]:
    """Count the churners and non-churners in the training rows."""
    churned, is_train = (
        np.frombuffer(binned[name], bool) for name in ("churned", "used")
    )
    return np.count_nonzero(is_train & churned), np.count_nonzero(is_train & ~churned)


class _Stack:
    """A batch of sequences with the same depth and tree count, from any clients, that are trained together.

    ``trials`` lists each sequence's trials. The arrays hold one copy of the client's rows per sequence, and
    ``sequence`` maps each row to its sequence. The first ``n_used`` rows are training rows. The rest are held out
    and only routed through the trees, so their ``margins`` are ready for evaluation after any boosting round.
    """

    def __init__(
        self,
        folds: dict[tuple[str, int], Record],
        trials: list[list[Record]],
        depth: int,
        n_trees: int,
        packed: bool,
    ):
        self.trials = trials
        self.depth = depth
        self.n_trees = n_trees
        self.packed = packed
        binned = [folds[trial["client_id"], trial["left_out"]] for trial, *_ in trials]
        churner_weights, self.rates = (
            np.array([trial[name] for trial, *_ in trials])
            for name in ("churner_weight", "learning_rate")
        )
        self.edges = [np.frombuffer(record["edges"]) for record in binned]

        cells, churned, is_train = (
            np.concatenate([np.frombuffer(record[name], dtype) for record in binned])
            for name, dtype in (
                ("cells", histograms.PACKED_ROW_DTYPE),
                ("churned", bool),
                ("used", bool),
            )
        )
        sequence_idx = np.arange(len(binned)).repeat(
            [len(record["used"]) for record in binned]
        )
        order = np.argsort(~is_train, kind="stable")
        self.n_used = is_train.sum()
        self.sequence = sequence_idx[order]
        self.cells = cells[order]
        self.churned = churned[order].astype(np.int32)
        self.weights = np.where(self.churned, churner_weights[self.sequence], 1.0)
        n_churners, n_non_churners = np.array(list(map(_class_sizes, binned))).T
        self.priors = histograms.prior_margin(
            n_churners, n_non_churners, churner_weights
        )
        self.margins = self.priors[self.sequence]

    def grow(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Add one tree to every sequence per boosting round, yielding the splits and leaf sums."""
        train_slice, learning_rates = slice(self.n_used), self.rates[:, None]
        churned = self.churned[train_slice].astype(float)

        def apply_splits(
            splits: np.ndarray, slots: np.ndarray, n_slots: int
        ) -> np.ndarray:
            nonlocal nodes
            nodes = histograms.route_to_children(self.cells, nodes, splits)
            return histograms.build_node_histograms(
                self.cells[train_slice], nodes[train_slice], gradients, slots, n_slots
            )

        for _ in range(self.n_trees):
            gradients = histograms.gradients(
                self.margins[train_slice],
                churned,
                self.weights[train_slice],
                self.packed,
            )
            nodes = self.sequence
            roots = histograms.build_histogram(
                self.cells[train_slice], nodes[train_slice], gradients, len(self.rates)
            )
            splits, leaf_sums = histograms.grow_trees(roots, self.depth, apply_splits)
            self.margins += (
                learning_rates * histograms.compute_leaf_weights(leaf_sums)
            ).take(nodes)
            yield splits, leaf_sums

    def outcomes(self, sequence_idx: int) -> np.ndarray:
        """Return a sequence's confusion counts on its held-out rows, using the trees trained so far."""
        holdout_idx = self.n_used + np.flatnonzero(
            self.sequence[self.n_used :] == sequence_idx
        )
        return compute_confusion_counts(
            self.margins[holdout_idx] > 0, self.churned[holdout_idx]
        )


def _feature_bin_edges(features: np.ndarray, is_train: np.ndarray) -> np.ndarray:
    value_counts = (
        np.unique(histograms.quantize(column[is_train]), return_counts=True)
        for column in features.T
    )
    return np.concatenate(
        [histograms.bin_edges(*feature_counts) for feature_counts in value_counts]
    )
