"""Train gradient-boosted trees for clients whose rows span more than one shard.

Rows are binned once per shard and left-out fold into a *cell file* shared by all boosting sequences of that fold. If a
sequence's cell files fit in a task's memory, that task trains all its trees, so training takes a single Spark job.

Otherwise, a *block* holds one sequence's margins for one shard. Each Spark job then adds a level to the current trees
of all clients and sequences: blocks yield gradient histograms, Spark sums them, and splits are chosen from the totals.

Only histograms are shuffled. Margins are checkpointed every few trees, and later trees are replayed on top of them.
Cell files and margins are kept in shared storage, so losing an executor only loses its running tasks.
"""

import uuid
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode
from pyspark.sql.types import StructType

from stayline.models import histograms, trees
from stayline.models.metrics import CONFUSION_COLUMNS, confusion_counts
from stayline.models.shards import (
    Record,
    cogroup,
    to_feature_matrix,
    compute_partial_sums,
    map_records,
    map_shards,
    sum_shards,
)
from stayline.models.splits import expand_training_folds
from stayline.operators.skew import Lookup, join_lookup
from stayline.schemas import FEATURES, TREE_NODES_TYPE
from stayline.session import materialize, new_scratch_folder, task_count
from stayline.sinks.objects import put_object
from stayline.sinks.tables import save, write_table
from stayline.sources.paths import to_arrow_uri

SHARD_ROWS = 100_000
LEVELS_PER_CHECKPOINT = 20
# Memory per row for in-task training: cells, label, margin, gradients and node.
IN_TASK_ROW_BYTES = 8 + 1 + 8 + 16 + 8
# Rows per slice for in-task training, sized so that a slice's arrays fit in the CPU cache.
SLICE_ROWS = 16_000

_SEQUENCE_KEY = ["client_id", "sequence_no"]
_KEY_SCHEMA = "client_id string, sequence_no int"
_SETTINGS_SCHEMA = (
    f"{_KEY_SCHEMA}, max_depth int, learning_rate double, churner_weight double"
)
_SEQUENCE_SCHEMA = f"{_SETTINGS_SCHEMA}, left_out int, n_trees int, train_rows bigint, edges array<double>, prior double"
_BLOCK_SCHEMA = f"{_KEY_SCHEMA}, shard int, cell_file string, margins binary"
_TREE_SCHEMA = "tree_no int, cuts array<int>, leaf_sums array<double>"
# Per-sequence state: the tree count (``grown``), trees finished since the last checkpoint, and the current ``cuts``.
_TRAINING_STATE_SCHEMA = f"{_SETTINGS_SCHEMA}, n_trees int, grown int, recent array<struct<{_TREE_SCHEMA}>>, cuts array<int>"
# Upper bound on the state size: an int cut and two doubles per tree and leaf, plus the key and settings.
_TRAINING_STATE_BYTES = f"({LEVELS_PER_CHECKPOINT} DIV max_depth + 2) * (20 * shiftleft(1L, max_depth) + 100) + length(client_id) * 4"
_BINNED_ROW_DTYPE = np.dtype(
    [("cells", histograms.PACKED_ROW_DTYPE), ("churned", np.uint8)]
)


def train(
    rows: DataFrame,
    trials: DataFrame,
    shard_rows: int = SHARD_ROWS,
    task_rows: int = 0,
    on_ready: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Train every trial and return one row per trial and ``tree_no`` with the tree's ``nodes``.

    Clients with up to ``task_rows`` rows are trained in one task per sequence, and larger ones level by level across
    tasks. ``on_ready`` is called once the preparation jobs have finished and training is about to start.
    """
    sequences = materialize(_build_binned_sequences(rows, trials))
    fits_in_task = col("train_rows") <= task_rows
    strategies = (
        (_grow_trees_in_task, sequences.filter(fits_in_task)),
        (_grow_trees_distributed, sequences.filter(~fits_in_task)),
    )
    tree_dfs = (
        grow(rows, subset, shard_rows, on_ready)
        for grow, subset in strategies
        if not subset.isEmpty()
    )
    fitted_trees = reduce(DataFrame.union, tree_dfs)
    schema = f"{_KEY_SCHEMA}, tree_no int, nodes {TREE_NODES_TYPE}"
    serialized_trees = materialize(
        map_records(fitted_trees.join(sequences, _SEQUENCE_KEY), _with_nodes, schema)
    )
    return serialized_trees.join(trials, _SEQUENCE_KEY).filter("tree_no < n_trees")


def _build_blocks(
    rows: DataFrame, sequences: DataFrame, shard_rows: int, folder: str
) -> DataFrame:
    shard_counts = sequences.selectExpr(
        "client_id", f"ceil(train_rows / {shard_rows}) AS shards"
    ).distinct()
    pack = partial(_pack_blocks, to_arrow_uri(rows.sparkSession, f"{folder}/cells"))
    return map_shards(rows, sequences, shard_counts, pack, _BLOCK_SCHEMA)


def _grow_trees_in_task(
    rows: DataFrame, sequences: DataFrame, shard_rows: int, on_ready: Callable[[], None]
) -> DataFrame:
    blocks = _build_blocks(
        rows, sequences, shard_rows, new_scratch_folder(rows.sparkSession, "boosting")
    )
    files = blocks.groupBy(*_SEQUENCE_KEY).agg(
        expr("collect_list(cell_file) AS cell_files")
    )
    # Range partitioning gives each of these few long-running fits its own task; hash partitioning would not.
    partitioned = materialize(sequences.join(files, _SEQUENCE_KEY)).repartitionByRange(
        sequences.count(), *_SEQUENCE_KEY
    )
    partitioned = materialize(partitioned)
    on_ready()
    # Materialize now, or a later join might run the training inside a broadcast and hit the broadcast timeout.
    fitted = materialize(
        map_records(
            partitioned,
            _fit_sequence,
            f"{_KEY_SCHEMA}, trees array<struct<{_TREE_SCHEMA}>>",
        )
    )
    return fitted.select(*_SEQUENCE_KEY, inline("trees"))


def _grow_trees_distributed(
    rows: DataFrame, sequences: DataFrame, shard_rows: int, on_ready: Callable[[], None]
) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "boosting")
    shard_count_expr = f"ceil(train_rows / {shard_rows})"
    limits = sequences.selectExpr(
        "max(n_trees * max_depth)",
        f"max({shard_count_expr})",
        f"sum({_TRAINING_STATE_BYTES})",
    )
    n_levels, max_shards, state_bytes = limits.first()
    blocks = _build_blocks(rows, sequences, shard_rows, folder)
    # Sort so that a sequence's blocks are read together and pre-aggregated into one histogram before the shuffle.
    blocks = blocks.repartition(
        task_count(spark), *_SEQUENCE_KEY, "shard"
    ).sortWithinPartitions(*_SEQUENCE_KEY)

    def join_blocks(growth: DataFrame) -> DataFrame:
        return join_lookup(
            blocks,
            Lookup(growth.filter("grown < n_trees"), state_bytes),
            _SEQUENCE_KEY,
            spread_by=["shard"],
        )

    empty_trees = array().cast(f"array<struct<{_TREE_SCHEMA}>>")
    state = sequences.withColumns(
        {"grown": lit(0), "recent": empty_trees, "cuts": array().cast("array<int>")}
    )
    state = state.select(*StructType.fromDDL(_TRAINING_STATE_SCHEMA).names)
    on_ready()
    for checkpoint_no, first_level in enumerate(
        range(0, n_levels, LEVELS_PER_CHECKPOINT)
    ):
        # Alternate between two folders, so checkpoints never take more than twice the size of the margins.
        blocks = save(blocks, f"{folder}/margins_{checkpoint_no % 2}")
        for _ in range(min(LEVELS_PER_CHECKPOINT, n_levels - first_level)):
            partials = compute_partial_sums(
                join_blocks(state),
                _build_block_histogram,
                _SEQUENCE_KEY,
                _TRAINING_STATE_SCHEMA,
            )
            next_state = sum_shards(
                partials, _SEQUENCE_KEY, max_shards, _add_level, _TRAINING_STATE_SCHEMA
            )
            state = Lookup.within(
                next_state.union(state.filter("grown = n_trees")), state_bytes
            ).table
        write_table(
            state.select(*_SEQUENCE_KEY, inline("recent")),
            f"{folder}/trees/save_no={checkpoint_no}",
        )
        blocks = map_records(join_blocks(state), _with_updated_margins, _BLOCK_SCHEMA)
        state = state.filter("grown < n_trees").withColumn("recent", empty_trees)

    return (
        spark.read.schema(f"{_KEY_SCHEMA}, {_TREE_SCHEMA}")
        .parquet(f"{folder}/trees")
        .drop("save_no")
    )


def evaluate(
    rows: DataFrame,
    trials: DataFrame,
    shard_rows: int = SHARD_ROWS,
    task_rows: int = 0,
    on_ready: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Return each trial's confusion counts on its left-out fold, scoring it under a synthetic ``client_id``."""
    trial_key = ["client_id", "setting_no", "left_out"]
    trial_id_expr = f"concat_ws('/', {', '.join(trial_key)}) AS client_id"
    models = train(rows, trials, shard_rows, task_rows, on_ready).selectExpr(
        "tree_no AS tree_id", trial_id_expr, "nodes"
    )
    left_out = join_lookup(
        rows.withColumnRenamed("fold", "left_out"),
        trials.select(*trial_key),
        ["client_id", "left_out"],
    )
    validation_rows = left_out.selectExpr(
        "client_id AS owner",
        trial_id_expr,
        *trial_key[1:],
        "row_id",
        *FEATURES,
        "churned",
    )
    return confusion_counts(
        trees.score(validation_rows, models), by=["owner", *trial_key[1:]]
    ).toDF(*trial_key, *CONFUSION_COLUMNS)


def _build_binned_sequences(rows: DataFrame, trials: DataFrame) -> DataFrame:
    """Return one row per sequence with bin ``edges`` and ``prior``, from exact counts of the quantized values."""
    step_expr = f"power(2, floor(log2(abs(value))) + 1 - {histograms.SIGNIFICANT_BITS})"
    counts = (
        expand_training_folds(rows, trials)
        .select(
            "client_id",
            "left_out",
            "churned",
            posexplode(array(*FEATURES)).alias("place", "value"),
        )
        .withColumn(
            "value",
            expr(f"coalesce(floor(try_divide(value, {step_expr})) * {step_expr}, 0D)"),
        )
        .groupBy("client_id", "left_out", "place", "value")
        .agg(expr("count(*) AS n_rows"), expr("count_if(churned = 1) AS churners"))
    )
    group_columns = [
        name for name in trials.columns if name not in ("setting_no", "n_trees")
    ]
    sequences = trials.groupBy(*group_columns).agg(expr("max(n_trees) AS n_trees"))
    return cogroup(counts, sequences, "left_out", _with_bin_edges, _SEQUENCE_SCHEMA)


def _with_bin_edges(counts: pa.Table, sequences: pa.Table) -> list[Record]:
    counts = counts.sort_by("value")
    feature_indices, values, n_rows, churners = (
        counts[name].to_numpy() for name in ("place", "value", "n_rows", "churners")
    )
    edges = [
        histograms.bin_edges(values[feature_indices == i], n_rows[feature_indices == i])
        for i in range(len(FEATURES))
    ]
    class_counts = (
        churners[feature_indices == 0].sum(),
        (n_rows - churners)[feature_indices == 0].sum(),
    )
    return [
        sequence
        | {
            "edges": np.concatenate(edges),
            "prior": histograms.prior_margin(*class_counts, sequence["churner_weight"]),
        }
        for sequence in sequences.to_pylist()
    ]


def _pack_blocks(folder_uri: str, rows: pa.Table, sequences: pa.Table) -> list[Record]:
    values = to_feature_matrix(rows)
    churned = rows["churned"].to_numpy()
    folds = rows["fold"].to_numpy()
    cell_files, blocks = {}, []
    for sequence in sequences.to_pylist():
        fold = sequence["left_out"]
        train_mask = folds != sequence["left_out"]
        if fold not in cell_files:
            # A retried task may receive its rows in a different order, so each attempt writes its own file.
            cell_files[fold] = f"{folder_uri}/{uuid.uuid4().hex}"
            packed = np.empty(train_mask.sum(), _BINNED_ROW_DTYPE)
            packed["cells"], packed["churned"] = (
                histograms.to_cells(values[train_mask], sequence["edges"]),
                churned[train_mask],
            )
            put_object(*fs.FileSystem.from_uri(cell_files[fold]), [packed.tobytes()])
        margins = np.full(train_mask.sum(), sequence["prior"])
        blocks.append(
            sequence | {"cell_file": cell_files[fold], "margins": margins.tobytes()}
        )
    return blocks


def _read_binned_rows(cell_file: str) -> np.ndarray:
    filesystem, path = fs.FileSystem.from_uri(cell_file)
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), _BINNED_ROW_DTYPE)


class _TrainingSlice:
    """A slice of one sequence's binned rows, with their margins and node assignments in the current tree."""

    def __init__(self, packed: np.ndarray, prior: float) -> None:
        self.cells = packed["cells"].copy()
        self.churned = packed["churned"].copy()
        self.margins = np.full(len(packed), prior)

    def start_tree(self, churner_weight: float) -> np.ndarray:
        """Assign all rows to the root node and return its histogram."""
        weights = np.array([1.0, churner_weight]).take(self.churned)
        self.gradients = histograms.gradients(self.margins, self.churned, weights)
        self.nodes = np.zeros(len(self.cells), np.intp)
        self.sums = histograms.build_histogram(
            self.cells, self.nodes, self.gradients, 1
        )
        return self.sums

    def split(self, cuts: np.ndarray, child_sums: np.ndarray) -> np.ndarray:
        """Route the rows to their child nodes and return the new level's histograms."""
        self.nodes = histograms.route_to_children(self.cells, self.nodes, cuts)
        self.sums = histograms.build_child_histograms(
            self.sums, child_sums, self.cells, self.nodes, self.gradients
        )
        return self.sums

    def end_tree(self, cuts: np.ndarray, leaf_values: np.ndarray) -> None:
        """Route the rows to their leaves and add the leaf values to their margins."""
        self.margins += leaf_values.take(
            histograms.route_to_children(self.cells, self.nodes, cuts)
        )


def _fit_sequence(sequence: Record) -> Record:
    slices = [
        _TrainingSlice(packed[start : start + SLICE_ROWS], sequence["prior"])
        for packed in map(_read_binned_rows, sequence["cell_files"])
        for start in range(0, len(packed), SLICE_ROWS)
    ]

    def fit_next_tree(tree_no: int) -> Record:
        cuts, child_sums = histograms.find_best_splits(
            sum(
                row_slice.start_tree(sequence["churner_weight"]) for row_slice in slices
            )
        )
        tree_cuts = cuts.tolist()
        for _ in range(1, sequence["max_depth"]):
            cuts, child_sums = histograms.find_best_splits(
                sum(row_slice.split(cuts, child_sums) for row_slice in slices)
            )
            tree_cuts += cuts.tolist()
        leaf_values = sequence["learning_rate"] * histograms.compute_leaf_weights(
            child_sums
        )
        for row_slice in slices:
            row_slice.end_tree(cuts, leaf_values)
        return {
            "tree_no": tree_no,
            "cuts": tree_cuts,
            "leaf_sums": child_sums.view(float),
        }

    return sequence | {"trees": list(map(fit_next_tree, range(sequence["n_trees"])))}


def _route_to_nodes(cells: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Return the node that each row reaches after applying the splits chosen so far."""
    cuts = np.array(cuts, np.uint8)
    nodes = np.zeros(len(cells), np.intp)
    for level in range(len(cuts).bit_length()):
        nodes = histograms.route_to_children(
            cells, nodes, cuts[2**level - 1 : 2 ** (level + 1) - 1]
        )
    return nodes


def _unpack_block(block: Record) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's cells and labels, and its margins after applying all finished trees."""
    packed = _read_binned_rows(block["cell_file"])
    cells = packed["cells"].copy()
    margins = np.frombuffer(block["margins"])
    for tree in block["recent"]:
        leaf_values = block["learning_rate"] * histograms.compute_leaf_weights(
            np.array(tree["leaf_sums"]).view(complex)
        )
        margins = margins + leaf_values.take(_route_to_nodes(cells, tree["cuts"]))
    return cells, packed["churned"], margins


def _build_block_histogram(block: Record) -> list[Record]:
    cells, churned, margins = _unpack_block(block)
    gradients = histograms.gradients(
        margins, churned, np.where(churned, block["churner_weight"], 1.0)
    )
    nodes = _route_to_nodes(cells, block["cuts"])
    return [
        block
        | {
            "sums": histograms.build_histogram(
                cells, nodes, gradients, len(block["cuts"]) + 1
            )
        }
    ]


def _add_level(growth: Record) -> Record:
    level_cuts, child_sums = histograms.find_best_splits(
        np.frombuffer(growth["sums"], complex).reshape(-1, histograms.CELLS)
    )
    cuts = growth["cuts"] + level_cuts.tolist()
    if len(cuts).bit_length() < growth["max_depth"]:
        return growth | {"cuts": cuts}
    tree = {
        "tree_no": growth["grown"],
        "cuts": cuts,
        "leaf_sums": child_sums.view(float),
    }
    return growth | {
        "grown": growth["grown"] + 1,
        "recent": [*growth["recent"], tree],
        "cuts": [],
    }


def _with_updated_margins(block: Record) -> Record:
    *_, margins = _unpack_block(block)
    return block | {"margins": margins.tobytes()}


def _with_nodes(tree: Record) -> Record:
    offsets = np.array([tree["prior"] if tree["tree_no"] == 0 else 0.0])
    cuts = np.array([tree["cuts"]])
    leaf_sums = np.array([tree["leaf_sums"]]).view(complex)
    (nodes,) = histograms.serialize_trees(
        cuts, leaf_sums, np.array(tree["edges"]), tree["learning_rate"], offsets
    )
    return tree | {"nodes": nodes.as_py()}
