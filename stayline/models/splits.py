"""Stratified holdout and cross-validation folds with exact sizes, independent of row order and partitioning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number

from stayline.functions.members import is_labelled, is_trainable
from stayline.operators.skew import join_lookup
from stayline.schemas import require_member_columns
from stayline.session import materialize
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.tables import save_to_scratch

FOLDS = 5
# Each class is sorted in hash ranges of about this many rows.
RANGE_ROWS = 20_000

# Sentinel ``left_out`` value for a trial that is fitted on all training rows.
NO_FOLD = -1


def stratify(
    members: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS, folds: int = FOLDS
) -> DataFrame:
    """Add ``split_name``, ``fold`` (null in the holdout) and per-class row counts to labelled rows.

    Each client's churners and stayers are ordered by a seeded hash of ``row_id``. The first rows of each class
    are held out and the rest are assigned to folds round-robin. Thresholding the hash instead
    would be cheaper, but could leave a small club's holdout without a churner.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")
    return (
        _with_shuffled_rank(members, settings.seed)
        .withColumn(
            "class_test_rows", expr(f"floor(class_rows * {settings.test_size}D + 0.5D)")
        )
        .selectExpr(
            "* EXCEPT (place)",
            "class_rows - class_test_rows AS class_train_rows",
            "if(place <= class_test_rows, 'test', 'train') AS split_name",
            f"if(place <= class_test_rows, NULL, int((place - class_test_rows - 1) % {folds})) AS fold",
        )
    )


def _with_shuffled_rank(members: DataFrame, seed: int) -> DataFrame:
    """Add ``class_rows`` and ``place``, each row's 1-based rank within its class when ordered by a seeded hash.

    Hashes are uniform, so equal-width hash ranges have similar row counts and a large class can be partitioned
    without sampling. A row's rank is its rank within its range plus the row count of all preceding ranges.
    """
    class_key = ["client_id", "churned"]
    range_key = ["client_id", "churned", "_range"]
    bucketed = (
        join_lookup(
            members,
            members.groupBy(*class_key).agg(expr("count(*) AS class_rows")),
            class_key,
        )
        .withColumn("_draw", expr(f"xxhash64(row_id, {seed}L)"))
        .withColumn(
            "_range",
            expr(f"((_draw >> 32) + {2**31}L) * ceil(class_rows / {RANGE_ROWS}) >> 32"),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*class_key).orderBy("_range")
    )
    range_counts = (
        bucketed.filter(f"class_rows > {RANGE_ROWS}").groupBy(*range_key).count()
    )
    range_offsets = range_counts.select(
        *range_key, (cumulative_count - col("count")).alias("_earlier")
    )
    rank_in_range = row_number().over(
        Window.partitionBy(*range_key).orderBy("_draw", "row_id")
    )
    rank_in_class = (coalesce("_earlier", lit(0)) + rank_in_range).alias("place")
    input_columns = (f"`{name}`" for name in members.columns)
    return join_lookup(bucketed, range_offsets, range_key, "left").select(
        *input_columns, rank_in_class, "class_rows"
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows ready for fitting.

    Attributes:
        rows: the labelled rows with their ``fold``, which is null in the holdout.
        clients: every client with its ``churners``, ``stayers``, ``train_rows``, ``test_rows`` and
            whether it is ``trainable``.
        folds: the number of folds the training rows are split into.
    """

    rows: DataFrame
    clients: DataFrame
    folds: int

    @classmethod
    def split(
        cls,
        members: DataFrame,
        settings: AuditSettings = DEFAULT_SETTINGS,
        folds: int = FOLDS,
    ) -> "TrainingSet":
        """Hold out part of each class and assign the remaining rows to folds."""
        require_member_columns(members)
        stratified = stratify(members.filter(is_labelled()), settings, folds)
        rows = save_to_scratch(stratified.select(*members.columns, "fold"), "training")
        return cls(rows, _count_classes(members, rows), folds)

    @classmethod
    def whole(cls, members: DataFrame) -> "TrainingSet":
        """Build a training set from all labelled rows, with no holdout."""
        require_member_columns(members)
        rows = members.filter(is_labelled()).withColumn("fold", lit(0))
        return cls(rows, _count_classes(members, rows), 1)

    @property
    def trainable(self) -> DataFrame:
        """The clients with enough rows in both classes."""
        return self.clients.filter("trainable")

    @property
    def untrainable(self) -> DataFrame:
        """The clients with too few rows in either class to train a model, with their class counts."""
        return self.clients.filter("NOT trainable").select(
            "client_id", "churners", "stayers"
        )

    @property
    def train(self) -> DataFrame:
        """The training split. Fitting and tuning use only these rows."""
        return self.rows.filter("fold IS NOT NULL")

    @property
    def holdout(self) -> DataFrame:
        """The rows held out for evaluating the final model."""
        return self.rows.filter("fold IS NULL")


def _count_classes(members: DataFrame, rows: DataFrame) -> DataFrame:
    unlabelled = members.filter(~is_labelled()).select("client_id")
    return materialize(
        rows.select("client_id", "churned", "fold")
        .unionByName(unlabelled, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            expr("count_if(churned = 1) AS churners"),
            expr("count_if(churned = 0) AS stayers"),
            expr("count(fold) AS train_rows"),
            expr("count(churned) - count(fold) AS test_rows"),
        )
        .withColumn("trainable", is_trainable())
    )


def expand_training_folds(rows: DataFrame, trials: DataFrame) -> DataFrame:
    """Replicate each training row for every ``left_out`` fold in its client's trials, except the row's own fold."""
    return join_lookup(rows, trials.select("client_id", "left_out").distinct()).filter(
        "fold <> left_out"
    )
