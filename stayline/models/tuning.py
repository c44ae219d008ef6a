"""Grid search and per-client champion selection. Window partitions here hold only one row per setting or model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct, to_json

from stayline.functions.members import is_complete, is_labelled
from stayline.functions.numbers import round_half_even
from stayline.models import metrics
from stayline.models.candidates import (
    BOOSTED_GRID,
    FULL_BOOSTED_GRID,
    LOGISTIC_GRID,
    RECALL_LOGISTIC_GRID,
    Candidate,
    get_model_kind,
    model_tiebreak_key,
)
from stayline.models.splits import FOLDS, NO_FOLD, TrainingSet
from stayline.operators.skew import Lookup
from stayline.session import materialize, run_concurrently
from stayline.settings import DEFAULT_SETTINGS, AuditSettings


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for grid search and champion selection.

    Attributes:
        candidates: the model types to compare, each with its parameter grid.
        folds: the number of cross-validation folds.
        measure: the metric to optimize during tuning; a key of ``metrics.METRICS``.
        decided_by: the column used to select the champion, either ``cv_score`` or a holdout metric.
    """

    candidates: Sequence[Candidate]
    folds: int = FOLDS
    measure: str = "f1"
    decided_by: str = "cv_score"


F1_SEARCH = SearchConfig((LOGISTIC_GRID, BOOSTED_GRID))
FULL_F1_SEARCH = SearchConfig((LOGISTIC_GRID, FULL_BOOSTED_GRID))
RECALL_SEARCH = SearchConfig(
    (RECALL_LOGISTIC_GRID, BOOSTED_GRID),
    folds=3,
    measure="recall",
    decided_by="test_recall",
)


def _is_first_per_client(*order_by: Column | str) -> Column:
    return row_number().over(Window.partitionBy("client_id").orderBy(*order_by)) == 1


def _expand_param_grid(training: TrainingSet, candidate: Candidate) -> DataFrame:
    return training.trainable.select("client_id", "train_rows", candidate.settings())


def cross_validate(
    training: TrainingSet, candidate: Candidate, measure: str = "f1"
) -> DataFrame:
    """Return one row per trainable client and setting with ``fold_scores``, their mean ``cv_score`` and ``is_best``."""
    folds = expr(f"explode(sequence(0, {training.folds - 1}))")
    trials = _expand_param_grid(training, candidate).withColumn("left_out", folds)
    # A client has only one row per trial, so a single shuffle by client covers both the aggregation and the ranking.
    scores = (
        candidate.kind.evaluate(training.train, trials)
        .withColumn("score", metrics.METRICS[measure]())
        .repartition("client_id")
        .groupBy("client_id", col("setting_no").alias("scored_no"))
        .agg(
            expr(f"sum({' + '.join(metrics.CONFUSION_COLUMNS)}) AS train_rows"),
            expr(
                "sort_array(collect_list(struct(left_out, score))).score AS fold_scores"
            ),
        )
    )
    mean_expr = "aggregate(fold_scores, 0D, (total, score) -> total + score) / size(fold_scores)"
    return materialize(
        scores.select("*", candidate.settings())
        .filter("setting_no = scored_no")
        .selectExpr(
            "client_id",
            "setting_no",
            *candidate.grid,
            "train_rows",
            "fold_scores",
            f"{mean_expr} AS cv_score",
        )
        .withColumn("is_best", _is_first_per_client(desc("cv_score"), "setting_no"))
    )


def fit(
    training: TrainingSet, candidate: Candidate, scores: DataFrame | None = None
) -> DataFrame:
    """Fit each client on all its training rows, using its best setting in ``scores``, or the first if not given."""
    selected_params = (
        _expand_param_grid(training, candidate).filter("setting_no = 1")
        if scores is None
        else scores.filter("is_best")
    )
    trials = selected_params.selectExpr(
        "client_id",
        "train_rows",
        "setting_no",
        *candidate.grid,
        f"{NO_FOLD} AS left_out",
    )
    return candidate.kind.train(training.train, trials)


@dataclass(frozen=True)
class Champions:
    """The results of a grid search and the selected models.

    Attributes:
        training: the rows and clients used for the search.
        results: one row per trainable client and candidate, with ``best_params``, ``cv_score``, holdout
            confusion counts, unrounded ``test_*`` metrics and ``is_champion``.
        models: for each ``model_name``, the fitted models of the clients whose champion is of that type.
    """

    training: TrainingSet
    results: DataFrame
    models: Mapping[str, DataFrame]

    def explain(self, members: DataFrame) -> DataFrame:
        """Score and explain every complete row with its client's champion, named in ``model_name``."""
        complete = members.filter(is_complete())
        explained = (
            get_model_kind(name)
            .explain(complete, models)
            .withColumn("model_name", lit(name))
            for name, models in self.models.items()
        )
        return reduce(DataFrame.unionByName, explained)

    def holdout_report(self, *result_columns: str) -> DataFrame:
        """Return each champion's holdout classification report, along with the given columns of ``results``."""
        return metrics.classification_report(
            self.results.filter("is_champion"), *result_columns
        )


def find_champions(
    members: DataFrame,
    search: SearchConfig = F1_SEARCH,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> Champions:
    """Tune every candidate on the same folds, refit it with its best setting, and select one champion per client."""
    training = TrainingSet.split(members, settings, search.folds)
    tuned = run_concurrently(
        members.sparkSession,
        *(
            partial(_tune_candidate, training, candidate, search.measure)
            for candidate in search.candidates
        ),
    )
    results = Lookup.of(
        reduce(DataFrame.unionByName, (result for _, result in tuned))
        .withColumns(
            {f"test_{name}": metric() for name, metric in metrics.METRICS.items()}
        )
        .withColumn(
            "is_champion",
            _is_first_per_client(desc(search.decided_by), model_tiebreak_key()),
        )
    )

    def select_champion_models(name: str, fitted: DataFrame) -> tuple[str, DataFrame]:
        champion_results = results.hinted().filter(
            col("is_champion") & (col("model_name") == name)
        )
        return name, materialize(
            fitted.join(champion_results, "client_id", "left_semi")
        )

    jobs = (
        partial(select_champion_models, candidate.model_name, fitted)
        for candidate, (fitted, _) in zip(search.candidates, tuned)
    )
    return Champions(
        training, results.table, dict(run_concurrently(members.sparkSession, *jobs))
    )


def _tune_candidate(
    training: TrainingSet, candidate: Candidate, measure: str
) -> tuple[DataFrame, DataFrame]:
    scores = cross_validate(training, candidate, measure)
    models = materialize(fit(training, candidate, scores))
    best_scores = scores.filter("is_best").select(
        "client_id",
        lit(candidate.model_name).alias("model_name"),
        "train_rows",
        to_json(struct(*candidate.grid)).alias("best_params"),
        "cv_score",
    )
    holdout_counts = metrics.confusion_counts(
        candidate.kind.score(training.holdout, models)
    )
    result = best_scores.join(holdout_counts, "client_id", "left").fillna(
        0, list(metrics.CONFUSION_COLUMNS)
    )
    return models, result.withColumn(
        "test_rows", expr(" + ".join(metrics.CONFUSION_COLUMNS))
    )


def score_labelled(members: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Score each labelled row with every stored model of its client, returning it once per ``model_name``."""
    labelled = members.filter(is_labelled()).drop("member_id")
    scored = (
        get_model_kind(name)
        .score(labelled, model_df)
        .withColumn("model_name", lit(name))
        for name, model_df in models.items()
    )
    return reduce(DataFrame.unionByName, scored)


def compare_stored_models(
    members: DataFrame, models: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the F1 and recall of stored models, keyed by ``model_name``, on the same labelled rows."""
    scored = score_labelled(members, models)
    evaluated = metrics.confusion_counts(
        scored, round_half_even("margin", 9), by=["client_id", "model_name"]
    ).select(
        "client_id",
        "model_name",
        expr(" + ".join(metrics.CONFUSION_COLUMNS)).alias("n_rows"),
        metrics.f_score().alias("f1_score"),
        metrics.recall().alias("recall_score"),
    )
    return evaluated.withColumns(
        {
            f"wins_by_{name}": _is_first_per_client(
                desc(f"{name}_score"), model_tiebreak_key()
            )
            for name in ("f1", "recall")
        }
    )
