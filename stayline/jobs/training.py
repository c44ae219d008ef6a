"""Train models and save them with the schema that scoring expects.

Models are written to ``models/`` as ``linear_models.parquet`` or ``boosted_trees.parquet``, which later runs can
use as their stored models. ``untrainable_clients`` lists clients with too few rows in a class.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from stayline.functions.members import is_complete, probability
from stayline.models import tuning
from stayline.models.candidates import Candidate, get_model_kind
from stayline.models.splits import TrainingSet
from stayline.session import materialize, run_concurrently
from stayline.sinks.tables import save, write_table


def fit_models(
    training: TrainingSet,
    candidate: Candidate,
    output_dir: str,
    cv_scores: DataFrame | None = None,
) -> DataFrame:
    """Fit and save one model per trainable client, and return the saved models."""
    models, _ = run_concurrently(
        training.rows.sparkSession,
        lambda: save(
            tuning.fit(training, candidate, cv_scores),
            f"{output_dir}/models/{candidate.kind.table}.parquet",
        ),
        lambda: write_table(training.untrainable, f"{output_dir}/untrainable_clients"),
    )
    return models


def search_grid(
    training: TrainingSet, candidate: Candidate, output_dir: str
) -> DataFrame:
    """Cross-validate the hyperparameter grid, refit and save each client's best model, and return all scores."""
    cv_scores = tuning.cross_validate(training, candidate)
    fit_models(training, candidate, output_dir, cv_scores)
    return cv_scores


def fit_and_score_split(
    training: TrainingSet, candidate: Candidate, output_dir: str
) -> DataFrame:
    """Fit on the training split, then add ``split_name`` and the saved model's ``probability`` to both splits."""
    scored = candidate.kind.score(
        training.rows, fit_models(training, candidate, output_dir)
    )
    return scored.withColumns(
        {
            "split_name": expr("if(fold IS NULL, 'test', 'train')"),
            "probability": probability(),
        }
    )


def fit_and_score_out_of_time(
    past: DataFrame, current: DataFrame, candidate: Candidate, output_dir: str
) -> DataFrame:
    """Fit on the ``past`` snapshots of a ``feature_history`` and score the ``current`` snapshot.

    Returns the complete rows of ``current`` for trainable clients, with the saved model's ``probability``.
    """
    row_id = xxhash64("snapshot_date", "client_id", "member_id")
    models = fit_models(
        TrainingSet.whole(materialize(past.withColumn("row_id", row_id))),
        candidate,
        output_dir,
    )
    scored = candidate.kind.score(
        current.filter(is_complete()).withColumn("row_id", row_id), models
    )
    return scored.withColumn("probability", probability())


def save_champions(champions: tuning.Champions, output_dir: str) -> None:
    """Save the champion models, their per-class reports, and every candidate's hyperparameters and metrics."""
    tables = {
        **{
            f"models/{get_model_kind(name).table}.parquet": models
            for name, models in champions.models.items()
        },
        "candidates": champions.results,
        "holdout_reports": champions.holdout_report(),
        "untrainable_clients": champions.training.untrainable,
    }
    run_concurrently(
        champions.results.sparkSession,
        *(
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ),
    )
