"""Data splitting and model fitting, tuning and evaluation. Each model is trained only on its own client's data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.dates import month_starts
from stayline.functions.evaluation import add_codegen_barrier
from stayline.functions.members import is_labelled, probability
from stayline.functions.numbers import round_half_even
from stayline.jobs.training import (
    fit_and_score_out_of_time,
    fit_and_score_split,
    fit_models,
    save_champions,
    search_grid,
)
from stayline.models import linear, metrics, scaling, tuning
from stayline.models.candidates import (
    BOOSTED_GRID,
    FULL_BOOSTED_GRID,
    LOGISTIC_GRID,
    MODEL_KINDS,
    boosted_candidate,
    logistic_candidate,
)
from stayline.models.splits import TrainingSet, stratify
from stayline.operators.drivers import driver_columns, with_drivers
from stayline.plans.defaults import FIRST_SNAPSHOT, LAST_SNAPSHOT, resolve_output_folder
from stayline.schemas import FEATURES
from stayline.session import materialize, run_concurrently
from stayline.settings import DEFAULT_SETTINGS, METRIC_DECIMALS, AuditSettings
from stayline.sinks.tables import save_by_client
from stayline.sources.tables import read_member_table, read_table, read_tables


def _stratify_members(
    spark: SparkSession, data_dir: str, settings: AuditSettings
) -> DataFrame:
    labelled = read_table(spark, data_dir, "member_snapshots").filter(is_labelled())
    return stratify(labelled.select("row_id", "client_id", "churned"), settings)


def _stored_linear_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    members, models = read_tables(spark, data_dir, "member_snapshots", "linear_models")
    return metrics.confusion_counts(linear.score(members.filter(is_labelled()), models))


def stratified_split(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each client's labelled members into training and holdout sets, stratified by churn label."""
    return _stratify_members(spark, data_dir, settings).select(
        "row_id", "client_id", "churned", "class_rows", "class_test_rows", "split_name"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each client's training rows to five shuffled, stratified folds."""
    return _stratify_members(spark, data_dir, settings).select(
        "row_id", "client_id", "churned", "class_train_rows", "fold"
    )


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's feature means and population standard deviations."""
    return scaling.scaler_stats(read_table(spark, data_dir, "member_snapshots"))


def weighted_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic model's input: standardised features, label and balanced class weight."""
    return scaling.weighted_feature_matrix(
        read_table(spark, data_dir, "member_snapshots")
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored logistic model on labelled rows: confusion counts, precision, recall, F1 and F2."""
    metric_columns = {
        f"{name}_score": metric_fn() for name, metric_fn in metrics.METRICS.items()
    }
    return _stored_linear_confusion_counts(spark, data_dir).withColumns(metric_columns)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics, accuracy, and macro and weighted averages for each stored logistic model."""
    return metrics.classification_report(
        _stored_linear_confusion_counts(spark, data_dir)
    )


def stored_model_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's stored models on current labels, and select the champion by F1 and by recall."""
    models = {
        name: read_table(spark, data_dir, kind.table)
        for name, kind in MODEL_KINDS.items()
    }
    return tuning.compare_stored_models(
        read_table(spark, data_dir, "member_snapshots"), models
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one regularised logistic model per client; return the odds ratio of each term."""
    training_set = TrainingSet.whole(read_member_table(spark, data_dir))
    models = fit_models(
        training_set, logistic_candidate(), resolve_output_folder(spark, output_dir)
    )
    terms = ", ".join(
        f"'{name}', exp(weights[{index}])" for index, name in enumerate(FEATURES)
    )
    return models.join(training_set.clients, "client_id").selectExpr(
        "client_id",
        f"stack({len(FEATURES) + 1}, 'intercept', exp(intercept), {terms}) AS (term, odds_ratio)",
        "train_rows AS n_rows",
    )


def logistic_balanced_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic model per client, weighted to offset class imbalance, and score its members."""
    members = read_member_table(spark, data_dir)
    balanced_candidate = logistic_candidate(class_weight=["balanced"])
    models = fit_models(
        TrainingSet.whole(members),
        balanced_candidate,
        resolve_output_folder(spark, output_dir),
    )
    return linear.score(members, models).select(
        "row_id", "client_id", "member_id", probability().alias("probability")
    )


def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune regularisation and class weight by five-fold F1, and save each client's best logistic model."""
    training_set = TrainingSet.split(read_member_table(spark, data_dir), settings)
    return search_grid(
        training_set, LOGISTIC_GRID, resolve_output_folder(spark, output_dir)
    )


def boosted_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save 100 boosted trees per client on its training rows, and score all its labelled rows."""
    training_set = TrainingSet.split(read_member_table(spark, data_dir), settings)
    scored = fit_and_score_split(
        training_set, boosted_candidate(), resolve_output_folder(spark, output_dir)
    )
    return scored.select("row_id", "client_id", "churned", "split_name", "probability")


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    full_grid: bool = False,
) -> DataFrame:
    """Tune depth, tree count and positive class weight by five-fold F1, and save each client's best boosted model.

    The full grid has 81 parameter combinations instead of 8, and adds the ``learning_rate`` column.
    """
    training_set = TrainingSet.split(read_member_table(spark, data_dir), settings)
    scores = search_grid(
        training_set,
        FULL_BOOSTED_GRID if full_grid else BOOSTED_GRID,
        resolve_output_folder(spark, output_dir),
    )
    return scores if full_grid else scores.drop("learning_rate")


def champion_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    full_grid: bool = False,
) -> DataFrame:
    """Tune both candidates per client, select by cross-validated F1, and report holdout metrics for each."""
    search = tuning.FULL_F1_SEARCH if full_grid else tuning.F1_SEARCH
    champions = tuning.find_champions(
        read_member_table(spark, data_dir), search, settings
    )
    save_champions(champions, resolve_output_folder(spark, output_dir))
    test_metrics = (
        round_half_even(f"test_{name}", METRIC_DECIMALS).alias(f"test_{name}")
        for name in metrics.METRICS
    )
    return champions.results.select(
        "client_id",
        "model_name",
        "train_rows",
        "test_rows",
        "best_params",
        "cv_score",
        *test_metrics,
        "is_champion",
    )


def champion_scores_explained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and explain every complete member row with its client's newly trained champion model.

    Saves the champion models, and writes the scores with their drivers to ``champion_scores``.
    """
    members = read_member_table(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    champions = tuning.find_champions(members, settings=settings)
    columns = [
        "row_id",
        "client_id",
        "member_id",
        "model_name",
        "margin",
        "churn_probability",
        "risk_level",
        "base_margin",
        "contributions",
    ]
    scored = add_codegen_barrier(champions.explain(members).select(*columns))
    num_drivers = settings.drivers_per_member
    explained = with_drivers(scored, num_drivers, denoise=False).select(
        *columns, *driver_columns(num_drivers)
    )
    scores, _ = run_concurrently(
        spark,
        lambda: save_by_client(explained, f"{output_path}/champion_scores"),
        lambda: save_champions(champions, output_path),
    )
    return scores.select(*columns, "driver_1")
