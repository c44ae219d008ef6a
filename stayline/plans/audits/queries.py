"""End-to-end churn audits and the daily client watchlist."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs.audit import audit_members, audit_uploads
from stayline.jobs.audit_evidence import AuditEvidence
from stayline.jobs.publishing import publish_with_stored_models
from stayline.jobs.screened_audit import audit_screened_uploads
from stayline.models import linear
from stayline.models.candidates import get_model_kind
from stayline.models.tuning import F1_SEARCH, FULL_F1_SEARCH, RECALL_SEARCH
from stayline.operators.watchlists import build_ranked_watchlist
from stayline.plans.defaults import (
    TODAY,
    start_of_day,
    resolve_output_folder,
    resolve_store_folder,
)
from stayline.schemas import LOGISTIC_REGRESSION
from stayline.session import materialize
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.tables import save, save_by_client
from stayline.sources.prepared_csv import read_member_csv
from stayline.sources.tables import (
    read_files,
    read_member_table,
    read_table,
    read_tables,
)


def churn_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    day: date = TODAY,
    settings: AuditSettings = DEFAULT_SETTINGS,
    client: str | None = None,
    filename: str | None = None,
    full_grid: bool = False,
) -> DataFrame:
    """Audit each client's latest upload: tune, score, explain and write a JSON churn report.

    Returns one row per client with its ``status`` and key metrics. The same rows are written to
    ``audit_runs``, along with the columns missing from any rejected file. Each day's champion models
    and their holdout metrics are saved under ``audits/``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    runs = audit_uploads(
        read_files(spark, data_dir, "raw_files", client),
        resolve_store_folder(output_path, store_dir),
        AuditEvidence(spark, output_path, day),
        start_of_day(day),
        settings,
        FULL_F1_SEARCH if full_grid else F1_SEARCH,
        client,
        filename,
    )
    return save(runs, f"{output_path}/audit_runs").drop("missing_columns")


def screened_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    day: date = TODAY,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Audit each client's latest upload, skipping restricted clients, rejecting personal data and excluding age.

    Returns one row per client with its ``status`` and its champion model's holdout metrics. ``audits/`` stores each
    day's champion models, their placeholder ages and per-class reports, and the ``refusals`` with their reasons.
    """
    output_path = resolve_output_folder(spark, output_dir)
    raw_files = read_files(spark, data_dir, "raw_files")
    requests = read_table(spark, data_dir, "rights_requests")
    store_path = resolve_store_folder(output_path, store_dir)
    evidence = AuditEvidence(spark, output_path, day)
    return audit_screened_uploads(
        raw_files, requests, store_path, evidence, start_of_day(day), settings
    )


def churn_audit_recall_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = TODAY,
    settings: AuditSettings = DEFAULT_SETTINGS,
    client: str = "demo_client",
) -> DataFrame:
    """Audit a prepared member table for clients that prioritise recall over precision.

    Both candidate models are tuned for recall with 3-fold cross-validation, and the one with the higher
    holdout recall is selected. ``data_dir`` may also be a ``.csv`` file, whose rows are assigned to ``client``
    unless it has a ``client_id`` column. Reports are written to ``{client}/payloads/`` and champion models to
    ``audits/`` under ``output_dir``.
    """
    is_csv = data_dir.lower().endswith(".csv")
    members = (
        materialize(read_member_csv(spark, data_dir, client))
        if is_csv
        else read_member_table(spark, data_dir)
    )
    output_path = resolve_output_folder(spark, output_dir)
    save_evidence = partial(
        AuditEvidence(spark, output_path, day).save, keep_other_clients=is_csv
    )
    audit = audit_members(
        members, output_path, save_evidence, start_of_day(day), settings, RECALL_SEARCH
    )
    return audit.recalls()


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = TODAY,
    settings: AuditSettings = DEFAULT_SETTINGS,
    model_name: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Score all clients with their stored models and publish a report for each, without retraining.

    Uses logistic regression unless ``model_name`` selects boosted trees. Reports are written to
    ``{client}/payloads/`` under ``output_dir``. Returns one row per report, read back from storage.
    """
    members, models = read_tables(
        spark, data_dir, "member_snapshots", get_model_kind(model_name).table
    )
    store_path = resolve_output_folder(spark, output_dir)
    return publish_with_stored_models(
        members, models, model_name, store_path, start_of_day(day), settings
    ).selectExpr(
        "client_id",
        "report_key",
        "meta.report_name",
        "meta.snapshot_date",
        "meta.generated_at",
        "meta.model_type",
        "meta.total_members",
        "summary.total_long_term_var",
        "recovery_projection.annual_recovery",
        "member_ltv.avg_ltv",
        "watchlist_entries",
        "first_entry.member_id AS first_member_id",
        "get(summary.macro_drivers, 0).feature AS first_macro_driver",
    )
