"""Publish each client's churn report to its payload folder."""

from datetime import datetime

from pyspark.sql import DataFrame

from stayline.functions.keys import report_filename
from stayline.models.candidates import get_model_kind
from stayline.operators.drivers import watchlist_with_drivers
from stayline.operators.reports import build_report_headers, build_stored_model_section
from stayline.session import materialize, run_concurrently
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.reports import write_reports


def publish_reports(
    members: DataFrame,
    explained: DataFrame,
    model_section: DataFrame,
    store_dir: str,
    run_at: datetime,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a report for each client in ``explained`` and return the reports as read back from the store.

    Files are named by run date, so a rerun overwrites only that day's report.
    """
    headers, watchlist = run_concurrently(
        members.sparkSession,
        lambda: materialize(
            build_report_headers(members, explained, model_section, run_at, settings)
        ),
        lambda: watchlist_with_drivers(explained, settings),
    )
    return write_reports(
        headers,
        watchlist,
        store_dir,
        report_filename(run_at),
        settings.drivers_per_member,
    )


def publish_with_stored_models(
    members: DataFrame,
    models: DataFrame,
    model_name: str,
    store_dir: str,
    run_at: datetime,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ``publish_reports`` with stored models of type ``model_name``, without retraining."""
    explained = materialize(get_model_kind(model_name).explain(members, models))
    return publish_reports(
        members,
        explained,
        build_stored_model_section(models, model_name),
        store_dir,
        run_at,
        settings,
    )
