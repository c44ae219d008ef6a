"""Historical analysis of stored reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs.report_store import ReportStore
from stayline.operators import history
from stayline.plans.defaults import TODAY, resolve_output_folder
from stayline.sinks.tables import save
from stayline.sources.reports import read_reports
from stayline.sources.tables import read_files, read_table


def report_documents_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load report documents of all versions into typed tables, recording any that are unreadable."""
    store = ReportStore(spark, resolve_output_folder(spark, output_dir))
    store.load(read_files(spark, data_dir, "report_files"))
    return store.documents().selectExpr(
        "object_key",
        "client_id",
        "filename",
        "load_status",
        "meta.pipeline_version AS report_version",
        "report_date",
        "summary.avg_risk_score",
        "model.winner",
        "watchlist_entries",
        "array_size(summary.macro_drivers) AS macro_entries",
    )


def report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each client's churn rate, watchlist size and exposure across consecutive reports."""
    return history.report_trend(read_reports(spark, data_dir, "summary"))


def watchlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify watchlist additions, removals and tier changes between each client's consecutive reports."""
    return history.watchlist_changes(read_reports(spark, data_dir, "watchlist"))


def watchlist_outcomes(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """Backtest past watchlists by counting flagged members who cancelled within 30 days, per tier."""
    reports = read_reports(spark, data_dir, "watchlist")
    return history.watchlist_outcomes(
        reports, read_table(spark, data_dir, "memberships"), day
    )


def model_benchmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write anonymised model performance statistics across all stored reports to ``model_benchmarks``."""
    statistics = history.model_benchmarks(read_reports(spark, data_dir, "model"))
    return save(
        statistics, f"{resolve_output_folder(spark, output_dir)}/model_benchmarks"
    )
