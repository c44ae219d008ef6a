"""Access control and dashboard views for the client portal."""

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import access, dashboards
from stayline.sources.reports import read_reports
from stayline.sources.tables import read_table, read_tables


def access_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the access configuration into user-to-client grants."""
    return access.access_grants(read_table(spark, data_dir, "portal_users"))


def report_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each portal user's report cards, built from the readable reports of the clients they can access."""
    return access.report_catalogue(
        read_table(spark, data_dir, "portal_users"), read_reports(spark, data_dir)
    )


def dashboard_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dashboard request against the user's grants and the stored reports."""
    requests, users = read_tables(spark, data_dir, "portal_requests", "portal_users")
    return access.dashboard_request_outcomes(
        requests, users, read_reports(spark, data_dir)
    )


def report_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise report views and denied requests by client and account, for access reviews and incident reports."""
    requests, users = read_tables(spark, data_dir, "portal_requests", "portal_users")
    return access.report_access_summary(requests, users, read_reports(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard header, KPIs and footer values for each stored report."""
    return dashboards.build_kpis(
        read_reports(spark, data_dir, "summary", "recovery_projection", "member_ltv")
    )


def dashboard_watchlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored watchlist as the seven display columns of the dashboard table."""
    return dashboards.build_watchlist_table(read_reports(spark, data_dir, "watchlist"))


def dashboard_driver_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers of each stored watchlist entry as ranked detail rows with signed impacts."""
    return dashboards.build_driver_detail(read_reports(spark, data_dir, "watchlist"))


def dashboard_risk_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered risk tier counts and shares for each stored report's bar chart."""
    return dashboards.build_risk_bars(read_reports(spark, data_dir, "summary"))


def dashboard_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three suggested actions per macro driver in each stored report."""
    return dashboards.build_action_plan(read_reports(spark, data_dir, "summary"))


def dashboard_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored report's champion model and holdout metrics for the dashboard."""
    return dashboards.build_model_card(read_reports(spark, data_dir, "model"))
