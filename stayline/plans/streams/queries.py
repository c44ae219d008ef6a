"""Streaming jobs that process the files available in a data folder.

Each job processes the files added since its last run with the same ``output_dir``, stops, and
returns the current result. Set ``every`` to a trigger interval, such as "5 minutes", to keep it running
instead. ``files_per_batch`` limits the number of files in each micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs.upload_log import UploadLog
from stayline.plans.defaults import TODAY, start_of_day, resolve_output_folder
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sources.tables import read_table, stream_table
from stayline.streaming.absence_alerts import AbsenceAlerts
from stayline.streaming.checkin_ingest import CheckinIngest
from stayline.streaming.file_landing import FileLanding
from stayline.streaming.latest_reports import LatestReports
from stayline.streaming.member_scoring import MemberScoring
from stayline.streaming.upload_status import UploadStatus
from stayline.streaming.visit_counts import VisitCounts


def stream_file_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Screen, validate and load incoming member files, queue them for review, and return the log."""
    job = FileLanding(spark, f"{resolve_output_folder(spark, output_dir)}/file_landing")
    job.follow(data_dir, every, files_per_batch)
    return job.log()


def stream_checkin_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and store check-ins; return daily counts of accepted, duplicate, invalid and late rows."""
    job = CheckinIngest(
        spark, f"{resolve_output_folder(spark, output_dir)}/checkin_ingest"
    )
    job.run(stream_table(spark, data_dir, "checkins", files_per_batch), every)
    return job.daily_counts()


def stream_visit_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each member's rolling 30-day visit count by day; return the counts aggregated per client."""
    job = VisitCounts(spark, f"{resolve_output_folder(spark, output_dir)}/visit_counts")
    job.run(stream_table(spark, data_dir, "checkins", files_per_batch), every)
    return job.client_windows()


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    complete_until: date | None = TODAY,
    close: bool = False,
) -> DataFrame:
    """Emit an alert when a member has been absent for 30 days, and record when they return.

    With ``complete_until``, the result contains exactly the alerts due before that date, assuming all earlier visits
    have arrived. The result is provisional and later arrivals may change it; ``close`` also persists it as final.
    """
    if close and complete_until is None:
        raise ValueError("closing needs the day until which all visits have arrived")
    job = AbsenceAlerts(
        spark, f"{resolve_output_folder(spark, output_dir)}/absence_alerts"
    )
    job.run(stream_table(spark, data_dir, "checkins", files_per_batch), every)
    if close:
        job.close(start_of_day(complete_until))
    return (
        job.alerts()
        if complete_until is None
        else job.alerts_due(start_of_day(complete_until))
    )


def stream_member_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score incoming member rows and append to the watchlist; return each client's totals per risk tier."""
    models = read_table(spark, data_dir, "linear_models")
    job = MemberScoring(
        models, f"{resolve_output_folder(spark, output_dir)}/member_scoring", settings
    )
    job.run(stream_table(spark, data_dir, "member_snapshots", files_per_batch), every)
    return job.tier_totals()


def stream_upload_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply incoming administrator changes to the upload log; return each client's review backlog."""
    output_path = resolve_output_folder(spark, output_dir)
    upload_log = UploadLog(
        spark, output_path, initial=read_table(spark, data_dir, "uploads")
    )
    job = UploadStatus(
        upload_log,
        read_table(spark, data_dir, "portal_users"),
        f"{output_path}/upload_status",
    )
    job.run(stream_table(spark, data_dir, "portal_requests", files_per_batch), every)
    return job.backlog()


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the report card catalogue as reports are published; return the latest card for each client."""
    job = LatestReports(
        spark, f"{resolve_output_folder(spark, output_dir)}/latest_reports"
    )
    job.follow(data_dir, every, files_per_batch)
    return job.newest()
