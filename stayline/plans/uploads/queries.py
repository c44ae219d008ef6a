"""Queries for uploaded member files and the upload log."""

from pyspark.sql import DataFrame, SparkSession
from stayline.jobs.screening import SCREENED_FOLDER, run_file_screening
from stayline.jobs.upload_log import UploadLog
from stayline.jobs.upload_scoring import UploadScoring
from stayline.operators import uploads
from stayline.plans.defaults import (
    resolve_separate_output_folder,
    resolve_output_folder,
    resolve_store_folder,
)
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sources.tables import read_files, read_table, read_tables


def pii_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept only uploads without PII (names, contact or payment details), and list rejected files by client."""
    output_path = resolve_separate_output_folder(
        spark, data_dir, output_dir, SCREENED_FOLDER
    )
    return run_file_screening(read_table(spark, data_dir, "raw_files"), output_path)


def upload_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Land uploads in their client's raw folder and log new ones as pending; return the full upload log."""
    output_path = resolve_output_folder(spark, output_dir)
    upload_log = UploadLog(
        spark,
        output_path,
        initial=read_table(spark, data_dir, "uploads", missing_ok=True),
    )
    log_df = upload_log.take_in(
        read_table(spark, data_dir, "raw_files"),
        resolve_store_folder(output_path, store_dir),
    )
    return log_df.drop("updates", "changed_at")


def upload_review_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge administrators' status changes and deletions into the upload log, ignoring other users' requests."""
    initial_uploads, requests, users = read_tables(
        spark, data_dir, "uploads", "portal_requests", "portal_users"
    )
    upload_log = UploadLog(
        spark, resolve_output_folder(spark, output_dir), initial_uploads
    )
    upload_log.apply(uploads.filter_authorised_changes(requests, users))
    return upload_log.current()


def upload_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the administrators' review queue: all uploads, newest first, with the next action."""
    return uploads.review_queue(read_table(spark, data_dir, "uploads"))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upload log with the object store to find untracked, missing and overwritten files."""
    return uploads.reconcile(
        read_table(spark, data_dir, "uploads"), read_files(spark, data_dir, "raw_files")
    )


def pending_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Screen, validate and score each pending upload's file, and record the outcome."""
    job = UploadScoring(
        read_table(spark, data_dir, "linear_models"),
        resolve_output_folder(spark, output_dir),
        settings,
    )
    log_df, rights_requests = read_tables(spark, data_dir, "uploads", "rights_requests")
    return job.run(log_df, read_files(spark, data_dir, "raw_files"), rights_requests)
