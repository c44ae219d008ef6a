"""Screen files for personal data before any downstream processing."""

from pyspark.sql import DataFrame

from stayline.operators.screening import screen_files
from stayline.operators.skew import filter_files_by_key
from stayline.session import materialize, run_concurrently
from stayline.sinks.copies import save_input
from stayline.sinks.objects import copy_objects
from stayline.sinks.tables import write_by_client
from stayline.sources.objects import is_from_object_store

SCREENED_FOLDER = "screened"


def run_file_screening(raw_files: DataFrame, output_dir: str) -> DataFrame:
    """Screen all files and return the findings.

    Accepted files are written to ``screened/``, which downstream jobs can use as their data folder.
    ``rejected_files`` lists the rest by client so that corrected exports can be requested. If a stored file no longer
    passes, its copy from an earlier run is truncated and backdated so it is not selected as a client's latest upload.
    """
    findings = materialize(screen_files(raw_files)).select(
        "object_key",
        "client_id",
        "flagged_columns",
        "email_records",
        "number_records",
        "rejected",
    )
    rejected_files = findings.filter("rejected")
    accepted_files = filter_files_by_key(raw_files, rejected_files, "left_anti")
    screened_files, _ = run_concurrently(
        raw_files.sparkSession,
        lambda: save_input(
            accepted_files, f"{output_dir}/{SCREENED_FOLDER}", "raw_files"
        ),
        lambda: write_by_client(
            rejected_files.drop("rejected"), f"{output_dir}/rejected_files"
        ),
    )
    if is_from_object_store(screened_files):
        stale_files = screened_files.filter("location.n_bytes > 0").join(
            accepted_files, "object_key", "left_anti"
        )
        tombstone_exprs = "'' AS csv_text", "TIMESTAMP_NTZ '1970-01-01' AS modified_at"
        copy_objects(
            stale_files.selectExpr("object_key", *tombstone_exprs),
            f"{output_dir}/{SCREENED_FOLDER}",
        )
    return findings
