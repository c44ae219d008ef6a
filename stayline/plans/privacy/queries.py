"""Data retention and client privacy rights."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stayline.jobs.incidents import report_incident
from stayline.jobs.rectification import MembershipTable
from stayline.jobs.retention import RETAINED_FOLDER, purge_expired
from stayline.plans.defaults import (
    LAST_SNAPSHOT,
    TODAY,
    start_of_day,
    resolve_separate_output_folder,
    resolve_output_folder,
)
from stayline.session import materialize
from stayline.sinks.tables import write_table
from stayline.sources.tables import read_files, read_table, read_tables


def membership_rectification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CRM exports and corrections into the membership table, keeping one current record per member."""
    table = MembershipTable(spark, resolve_output_folder(spark, output_dir))
    table.upsert(read_table(spark, data_dir, "memberships"))
    return table.current()


def breach_incident_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = start_of_day(LAST_SNAPSHOT),
    discovered_at: datetime = start_of_day(TODAY),
) -> DataFrame:
    """Report, per client, which members' risk data was exposed in a portal breach, how often and when.

    Writes one report per affected client under ``incident_reports``, including the notification deadline.
    """
    tables = read_tables(
        spark, data_dir, "portal_requests", "portal_users", "report_files"
    )
    return report_incident(
        *tables, resolve_output_folder(spark, output_dir), started_at, discovered_at
    )
