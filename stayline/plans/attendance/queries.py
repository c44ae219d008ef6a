"""Features and attendance metrics derived from raw check-ins and memberships."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.dates import month_starts
from stayline.functions.keys import export_stem
from stayline.operators import attendance, triggers
from stayline.plans.defaults import (
    FIRST_SNAPSHOT,
    LAST_SNAPSHOT,
    TODAY,
    resolve_output_folder,
)
from stayline.schemas import MEMBER_COLUMNS
from stayline.session import materialize
from stayline.sinks.member_files import write_member_files
from stayline.sources.tables import read_table, read_tables


def visit_velocity(spark: SparkSession, data_dir: str, day: date = TODAY) -> DataFrame:
    """Compute each member's visit counts for the last and previous 30 days, and the relative change."""
    return attendance.visit_velocity(read_table(spark, data_dir, "checkins"), day)


def daypart_shift(spark: SparkSession, data_dir: str, day: date = TODAY) -> DataFrame:
    """Measure the shift in each member's daypart distribution between the previous and last 30 days."""
    return attendance.daypart_shift(read_table(spark, data_dir, "checkins"), day)


def seasonal_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance by client and month to reveal seasonal dips."""
    return attendance.seasonal_attendance(read_table(spark, data_dir, "checkins"))


def visit_frequency_decay(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """Compute the rate of decline in each member's weekly visits over twelve weeks."""
    return attendance.visit_frequency_decay(
        read_table(spark, data_dir, "checkins"), day
    )


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active members, per client and across all clients."""
    return attendance.approx_active_members(read_table(spark, data_dir, "checkins"))


def churn_trigger_discovery(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_SNAPSHOT,
    last_month: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Rank the combinations of visit frequency, time-of-day shift and seasonal dip that precede churn per client.

    The last 25% of the months are held out for out-of-time validation of each pattern.
    """
    snapshot_dates = month_starts(first_month, last_month)
    if len(snapshot_dates) < 2:
        raise ValueError(
            "trigger discovery needs at least two months: one to learn from and one to check"
        )
    member_months_df = triggers.member_months(
        *read_tables(spark, data_dir, "checkins", "memberships"), snapshot_dates
    )
    return triggers.find_churn_triggers(
        member_months_df, check_from=snapshot_dates[len(snapshot_dates) * 3 // 4]
    )
