"""Identify the combinations of attendance signals that precede churn for each client."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, least, row_number, when

from stayline.operators import attendance
from stayline.operators.attendance import MEMBER_KEY, VISIT_KEY, WINDOW_DAYS
from stayline.operators.memberships import IS_ACTIVE, current_records
from stayline.operators.visit_lists import visits_by_member

SIGNALS = ("frequency", "time_of_day", "season")
ANY = "any"

# Minimum relative change in a member's visits for "falling" or "rising", and minimum drop for "collapsing".
FREQUENCY_CHANGE = 0.25
FREQUENCY_COLLAPSE = 0.6
# Minimum share of a member's visits that must move to another daypart to count as "shifted".
DAYPART_SHIFT = 0.5
# Minimum relative drop in a client's total visits between consecutive 30-day windows to count as a "dip".
SEASONAL_DIP = 0.05
# One-sided z-score at 5% significance, Bonferroni-corrected for up to 47 combinations per client.
CONFIDENCE_Z = 3.07


def member_months(
    checkins: DataFrame, memberships: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute attendance signals and a churn label per snapshot date and active member.

    Only members with a visit in the 60 days before the snapshot are included. ``frequency`` is ``lapsed``
    with no visits in the last 30 days and ``starting`` with none in the previous 30; in both cases
    ``time_of_day`` is ``unknown``. Otherwise ``frequency`` is ``collapsing``, ``falling``, ``steady`` or
    ``rising``, and ``time_of_day`` is ``shifted`` or ``usual``.
    """
    date_filter = attendance.in_window(
        min(snapshot_dates),
        -2 * WINDOW_DAYS,
        (max(snapshot_dates) - min(snapshot_dates)).days + WINDOW_DAYS,
    )
    velocity = attendance.velocity()
    daypart_shift = attendance.daypart_distance("later", "earlier")
    frequency = (
        when(col("visits_last_30_days") == 0, "lapsed")
        .when(col("visits_prev_30_days") == 0, "starting")
        .when(velocity <= -FREQUENCY_COLLAPSE, "collapsing")
        .when(velocity <= -FREQUENCY_CHANGE, "falling")
        .when(velocity >= FREQUENCY_CHANGE, "rising")
        .otherwise("steady")
    )
    time_of_day = (
        when(least("visits_last_30_days", "visits_prev_30_days") == 0, "unknown")
        .when(daypart_shift >= DAYPART_SHIFT, "shifted")
        .otherwise("usual")
    )
    return (
        attendance.with_daypart(
            visits_by_member(checkins.select(*VISIT_KEY), date_filter)
        )
        .selectExpr(*MEMBER_KEY, "daypart", "date(checkin_at) AS day")
        .withColumn("snapshot_date", explode(_snapshot_dates_for_visit(snapshot_dates)))
        .withColumn(
            "window_no", expr(f"floor(datediff(day, snapshot_date) / {WINDOW_DAYS})")
        )
        .groupBy(*MEMBER_KEY, "snapshot_date")
        .agg(
            attendance.daypart_counts("window_no = -2").alias("earlier"),
            attendance.daypart_counts("window_no = -1").alias("later"),
            expr("max(window_no) < 0 AS churned"),
        )
        .join(current_records(memberships, "joined_on", "cancelled_on"), MEMBER_KEY)
        .withColumn("visits_prev_30_days", expr(attendance.daypart_total("earlier")))
        .withColumn("visits_last_30_days", expr(attendance.daypart_total("later")))
        .filter(f"{IS_ACTIVE} AND visits_prev_30_days + visits_last_30_days > 0")
        .withColumns({"frequency": frequency, "time_of_day": time_of_day})
        .drop("earlier", "later", "joined_on", "cancelled_on")
    )


def _snapshot_dates_for_visit(snapshot_dates: Sequence[date]) -> Column:
    """Return the snapshot dates whose lookback or outcome windows contain ``day``, using a literal lookup array."""
    start_date = min(snapshot_dates) - timedelta(days=2 * WINDOW_DAYS)
    dates_by_offset = (
        ", ".join(
            f"DATE '{day}'"
            for day in snapshot_dates
            if -2 * WINDOW_DAYS <= offset - (day - start_date).days < WINDOW_DAYS
        )
        for offset in range((max(snapshot_dates) - start_date).days + WINDOW_DAYS)
    )
    return expr(
        f"get(array({', '.join(map('array({})'.format, dates_by_offset))}), datediff(day, DATE '{start_date}'))"
    )


def find_churn_triggers(member_months_df: DataFrame, check_from: date) -> DataFrame:
    """Compute the churn rate for every observed combination of one to three signals, per client.

    Rates are estimated on the ``member_months`` rows before ``check_from``. ``is_trigger`` flags combinations
    whose Wilson lower bound exceeds the client's base churn rate, and ``trigger_rank`` orders combinations by
    that bound. The remaining months are held out and used only for ``later_lift``, which validates each
    pattern out of time.

    Lapsed members count towards seasonal dips but are not evaluated: they have effectively churned already,
    so their inactivity would wrongly rank as the strongest trigger.
    """
    client_window = Window.partitionBy("client_id")
    month_window = Window.partitionBy("client_id", "snapshot_date")
    is_seasonal_dip = F.sum("visits").over(month_window) <= F.sum("visits_before").over(
        month_window
    ) * (1 - SEASONAL_DIP)
    segment_counts = (
        member_months_df.groupBy(
            "client_id", "snapshot_date", "frequency", "time_of_day"
        )
        .agg(
            expr("count(*) AS members"),
            expr("count_if(churned) AS leavers"),
            expr("sum(visits_last_30_days) AS visits"),
            expr("sum(visits_prev_30_days) AS visits_before"),
        )
        .withColumn("season", when(is_seasonal_dip, "dip").otherwise("normal"))
        .filter("frequency <> 'lapsed'")
    )
    grouping_sets = [
        ["client_id", *subset]
        for size in range(len(SIGNALS) + 1)
        for subset in combinations(SIGNALS, size)
    ]
    is_training = f"snapshot_date < DATE '{check_from}'"

    def client_base_rate(rate_col: str) -> Column:
        return F.max(when(col("signals") == 0, col(rate_col))).over(client_window)

    return (
        segment_counts.groupingSets(grouping_sets, "client_id", *SIGNALS)
        .agg(
            expr(f"sum(if({is_training}, members, 0)) AS member_months"),
            expr(f"sum(if({is_training}, leavers, 0)) AS churners"),
            expr(f"sum(if({is_training}, 0, members)) AS later_member_months"),
            expr(f"sum(if({is_training}, 0, leavers)) AS later_churners"),
        )
        .filter("member_months > 0 AND NOT time_of_day <=> 'unknown'")
        .withColumn(
            "signals", expr(f"size(array_compact(array({', '.join(SIGNALS)})))")
        )
        .withColumn("churn_rate", expr("churners / member_months"))
        .withColumn(
            "later_rate", expr("try_divide(later_churners, later_member_months)")
        )
        .withColumns(
            {
                "base_rate": client_base_rate("churn_rate"),
                "later_base_rate": client_base_rate("later_rate"),
            }
        )
        .filter("signals > 0")
        .fillna(ANY, list(SIGNALS))
        .withColumn(
            "churn_rate_low", _wilson_lower_bound("churn_rate", "member_months")
        )
        .select(
            "client_id",
            *SIGNALS,
            row_number()
            .over(client_window.orderBy(desc("churn_rate_low"), "signals", *SIGNALS))
            .alias("trigger_rank"),
            expr("churn_rate_low > base_rate AS is_trigger"),
            "member_months",
            "churners",
            "churn_rate",
            "churn_rate_low",
            "base_rate",
            expr("try_divide(churn_rate, base_rate) AS lift"),
            "later_member_months",
            expr("try_divide(later_rate, later_base_rate) AS later_lift"),
        )
    )


def _wilson_lower_bound(rate: str, trials: str) -> Column:
    z2_over_n = f"({CONFIDENCE_Z**2}D / {trials})"
    bound = f"({rate} + {z2_over_n} / 2 - sqrt({z2_over_n} * {rate} * (1 - {rate}) + {z2_over_n} * {z2_over_n} / 4)) / (1 + {z2_over_n})"
    return expr(f"if({rate} = 0, 0D, {bound})")
