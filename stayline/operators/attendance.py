"""Attendance metrics computed from gate check-ins.

Gates resend events, so check-ins are first deduplicated into visits, in a single scan. Deduplication shuffles on
the full visit key, which avoids skew from a stuck gate or a shared guest card, and the second shuffle carries only
partial counts per member. Monthly metrics partition by member and month instead.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, array, col, expr, lag, when

from stayline.functions.dates import timestamp_literal, month_start
from stayline.functions.numbers import round_half_even
from stayline.session import task_count_by_size

MEMBER_KEY = ["client_id", "member_id"]
VISIT_KEY = [*MEMBER_KEY, "checkin_at"]
WINDOW_DAYS = 30
# A check-in takes a few bytes in Parquet, but a few hundred in the hash tables used for deduplication.
CHECKIN_BYTES_PER_TASK = 2 * 2**20

# Six-hour time-of-day buckets, starting at midnight.
DAYPARTS = ("night", "morning", "afternoon", "evening")

ON_TIME_HOURS = 24
IS_ON_TIME = (
    f"received_at BETWEEN checkin_at AND checkin_at + INTERVAL {ON_TIME_HOURS} HOURS"
)
IS_IDENTIFIED = "member_id IS NOT NULL AND checkin_at IS NOT NULL"


def deduplicate_visits(checkins: DataFrame, *derived_columns: str) -> DataFrame:
    """Return one row per client, member and check-in time, plus any ``derived_columns`` computed from that key."""
    return (
        checkins.filter(IS_IDENTIFIED).select(*VISIT_KEY, *derived_columns).distinct()
    )


def in_window(day: date, start: int, end: int) -> str:
    """Return a SQL predicate for visits from ``start`` (inclusive) to ``end`` (exclusive) days after ``day``."""
    return f"(checkin_at >= {timestamp_literal(day, start)} AND checkin_at < {timestamp_literal(day, end)})"


def in_last_window(day: date) -> str:
    """Return a SQL predicate for the 30 days before ``day``."""
    return in_window(day, -WINDOW_DAYS, 0)


def in_previous_window(day: date) -> str:
    """Return a SQL predicate for the 30 days preceding the ``in_last_window`` range."""
    return in_window(day, -2 * WINDOW_DAYS, -WINDOW_DAYS)


def in_next_window(day: date) -> str:
    """Return a SQL predicate for the 30 days starting on ``day``. A member with no visits in them has churned."""
    return in_window(day, 0, WINDOW_DAYS)


def velocity() -> Column:
    """Compute the relative change in visits from the previous window to the last."""
    return round_half_even(
        "(visits_last_30_days - visits_prev_30_days) / greatest(visits_prev_30_days, 1)",
        4,
    )


def visit_counts(checkins: DataFrame, day: date) -> DataFrame:
    """Count each member's visits before ``day``, in the two preceding windows and in the following window."""
    is_before_day = f"checkin_at < {timestamp_literal(day)}"
    return (
        deduplicate_visits(
            checkins.filter(f"checkin_at < {timestamp_literal(day, WINDOW_DAYS)}")
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            expr(f"count_if({is_before_day}) AS visits_total"),
            expr(f"max(checkin_at) FILTER (WHERE {is_before_day}) AS last_visit_at"),
            expr(f"count_if({in_last_window(day)}) AS visits_last_30_days"),
            expr(f"count_if({in_previous_window(day)}) AS visits_prev_30_days"),
            expr(f"count_if({in_next_window(day)}) AS visits_next_30_days"),
        )
    )


def visit_velocity(checkins: DataFrame, day: date) -> DataFrame:
    """Compute window counts and velocity for everyone with a visit before ``day``, including guests."""
    counts = visit_counts(
        checkins.filter(f"checkin_at < {timestamp_literal(day)}"), day
    )
    return counts.drop("visits_next_30_days").withColumn("velocity", velocity())


def with_daypart(visits: DataFrame) -> DataFrame:
    """Add ``daypart``, the index in ``DAYPARTS`` of each visit's time-of-day bucket."""
    return visits.withColumn(
        "daypart", expr(f"hour(checkin_at) DIV {24 // len(DAYPARTS)}")
    )


def daypart_counts(condition: str) -> Column:
    """Aggregate the visits matching ``condition`` into an array with one count per daypart."""
    return array(
        *(
            expr(f"count_if({condition} AND daypart = {index})")
            for index in range(len(DAYPARTS))
        )
    )


def daypart_total(counts: str) -> str:
    """Return a SQL expression that sums an array from ``daypart_counts``."""
    return f"({' + '.join(f'{counts}[{index}]' for index in range(len(DAYPARTS)))})"


def _daypart_share(counts: str, index: int) -> str:
    return f"try_divide({counts}[{index}], {daypart_total(counts)})"


def daypart_distance(counts_a: str, counts_b: str) -> Column:
    """Compute the total variation distance between two daypart distributions."""
    abs_diffs = (
        f"abs({_daypart_share(counts_a, index)} - {_daypart_share(counts_b, index)})"
        for index in range(len(DAYPARTS))
    )
    return expr(f"least(({' + '.join(abs_diffs)}) / 2, 1D)")


def daypart_shift(checkins: DataFrame, day: date) -> DataFrame:
    """Measure the change in daypart distribution between the last two windows, for members with visits in both."""
    labels_sql = ", ".join(f"'{name}'" for name in DAYPARTS)
    return (
        with_daypart(
            deduplicate_visits(checkins.filter(in_window(day, -2 * WINDOW_DAYS, 0)))
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            daypart_counts(in_previous_window(day)).alias("earlier"),
            daypart_counts(in_last_window(day)).alias("later"),
        )
        .filter("array_max(earlier) > 0 AND array_max(later) > 0")
        .select(
            *MEMBER_KEY,
            *(
                expr(f"{_daypart_share('later', index)} AS {name}_share")
                for index, name in enumerate(DAYPARTS)
            ),
            expr(
                f"elt(int(array_position(earlier, array_max(earlier))), {labels_sql}) AS previous_band"
            ),
            expr(
                f"elt(int(array_position(later, array_max(later))), {labels_sql}) AS last_band"
            ),
            daypart_distance("later", "earlier").alias("shift"),
        )
    )


def seasonal_attendance(checkins: DataFrame) -> DataFrame:
    """Count visits and active members per client and month, with the month-over-month change in visits.

    Duplicates are rare, so map-side aggregation would use a lot of memory and remove few rows. Check-ins are
    repartitioned by member and month instead, and each small task deduplicates its rows and counts its members.
    """
    partitioned_checkins = checkins.withColumn(
        "month_start", month_start("checkin_at")
    ).repartition(
        task_count_by_size(checkins, CHECKIN_BYTES_PER_TASK), *MEMBER_KEY, "month_start"
    )
    month_window = Window.partitionBy("client_id").orderBy("month_start")
    previous_visits = when(
        lag("month_start").over(month_window) == add_months("month_start", -1),
        lag("visits").over(month_window),
    )
    return (
        deduplicate_visits(partitioned_checkins, "month_start")
        .groupBy("client_id", "month_start")
        .agg(expr("count(*) AS visits"), expr("count(DISTINCT member_id) AS members"))
        .withColumn("visits_per_day", expr("visits / day(last_day(month_start))"))
        .withColumn("visit_change", (col("visits") - previous_visits) / previous_visits)
    )


def visit_frequency_decay(checkins: DataFrame, day: date, weeks: int = 12) -> DataFrame:
    """Compute the least-squares trend of each member's weekly visits over the ``weeks`` before ``day``.

    The slope's numerator is the sum of the mean-centered week number over all visits. Weeks without
    visits contribute zero, so there is no need to generate rows for them.
    """
    if not 2 <= weeks <= 62:
        raise ValueError(f"weeks must be from 2 to 62, got {weeks}")
    start_date = day - timedelta(weeks=weeks)
    mean_week = (weeks + 1) / 2
    sum_of_squares = weeks * (weeks**2 - 1) / 12
    return (
        deduplicate_visits(checkins.filter(in_window(day, -7 * weeks, 0)))
        .withColumn(
            "week",
            expr(f"int(datediff(date(checkin_at), DATE '{start_date}') DIV 7) + 1"),
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            expr("count(*) AS visits"),
            expr("bit_count(bit_or(shiftleft(1L, week))) AS active_weeks"),
            round_half_even(f"sum(week - {mean_week}D) / {sum_of_squares}D", 4).alias(
                "weekly_slope"
            ),
            expr(f"{weeks} - max(week) AS quiet_weeks"),
        )
    )


def approx_active_members(checkins: DataFrame) -> DataFrame:
    """Estimate monthly active members per client and across all clients.

    Only HyperLogLog sketches of at most 16 KB are shuffled, with a standard error under 1%. Clients share
    no members, so the overall total is the sum of the per-client estimates.
    """
    # Union each sketch with itself so the estimate depends only on its registers, not on input order.
    per_client = (
        checkins.filter(IS_IDENTIFIED)
        .groupBy("client_id", month_start("checkin_at").alias("month_start"))
        .agg(
            expr("count(*) AS checkin_rows"),
            expr("hll_sketch_agg(concat('#', member_id), 14) AS sketch"),
        )
        .withColumn(
            "active_members", expr("hll_sketch_estimate(hll_union(sketch, sketch))")
        )
    )
    return (
        per_client.groupingSets(
            [["month_start", "client_id"], ["month_start"]], "month_start", "client_id"
        )
        .agg(
            expr("sum(checkin_rows) AS checkin_rows"),
            expr("sum(active_members) AS active_members"),
        )
        .selectExpr(
            "if(client_id IS NULL, 'all', 'client') AS scope_name",
            "coalesce(client_id, '') AS client_id",
            "month_start",
            "checkin_rows",
            "active_members",
        )
    )
