"""Trends across each client's report history. Inputs are rows of ``readable_reports``.

Consecutive reports are paired with a self-join on the report number rather than a window partitioned
by client, which avoids skew from clients with many reports.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stayline.functions.numbers import round_half_even
from stayline.operators.attendance import MEMBER_KEY, WINDOW_DAYS
from stayline.operators.memberships import current_records
from stayline.operators.skew import join_lookup, number_rows
from stayline.session import materialize
from stayline.sources.reports import store_columns, watchlist_entries

_REPORT_COLUMNS = ("object_key", "client_id", "report_date")
_TREND_METRICS = ("churn_rate", "watchlist_count", "total_long_term_var")


def _number_reports_by_date(reports: DataFrame, *columns: str) -> DataFrame:
    """Add ``report_no``. Numbering scans its input twice, so materialize it first to avoid reparsing."""
    dated_reports = reports.filter("report_date IS NOT NULL").select(
        *_REPORT_COLUMNS, *columns
    )
    return number_rows(
        dated_reports, ["client_id"], ["report_date", "object_key"], "report_no"
    )


def _with_report_at_offset(numbered: DataFrame, offset: int, alias: str) -> DataFrame:
    """Add the same client's report at ``report_no + offset`` as a struct column named ``alias``."""
    offset_reports = numbered.selectExpr(
        "client_id", f"report_no - ({offset}) AS report_no", f"struct(*) AS {alias}"
    )
    return numbered.join(offset_reports, ["client_id", "report_no"], "left")


def report_trend(reports: DataFrame) -> DataFrame:
    """Return each dated report's KPIs and their change since the previous report. Requires ``summary``."""
    metrics = materialize(
        reports.select(
            *_REPORT_COLUMNS, *(f"summary.{name}" for name in _TREND_METRICS)
        )
    )
    numbered = _number_reports_by_date(metrics, *_TREND_METRICS)
    return _with_report_at_offset(numbered, -1, "previous").select(
        "object_key",
        "client_id",
        expr("int(report_no) AS report_no"),
        "report_date",
        *_TREND_METRICS,
        expr("datediff(report_date, previous.report_date) AS days_since_previous"),
        round_half_even("churn_rate - previous.churn_rate", 2).alias(
            "churn_rate_change"
        ),
        expr("watchlist_count - previous.watchlist_count AS watchlist_change"),
        round_half_even("total_long_term_var - previous.total_long_term_var", 2).alias(
            "exposure_change"
        ),
    )


def watchlist_changes(reports: DataFrame) -> DataFrame:
    """Classify members as joined, left, stayed or changed tier between consecutive reports. Requires ``watchlist``.

    Each watchlist is compared twice: with the previous report and with the next. A single aggregation
    then selects each member's first entry on each side, avoiding a full outer join.
    """
    pruned_watchlist = "transform(watchlist, e -> struct(e.member_id, e.risk_level, e.churn_probability)) AS watchlist"
    watchlists = materialize(
        reports.selectExpr(*_REPORT_COLUMNS, pruned_watchlist, *store_columns(reports))
    )
    comparison_sides = "stack(2, if(report_no > 1, object_key, NULL), true, following.object_key, false)"
    comparisons = (
        _with_report_at_offset(_number_reports_by_date(watchlists), 1, "following")
        .selectExpr("object_key", f"{comparison_sides} AS (later_key, is_later)")
        .filter("later_key IS NOT NULL")
    )
    first_entry = "min_by(struct(risk_level, churn_probability), entry_no)"
    change_type = (
        "CASE WHEN earlier IS NULL THEN 'joined' WHEN later IS NULL THEN 'left' "
        "WHEN earlier.risk_level <=> later.risk_level THEN 'stayed' ELSE 'changed_tier' END"
    )
    entries = watchlist_entries(watchlists, "client_id").filter("member_id IS NOT NULL")
    return (
        join_lookup(entries, comparisons, on=["object_key"], spread_by=["entry_no"])
        .groupBy("later_key", "member_id", "client_id")
        .agg(
            expr(f"{first_entry} FILTER (WHERE NOT is_later) AS earlier"),
            expr(f"{first_entry} FILTER (WHERE is_later) AS later"),
        )
        .selectExpr(
            "later_key AS object_key",
            "member_id",
            "client_id",
            f"{change_type} AS movement",
            "earlier.risk_level AS previous_level",
            "later.risk_level",
            "earlier.churn_probability AS previous_probability",
            "later.churn_probability",
        )
    )


def watchlist_outcomes(
    reports: DataFrame, memberships: DataFrame, day: date
) -> DataFrame:
    """Count entries that cancelled within 30 days, for reports at least that old on ``day``. Requires ``watchlist``."""
    eligible_reports = reports.filter(
        f"datediff(DATE '{day}', report_date) >= {WINDOW_DAYS}"
    )
    entries = watchlist_entries(eligible_reports, "client_id", "report_date").filter(
        "risk_level IS NOT NULL"
    )
    current_memberships = current_records(memberships, "cancelled_on").withColumn(
        "matched", lit(True)
    )
    cancelled_in_window = (
        f"datediff(cancelled_on, report_date) BETWEEN 0 AND {WINDOW_DAYS - 1}"
    )
    # Pre-aggregate so that each member has at most one row per report date and tier in the join.
    return (
        entries.groupBy(*MEMBER_KEY, "report_date", "risk_level")
        .agg(expr("count(*) AS listings"), expr("sum(membership_fee) AS fees"))
        .join(current_memberships, MEMBER_KEY, "left")
        .groupBy("client_id", "risk_level")
        .agg(
            expr("sum(listings) AS entries"),
            expr("sum(if(matched, listings, 0)) AS matched_entries"),
            expr(f"sum(if({cancelled_in_window}, listings, 0)) AS cancelled_entries"),
            expr(f"sum(if({cancelled_in_window}, fees, NULL)) AS lost_fees"),
        )
        .withColumn(
            "cancel_rate", expr("try_divide(cancelled_entries, matched_entries)")
        )
        .withColumn("lost_monthly_fees", expr("coalesce(lost_fees, 0D)"))
        .drop("lost_fees")
    )


def model_benchmarks(reports: DataFrame) -> DataFrame:
    """Aggregate performance by model type and report version, without exposing client IDs. Requires ``model``.

    The grouping key has low cardinality, so Spark's ``median`` would concentrate all rows in a few tasks.
    The exact median is computed from distributed row numbers instead.
    """
    group_keys = ["report_version", "model_name"]
    results = reports.selectExpr(
        "object_key",
        "client_id",
        "coalesce(meta.pipeline_version, 'unknown') AS report_version",
        "model.winner",
        "explode(model.all_models) AS (model_name, scores)",
    ).selectExpr(
        "* EXCEPT (scores)", "scores.*", "scores.test_recall IS NOT NULL AS has_recall"
    )
    ranked = number_rows(
        materialize(results),
        [*group_keys, "has_recall"],
        ["test_recall", "object_key"],
        "place",
        "n",
    )
    is_median_row = "place IN ((n + 1) DIV 2, n DIV 2 + 1)"
    return ranked.groupBy(*group_keys).agg(
        expr("count(*) AS reports"),
        expr("count(DISTINCT client_id) AS n_clients"),
        expr("count_if(winner = model_name) AS wins"),
        expr("avg(cv_recall) AS mean_cv_score"),
        expr("avg(test_recall) AS mean_test_recall"),
        expr(f"avg(if({is_median_row}, test_recall, NULL)) AS median_test_recall"),
    )
