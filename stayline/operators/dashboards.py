"""Build the display tables for a report's dashboard. Stored values are formatted, never recomputed.

Every function takes the output of ``readable_reports`` and uses only narrow transformations, so nothing is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, expr, lit, posexplode

from stayline.functions.members import TIERS, tier_no
from stayline.functions.numbers import round_half_even
from stayline.functions.text import (
    MISSING_PLACEHOLDER,
    format_percent,
    format_pounds,
    format_signed,
    text_or_default,
)
from stayline.functions.wording import suggested_actions
from stayline.settings import DRIVERS_PER_MEMBER
from stayline.sources.reports import watchlist_entries


def build_kpis(reports: DataFrame) -> DataFrame:
    """Build the heading, KPIs and footer. Requires ``summary``, ``recovery_projection`` and ``member_ltv``."""
    heading = concat(
        text_or_default("meta.client_name", "Demo Client"),
        lit(" Overview: "),
        text_or_default("meta.snapshot_date", ""),
    )
    return reports.select(
        "object_key",
        heading.alias("heading"),
        format_percent("summary.churn_rate").alias("churn_rate"),
        format_pounds("summary.total_short_term_var").alias("monthly_at_risk"),
        format_pounds("summary.total_long_term_var").alias("annual_exposure"),
        format_pounds("recovery_projection.annual_recovery").alias("annual_recovery"),
        format_pounds("member_ltv.avg_ltv").alias("avg_ltv"),
        "summary.watchlist_count",
        expr("meta.pipeline_version AS report_version"),
        "meta.generated_at",
        "meta.total_members",
    )


def build_watchlist_table(reports: DataFrame) -> DataFrame:
    """Format the seven display columns for each watchlist entry. Requires ``watchlist``."""
    return watchlist_entries(reports).select(
        "object_key",
        "entry_no",
        expr("concat('#', member_id) AS member_label"),
        "risk_level",
        format_percent("churn_probability").alias("churn_probability"),
        text_or_default("driver_1_label", MISSING_PLACEHOLDER).alias("primary_driver"),
        format_pounds("membership_fee").alias("monthly_fee"),
        format_pounds("short_term_var").alias("monthly_var"),
        format_pounds("long_term_var").alias("annual_var"),
    )


def build_driver_detail(reports: DataFrame) -> DataFrame:
    """Unpivot watchlist entries to one row per labelled driver with its signed impact. Requires ``watchlist``."""
    ranks = range(1, DRIVERS_PER_MEMBER + 1)
    stack_args = ", ".join(
        f"{rank}, driver_{rank}_label, driver_{rank}_impact" for rank in ranks
    )
    unpivot_expr = f"stack({len(ranks)}, {stack_args}) AS (driver_rank, label, impact)"
    return (
        watchlist_entries(reports)
        .selectExpr("object_key", "entry_no", "member_id", unpivot_expr)
        .filter("label <> ''")
        .select(
            "object_key",
            "entry_no",
            "driver_rank",
            "member_id",
            "label",
            format_signed("impact", 3).alias("impact_text"),
            expr(
                "CASE WHEN impact > 0 THEN 'pos' WHEN impact <= 0 THEN 'neg' END AS impact_class"
            ),
        )
    )


def build_risk_bars(reports: DataFrame) -> DataFrame:
    """Build one bar per non-empty known tier; unknown tiers count towards the total. Requires ``summary``."""
    total = "aggregate(map_values(summary.risk_distribution), 0L, (total, n) -> total + coalesce(n, 0))"
    return (
        reports.selectExpr(
            "object_key", "summary.risk_distribution", f"{total} AS total"
        )
        .withColumn("risk_level", explode(lit(list(TIERS))))
        .withColumn("members", expr("risk_distribution[risk_level]"))
        .filter("members > 0")
        .select(
            "object_key",
            "risk_level",
            tier_no().alias("tier_no"),
            "members",
            round_half_even("try_divide(members, total) * 100", 1).alias("share_pct"),
        )
    )


def build_action_plan(reports: DataFrame) -> DataFrame:
    """Return three suggested actions for each macro driver. Requires ``summary``."""
    return (
        reports.select(
            "object_key", posexplode("summary.macro_drivers").alias("place", "driver")
        )
        .select(
            "*",
            posexplode(suggested_actions("driver.feature")).alias(
                "action_place", "suggestion"
            ),
        )
        .select(
            "object_key",
            expr("place + 1 AS driver_no"),
            expr("action_place + 1 AS suggestion_no"),
            "driver.feature",
            "driver.label",
            round_half_even("driver.prevalence_pct", 1).alias("prevalence_pct"),
            "suggestion",
        )
    )


def build_model_card(reports: DataFrame) -> DataFrame:
    """Format the champion model's name and holdout metrics. Requires ``model``."""
    return reports.filter("model.winner IS NOT NULL").select(
        "object_key",
        expr("replace(model.winner, '_', ' ') AS model_title"),
        format_percent("model.test_recall * 100").alias("recall_text"),
        format_percent("model.precision * 100").alias("precision_text"),
        round_half_even("model.f1_score", 3).alias("f1_score"),
        expr("array_size(map_keys(model.all_models)) AS candidates"),
    )
