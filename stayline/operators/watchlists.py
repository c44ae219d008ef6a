"""Build watchlists and revenue-at-risk metrics from scored members.

Every function takes *scored* rows with ``client_id``, ``membership_fee``, ``churn_probability`` and
``risk_level`` columns, from any model type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
)

from stayline.functions.members import TIERS, monthly_value_at_risk, tier_no
from stayline.functions.numbers import finite_or_null, round_half_even
from stayline.operators.skew import join_lookup, number_rows, with_running_total
from stayline.settings import DEFAULT_SETTINGS, AuditSettings

WATCHLIST_COLUMNS = (
    "row_id",
    "client_id",
    "list_rank",
    "member_id",
    "churn_probability",
    "risk_level",
    "membership_fee",
    "short_term_var",
    "long_term_var",
)


def _is_at_risk(threshold: float) -> str:
    return f"churn_probability >= {threshold}D"


def _with_value_at_risk(scored: DataFrame, months: int) -> DataFrame:
    # Tree models also score rows with a NaN fee, which would rank first and propagate into every total.
    return (
        scored.withColumn("membership_fee", finite_or_null("membership_fee"))
        .withColumn("short_term_var", monthly_value_at_risk())
        .withColumn("long_term_var", round_half_even(f"short_term_var * {months}", 2))
    )


def filter_at_risk(
    scored: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rows at or above the risk threshold, with their monthly and long-term value at risk."""
    return _with_value_at_risk(
        scored.filter(_is_at_risk(settings.threshold)), settings.months
    )


def build_ranked_watchlist(
    scored: DataFrame,
    settings: AuditSettings = DEFAULT_SETTINGS,
    tie_break: str = "row_id",
) -> DataFrame:
    """Add a per-client ``list_rank`` to the ``filter_at_risk`` rows, largest exposure first, keeping all columns."""
    return number_rows(
        filter_at_risk(scored, settings),
        ["client_id"],
        [desc("long_term_var"), tie_break],
        "list_rank",
    )


def watchlist_totals(
    scored: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute watchlist size, tier counts, value at risk and projected revenue recovery per client.

    No ranking is needed, so this is a single aggregation over the scored rows. An empty watchlist yields
    zeros and a null average risk score.
    """
    is_at_risk = _is_at_risk(settings.threshold)
    at_risk_filter = f"FILTER (WHERE {is_at_risk})"
    tier_counts = ", ".join(
        f"'{tier}', count_if({is_at_risk} AND risk_level = '{tier}')" for tier in TIERS
    )
    return (
        _with_value_at_risk(scored, settings.months)
        .groupBy("client_id")
        .agg(
            expr("count(*) AS scored_members"),
            expr(f"count(*) {at_risk_filter} AS watchlist_count"),
            round_half_even(f"avg(churn_probability) {at_risk_filter}", 2).alias(
                "avg_risk_score"
            ),
            round_half_even(
                f"coalesce(sum(short_term_var) {at_risk_filter}, 0D)", 2
            ).alias("total_short_term_var"),
            round_half_even(
                f"coalesce(sum(long_term_var) {at_risk_filter}, 0D)", 2
            ).alias("total_long_term_var"),
            expr(
                f"coalesce(avg(membership_fee) {at_risk_filter}, 0D) AS avg_watchlist_fee"
            ),
            expr(f"map({tier_counts}) AS risk_distribution"),
        )
        .withColumn(
            "risk_distribution",
            expr("map_filter(risk_distribution, (tier, members) -> members > 0)"),
        )
        .withColumn(
            "saveable_members", expr(f"floor(watchlist_count * {settings.save_rate}D)")
        )
        .withColumn(
            "monthly_recovery",
            round_half_even("saveable_members * avg_watchlist_fee", 2),
        )
        .withColumn(
            "annual_recovery",
            round_half_even(f"monthly_recovery * {settings.months}", 2),
        )
    )


def risk_distribution(
    scored: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the member count and share of each risk tier present on a client's watchlist."""
    watchlist_size = F.sum("members").over(Window.partitionBy("client_id"))
    return (
        scored.filter(_is_at_risk(settings.threshold))
        .groupBy("client_id", "risk_level")
        .agg(tier_no().alias("tier_no"), expr("count(*) AS members"))
        .withColumn(
            "share_pct", round_half_even(col("members") / watchlist_size * 100, 1)
        )
    )


def threshold_scenarios(
    scored: DataFrame,
    thresholds: Sequence[int] = (50, 60, 70, 80, 90),
    save_pcts: Sequence[int] = (20, 30, 40),
) -> DataFrame:
    """Compute watchlist size, value at risk and recovery for every threshold and save rate in one aggregation."""

    def build_scenario_struct(threshold: int) -> str:
        at_risk_filter = f"FILTER (WHERE {_is_at_risk(threshold)})"
        return (
            f"struct({threshold} AS threshold, count(*) {at_risk_filter} AS watchlist_count, "
            f"count_if({_is_at_risk(threshold)} AND churned = 1) AS churners, "
            f"sum(short_term_var) {at_risk_filter} AS value_at_risk, avg(membership_fee) {at_risk_filter} AS fee)"
        )

    return (
        scored.withColumn("short_term_var", monthly_value_at_risk())
        .groupBy("client_id")
        .agg(
            expr(
                f"array({', '.join(map(build_scenario_struct, thresholds))}) AS scenarios"
            )
        )
        .select("client_id", inline("scenarios"))
        .withColumn("save_pct", explode(lit(list(save_pcts))))
        .withColumn("saveable_members", expr("watchlist_count * save_pct DIV 100"))
        .select(
            "client_id",
            "threshold",
            "save_pct",
            "watchlist_count",
            "churners",
            round_half_even("coalesce(value_at_risk, 0D)", 2).alias(
                "total_short_term_var"
            ),
            "saveable_members",
            expr("coalesce(saveable_members * fee + 0D, 0D) AS monthly_recovery"),
        )
    )


def lifetime_value_priorities(
    scored: DataFrame, members: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each client's watchlist by lifetime value at risk and add a running total of that value.

    A member's lifetime value is their fee times the mean tenure of the client's ``members``.
    """
    mean_tenures = members.groupBy("client_id").agg(
        expr("avg(tenure_months) AS mean_tenure")
    )
    lifetime_values = join_lookup(
        scored.filter(_is_at_risk(settings.threshold)), mean_tenures
    ).selectExpr(
        "row_id",
        "client_id",
        "member_id",
        "churn_probability",
        "churn_probability * membership_fee AS urgency",
        "membership_fee * mean_tenure AS lifetime_value",
        "churn_probability / 100 * (membership_fee * mean_tenure) AS value_at_risk",
    )
    ranked = number_rows(
        lifetime_values, ["client_id"], [desc("urgency"), "row_id"], "priority"
    )
    return with_running_total(
        ranked, ["client_id"], "priority", "value_at_risk", "covered_value"
    ).select(
        "row_id",
        "client_id",
        "member_id",
        "priority",
        "churn_probability",
        "lifetime_value",
        "value_at_risk",
        "covered_value",
    )


def risk_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Approximate each client's churn probability percentiles using a mergeable sketch with 0.1% rank error."""
    quantiles = percentile_approx(
        "churn_probability", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        scored.groupBy("client_id")
        .agg(expr("count(*) AS scored_members"), quantiles.alias("churn_probability"))
        .withColumn("percentile_no", lit(list(percentiles)))
        .selectExpr(
            "client_id",
            "scored_members",
            "inline(arrays_zip(percentile_no, churn_probability))",
        )
        .select("client_id", "percentile_no", "scored_members", "churn_probability")
    )
