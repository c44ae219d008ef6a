"""Queries for scoring with stored models, watchlists and revenue metrics."""

from pyspark.sql import DataFrame, SparkSession

from stayline.models import linear, trees
from stayline.models.scores import SCORE_COLUMNS
from stayline.operators import profiles, watchlists
from stayline.plans.defaults import resolve_output_folder
from stayline.session import run_concurrently
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.tables import save_by_client, write_table
from stayline.sources.tables import read_member_table, read_table, read_tables


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.score(
        *read_tables(spark, data_dir, "member_snapshots", "linear_models")
    )


def member_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's data quality issues and whether its member table is usable for scoring and training."""
    return profiles.data_quality(read_member_table(spark, data_dir))


def client_churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's member count, observed churn rate and monthly revenue."""
    return profiles.churn_profile(read_table(spark, data_dir, "member_snapshots"))


def member_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's average member lifetime value: mean fee times mean tenure."""
    return profiles.lifetime_value(read_table(spark, data_dir, "member_snapshots"))


def score_members_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute churn probability and risk tier for each complete member row using its client's logistic model.

    Writes the scores to ``linear_scores`` and the unscorable rows, with a reason, to ``unscored_members``.
    """
    members, models = read_tables(spark, data_dir, "member_snapshots", "linear_models")
    output_path = resolve_output_folder(spark, output_dir)
    scores, _ = run_concurrently(
        spark,
        lambda: save_by_client(
            linear.score(members, models).select(*SCORE_COLUMNS),
            f"{output_path}/linear_scores",
        ),
        lambda: write_table(
            linear.find_unscorable_rows(members, models),
            f"{output_path}/unscored_members",
        ),
    )
    return scores


def score_members_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute churn probability and risk tier for each member row using its client's boosted trees.

    Incomplete rows are also scored. Writes ``boosted_scores``.
    """
    scored = trees.score(
        *read_tables(spark, data_dir, "member_snapshots", "boosted_trees")
    )
    return save_by_client(
        scored.select(*SCORE_COLUMNS),
        f"{resolve_output_folder(spark, output_dir)}/boosted_scores",
    )


def score_members_optional_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members, imputing missing ages with the client's mean age."""
    scored = linear.score_without_age(
        *read_tables(spark, data_dir, "member_snapshots", "linear_models")
    )
    return scored.select(
        "row_id",
        "client_id",
        "member_id",
        "age_used",
        "age_source",
        "churn_probability",
    )


def watchlist(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's at-risk members with risk tier and revenue at risk, ranked by long-term exposure."""
    scored = _scored(spark, data_dir).select(*SCORE_COLUMNS, "membership_fee")
    return watchlists.build_ranked_watchlist(scored, settings).select(
        *watchlists.WATCHLIST_COLUMNS
    )


def watchlist_summary(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each client's watchlist: size, mean risk, and monthly and long-term revenue at risk."""
    return watchlists.watchlist_totals(_scored(spark, data_dir), settings).select(
        "client_id",
        "scored_members",
        "watchlist_count",
        "avg_risk_score",
        "total_short_term_var",
        "total_long_term_var",
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and share of each risk tier in each client's watchlist."""
    return watchlists.risk_distribution(_scored(spark, data_dir), settings)


def recovery_projection(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the revenue each client would recover from its watchlist at the assumed save rate."""
    return watchlists.watchlist_totals(_scored(spark, data_dir), settings).select(
        "client_id",
        "watchlist_count",
        "saveable_members",
        "avg_watchlist_fee",
        "monthly_recovery",
        "annual_recovery",
    )


def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watchlist size, revenue at risk and recovery across thresholds and save rates."""
    return watchlists.threshold_scenarios(_scored(spark, data_dir))


def lifetime_value_priorities(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the cumulative lifetime value at risk covered by contacting members in priority order."""
    members, models = read_tables(spark, data_dir, "member_snapshots", "linear_models")
    return watchlists.lifetime_value_priorities(
        linear.score(members, models), members, settings
    )


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's churn probability percentiles, to help match the threshold to staff capacity."""
    return watchlists.risk_quantiles(_scored(spark, data_dir))
