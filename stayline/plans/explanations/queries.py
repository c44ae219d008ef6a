"""Churn score explanations: feature contributions and drivers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.numbers import round_half_even
from stayline.models import linear, trees
from stayline.operators import drivers
from stayline.operators.watchlists import filter_at_risk
from stayline.plans.defaults import TODAY, resolve_output_folder
from stayline.session import materialize
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.tables import save_by_client
from stayline.sources.tables import read_tables


def _explain_with_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.explain(
        *read_tables(spark, data_dir, "member_snapshots", "linear_models")
    )


def _explain_with_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.explain(
        *read_tables(spark, data_dir, "member_snapshots", "boosted_trees")
    )


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every logistic score as per-feature log-odds contributions relative to the client's average member."""
    margins = (
        round_half_even(name, drivers.IMPACT_DECIMALS).alias(name)
        for name in ("base_margin", "margin")
    )
    return _explain_with_linear_models(spark, data_dir).select(
        "row_id", "client_id", *margins, *drivers.impact_columns(denoise=False)
    )


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every boosted-tree score with exact Shapley values per feature, in log-odds."""
    return _explain_with_trees(spark, data_dir).select(
        "row_id", "client_id", "base_margin", *drivers.impact_columns()
    )


def correlated_linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain logistic scores, distributing attribution across correlated features such as the visit counts."""
    contributions = linear.explain_correlated(
        *read_tables(spark, data_dir, "member_snapshots", "linear_models")
    )
    return contributions.select("row_id", "client_id", *drivers.impact_columns())


def top_drivers(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the features with the largest absolute impact on each member's churn risk (three by default)."""
    return drivers.top_drivers(
        _explain_with_linear_models(spark, data_dir), settings.drivers_per_member
    )


def member_driver_labels(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each scored member's top three drivers in wide format, with human-readable labels."""
    return drivers.labelled_drivers(
        _explain_with_linear_models(spark, data_dir), settings.drivers_per_member
    )


def watchlist_with_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = TODAY,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the client-facing watchlist: at-risk members with revenue exposure and three labelled drivers.

    Overwrites the ``watchlists`` partition for ``day``.
    """
    watchlist = drivers.watchlist_with_drivers(
        _explain_with_linear_models(spark, data_dir), settings
    )
    return save_by_client(
        watchlist, f"{resolve_output_folder(spark, output_dir)}/watchlists", day
    )


def boosted_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = TODAY,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the watchlist with three labelled drivers per member for clients that use boosted-tree models.

    Overwrites the ``boosted_watchlists`` partition for ``day``.
    """
    # Ranking scans its input twice, so materialize it to run tree inference only once.
    at_risk_members = materialize(
        filter_at_risk(_explain_with_trees(spark, data_dir), settings)
    )
    return save_by_client(
        drivers.watchlist_with_drivers(at_risk_members, settings),
        f"{resolve_output_folder(spark, output_dir)}/boosted_watchlists",
        day,
    )


def macro_drivers(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's five most frequent churn drivers across all members, on the watchlist or not."""
    return drivers.macro_drivers(_explain_with_linear_models(spark, data_dir), settings)


def boosted_watchlist_drivers(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each client's five most frequent churn drivers among watchlist members, using its boosted model."""
    return drivers.macro_drivers(
        filter_at_risk(_explain_with_trees(spark, data_dir), settings), settings
    )
