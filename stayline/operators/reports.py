"""Assemble churn reports from scored members and their feature contributions.

A report is kept in two parts until it is written: a *header* of five small sections, one row per client,
and the watchlist, one row per entry. No single row ever holds a client's entire watchlist.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, parse_json

from stayline import __version__
from stayline.functions.numbers import round_half_even
from stayline.operators.drivers import macro_drivers
from stayline.operators.profiles import client_profile
from stayline.operators.watchlists import watchlist_totals
from stayline.schemas import REPORT_HEADER_SECTIONS
from stayline.settings import DEFAULT_SETTINGS, METRIC_DECIMALS, AuditSettings

DESCRIPTION = "Members who are likely to leave, the revenue at stake, and what contacting them could recover."


def build_trained_model_section(results: DataFrame) -> DataFrame:
    """Build each client's ``model`` section from ``Champions.results``.

    The report field is named ``cv_recall`` regardless of which metric was used for tuning.
    """
    champion_fields = {
        "winner": "model_name",
        "best_params": "best_params",
        "cv_recall": "cv_score",
        "test_recall": "test_recall",
        "precision": "test_precision",
        "f1_score": "test_f1",
    }
    candidate_entry = "struct(model_name, struct(cv_score AS cv_recall, test_recall))"
    section = results.groupBy("client_id").agg(
        *(
            expr(f"max({column}) FILTER (WHERE is_champion) AS {field}")
            for field, column in champion_fields.items()
        ),
        expr(
            f"map_from_entries(sort_array(collect_list({candidate_entry}), false)) AS all_models"
        ),
    )
    display_metrics = ("test_recall", "precision", "f1_score")
    return section.withColumns(
        {name: round_half_even(name, METRIC_DECIMALS) for name in display_metrics}
    )


def build_stored_model_section(models: DataFrame, model_name: str) -> DataFrame:
    """Build the ``model`` section for stored models. Metrics are null because the holdout set is unknown."""
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in REPORT_HEADER_SECTIONS["model"].items()
    )
    return (
        models.select("client_id")
        .distinct()
        .selectExpr("client_id", *null_columns)
        .withColumns({"winner": lit(model_name), "best_params": lit("{}")})
    )


def build_report_headers(
    members: DataFrame,
    explained: DataFrame,
    model_section: DataFrame,
    run_at: datetime,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one row per client in ``explained``, with a column for every field of the five header sections."""
    driver_struct = (
        "struct(feature, members AS count, avg_impact, label, prevalence_pct) AS driver"
    )
    drivers = (
        macro_drivers(explained, settings)
        .groupBy("client_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(macro_rank, {driver_struct}))).driver AS macro_drivers"
            )
        )
    )
    constants = {
        "generated_at": run_at.isoformat(),
        "pipeline_version": __version__,
        "report_name": f"{run_at:%B %d, %Y} Churn Report",
        "snapshot_date": f"{run_at:%d/%m/%Y}",
        "drivers_computed": True,
        "top_n_drivers": settings.drivers_per_member,
        "description": DESCRIPTION,
        "watchlist_threshold_pct": float(settings.threshold),
        "assumed_save_rate": float(settings.save_rate),
        "long_term_months": settings.months,
    }
    derived_columns: dict[str, Column] = {
        "client_name": col("client_id"),
        "model_type": col("winner"),
        "macro_drivers": expr("coalesce(macro_drivers, array())"),
        "best_params": parse_json("best_params"),
    }
    return (
        watchlist_totals(explained, settings)
        .join(client_profile(members), "client_id")
        .join(model_section, "client_id")
        .join(drivers, "client_id", "left")
        .withColumns(
            {name: lit(value) for name, value in constants.items()} | derived_columns
        )
    )
