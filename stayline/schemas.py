"""Schemas for the member record, the input tables and the report document."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from stayline.settings import DRIVERS_PER_MEMBER


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


# The ten columns of a prepared member file: an id, the eight model features and the label.
MEMBER_FIELDS = {
    "member_id": "string",
    "tenure_months": "int",
    "avg_monthly_visits": "double",
    "visits_last_30_days": "int",
    "visits_prev_30_days": "int",
    "contract_type": "int",
    "age": "int",
    "membership_fee": "double",
    "velocity": "double",
    "churned": "int",
}
MEMBER_COLUMNS = tuple(MEMBER_FIELDS)
FEATURES = MEMBER_COLUMNS[1:-1]

LOGISTIC_REGRESSION = "Logistic_Regression"
BOOSTED_TREES = "Boosted_Trees"

TREE_NODES_TYPE = (
    "array<struct<feature string, threshold double, low_child int, high_child int, "
    "missing_low boolean, cover double, leaf_value double>>"
)

TABLE_SCHEMAS = {
    "checkins": "client_id string, member_id string, checkin_at timestamp_ntz, received_at timestamp_ntz",
    "memberships": (
        "record_id bigint, client_id string, member_id string, membership_type string, joined_on date, "
        "cancelled_on date, monthly_fee double, age_range string, postcode_district string, "
        "exported_at timestamp_ntz"
    ),
    "member_snapshots": f"row_id bigint, client_id string, {to_ddl(MEMBER_FIELDS)}",
    "raw_files": "object_key string, modified_at timestamp_ntz, csv_text string",
    "report_files": "object_key string, modified_at timestamp_ntz, json_text string",
    "uploads": (
        "upload_id bigint, filename string, client_name string, status string, uploaded_at timestamp_ntz"
    ),
    "portal_users": "username string, user_role string, display_name string, client_ids array<string>",
    "portal_requests": (
        "request_id bigint, requested_at timestamp_ntz, username string, route string, client_id string, "
        "filename string, upload_id bigint, new_status string"
    ),
    "engagements": "client_id string, kind string, started_on date, terminated_on date, retain_until date",
    "rights_requests": (
        "case_id bigint, client_id string, kind string, requested_at timestamp_ntz, closed_at timestamp_ntz"
    ),
    "linear_models": (
        "client_id string, intercept double, means array<double>, scales array<double>, weights array<double>"
    ),
    "boosted_trees": f"tree_id bigint, client_id string, nodes {TREE_NODES_TYPE}",
    "public_holidays": "holiday_on date, holiday_name string",
}


def watchlist_entry_fields(num_drivers: int) -> dict[str, str]:
    """Return the field names and types of a report's watchlist entry with ``num_drivers`` drivers."""
    return {
        "member_id": "string",
        "churn_probability": "double",
        "risk_level": "string",
        "membership_fee": "double",
        "short_term_var": "double",
        "long_term_var": "double",
        **{
            f"driver_{rank}{suffix}": data_type
            for rank in range(1, num_drivers + 1)
            for suffix, data_type in (
                ("", "string"),
                ("_impact", "double"),
                ("_label", "string"),
            )
        },
    }


# Report document schema, in the field order used by dashboards and stored reports.
WATCHLIST_ENTRY_FIELDS = watchlist_entry_fields(DRIVERS_PER_MEMBER)
REPORT_HEADER_SECTIONS = {
    "meta": {
        "generated_at": "string",
        "pipeline_version": "string",
        "client_name": "string",
        "report_name": "string",
        "total_members": "bigint",
        "snapshot_date": "string",
        "model_type": "string",
        "drivers_computed": "boolean",
        "top_n_drivers": "bigint",
    },
    "summary": {
        "description": "string",
        "churn_rate": "double",
        "total_monthly_revenue": "double",
        "macro_drivers": (
            "array<struct<feature string, count bigint, avg_impact double, label string, "
            "prevalence_pct double>>"
        ),
        "watchlist_count": "bigint",
        "watchlist_threshold_pct": "double",
        "avg_risk_score": "double",
        "total_short_term_var": "double",
        "total_long_term_var": "double",
        "risk_distribution": "map<string, bigint>",
    },
    "recovery_projection": {
        "assumed_save_rate": "double",
        "saveable_members": "bigint",
        "monthly_recovery": "double",
        "annual_recovery": "double",
        "long_term_months": "bigint",
    },
    "member_ltv": {
        "avg_monthly_fee": "double",
        "avg_tenure_months": "double",
        "avg_ltv": "double",
    },
    "model": {
        "winner": "string",
        "best_params": "map<string, string>",
        "cv_recall": "double",
        "test_recall": "double",
        "precision": "double",
        "f1_score": "double",
        "all_models": "map<string, struct<cv_recall double, test_recall double>>",
    },
}
REPORT_SECTIONS = {
    **{
        name: f"struct<{to_ddl(fields)}>"
        for name, fields in REPORT_HEADER_SECTIONS.items()
    },
    "watchlist": f"array<struct<{to_ddl(WATCHLIST_ENTRY_FIELDS)}>>",
}


class MissingColumnsError(ValueError):
    """Raised when a member table lacks required columns; ``missing`` lists them in sorted order."""

    def __init__(self, missing: Iterable[str]) -> None:
        self.missing = sorted(missing)
        super().__init__(
            f"the member table lacks required columns: {', '.join(self.missing)}"
        )


def require_member_columns(members: DataFrame) -> None:
    """Raise ``MissingColumnsError`` unless the client id and all ten member columns are present."""
    missing = [
        name for name in ("client_id", *MEMBER_COLUMNS) if name not in members.columns
    ]
    if missing:
        raise MissingColumnsError(missing)
