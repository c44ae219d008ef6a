"""Report access control, per-user report catalogues and access auditing for the portal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    expr,
    when,
)

from stayline.functions.keys import payload_key
from stayline.functions.text import MISSING_PLACEHOLDER, capitalize, normalize_text
from stayline.operators.skew import join_lookup, number_rows
from stayline.session import materialize, task_count

IS_ADMIN = "user_role <=> 'admin'"


def access_grants(users: DataFrame) -> DataFrame:
    """Return one row per user and client they can access. The admin role grants no additional clients."""
    return users.select(
        "username",
        expr("explode(array_distinct(array_compact(client_ids))) AS client_id"),
        expr(f"{IS_ADMIN} AS is_admin"),
        capitalize("username").alias("greeting_name"),
        (col("username") == normalize_text("username")).alias("can_sign_in"),
    )


def report_cards(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the metadata used in report listings from the output of ``readable_reports``."""
    return reports.selectExpr(
        "object_key",
        "client_id",
        "filename",
        "modified_at",
        "coalesce(meta.report_name, client_id) AS report_name",
        "meta.snapshot_date",
        "meta.total_members",
        "report_date",
        *extra_columns,
    )


def report_catalogue(users: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each user's report cards, numbered by date (``card_no``) and by date string (``text_card_no``)."""
    # The join fans out each card to every authorized user, so repartition first to avoid skew from large clients.
    cards = materialize(
        report_cards(reports).repartition(
            task_count(reports.sparkSession), "object_key"
        )
    ).withColumns(
        {
            name: expr(f"coalesce(string({name}), '{MISSING_PLACEHOLDER}')")
            for name in ("snapshot_date", "total_members")
        }
    )
    user_cards = join_lookup(
        cards,
        access_grants(users).select("username", "client_id"),
        spread_by=["object_key"],
    )
    ranked_by_date = number_rows(
        user_cards,
        ["username"],
        [asc_nulls_last("report_date"), "object_key"],
        "card_no",
    )
    return number_rows(
        ranked_by_date, ["username"], ["snapshot_date", "object_key"], "text_card_no"
    ).selectExpr(
        "username",
        "object_key",
        "client_id",
        "filename",
        "report_name",
        "snapshot_date",
        "total_members",
        "report_date",
        "int(card_no) AS card_no",
        "int(text_card_no) AS text_card_no",
    )


def dashboard_request_outcomes(
    requests: DataFrame, users: DataFrame, reports: DataFrame
) -> DataFrame:
    """Classify each dashboard request as ``sign_in``, ``forbidden``, ``not_found`` or ``shown``.

    Report data is returned only when the outcome is ``shown``.
    """
    return _resolve_requests(requests, users, reports).selectExpr(
        "request_id",
        "username",
        "object_key",
        "outcome",
        "if(outcome = 'shown', total_members, NULL) AS total_members",
    )


def report_access_summary(
    requests: DataFrame, users: DataFrame, reports: DataFrame
) -> DataFrame:
    """Aggregate dashboard views, first and last view times, and denied requests per client and user.

    Requests are evaluated against the current grants and reports because the log does not record responses.
    """
    is_shown = col("outcome") == "shown"
    return (
        _resolve_requests(requests, users, reports, "requested_at")
        .filter("client_id IS NOT NULL AND outcome <> 'sign_in'")
        .groupBy("client_id", "username")
        .agg(
            count_if(is_shown).alias("views"),
            count_distinct(when(is_shown, col("object_key"))).alias("reports_viewed"),
            F.min(when(is_shown, col("requested_at"))).alias("first_view_at"),
            F.max(when(is_shown, col("requested_at"))).alias("last_view_at"),
            count_if(col("outcome") == "forbidden").alias("refusals"),
        )
    )


def get_report_views(
    requests: DataFrame, users: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return deduplicated successful dashboard requests with their timestamp, user, client and report."""
    views = _resolve_requests(requests, users, reports, "requested_at").filter(
        "outcome = 'shown'"
    )
    return views.select(
        "request_id", "requested_at", "username", "client_id", "object_key"
    )


def _resolve_requests(
    requests: DataFrame, users: DataFrame, reports: DataFrame, *request_columns: str
) -> DataFrame:
    dashboard_requests = (
        requests.filter("route = 'dashboard'")
        .select(
            "request_id",
            normalize_text("username").alias("username"),
            "client_id",
            payload_key("client_id", "filename").alias("object_key"),
            *request_columns,
        )
        .distinct()
    )
    accounts = users.selectExpr("username", "true AS has_account")
    grants = access_grants(users).selectExpr("username", "client_id", "true AS granted")
    report_meta = reports.selectExpr(
        "object_key", "meta.total_members", "true AS readable"
    )
    for lookup, keys in (
        (accounts, ["username"]),
        (grants, ["username", "client_id"]),
        (report_meta, ["object_key"]),
    ):
        dashboard_requests = join_lookup(
            dashboard_requests, lookup, on=keys, how="left", spread_by=["request_id"]
        )
    outcome = (
        "CASE WHEN has_account IS NULL THEN 'sign_in' WHEN granted IS NULL THEN 'forbidden' "
        "WHEN readable IS NULL THEN 'not_found' ELSE 'shown' END"
    )
    return dashboard_requests.withColumn("outcome", expr(outcome))
