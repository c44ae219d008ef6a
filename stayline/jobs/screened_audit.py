"""Churn audit with privacy controls: enforce processing restrictions, reject personal data and allow missing ages."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stayline.functions.members import is_complete
from stayline.functions.numbers import round_half_even
from stayline.jobs.audit import (
    audit_members,
    list_latest_uploads,
    aggregate_by_upload,
    parse_uploaded_members,
)
from stayline.jobs.audit_evidence import (
    IMPUTED_AGES_TABLE,
    AuditEvidence,
    impute_ages,
    stand_in_ages,
)
from stayline.operators.rights import asking_clients, rows_of
from stayline.operators.screening import screen_files
from stayline.operators.skew import filter_files_by_key
from stayline.schemas import FEATURES
from stayline.session import materialize
from stayline.settings import DEFAULT_SETTINGS, METRIC_DECIMALS, AuditSettings
from stayline.sinks.tables import save_to_scratch

_REJECTION_REASON_SQL = (
    "CASE WHEN paused THEN 'paused' WHEN personal THEN 'personal_data' WHEN lacks_columns THEN 'missing_columns' "
    "WHEN NOT is_whole THEN 'missing_parts' END"
)


def audit_screened_uploads(
    raw_files: DataFrame,
    rights_requests: DataFrame,
    store_dir: str,
    evidence: AuditEvidence,
    run_at: datetime,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Audit each client's latest upload if it is eligible, and return one row per client with its ``status``.

    Uploads from clients who restricted processing or requested erasure are excluded before screening. For a
    rejected upload, only the key and reason are stored, in the ``refusals`` evidence table. There is no fallback
    to an older upload.
    """
    blocked_clients = asking_clients(rights_requests, "restrict").union(
        asking_clients(rights_requests, "erasure", False)
    )
    listing = materialize(
        rows_of(
            list_latest_uploads(raw_files),
            blocked_clients.distinct().selectExpr("*", "true paused"),
            "left",
        )
    )
    files = filter_files_by_key(raw_files, listing.filter("paused IS NULL"))
    findings = listing.join(
        screen_files(files).select("object_key", "rejected", "missing"),
        "object_key",
        "left",
    )
    flag_exprs = (
        "bool_or(paused) AS paused",
        "bool_or(rejected) AS personal",
        "bool_or(size(missing) > 0) AS lacks_columns",
    )
    uploads = materialize(
        aggregate_by_upload(findings, *map(expr, flag_exprs)).selectExpr(
            "client_id", "object_key", f"{_REJECTION_REASON_SQL} AS reason"
        )
    )

    members = parse_uploaded_members(files, uploads.filter("reason IS NULL"))
    scorable_members = members.filter(
        is_complete([name for name in FEATURES if name != "age"])
    )
    imputed_ages = stand_in_ages(scorable_members)
    save_evidence = partial(
        evidence.save,
        refusals=uploads.filter("reason IS NOT NULL"),
        **{IMPUTED_AGES_TABLE: imputed_ages},
    )
    audit = audit_members(
        save_to_scratch(impute_ages(members, imputed_ages), "members"),
        store_dir,
        save_evidence,
        run_at,
        settings,
    )

    counts = scorable_members.groupBy("client_id").agg(
        expr("count(*) scored_members"), expr("count_if(age IS NULL) ageless")
    )
    report_metrics = audit.reports.join(counts, "client_id").join(
        audit.champions.results.filter("is_champion"), "client_id"
    )
    return uploads.join(report_metrics, "client_id", "left").select(
        "client_id",
        "object_key",
        expr("coalesce(reason, nvl2(report_key, 'reported', 'untrainable')) AS status"),
        "meta.total_members",
        "scored_members",
        col("ageless").alias("ageless_members"),
        "test_rows",
        "model.winner",
        "cv_score",
        *(
            round_half_even(name, METRIC_DECIMALS).alias(name)
            for name in ("test_precision", "test_recall", "test_f2")
        ),
        "summary.watchlist_count",
        "report_key",
    )
