"""Churn audit job: tune models on member data, score members, explain the scores and publish reports."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stayline.functions.keys import (
    first_part_key,
    client_from_key,
    part_count,
    part_no,
    raw_filename,
)
from stayline.functions.members import TIERS
from stayline.functions.text import MISSING_PLACEHOLDER, format_percent, format_pounds
from stayline.jobs.audit_evidence import AuditEvidence, format_holdout_lines
from stayline.jobs.publishing import publish_reports
from stayline.models.tuning import F1_SEARCH, Champions, SearchConfig, find_champions
from stayline.operators.reports import build_trained_model_section
from stayline.operators.rights import rows_of
from stayline.operators.skew import get_latest_per_key, filter_files_by_key
from stayline.schemas import BOOSTED_TREES, LOGISTIC_REGRESSION, MEMBER_COLUMNS
from stayline.session import materialize, run_concurrently
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.tables import save_to_scratch
from stayline.sources.member_files import good_member_records, with_header

# Limits console output only; the result includes every rejected upload.
MAX_PRINTED_REJECTIONS = 20
# Exceeds the record count of any single file, so row ids cannot collide across an upload's parts.
RECORDS_PER_PART = 2**32


@dataclass(frozen=True)
class AuditResult:
    """An audit's champion models, scored members and reports as read back from the store."""

    champions: Champions
    explained: DataFrame
    reports: DataFrame

    def recalls(self) -> DataFrame:
        """Return one row per report with both candidate models' holdout recall and the sample sizes."""
        scored_counts = self.explained.groupBy("client_id").agg(
            expr("count(*) AS scored_members")
        )
        return (
            self.reports.join(scored_counts, "client_id")
            .join(self.champions.training.clients, "client_id")
            .selectExpr(
                "client_id",
                "meta.total_members",
                "scored_members",
                "test_rows",
                f"model.all_models['{LOGISTIC_REGRESSION}'].test_recall AS logistic_recall",
                f"model.all_models['{BOOSTED_TREES}'].test_recall AS boosted_recall",
                "model.winner",
                "summary.watchlist_count",
            )
        )


def audit_members(
    members: DataFrame,
    store_dir: str,
    save_evidence: Callable[[Champions], None],
    run_at: datetime,
    settings: AuditSettings = DEFAULT_SETTINGS,
    search: SearchConfig = F1_SEARCH,
) -> AuditResult:
    """Audit each trainable client independently, then print holdout results and a summary.

    The champion model scores all complete rows, including its training rows. Any failed read or write
    raises, so a run never appears successful without its reports. ``save_evidence`` is called with the
    champions concurrently with report generation.
    """
    champions = find_champions(members, search, settings)

    def publish() -> AuditResult:
        explained = materialize(champions.explain(members))
        model_section = build_trained_model_section(champions.results)
        reports = materialize(
            publish_reports(
                members, explained, model_section, store_dir, run_at, settings
            )
        )
        return AuditResult(champions, explained, reports)

    def save_and_print_evidence() -> None:
        save_evidence(champions)
        for line in format_holdout_lines(champions):
            print(line)

    audit, _ = run_concurrently(members.sparkSession, publish, save_and_print_evidence)
    print(format_run_summary(audit.reports, settings))
    return audit


def list_latest_uploads(
    raw_files: DataFrame, client: str | None = None, filename: str | None = None
) -> DataFrame:
    """List ``client_id``, ``object_key`` and ``modified_at`` for each client's latest upload without opening files.

    An upload is a single file unless its name has a part suffix, as in ``members_part2_of_3.csv``, in which case
    all available parts are listed.
    """
    listing = raw_files.select(
        client_from_key().alias("client_id"),
        "object_key",
        "modified_at",
        first_part_key().alias("upload"),
    )
    if client is not None:
        listing = listing.filter(col("client_id") == client)
    matching_files = (
        listing if filename is None else listing.filter(raw_filename() == filename)
    )
    if (client is not None or filename is not None) and matching_files.isEmpty():
        raise FileNotFoundError(
            f"no upload matches {client or '*'}/raw/{filename or '*'}"
        )
    latest_uploads = get_latest_per_key(
        matching_files, ["client_id"], ["modified_at", "object_key"]
    ).select("upload")
    return listing.join(latest_uploads, "upload", "left_semi").drop("upload")


def get_latest_upload_files(
    raw_files: DataFrame, client: str | None = None, filename: str | None = None
) -> DataFrame:
    """Return the files selected by ``list_latest_uploads``, optionally filtered by client or filename."""
    return filter_files_by_key(
        raw_files, list_latest_uploads(raw_files, client, filename)
    )


def aggregate_by_upload(files: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest ``object_key``, ``is_whole`` flag and ``aggregates`` for each client's single upload."""
    has_all_parts = (count("*") == F.max(part_count())) & (
        count("*") == F.max(part_no())
    )
    latest_key = expr("max(struct(modified_at, object_key)).object_key AS object_key")
    return files.groupBy("client_id").agg(
        latest_key, has_all_parts.alias("is_whole"), *aggregates
    )


def parse_uploaded_members(files: DataFrame, accepted_uploads: DataFrame) -> DataFrame:
    """Parse valid records for the clients in ``accepted_uploads`` into the ``member_snapshots`` schema."""
    row_id = (col("record_no") + (part_no() - 1) * RECORDS_PER_PART).alias("row_id")
    records = good_member_records(
        rows_of(files, accepted_uploads.selectExpr("client_id AS owner"))
    )
    return save_to_scratch(
        records.select(row_id, "client_id", *MEMBER_COLUMNS), "members"
    )


def audit_uploads(
    raw_files: DataFrame,
    store_dir: str,
    evidence: AuditEvidence,
    run_at: datetime,
    settings: AuditSettings = DEFAULT_SETTINGS,
    search: SearchConfig = F1_SEARCH,
    client: str | None = None,
    filename: str | None = None,
) -> DataFrame:
    """Audit the latest uploads, save the champion models and return one row of key report metrics per client.

    ``status`` is ``rejected`` if an upload is missing a part or any part has ``missing_columns``,
    ``untrainable`` if a class has too few rows, and ``reported`` otherwise.
    """
    files = get_latest_upload_files(raw_files, client, filename)
    missing_columns = expr(
        "array_join(sort_array(array_distinct(flatten(collect_set(missing)))), ',') AS missing_columns"
    )
    uploads = materialize(
        aggregate_by_upload(with_header(files), missing_columns).withColumn(
            "accepted", expr("is_whole AND missing_columns = ''")
        )
    )
    for rejected in (
        uploads.filter("NOT accepted")
        .orderBy("object_key")
        .take(MAX_PRINTED_REJECTIONS)
    ):
        print(
            f"Rejected {rejected.object_key}: it lacks {rejected.missing_columns or 'some of its parts'}"
        )
    save_evidence = partial(
        evidence.save, keep_other_clients=client is not None or filename is not None
    )
    audit = audit_members(
        parse_uploaded_members(files, uploads.filter("accepted")),
        store_dir,
        save_evidence,
        run_at,
        settings,
        search,
    )
    status = "CASE WHEN NOT accepted THEN 'rejected' WHEN report_key IS NULL THEN 'untrainable' ELSE 'reported' END"
    return uploads.join(audit.reports, "client_id", "left").selectExpr(
        "client_id",
        "object_key",
        f"{status} AS status",
        "missing_columns",
        "meta.total_members",
        "summary.total_monthly_revenue",
        "model.winner",
        "model.cv_recall AS cv_score",
        "model.test_recall",
        "summary.watchlist_count",
        "summary.total_short_term_var",
        "recovery_projection.annual_recovery",
        "report_key",
    )


def format_run_summary(
    reports: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> str:
    """Format a console summary of metrics aggregated across the run's reports."""
    watchlist_total = "sum(summary.watchlist_count)"
    metrics = {
        "Clients reported": expr("count(*)"),
        "Members analysed": expr("sum(meta.total_members)"),
        f"On watchlists, from {settings.threshold:g}%": expr(watchlist_total),
        **{
            f"  {tier}": expr(f"coalesce(sum(summary.risk_distribution['{tier}']), 0)")
            for tier in TIERS
        },
        "Their mean risk": format_percent(
            f"try_divide(sum(summary.avg_risk_score * summary.watchlist_count), {watchlist_total})"
        ),
        "At risk next month": format_pounds("sum(summary.total_short_term_var)"),
        f"At risk over {settings.months} months": format_pounds(
            "sum(summary.total_long_term_var)"
        ),
        f"Recovered by saving {settings.save_rate:.0%}": format_pounds(
            "sum(recovery_projection.annual_recovery)"
        ),
    }
    values = reports.agg(*metrics.values()).first()
    lines = (
        f"  {label:<28}{MISSING_PLACEHOLDER if value is None else value}"
        for label, value in zip(metrics, values)
    )
    return "\n".join(["Churn audit", *lines])
