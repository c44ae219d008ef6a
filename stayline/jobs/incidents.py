"""Identify members whose risk data was exposed in a portal breach and write a report for each affected client."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from stayline.functions.dates import timestamp_literal
from stayline.functions.keys import payload_key
from stayline.operators.access import get_report_views
from stayline.operators.attendance import MEMBER_KEY
from stayline.operators.skew import (
    join_lookup,
    number_rows,
    filter_files_by_key,
    prefilter_by_keys,
)
from stayline.session import materialize
from stayline.sources.reports import readable_reports, watchlist_entries

NOTIFY_WITHIN = timedelta(hours=72)


def report_incident(
    requests: DataFrame,
    users: DataFrame,
    report_files: DataFrame,
    output_dir: str,
    started_at: datetime,
    discovered_at: datetime,
) -> DataFrame:
    """Return every member on a watchlist viewed from ``started_at`` (inclusive) to ``discovered_at`` (exclusive).

    For each client with a view, write only that client's rows as JSON to
    ``incident_reports/{discovery}/owner={client}/``. Each row's ``section`` is ``summary`` (which includes the
    notification deadline), ``reports`` or ``members``. A rerun overwrites that incident's output.
    """
    if discovered_at < started_at:
        raise ValueError(
            f"the incident cannot be discovered at {discovered_at}, before its start at {started_at}"
        )
    incident_requests = requests.filter(
        f"requested_at >= {timestamp_literal(started_at)} AND requested_at < {timestamp_literal(discovered_at)}"
    )
    # Only requested reports can have been viewed, so skip parsing the rest of the archive.
    requested_keys = incident_requests.select(
        payload_key("client_id", "filename").alias("object_key")
    )
    views = materialize(
        get_report_views(
            incident_requests,
            users,
            readable_reports(
                prefilter_by_keys(report_files, requested_keys, ["object_key"])
            ),
        )
        .groupBy("client_id", "object_key", "username")
        .agg(
            expr("count(*) AS views"),
            *_exposure_time_aggregates("requested_at", "requested_at"),
        )
    )
    viewed_reports = readable_reports(
        filter_files_by_key(report_files, views.select("object_key").distinct()),
        "watchlist",
    )
    members = materialize(
        _aggregate_member_exposure(
            watchlist_entries(viewed_reports, "client_id"), views
        )
    )

    reports = views.groupBy("client_id", "object_key").agg(
        expr("sum(views) AS views"), *_exposure_time_aggregates()
    )
    timestamps = {
        "started_at": started_at,
        "discovered_at": discovered_at,
        "notify_by": discovered_at + NOTIFY_WITHIN,
    }
    summary = (
        reports.groupBy("client_id")
        .agg(expr("sum(views) AS views"), expr("count(*) AS reports"))
        .join(
            members.groupBy("client_id").agg(expr("count(*) AS members")),
            "client_id",
            "left",
        )
        .fillna(0)
        .withColumns(
            {
                name: expr(timestamp_literal(timestamp))
                for name, timestamp in timestamps.items()
            }
        )
    )
    sections = (
        df.withColumns({"owner": col("client_id"), "section": lit(name)})
        for name, df in {
            "summary": summary,
            "reports": reports,
            "members": members,
        }.items()
    )
    all_sections = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sections
    )
    # Write all of a client's sections to one file, since creating a file costs more than writing its few rows.
    writer = (
        all_sections.hint("rebalance", "owner")
        .sortWithinPartitions("owner", desc("section"))
        .write.partitionBy("owner")
    )
    incident_dir = f"{output_dir}/incident_reports/{discovered_at:%Y%m%dT%H%M%S}"
    writer.option("partitionOverwriteMode", "static").json(
        incident_dir, mode="overwrite"
    )
    return members


def _exposure_time_aggregates(
    first_col: str = "first_exposed_at", last_col: str = "last_exposed_at"
) -> list:
    return [
        F.min(first_col).alias("first_exposed_at"),
        F.max(last_col).alias("last_exposed_at"),
    ]


def _aggregate_member_exposure(entries: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate views per member. Accounts are packed into bitmasks, limiting join fan-out to one row per 64."""
    accounts = number_rows(
        views.select("client_id", "username").distinct(),
        ["client_id"],
        ["username"],
        "account_no",
    )
    viewer_bitmasks = (
        views.join(accounts, ["client_id", "username"])
        .groupBy("object_key", expr("account_no DIV 64").alias("word"))
        .agg(
            expr("sum(views) AS views"),
            expr("bit_or(shiftleft(1L, int(account_no % 64))) bits"),
            *_exposure_time_aggregates(),
        )
        .withColumn(
            "opens_report",
            col("word") == F.min("word").over(Window.partitionBy("object_key")),
        )
    )
    watchlist_members = (
        entries.filter("member_id IS NOT NULL")
        .select("object_key", *MEMBER_KEY)
        .distinct()
    )
    return (
        join_lookup(
            watchlist_members, viewer_bitmasks, ["object_key"], spread_by=["member_id"]
        )
        .groupBy(*MEMBER_KEY, "word")
        .agg(
            *map(
                expr,
                (
                    "sum(views) views",
                    "count_if(opens_report) reports",
                    "bit_or(bits) bits",
                ),
            ),
            *_exposure_time_aggregates(),
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            *map(
                expr,
                (
                    "sum(views) views",
                    "sum(reports) reports",
                    "sum(bit_count(bits)) accounts",
                ),
            ),
            *_exposure_time_aggregates(),
        )
    )
