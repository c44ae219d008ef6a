"""Test that streams match their reference SQL regardless of batch boundaries, restarts and batch replays."""

import json
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayline.plans.streams import queries
from stayline.sinks import batches
from stayline.sources.tables import stream_table
from stayline.streaming import absence_alerts
from stayline.streaming.absence_alerts import AbsenceAlerts
from stayline.streaming.base import deduplicate_within_batches
from stayline.streaming.checkin_ingest import CheckinIngest
from stayline.streaming.file_landing import FileLanding
from stayline.streaming.member_scoring import MemberScoring
from tests.building import (
    to_csv,
    at,
    make_df,
    make_linear_model,
    make_member,
    collect_sorted_rows,
    write_files,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_query
from tests.odd_rows import report
from tests.stopping import stop_before_writing

# Stream name -> (source table, arrival order of the source rows, static tables).
STREAMS = {
    "stream_checkin_ingest": ("checkins", ("received_at", "ascending"), []),
    "stream_visit_counts": ("checkins", ("received_at", "ascending"), []),
    "stream_absence_alerts": ("checkins", ("received_at", "ascending"), []),
    "stream_file_landing": ("raw_files", ("modified_at", "descending"), []),
    "stream_member_scoring": (
        "member_snapshots",
        ("age", "ascending"),
        ["linear_models"],
    ),
    "stream_upload_status": (
        "portal_requests",
        ("requested_at", "descending"),
        ["portal_users", "uploads"],
    ),
    "stream_latest_reports": ("report_files", ("modified_at", "descending"), []),
}


def delete_last_commit(output: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        Path(output).glob("*/progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_across_restarts_and_replays(
    spark, small_data, tmp_path, output, monkeypatch, name
):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    source, sort_key, static_tables = STREAMS[name]
    rows = pq.read_table(f"{small_data}/{source}.parquet").sort_by([sort_key])
    write_tables(
        tmp_path / "data",
        **{
            table: pq.read_table(f"{small_data}/{table}.parquet")
            for table in static_tables
        },
    )
    batch_size = -(-rows.num_rows // 3)
    for batch_no in range(3):
        if batch_no == 2:
            delete_last_commit(output)
        data_dir = write_tables(
            tmp_path / "data", **{source: rows.slice(batch_no * batch_size, batch_size)}
        )
        result = getattr(queries, name)(spark, data_dir, output)
    assert_same_rows(result.toArrow(), run_reference_query(name, small_data))


def test_files_per_batch_splits_backlog_into_batches(
    spark, small_data, tmp_path, output
):
    rows = pq.read_table(f"{small_data}/report_files.parquet")
    for chunk in (rows[:5], rows[5:]):
        data_dir = write_tables(tmp_path / "data", report_files=chunk)
    result = queries.stream_latest_reports(spark, data_dir, output, files_per_batch=1)
    assert_same_rows(
        result.toArrow(), run_reference_query("stream_latest_reports", small_data)
    )
    assert len(list(Path(output).glob("*/report_cards/batch_no=*"))) == 2


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id < 5, id, NULL) AS value"
    )
    assert collect_sorted_rows(deduplicate_within_batches(duplicates_df)) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (None,),
        (None,),
        (None,),
    ]


def test_visit_arriving_24_hours_late_is_counted_once(spark, tmp_path, output):
    now = at("2026-03-10 00:00")
    late_visit = ("ash", "b", now - timedelta(hours=24), now)
    for batch in (
        [("ash", "a", now, now)],
        [late_visit],
        [late_visit, ("ash", "a", now, now)],
    ):
        data_dir = write_tables(tmp_path / "data", checkins=batch)
        result = queries.stream_visit_counts(spark, data_dir, output)
    assert_same_rows(
        result.toArrow(), run_reference_query("stream_visit_counts", data_dir)
    )
    assert result.groupBy().sum("visits").first()[0] == 60


def test_visit_resent_months_later_is_deduplicated(spark, tmp_path, output):
    visit = ("ash", "a", at("2026-01-01 10:00"))
    ingest = CheckinIngest(spark, output)
    for batch in (
        [(*visit, at("2026-01-01 09:00")), (*visit, at("2026-01-01 11:00"))],
        [(*visit, at("2026-05-01"))],
    ):
        ingest.run(
            stream_table(
                spark, write_tables(tmp_path / "data", checkins=batch), "checkins"
            )
        )
    assert collect_sorted_rows(ingest.visits(), "received_at") == [
        (at("2026-01-01 11:00"),)
    ]
    assert collect_sorted_rows(ingest.invalid_rows(), "fault") == [("clock_ahead",)]


def test_absence_alert_waits_for_late_data_is_written_once_and_records_return(
    spark, tmp_path, output
):
    start = at("2026-01-01 10:00")
    alert_stream = AbsenceAlerts(spark, output)

    def process_visits(*visits):
        rows = [
            (
                "ash",
                member_id,
                start + timedelta(days=visit_day),
                start + timedelta(days=received_day),
            )
            for member_id, visit_day, received_day in visits
        ]
        alert_stream.run(
            stream_table(
                spark, write_tables(tmp_path / "data", checkins=rows), "checkins"
            )
        )
        return collect_sorted_rows(alert_stream.alerts(), "member_id", "returned_at")

    assert (
        process_visits(("away", 0, 0), ("straggler", 0, 0), ("regular", 31, 31)) == []
    )
    assert process_visits(("straggler", 30, 31), ("regular", 32, 32)) == [
        ("away", None)
    ]
    resolved_alerts = [("away", start + timedelta(days=40))]
    assert process_visits(("away", 40.5, 40.5)) == [
        ("away", start + timedelta(days=40.5))
    ]
    assert process_visits(("away", 40, 40.9)) == resolved_alerts
    assert process_visits(("regular", 45, 45)) == resolved_alerts
    alert_stream.close(start + timedelta(days=61))
    assert collect_sorted_rows(alert_stream.alerts(), "member_id", "returned_at") == [
        *resolved_alerts,
        ("straggler", None),
    ]
    assert spark.read.parquet(f"{output}/alerts").count() == 2


@pytest.mark.parametrize("mishap", ["closed_before_any_batch", "stopped_while_closing"])
def test_early_or_interrupted_close_does_not_lose_or_duplicate_alerts(
    spark, output, mishap
):
    alert_stream = AbsenceAlerts(spark, output)
    start = at("2026-01-01")
    later = at("2026-03-01")
    if mishap == "closed_before_any_batch":
        alert_stream.close(start)
    alert_stream.write_batch(
        make_df(spark, "checkins", [("ash", "away", start, start)]), 0
    )
    if mishap == "stopped_while_closing":
        with stop_before_writing(absence_alerts, "open_stretches"):
            alert_stream.close(later)
    alert_stream.write_batch(
        make_df(spark, "checkins", [("ash", "regular", later, later)]), 1
    )
    assert collect_sorted_rows(alert_stream.alerts(), "member_id") == [("away",)]


def test_file_landing_ingests_client_folders_and_rejects_pii(spark, tmp_path, output):
    landing = FileLanding(spark, output)
    # The email address is synthetic test data.
    pii_csv = (
        to_csv([make_member(2), make_member(3, member_id="nobody@example.invalid")])
        + "bad\n"
    )
    for files in (
        {"ash/raw/a.csv": to_csv([make_member(1)]) + "bad\n"},
        {"new_client/raw/b c.csv": pii_csv},
    ):
        landing.follow(write_files(tmp_path / "store", files))
    assert collect_sorted_rows(
        landing.log(), "client_name", "filename", "reason", "good_rows", "bad_rows"
    ) == [
        ("ash", "a.csv", None, 1, 1),
        ("new_client", "b c.csv", "personal_data", 0, 0),
    ]
    assert collect_sorted_rows(landing.store.members(), "member_id") == [("m1",)]
    assert collect_sorted_rows(
        landing.store.quarantine(), "object_key", "record_no"
    ) == [("ash/raw/a.csv", 2)]


def test_late_arriving_older_report_does_not_replace_latest(spark, tmp_path, output):
    latest_report = {"ash/payloads/b.json": json.dumps(report("01/02/2026"))}
    for files in (
        latest_report,
        {
            "ash/payloads/z.json": json.dumps(report("31/01/2026")),
            "ash/payloads/cut.json": "{",
        },
    ):
        result = queries.stream_latest_reports(
            spark, write_files(tmp_path / "store", files), output
        )
    assert collect_sorted_rows(result, "reports", "object_key") == [
        (2, "ash/payloads/b.json")
    ]


def test_empty_hidden_and_overwritten_files_are_ingested_once_across_restart(
    spark, tmp_path, output
):
    landing = FileLanding(spark, output)
    store_dir = write_files(
        tmp_path / "store",
        {"ash/raw/empty.csv": "", "ash/raw/_a.csv": to_csv([make_member(1)])},
    )
    landing.follow(store_dir, files_per_batch=1)
    write_files(
        tmp_path / "store", {"ash/raw/_a.csv": to_csv([make_member(2), make_member(3)])}
    )
    with stop_before_writing(batches, "handled_files"):
        landing.follow(store_dir)
    for _ in range(2):
        landing.follow(store_dir)
    assert collect_sorted_rows(
        landing.log(), "filename", "status", "reason", "good_rows"
    ) == [
        ("_a.csv", "PENDING", None, 2),
        ("empty.csv", "REJECTED", "missing_columns", 0),
    ]
    assert collect_sorted_rows(landing.store.members(), "member_id") == [
        ("m2",),
        ("m3",),
    ]
    assert len(list(Path(output).glob("members/batch_no=*"))) == 3


def test_republished_report_replaces_its_card(spark, tmp_path, output):
    for report_date, other_payload in (
        ("01/02/2026", json.dumps(report("01/01/2026"))),
        ("02/02/2026", "{"),
    ):
        files = {
            "ash/payloads/a.json": json.dumps(report(report_date)),
            "ash/payloads/b.json": other_payload,
        }
        result = queries.stream_latest_reports(
            spark, write_files(tmp_path / "store", files), output
        )
    assert collect_sorted_rows(result, "reports", "report_date") == [
        (1, at("2026-02-02").date())
    ]


def test_watch_ingests_new_files_on_each_trigger(spark, tmp_path, output):
    landing = FileLanding(spark, output)
    deadline = time.monotonic() + 120
    query = landing.watch(
        write_files(tmp_path / "store", {"ash/raw/0.csv": ""}), every="1 second"
    )
    try:
        for batch_no in range(2):
            while not Path(
                output, f"handled_files/batch_no={batch_no}/_SUCCESS"
            ).exists():
                assert not query.awaitTermination(0.2) and time.monotonic() < deadline
            if batch_no == 0:
                write_files(tmp_path / "store", {"ash/raw/1.csv": ""})
    finally:
        query.stop()
    assert collect_sorted_rows(landing.log(), "filename") == [("0.csv",), ("1.csv",)]


def test_scoring_stream_lists_at_risk_members_and_records_unscored_rows(
    spark, tmp_path, output
):
    scoring = MemberScoring(
        make_df(spark, "linear_models", [make_linear_model("ash", velocity=1.0)]),
        output,
    )
    data_dir = write_tables(
        tmp_path / "data",
        member_snapshots=[make_member(1, velocity=3.0), make_member(2)],
    )
    query = scoring.start(
        stream_table(spark, data_dir, "member_snapshots"), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "data",
            member_snapshots=[
                make_member(3, age=None),
                make_member(4, "birch"),
                make_member(5, velocity=1.0),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(scoring.watchlist(), "row_id", "risk_level") == [
        (1, "CRITICAL"),
        (5, "ELEVATED"),
    ]
    assert collect_sorted_rows(
        scoring.unscored(), "row_id", "reason", "unusable_features"
    ) == [
        (3, "incomplete_features", "age"),
        (4, "no_model", ""),
    ]


def test_backfilled_visits_are_counted_once_without_state_store(
    spark, tmp_path, output
):
    def make_visits(member_id, *days):
        return [
            ("ash", member_id, *[at("2026-01-01 10:00") + timedelta(days=day)] * 2)
            for day in days
        ]

    late_visits = [("ash", "a", at("2026-01-02"), at("2026-06-01"))]
    for batch in (
        make_visits("a", *range(0, 150, 7)) + make_visits("b", 40, 40),
        late_visits,
        make_visits("a", 70, 71),
    ):
        data_dir = write_tables(tmp_path / "data", checkins=batch)
        result = queries.stream_visit_counts(spark, data_dir, output)
    assert_same_rows(
        result.toArrow(), run_reference_query("stream_visit_counts", data_dir)
    )
    assert not list(Path(output).glob("*/progress/state"))


def test_ingest_keeps_earliest_duplicate_and_writes_club_day_to_one_file(
    spark, output, session_conf
):
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    visited_at = at("2026-01-01 10:00")
    ingest = CheckinIngest(spark, output)
    rows = [
        ("ash", f"m{member_no}", visited_at, visited_at + timedelta(hours=hours))
        for hours in (30, 1)
        for member_no in range(40)
    ]
    ingest.write_batch(
        ingest.transform(make_df(spark, "checkins", rows).repartition(3)), 0
    )
    assert collect_sorted_rows(
        ingest.daily_counts(), "accepted_rows", "duplicate_rows", "late_rows"
    ) == [(0, 40, 0), (40, 0, 0)]
    assert len(ingest.visits().inputFiles()) == 1
