"""Tests for data erasure, portability, rectification, retention and incident reporting."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayline.jobs import incidents
from stayline.jobs.rectification import MembershipTable
from stayline.plans.privacy import queries
from stayline.sinks import batches
from stayline.sources.tables import read_table
from tests.building import (
    at,
    make_df,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_query
from tests.odd_rows import report
from tests.stopping import stop_before_writing


def test_membership_upsert_is_atomic_and_independent_of_batching(
    spark, odd_data, output
):
    records = read_stored_rows(odd_data, "memberships")
    table = MembershipTable(spark, output)
    table.upsert(make_df(spark, "memberships", records[1::2]))
    initial_snapshot = repr(collect_sorted_rows(table.current()))
    with stop_before_writing(batches, "current_memberships"):
        table.upsert(make_df(spark, "memberships", records[::2]))
    assert repr(collect_sorted_rows(table.current())) == initial_snapshot
    for batch in (records[::2], records):
        table.upsert(make_df(spark, "memberships", batch))
        assert_same_rows(
            table.current().toArrow(),
            run_reference_query("membership_rectification", odd_data),
        )
    assert collect_sorted_rows(table.set_aside(), "record_id") == [(6,)]


def read_folder_contents(folder: str) -> list[str]:
    """Return each Parquet row and non-Parquet file under a folder as a string prefixed with its relative directory."""
    contents = []
    for path in filter(Path.is_file, Path(folder).rglob("[!._]*.*")):
        rows = (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else [path.read_bytes()]
        )
        contents += [f"/{path.parent.relative_to(folder)}/ {row}" for row in rows]
    return sorted(contents)


def test_incident_report_counts_exposures_and_isolates_clients(spark, tmp_path, output):
    start = at("2026-03-01")
    next_day = at("2026-03-02")
    end = at("2026-03-03 08:00")
    watchlists = {
        "ash/payloads/a.json": [7, "7", "x", None],
        "ash/payloads/b.json": [7],
        "birch/payloads/a.json": [],
    }
    access_log = [(start, f"user{index}", "ash", "a.json") for index in range(70)] + [
        (next_day, " USER69 ", "ash", "b.json"),
        (next_day, "user70", "ash", "b.json"),
        (next_day, "user0", "birch", "a.json"),
        (next_day, "stranger", "ash", "a.json"),
        (end, "user0", "ash", "a.json"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        portal_users=[
            (f"user{index}", "client", None, ["ash", "birch"]) for index in range(71)
        ],
        portal_requests=[
            (n, time, user, "dashboard", *file)
            for n, (time, user, *file) in enumerate(access_log)
        ]
        * 2,
        report_files=[
            (
                key,
                start,
                json.dumps(
                    report("01/03/2026", *({"member_id": value} for value in ids))
                ),
            )
            for key, ids in watchlists.items()
        ],
    )
    assert collect_sorted_rows(
        queries.breach_incident_report(spark, data_dir, output, start, end)
    ) == [
        ("ash", "7", 72, 2, 71, start, next_day),
        ("ash", "x", 70, 1, 70, start, start),
    ]
    for client, expected in (("ash", (72, 2, 2)), ("birch", (1, 1, 0))):
        client_report_df = spark.read.json(
            f"{output}/incident_reports/20260303T080000/owner={client}"
        )
        assert set(collect_sorted_rows(client_report_df, "client_id")) == {(client,)}
        summary_df = client_report_df.filter("section = 'summary'")
        assert collect_sorted_rows(
            summary_df, "views", "reports", "members", "notify_by"
        ) == [(*expected, "2026-03-06T08:00:00.000")]


def test_incident_report_writes_one_file_per_client_with_summary_first(
    spark, tmp_path, output
):
    start, end = at("2026-03-01"), at("2026-03-02")
    report_json = json.dumps(
        report("01/03/2026", *({"member_id": value} for value in ("x", "x", None, "y")))
    )
    for clients in (["ash", "birch"], ["ash"], []):
        data_dir = write_tables(
            tmp_path / f"data{len(clients)}",
            portal_users=[("user", "client", None, clients)],
            portal_requests=[
                (n, start, "user", "dashboard", name, "a.json")
                for n, name in enumerate(clients)
            ]
            * 2,
            report_files=[
                (f"{name}/payloads/a.json", start, report_json) for name in clients
            ],
        )
        queries.breach_incident_report(spark, data_dir, output, start, end)
        files = sorted(Path(output, "incident_reports").rglob("*.json"))
        assert [file.parent.name for file in files] == [
            f"owner={name}" for name in clients
        ]
        for name, file in zip(clients, files):
            lines = [json.loads(line) for line in file.read_text().splitlines()]
            assert [line["section"] for line in lines] == [
                "summary",
                "reports",
                "members",
                "members",
            ]
            assert {line["client_id"] for line in lines} == {name}


def test_incident_report_parses_only_requested_reports(spark, output, monkeypatch):
    start, end = at("2026-03-01"), at("2026-03-02")
    report_json = json.dumps(report("01/03/2026", {"member_id": "x"}))
    # The truncated, empty and null payloads are synthetic test data.
    payloads = {
        "seen": report_json,
        "cut": report_json[:-1],
        "empty": "",
        "null": None,
        "later": report_json,
        "unasked": report_json,
    }
    files = [
        (f"ash/payloads/{name}.json", start, value) for name, value in payloads.items()
    ] + [(None, start, report_json)]
    access_log = [
        (start, "user", "ash", f"{name}.json")
        for name in ("seen", "cut", "empty", "null", "absent")
    ] + [
        (start, None, "ash", "seen.json"),
        (start, "user", None, "seen.json"),
        (start, "user", "ash", None),
        (end, "user", "ash", "later.json"),
    ]
    requests = [
        (n, time, user, "dashboard", *file)
        for n, (time, user, *file) in enumerate(access_log)
    ] * 2
    parsed_keys = set()
    original_reader = incidents.readable_reports

    def record_parsed_keys(report_files, *sections):
        parsed_keys.update(
            key for (key,) in collect_sorted_rows(report_files, "object_key") if key
        )
        return original_reader(report_files, *sections)

    monkeypatch.setattr(incidents, "readable_reports", record_parsed_keys)
    tables = {
        "portal_requests": requests,
        "portal_users": [("user", "client", None, ["ash"])],
        "report_files": files,
    }
    members_df = incidents.report_incident(
        *(make_df(spark, *table) for table in tables.items()), output, start, end
    )
    assert collect_sorted_rows(members_df) == [("ash", "x", 1, 1, 1, start, start)]
    assert parsed_keys == {
        f"ash/payloads/{name}.json" for name in ("seen", "cut", "empty", "null")
    }
