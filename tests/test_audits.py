"""End-to-end audit tests, from input files to written reports, using the CLI where available."""

import json
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PythonException

from stayline.cli import build_parser, main
from stayline.functions.keys import export_stem
from stayline.jobs.audit import get_latest_upload_files
from stayline.plans.audits import queries
from stayline.plans.catalogue import discover_queries
from stayline.plans.portal.queries import dashboard_kpis
from stayline.schemas import REPORT_HEADER_SECTIONS, WATCHLIST_ENTRY_FIELDS
from stayline.settings import AuditSettings
from stayline.sinks import reports
from stayline.sinks.member_files import write_member_files
from stayline.sinks.tables import read_client
from stayline.sources import long_files
from stayline.sources.prepared_csv import read_member_csv
from stayline.sources.tables import read_files
from tests.building import (
    CSV_HEADER,
    to_csv,
    at,
    make_df,
    make_linear_model,
    make_member,
    make_synthetic_members,
    collect_sorted_rows,
    write_files,
    write_tables,
)
from tests.comparing import run_reference_query

REPORT_KEY = "payloads/results_01_06_2026.json"


def load_report(path: str | Path, unknown_fees: int = 0) -> dict:
    """Load a report, asserting that it is strict JSON, has the expected fields and that its totals reconcile."""
    report = json.loads(
        Path(path).read_text(encoding="utf-8"), parse_constant=pytest.fail
    )
    assert list(report) == [*REPORT_HEADER_SECTIONS, "watchlist"]
    assert all(
        list(report[section]) == list(fields)
        for section, fields in REPORT_HEADER_SECTIONS.items()
    )
    summary = report["summary"]
    exposures = [entry["long_term_var"] for entry in report["watchlist"]]
    assert (
        len(exposures)
        == summary["watchlist_count"]
        == sum(summary["risk_distribution"].values())
    )
    assert [exposures.pop() for _ in range(unknown_fees)] == [None] * unknown_fees
    assert sum(exposures) == pytest.approx(summary["total_long_term_var"])
    assert exposures == sorted(exposures, reverse=True)
    return report


def test_published_reports_contain_full_watchlist_in_rank_order(
    spark, sample_data, output, monkeypatch
):
    monkeypatch.setattr(reports, "ENTRIES_PER_PIECE", 7)
    published = queries.report_publish(spark, sample_data, output).collect()
    watchlist = (
        run_reference_query("watchlist_with_drivers", sample_data)
        .sort_by("list_rank")
        .to_pylist()
    )
    macro_drivers = (
        run_reference_query("macro_drivers", sample_data)
        .sort_by("macro_rank")
        .to_pylist()
    )
    for row in published:
        report = load_report(f"{output}/{row.report_key}")
        client_entries = [
            entry for entry in watchlist if entry["client_id"] == row.client_id
        ]
        assert report["watchlist"] == [
            {field: entry[field] for field in WATCHLIST_ENTRY_FIELDS}
            for entry in client_entries
        ]
        assert [
            (driver["feature"], driver["count"])
            for driver in report["summary"]["macro_drivers"]
        ] == [
            (driver["feature"], driver["members"])
            for driver in macro_drivers
            if driver["client_id"] == row.client_id
        ]
    kpi_rows = dashboard_kpis(spark, output).collect()
    assert {row.object_key: row.watchlist_count for row in kpi_rows} == {
        row.report_key: row.watchlist_entries for row in published
    }


def test_rerun_overwrites_only_same_day_report(spark, odd_data, output):
    queries.report_publish(spark, odd_data, output, date(2026, 5, 31))
    queries.report_publish(spark, odd_data, output)
    queries.report_publish(
        spark, odd_data, output, settings=AuditSettings(threshold=90)
    )
    summaries = {
        path.name: load_report(path)["summary"]
        for path in Path(output, "ash/payloads").iterdir()
    }
    assert {
        filename: summary["watchlist_count"] for filename, summary in summaries.items()
    } == {
        "results_31_05_2026.json": 10,
        "results_01_06_2026.json": 4,
    }
    assert (
        load_report(f"{output}/birch/{REPORT_KEY}")["summary"]["avg_risk_score"] is None
    )


def test_blank_and_nested_client_ids_get_separate_reports(spark, tmp_path, output):
    clients = ["", "ash", "ash/north"]
    data_dir = write_tables(
        tmp_path / "data",
        member_snapshots=[
            make_member(row_id, client) for row_id, client in enumerate(clients)
        ],
        linear_models=[make_linear_model(client, 2.0) for client in clients],
    )
    published = collect_sorted_rows(
        queries.report_publish(spark, data_dir, output),
        "client_id",
        "report_key",
        "first_member_id",
    )
    assert published == [
        (client, f"{client}/{REPORT_KEY}", f"m{row_id}")
        for row_id, client in enumerate(clients)
    ]


def test_read_and_write_errors_propagate(spark, odd_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="no data folder"):
        queries.churn_audit_run(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="ash/raw/absent.csv"):
        queries.churn_audit_run(spark, odd_data, client="ash", filename="absent.csv")
    with pytest.raises(PythonException):
        queries.report_publish(
            spark,
            odd_data,
            write_files(tmp_path, {"ash": "a file where a folder should be"}),
        )


def test_selects_latest_upload_unless_filename_is_given(spark):
    old_mtime = at("2026-01-01")
    new_mtime = at("2026-02-01")
    files_df = make_df(
        spark,
        "raw_files",
        [
            ("a/raw/z", old_mtime, ""),
            ("a/raw/x", new_mtime, ""),
            ("a/raw/y", new_mtime, ""),
            ("b/raw/z", old_mtime, ""),
        ],
    )
    assert collect_sorted_rows(get_latest_upload_files(files_df), "object_key") == [
        ("a/raw/y",),
        ("b/raw/z",),
    ]
    assert collect_sorted_rows(
        get_latest_upload_files(files_df, "a", "z"), "object_key"
    ) == [("a/raw/z",)]


def test_reads_files_for_requested_client_only(spark, tmp_path, odd_data):
    store = write_files(
        tmp_path,
        {"a[1]*/raw/x": "", "a[1]*/raw/y": "y", "a1/raw/x": "", "a[1]b/raw/y": "y"},
    )
    uploads_df = read_files(spark, store, "raw_files", "a[1]*")
    assert collect_sorted_rows(uploads_df, "object_key", "csv_text") == [
        ("a[1]*/raw/x", ""),
        ("a[1]*/raw/y", "y"),
    ]
    assert read_files(spark, store, "raw_files", "absent").count() == 0
    assert collect_sorted_rows(
        read_files(spark, odd_data, "raw_files", "no_model"), "object_key"
    ) == [("no_model/raw/plain.csv",)]


def test_audit_reads_all_parts_of_large_multipart_export(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(long_files, "LONG_FILE_BYTES", 1000)
    store = write_files(
        tmp_path / "store",
        {"chain/raw/a_part1.csv": to_csv(make_synthetic_members("chain", 50))},
    )
    members_df = make_df(
        spark, "member_snapshots", make_synthetic_members("chain", 120)
    )
    write_member_files(
        members_df, store, export_stem(date(2026, 5, 1)), members_per_file=50
    )
    assert get_latest_upload_files(read_files(spark, store, "raw_files")).count() == 3
    assert collect_sorted_rows(
        queries.churn_audit_run(spark, store, output), "status", "total_members"
    ) == [("reported", 120)]


def test_rejects_multipart_upload_with_missing_or_invalid_part(spark, tmp_path):
    valid_csv = to_csv(make_synthetic_members("any", 80))
    old_mtime = at("2026-01-01")
    new_mtime = at("2026-02-01")
    files = [
        ("undeclared/raw/derived_members_01052026_part1.csv", old_mtime, valid_csv),
        (
            "undeclared/raw/derived_members_01052026_part2.csv",
            new_mtime,
            "member_id\n1\n",
        ),
        ("bad_part/raw/a_part1_of_2.csv", old_mtime, "member_id\n1\n"),
        ("bad_part/raw/a_part2_of_2.csv", new_mtime, valid_csv),
        ("lost_part/raw/a_part2_of_2.csv", new_mtime, valid_csv),
    ]
    runs_df = queries.churn_audit_run(spark, write_tables(tmp_path, raw_files=files))
    assert collect_sorted_rows(runs_df, "object_key", "status", "report_key") == sorted(
        (key, "rejected", None)
        for key, modified_at, _ in files
        if modified_at == new_mtime
    )


def test_reports_from_stored_trees_match_boosted_watchlist(spark, odd_data, output):
    main(
        [
            "report_publish",
            "--data",
            odd_data,
            "--out",
            output,
            "--day",
            "2026-06-01",
            "--model",
            "Boosted_Trees",
        ]
    )
    watchlist = (
        discover_queries()["boosted_watchlist"](spark, odd_data)
        .toArrow()
        .sort_by("list_rank")
        .to_pylist()
    )
    assert {entry["client_id"] for entry in watchlist} == {"ash"}
    for client, unknown_fees in (("ash", 1), ("cedar", 0)):
        report = load_report(f"{output}/{client}/{REPORT_KEY}", unknown_fees)
        client_entries = [entry for entry in watchlist if entry["client_id"] == client]
        assert report["watchlist"] == [
            {field: entry[field] for field in WATCHLIST_ENTRY_FIELDS}
            for entry in client_entries
        ]
        assert report["meta"]["model_type"] == "Boosted_Trees"


def test_audit_runs_on_object_store(spark, tmp_path, output, capsys):
    interaction_rows = make_synthetic_members("crossed", 400, crossed=True) + [
        make_member(900, age=None, membership_fee=None)
    ]
    store = write_files(
        tmp_path / "store",
        {
            "crossed/raw/members.csv": to_csv(interaction_rows) + "a,bad,record\n",
            "straight/raw/members (1).csv": to_csv(
                [
                    row | {"churned": row["contract_type"]}
                    for row in make_synthetic_members("s", 99)
                ]
            ),
            "tiny/raw/members.csv": to_csv(make_synthetic_members("tiny", 15)),
            "wrong/raw/members.csv": CSV_HEADER.replace("velocity", "speed").replace(
                "age", "years"
            ),
        },
    )
    options = [
        "--day",
        "2026-06-01",
        "--threshold",
        "60",
        "--save-rate",
        "0.5",
        "--months",
        "6",
        "--seed",
        "1",
    ]
    main(
        [
            "churn_audit_run",
            "--data",
            store,
            "--store",
            store,
            "--out",
            output,
            *options,
        ]
    )

    runs = pd.read_parquet(f"{output}/audit_runs").set_index("client_id")
    assert runs.status.to_dict() == {
        "crossed": "reported",
        "straight": "reported",
        "tiny": "untrainable",
        "wrong": "rejected",
    }
    assert runs.missing_columns["wrong"] == "age,velocity"
    assert runs.loc[["tiny", "wrong"], "total_members":].isna().all(axis=None)
    assert runs.winner.dropna().to_dict() == {
        "crossed": "Boosted_Trees",
        "straight": "Logistic_Regression",
    }
    run = runs.loc["crossed"]
    report = load_report(f"{store}/crossed/{REPORT_KEY}")
    assert run.total_members == report["meta"]["total_members"] == 401
    assert run.total_monthly_revenue == pytest.approx(
        sum(row["membership_fee"] or 0 for row in interaction_rows)
    )
    assert run.cv_score == report["model"]["cv_recall"] > 0.8
    assert run.watchlist_count == len(report["watchlist"]) > 100
    assert min(entry["churn_probability"] for entry in report["watchlist"]) >= 60
    recovery = report["recovery_projection"]
    assert recovery["saveable_members"] == run.watchlist_count // 2
    assert (
        run.annual_recovery
        == recovery["annual_recovery"]
        == pytest.approx(6 * recovery["monthly_recovery"])
    )
    assert report["model"]["best_params"]["max_depth"] in (3, 5)
    stdout = capsys.readouterr().out
    assert "Rejected wrong/raw/members.csv: it lacks age,velocity" in stdout
    assert "Members analysed            500" in stdout


def test_recall_audit_runs_on_local_csv(spark, tmp_path):
    write_files(
        tmp_path,
        {"members.csv": "\ufeff" + to_csv(make_synthetic_members("ash", 200) * 2)},
    )
    output_dir = tmp_path / "new/folder"
    result_path = tmp_path / "result"
    main(
        [
            "churn_audit_recall_run",
            "--data",
            f"{tmp_path}/members.csv",
            "--client",
            "ash",
            "--out",
            str(output_dir),
            "--test-size",
            "0.25",
            "--save",
            str(result_path),
        ]
    )
    (row,) = pd.read_parquet(result_path).itertuples()
    (report,) = map(load_report, output_dir.glob("ash/payloads/*.json"))
    assert (row.total_members, row.scored_members, row.watchlist_count) == (
        400,
        400,
        len(report["watchlist"]),
    )
    assert row.test_rows == pytest.approx(100, abs=1)
    assert report["model"]["all_models"][row.winner]["test_recall"] == max(
        row.logistic_recall, row.boosted_recall
    )
    assert (
        report["model"]["test_recall"]
        == round(max(row.logistic_recall, row.boosted_recall), 4)
        > 0.8
    )


def test_recall_audit_finds_most_churners_and_flags_under_half_of_members(
    spark, sample_data
):
    result = queries.churn_audit_recall_run(spark, sample_data).toPandas()
    quality = (
        run_reference_query("member_data_quality", sample_data)
        .to_pandas()
        .query("trainable")
        .merge(result, how="outer")
    )
    assert (quality.total_members == quality.n_rows).all()
    assert (quality.scored_members == quality.n_rows - quality.incomplete_rows).all()
    assert (
        (result.winner == "Boosted_Trees")
        == (result.boosted_recall > result.logistic_recall)
    ).all()
    assert (
        result[["logistic_recall", "boosted_recall"]].max(axis=1) @ result.test_rows
        >= 0.65 * result.test_rows.sum()
    )
    assert result.watchlist_count.sum() < result.scored_members.sum() / 2


def test_csv_row_ids_are_unique_and_order_independent(spark, tmp_path):
    rows = [
        make_member(1),
        make_member(1),
        make_member(2, age=None),
        make_member(2, age=35.0),
    ]
    write_files(tmp_path, {"a.csv": to_csv(rows), "b.csv": to_csv(rows[::-1])})
    forward, backward = (
        collect_sorted_rows(read_member_csv(spark, f"{tmp_path}/{name}.csv", "ash"))
        for name in "ab"
    )
    assert forward == backward
    assert len({row[0] for row in forward}) == 4


def test_missing_columns_are_reported_in_order(spark, tmp_path, output, capsys):
    write_files(
        tmp_path,
        {"members.csv": CSV_HEADER.replace(",velocity", "").replace(",age", "")},
    )
    write_tables(
        tmp_path,
        member_snapshots=make_df(spark, "member_snapshots", [make_member(1)])
        .drop("velocity", "age")
        .toArrow(),
    )
    for argv in (
        [
            "churn_audit_recall_run",
            "--data",
            f"{tmp_path}/members.csv",
            "--out",
            output,
        ],
        ["churn_audit_recall_run", "--data", str(tmp_path), "--out", output],
        ["member_data_quality", "--data", str(tmp_path)],
    ):
        with pytest.raises(SystemExit, match="1"):
            main(argv)
        assert "lacks required columns: age, velocity" in capsys.readouterr().err


@pytest.mark.parametrize(("name", "table"), [("watchlist_with_drivers", "watchlists")])
def test_rerun_overwrites_only_its_run_date_partition(
    spark, small_data, output, name, table
):
    query = discover_queries()[name]
    previous_run = query(spark, small_data, output, date(2026, 5, 31)).toPandas()
    assert query(spark, small_data, output).count() > 0
    assert (
        query(spark, small_data, output, settings=AuditSettings(threshold=100)).count()
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/{table}").groupBy("run_date").count()
    ) == [(date(2026, 5, 31), len(previous_run))]
    client = previous_run.client_id[0]
    assert (
        read_client(spark, f"{output}/{table}", client).count()
        == (previous_run.client_id == client).sum()
    )


def test_cli_help_lists_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_queries())
