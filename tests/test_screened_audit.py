"""Tests for audit privacy controls and stored audit evidence. The email address used here is fictitious."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from stayline.cli import main
from stayline.jobs.audit import parse_uploaded_members
from stayline.jobs.audit_evidence import AuditEvidence
from stayline.plans.audits import queries
from stayline.plans.defaults import TODAY
from tests.building import (
    CSV_HEADER,
    to_csv,
    at,
    make_df,
    make_member,
    make_synthetic_members,
    collect_sorted_rows,
    write_tables,
)

OLD, NEW = at("2026-04-01"), at("2026-05-01")


def test_screened_audit_handles_restrictions_pii_and_missing_ages(
    spark, tmp_path, output, capsys
):
    def make_upload_csv(rows: list[dict]) -> str:
        return to_csv([row | {"member_id": f"secret{row['row_id']}"} for row in rows])

    base_rows = make_synthetic_members("any", 120)
    null_age_rows = [
        row | {"age": None} for row in make_synthetic_members("ageless", 120)
    ]
    mixed_rows = make_synthetic_members("mixed", 300, 1000, crossed=True) + [
        make_member(2000, "mixed", velocity=None, age=None)
    ]
    mixed_rows = [
        row | {"age": None} if row["row_id"] % 3 == 0 else row for row in mixed_rows
    ]
    latest_uploads = {
        "ageless": to_csv(null_age_rows),
        "mixed": to_csv(mixed_rows),
        "erased": make_upload_csv(base_rows),
        "restricted": make_upload_csv(base_rows) + "nobody@example.invalid\n",
        "personal": make_upload_csv(base_rows).replace("velocity", "v")
        + "nobody@example.invalid\n",
        "columns": CSV_HEADER.replace("velocity", "v"),
        "tiny": to_csv(base_rows[:12]),
    }
    data_dir = write_tables(
        tmp_path / "data",
        raw_files=[
            (f"{client}/raw/new.csv", NEW, text)
            for client, text in latest_uploads.items()
        ]
        + [
            (f"{client}/raw/old.csv", OLD, make_upload_csv(base_rows))
            for client in latest_uploads
        ],
        rights_requests=[
            (1, "erased", "erasure", OLD, NEW),
            (2, "restricted", "restrict", OLD),
            (3, "mixed", "restrict", OLD, NEW),
        ],
    )
    options = [
        "--day",
        "2026-06-01",
        "--drivers-per-member",
        "4",
        "--macro-drivers",
        "1",
        "--save",
        f"{tmp_path}/rows",
    ]
    main(["screened_audit_run", "--data", data_dir, "--out", output, *options])
    result_df = spark.read.parquet(f"{tmp_path}/rows")
    evidence = AuditEvidence(spark, output, TODAY)

    assert collect_sorted_rows(
        result_df,
        "client_id",
        "status",
        "total_members",
        "scored_members",
        "ageless_members",
    ) == [
        ("ageless", "reported", 120, 120, 120),
        ("columns", "missing_columns", None, None, None),
        ("erased", "paused", None, None, None),
        ("mixed", "reported", 301, 300, 100),
        ("personal", "personal_data", None, None, None),
        ("restricted", "paused", None, None, None),
        ("tiny", "untrainable", None, None, None),
    ]
    rejected_df = result_df.where("status NOT IN ('reported', 'untrainable')")
    assert collect_sorted_rows(evidence.read("refusals")) == collect_sorted_rows(
        rejected_df, "client_id", "object_key", "status"
    )
    assert not any(b"secret" in path.read_bytes() for path in Path(output).rglob("*.*"))

    stdout = capsys.readouterr().out
    rescored_df = evidence.score(
        make_df(spark, "member_snapshots", null_age_rows + mixed_rows)
    )
    watchlist_rows = rescored_df.where("churn_probability >= 70").collect()
    for row in result_df.where("status = 'reported'").collect():
        report = json.loads(
            Path(output, "store", row.report_key).read_text(encoding="utf-8")
        )
        scores = {
            entry["member_id"]: entry["churn_probability"]
            for entry in report["watchlist"]
        }
        assert scores == {
            member.member_id: member.churn_probability
            for member in watchlist_rows
            if member.client_id == row.client_id
        }
        assert (len(scores), report["model"]["winner"]) == (
            row.watchlist_count,
            row.winner,
        )
        assert list(report["watchlist"][0])[-1] == "driver_4_label"
        assert (
            report["meta"]["top_n_drivers"],
            len(report["summary"]["macro_drivers"]),
        ) == (4, 1)
        precision = row.test_precision
        recall = row.test_recall
        assert row.test_f2 == pytest.approx(
            5 * precision * recall / (4 * precision + recall), abs=2e-4
        )
        assert (
            f"{row.client_id}: {row.winner}, holdout F2 {row.test_f2:.4f}; stayers: precision"
            in stdout
        )
    assert evidence.read("holdout_reports").count() == 10


def test_rerun_overwrites_evidence_only_for_same_day_and_client(
    spark, tmp_path, output
):
    def run_audit(folder: str, member_counts: dict[str, int], **options) -> None:
        files = [
            (f"{client}/raw/a.csv", NEW, to_csv(make_synthetic_members(client, count)))
            for client, count in member_counts.items()
        ]
        queries.churn_audit_run(
            spark, write_tables(tmp_path / folder, raw_files=files), output, **options
        )

    def get_audited_row_counts(day: date) -> list[tuple]:
        champions_df = (
            AuditEvidence(spark, output, day).read("candidates").where("is_champion")
        )
        return collect_sorted_rows(
            champions_df.selectExpr("client_id", "train_rows + test_rows AS n_rows")
        )

    run_audit("first", {"ash": 70}, day=date(2026, 5, 31))
    run_audit("second", {"ash": 80, "birch": 90})
    run_audit("third", {"ash": 100, "birch": 110}, client="ash")
    assert (
        get_audited_row_counts(date(2026, 5, 31)),
        get_audited_row_counts(TODAY),
    ) == ([("ash", 70)], [("ash", 100), ("birch", 90)])


@pytest.mark.parametrize("audit", [queries.churn_audit_run, queries.screened_audit_run])
def test_audits_meet_minimum_weighted_f1_on_sample_data(spark, sample_data, audit):
    reported = audit(spark, sample_data).where("status = 'reported'").toPandas()
    assert np.average(reported.cv_score, weights=reported.total_members) >= 0.5
    assert (reported.watchlist_count <= reported.total_members).all()


def test_only_accepted_records_are_materialized_as_parquet(spark):
    uploads = [
        (f"{client}/raw/new.csv", NEW, to_csv(make_synthetic_members(client, 30)))
        for client in ("ash", "refused")
    ]
    members_df = parse_uploaded_members(
        make_df(spark, "raw_files", uploads), spark.sql("SELECT 'ash' AS client_id")
    )
    assert members_df.inputFiles()
    stored_df = spark.read.parquet(*members_df.inputFiles())
    assert collect_sorted_rows(stored_df, "client_id") == [("ash",)] * 30
