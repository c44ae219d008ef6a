"""Test queries on a small synthetic club against results calculated by hand, independently of the reference SQL."""

import json
import math
from datetime import date

import pytest

from stayline.plans.catalogue import discover_queries
from tests.building import (
    at,
    make_leaf,
    make_linear_model,
    make_member,
    collect_sorted_rows,
    split,
    write_tables,
)

QUERIES = discover_queries()
MAY_FIRST_NOON = at("2026-05-01 12:00")

# Rows 1 to 8: (member ID, churn probability in percent, fee, churned, tenure, age).
MEMBERS = [
    ("m1", 95, 20.0, 1, 10, 30),
    ("m2", 85, 40.0, 0, 20, 30),
    ("m3", 75, 60.0, 0, 10, 30),
    ("m3", 70, 80.0, 1, 20, 50),
    (None, 40, 20.0, 1, 10, 50),
    ("m6", 20, 20.0, 0, 20, 50),
    ("m7", 90, 40.0, None, 50, None),
    ("m8", 10, 40.0, 0, 20, 40),
]
VISITS = {
    "a": [
        "04-02 00:00",
        "04-10 07:00",
        "05-01 23:59",
        "05-02 00:00",
        "05-02 00:00",
        "05-31 19:00",
        "06-01 00:00",
    ],
    "b": ["02-15 12:00"],
    None: ["05-05 12:00"],
}


def build_report_json(
    snapshot_date: str,
    summary: tuple,
    entries: list[tuple],
    winner: str,
    **recalls: tuple,
) -> str:
    summary_fields = (
        "churn_rate",
        "watchlist_count",
        "total_long_term_var",
        "risk_distribution",
    )
    entry_fields = (
        "member_id",
        "risk_level",
        "churn_probability",
        "membership_fee",
        "driver_2_label",
        "driver_2_impact",
    )
    models = {
        name: dict(zip(("cv_recall", "test_recall"), scores))
        for name, scores in recalls.items()
    }
    return json.dumps(
        {
            "meta": {
                "snapshot_date": snapshot_date,
                "pipeline_version": "1",
                "total_members": 9,
            },
            "summary": dict(zip(summary_fields, summary)),
            "model": {
                "winner": winner,
                "test_recall": 0.8765,
                "f1_score": 0.12345,
                "all_models": models,
            },
            "watchlist": [dict(zip(entry_fields, entry)) for entry in entries],
        }
    )


@pytest.fixture(scope="module")
def club(tmp_path_factory) -> str:
    members = [
        make_member(
            row_id,
            member_id=member_id,
            membership_fee=fee,
            churned=churned,
            tenure_months=tenure,
            age=age,
        )
        | {"velocity": math.log(churn_pct / (100 - churn_pct))}
        for row_id, (member_id, churn_pct, fee, churned, tenure, age) in enumerate(
            MEMBERS, 1
        )
    ]
    first_watchlist = [("b", "HIGH", 85, 50, "Why", -0.0126), ("x", "HIGH", 82, 10)]
    second_watchlist = [("b", "CRITICAL", 95, 50), ("c", "HIGH", 81, 25)]
    reports = {
        "ash/payloads/1.json": build_report_json(
            "28/02/2026",
            (10.0, 2, 100),
            first_watchlist,
            "A",
            A=(0.5, 0.2),
            B=(0.4, 0.9),
        ),
        "ash/payloads/2.json": build_report_json(
            "2026-05-02", (12.5, 3, 70.25), second_watchlist, "B_C", A=(0.7, 0.6)
        ),
        "birch/payloads/3.json": build_report_json(
            "03/05/2026", (1.0, 3, 1234.5, {"HIGH": 1, "?": 2}), [], "A", A=(0.9, 0.7)
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("club"),
        member_snapshots=members,
        linear_models=[make_linear_model("ash", velocity=1.0)],
        boosted_trees=[
            (1, "ash", [split("age", 45, 1, 2, 2), make_leaf(-1, 1), make_leaf(1, 1)])
        ],
        checkins=[
            ("ash", member_id, *[at(f"2026-{time}")] * 2)
            for member_id, times in VISITS.items()
            for time in times
        ],
        memberships=[
            (
                4,
                "ash",
                "a",
                "Annual",
                date(2020, 1, 1),
                None,
                99.0,
                "70+",
                "X",
                at("2026-01-01"),
            ),
            (
                1,
                "ash",
                "a",
                "Monthly",
                date(2026, 1, 1),
                None,
                30.0,
                "30–40",
                " n1",
                MAY_FIRST_NOON,
            ),
            (
                2,
                "ash",
                "b",
                "annual",
                date(2026, 1, 20),
                date(2026, 3, 1),
                50.0,
                "30-40",
                None,
                MAY_FIRST_NOON,
            ),
            (
                3,
                "ash",
                "c",
                " ANNUAL",
                date(2026, 4, 15),
                date(2026, 5, 30),
                20.0,
                None,
                "N1",
                MAY_FIRST_NOON,
            ),
        ],
        report_files=[(key, MAY_FIRST_NOON, text) for key, text in reports.items()],
        raw_files=[
            ("ash/raw/a.csv", MAY_FIRST_NOON, "é"),
            ("ash/raw/new.csv", MAY_FIRST_NOON, ""),
        ],
        uploads=[
            (1, "a.csv", "ash", "Live", MAY_FIRST_NOON),
            (2, "a.csv", "ash", None, MAY_FIRST_NOON),
            (3, "b", "ash", "PENDING"),
        ],
        portal_users=[
            ("bo", "admin", None, ["ash", "ash", None]),
            ("CY", "Admin", None, ["birch"]),
        ],
        portal_requests=[
            (1, at("2026-05-03"), " Bo", "dashboard", "ash", "1.json"),
            (1, at("2026-05-03"), " Bo", "dashboard", "ash", "1.json"),
            (2, at("2026-05-04"), "bo", "dashboard", "ash", "1.json"),
            (3, at("2026-05-05"), "bo", "dashboard", "ash", "9.json"),
            (4, at("2026-05-06"), "bo", "dashboard", "birch", "3.json"),
            (5, at("2026-05-07"), "CY", "dashboard", "birch", "3.json"),
        ],
        rights_requests=[
            (1, "birch", "erasure", MAY_FIRST_NOON, at("2026-05-12")),
            (2, "ash", "access", at("2026-04-20")),
        ],
        public_holidays=[
            (date(2026, 5, 4), "Monday"),
            (date(2026, 5, 4), None),
            (date(2026, 5, 9), "Saturday"),
        ],
        engagements=[("ash", "audit", date(2026, 1, 1))],
    )


# Query name -> (filter condition, columns to compare, expected rows).
EXAMPLES = {
    "watchlist": (
        "true",
        "row_id list_rank churn_probability risk_level short_term_var long_term_var",
        [
            (1, 4, 95, "CRITICAL", 19, 228),
            (2, 3, 85, "HIGH", 34, 408),
            (3, 2, 75, "ELEVATED", 45, 540),
            (4, 1, 70, "MONITOR", 56, 672),
        ],
    ),
    "watchlist_summary": ("true", "", [("ash", 7, 4, 81.25, 154, 1848)]),
    "risk_distribution": (
        "tier_no IN (1, 4)",
        "",
        [("ash", "CRITICAL", 1, 1, 25), ("ash", "MONITOR", 4, 1, 25)],
    ),
    "recovery_projection": ("true", "", [("ash", 4, 1, 50, 50, 600)]),
    "threshold_scenarios": (
        "threshold = 70 OR save_pct = 40",
        "",
        [
            ("ash", 50, 40, 4, 2, 154, 1, 50),
            ("ash", 60, 40, 4, 2, 154, 1, 50),
            ("ash", 70, 20, 4, 2, 154, 0, 0),
            ("ash", 70, 30, 4, 2, 154, 1, 50),
            ("ash", 70, 40, 4, 2, 154, 1, 50),
            ("ash", 80, 40, 2, 1, 53, 0, 0),
            ("ash", 90, 40, 1, 1, 19, 0, 0),
        ],
    ),
    "lifetime_value_priorities": (
        "true",
        "row_id priority lifetime_value value_at_risk covered_value",
        [
            (1, 4, 400, 380, 3080),
            (2, 3, 800, 680, 2700),
            (3, 2, 1200, 900, 2020),
            (4, 1, 1600, 1120, 1120),
        ],
    ),
    "client_churn_profile": ("true", "", [("ash", 8, 7, 3, 42.86, 320)]),
    "member_lifetime_value": ("true", "", [("ash", 40, 20, 800)]),
    "member_data_quality": ("true", "", [("ash", 8, 1, 1, 1, 1, 0, 3, 4, False)]),
    "score_members_optional_age": (
        "row_id = 7",
        "",
        [(7, "ash", "m7", 40, "client_mean", 90)],
    ),
    "score_members_boosted": (
        "row_id IN (4, 7)",
        "row_id churn_probability",
        [(4, 73.11), (7, 26.89)],
    ),
    "top_drivers": (
        "row_id = 1",
        "driver_rank feature impact raises_risk",
        [
            (1, "velocity", 2.5679, True),
            (2, "membership_fee", 0, False),
            (3, "age", 0, False),
        ],
    ),
    "macro_drivers": (
        "true",
        "feature macro_rank members prevalence_pct",
        [("velocity", 1, 4, 57.1)],
    ),
    "confusion_metrics": (
        "true",
        "",
        [("ash", 2, 2, 1, 2, 1 / 2, 2 / 3, 4 / 7, 5 / 8)],
    ),
    "classification_report": (
        "true",
        "",
        [
            ("ash", "0", 2 / 3, 1 / 2, 4 / 7, 4),
            ("ash", "1", 1 / 2, 2 / 3, 4 / 7, 3),
            ("ash", "accuracy", 4 / 7, 4 / 7, 4 / 7, 7),
            ("ash", "macro avg", 7 / 12, 7 / 12, 4 / 7, 7),
            ("ash", "weighted avg", 25 / 42, 4 / 7, 4 / 7, 7),
        ],
    ),
    "stored_model_champion": (
        "true",
        "",
        [
            ("ash", "Boosted_Trees", 7, 2 / 3, 2 / 3, True, False),
            ("ash", "Logistic_Regression", 7, 4 / 7, 2 / 3, False, True),
        ],
    ),
    "feature_scaler_stats": (
        "feature_no IN (5, 6)",
        "feature n_rows mean_value std_value scale_value",
        [
            ("age", 7, 40, math.sqrt(600 / 7), math.sqrt(600 / 7)),
            ("contract_type", 7, 1, 0, 1),
        ],
    ),
    "weighted_feature_matrix": (
        "row_id IN (1, 8)",
        "row_id class_weight age_z contract_type_z",
        [(1, 7 / 6, -1.0801, 0), (8, 7 / 8, 0, 0)],
    ),
    "visit_velocity": (
        "true",
        "",
        [
            ("ash", "a", 5, at("2026-05-31 19:00"), 2, 3, -0.3333),
            ("ash", "b", 1, at("2026-02-15 12:00"), 0, 0, 0),
        ],
    ),
    "daypart_shift": (
        "true",
        "",
        [("ash", "a", 0.5, 0, 0, 0.5, "night", "night", 1 / 3)],
    ),
    "visit_frequency_decay": ("true", "", [("ash", "a", 5, 4, 0.0315, 0)]),
    "seasonal_attendance": (
        "true",
        "",
        [
            ("ash", date(2026, 2, 1), 1, 1, 1 / 28, None),
            ("ash", date(2026, 4, 1), 2, 1, 2 / 30, None),
            ("ash", date(2026, 5, 1), 3, 1, 3 / 31, 1 / 2),
            ("ash", date(2026, 6, 1), 1, 1, 1 / 30, -2 / 3),
        ],
    ),
    "report_trend": (
        "client_id = 'ash'",
        "report_no report_date days_since_previous churn_rate_change watchlist_change exposure_change",
        [
            (1, date(2026, 2, 28), None, None, None, None),
            (2, date(2026, 5, 2), 63, 2.5, 1, -29.75),
        ],
    ),
    "watchlist_outcomes": (
        "true",
        "",
        [("ash", "CRITICAL", 1, 1, 0, 0, 0), ("ash", "HIGH", 3, 2, 2, 1, 75)],
    ),
    "watchlist_changes": (
        "true",
        "member_id movement previous_probability churn_probability",
        [
            ("b", "changed_tier", 85, 95),
            ("c", "joined", None, 81),
            ("x", "left", 82, None),
        ],
    ),
    "model_benchmarks": (
        "true",
        "",
        [("1", "A", 3, 2, 2, 0.7, 0.5, 0.6), ("1", "B", 1, 1, 0, 0.4, 0.9, 0.9)],
    ),
    "dashboard_kpis": (
        "object_key LIKE 'birch%'",
        "heading churn_rate annual_exposure",
        [("Demo Client Overview: 03/05/2026", "1.0%", "£1,234.50")],
    ),
    "dashboard_watchlist_table": (
        "member_label = '#x'",
        "entry_no churn_probability primary_driver monthly_fee",
        [(2, "82.0%", "—", "£10.00")],
    ),
    "dashboard_driver_detail": (
        "true",
        "",
        [("ash/payloads/1.json", 1, 2, "b", "Why", "-0.013", "neg")],
    ),
    "dashboard_risk_bars": (
        "true",
        "",
        [("birch/payloads/3.json", "HIGH", 2, 1, 33.3)],
    ),
    "dashboard_model_card": (
        "model_title <> 'A'",
        "model_title f1_score candidates",
        [("B C", 0.123, 1)],
    ),
    "access_grants": (
        "true",
        "",
        [("CY", "birch", False, "Cy", False), ("bo", "ash", True, "Bo", True)],
    ),
    "report_catalogue": (
        "username = 'bo'",
        "filename card_no text_card_no",
        [("1.json", 1, 2), ("2.json", 2, 1)],
    ),
    "dashboard_request_outcomes": (
        "true",
        "request_id outcome total_members",
        [
            (1, "shown", 9),
            (2, "shown", 9),
            (3, "not_found", None),
            (4, "forbidden", None),
            (5, "sign_in", None),
        ],
    ),
    "report_access_summary": (
        "true",
        "",
        [
            ("ash", "bo", 2, 1, at("2026-05-03"), at("2026-05-04"), 0),
            ("birch", "bo", 0, 0, None, None, 1),
        ],
    ),
    "upload_queue": (
        "true",
        "upload_id queue_no badge next_status action_label",
        [
            (1, 2, "live", "PENDING", "Undo Live"),
            (2, 1, None, "LIVE", "Mark Live"),
            (3, 3, "pending", "LIVE", "Mark Live"),
        ],
    ),
    "upload_reconciliation": (
        "true",
        "",
        [
            ("ash/raw/a.csv", "overwritten", 2, 2, None, 2),
            ("ash/raw/b", "file_missing", 1, 3, "PENDING", None),
            ("ash/raw/new.csv", "unlogged", 0, None, None, 0),
        ],
    ),
}


def about(value):
    return pytest.approx(value) if type(value) in (int, float) else value


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(spark, club, name):
    condition, columns, expected = EXAMPLES[name]
    rows = collect_sorted_rows(
        QUERIES[name](spark, club).filter(condition), *columns.split()
    )
    assert rows == [tuple(map(about, row)) for row in expected]
