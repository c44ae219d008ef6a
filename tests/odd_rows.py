"""A tiny dataset in which nearly every row is an edge case.

All of it is synthetic test data, including the e-mail addresses, the card and phone numbers and the
deliberately corrupted files.
"""

import json
import math
from datetime import date

from tests.building import (
    CSV_HEADER,
    at,
    make_leaf,
    make_linear_model,
    make_member,
    split,
)

NAN, INFINITY = float("nan"), float("inf")
day = date.fromisoformat


def _log_odds(percent: float) -> float:
    return math.log(percent / (100 - percent))


def _build_member_rows() -> list[dict]:
    boundary_scores = (69.99, 70, 70.01, 80, 80.01, 90, 90.01)
    return [
        *(
            make_member(row_id, velocity=_log_odds(score), churned=row_id % 2)
            for row_id, score in enumerate(boundary_scores)
        ),
        make_member(10, member_id="twin", velocity=3.0),
        make_member(11, member_id="twin", velocity=3.0),
        make_member(
            12, member_id=None, velocity=2.0, membership_fee=-5.0, churned=None
        ),
        make_member(13, member_id="", velocity=2.0, membership_fee=0.0, churned=7),
        make_member(14, member_id=' two\r\nlines, "quoted" é ', velocity=NAN),
        make_member(15, velocity=INFINITY, membership_fee=NAN),
        make_member(16, velocity=-INFINITY, tenure_months=None),
        make_member(17, velocity=1.5, age=None),
        make_member(
            18,
            velocity=-900.0,
            tenure_months=2_000_000_000,
            visits_last_30_days=-2_147_483_648,
        ),
        make_member(20, "birch", velocity=0.00006, age=20, tenure_months=3),
        make_member(21, "birch", velocity=0.0, age=20, tenure_months=3, churned=1),
        make_member(
            30, "cedar", age=None, membership_fee=None, tenure_months=None, churned=None
        ),
        make_member(31, "cedar", age=None, churned=None),
        make_member(40, "no_model"),
    ]


def _build_tree_rows() -> list[tuple]:
    repeated_feature_tree = [
        split("velocity", 2.0, 1, 4, 10, missing_low=False),
        split("velocity", 1.0, 2, 3, 6),
        make_leaf(-0.5, 2),
        make_leaf(0.25, 3),
        split("age", 35.0, 6, 5, 4),
        make_leaf(1.5, 1),
        make_leaf(-1.0, 3),
    ]
    stump = [
        split("tenure_months", 12.0, 1, 2, 5),
        make_leaf(0.1, 1),
        make_leaf(0.3, 4),
    ]
    return [
        (1, "ash", repeated_feature_tree),
        (2, "ash", stump),
        (3, "ash", [make_leaf(0.2, 9)]),
        (4, "cedar", [make_leaf(0.0, 1)]),
        (5, "gone", stump),
    ]


def _build_raw_file_rows() -> list[tuple]:
    valid_fields = "1,2.5,3,4,1,30,19.99,2.5,0"
    file_contents = {
        "ash/raw/plain.csv": f"{CSV_HEADER}\nm1,{valid_fields}\nm1,{valid_fields}\n\n,,,,,,,,,\n   \nshort,1\nm2,{valid_fields},long\n",
        "ash/raw/numbers.txt": f"{CSV_HEADER}\n"
        + "\n".join(
            f"m,{int_text},{float_text},3,4,1,30,19.99,0,0"
            for int_text, float_text in [
                ("1.0", "1"),
                (" 1", "1"),
                ("+1", "1"),
                ("1234567890", "1"),
                ("-007", "-0.50"),
                ("1", "1e3"),
                ("1", ".5"),
                ("1", "5."),
                ("1", "NaN"),
                ("٣", "1"),
            ]
        ),
        "ash/raw/sub/raw/quoted (1).csv": (
            f'\ufeff\r\n\r\nnotes,"age",{CSV_HEADER}\r\n"a, ""b""",44,"Zoë, jr",{valid_fields}\r\n"",,"",{valid_fields}\r\n'
        ),
        "ash/raw/empty.csv": "",
        "ash/raw/mark_only.csv": "\ufeff\n",
        "birch/raw/header_only.csv": CSV_HEADER,
        "birch/raw/semicolons.csv": CSV_HEADER.replace(",", ";") + "\n1;2\n",
        "birch/raw/renamed.csv": CSV_HEADER.replace("age", " Age") + ",BANK ref\n",
        "cedar/raw/mail.csv": f"{CSV_HEADER}\nnobody@example.invalid,{valid_fields}\nx@y,{valid_fields}\n@a.b\n",
        "cedar/raw/digits.csv": f'{CSV_HEADER}\n"+00 0000-000000",{valid_fields}\n0000000000,{valid_fields}\n{"0" * 20},{valid_fields}\n',
        "no_model/raw/plain.csv": f"{CSV_HEADER}\nm1,{valid_fields}",
    }
    return [
        (key, at(f"2026-0{index % 4 + 1}-10 12:00"), text)
        for index, (key, text) in enumerate(file_contents.items())
    ]


def report(snapshot_date: str | None, *watchlist: dict, **sections) -> dict:
    meta = {
        "pipeline_version": "1.4.1",
        "client_name": "Ash",
        "snapshot_date": snapshot_date,
        "total_members": 10,
    }
    summary = {
        "churn_rate": 12.25,
        "watchlist_count": len(watchlist),
        "total_long_term_var": 1234567.125,
    }
    return {"meta": meta, "summary": summary, "watchlist": list(watchlist)} | sections


def _build_report_file_rows() -> list[tuple]:
    def make_entry(member_id, risk_level="HIGH", **fields) -> dict:
        return {
            "member_id": member_id,
            "risk_level": risk_level,
            "churn_probability": 84.05,
            "membership_fee": 30,
        } | fields

    drivers = {
        "driver_1_label": "",
        "driver_2_label": "NaN",
        "driver_2_impact": 0.0003,
        "driver_3_label": "c",
    }
    model = {
        "winner": "Boosted_Trees_v2",
        "best_params": {"depth": 3, "weight": None, "deep": True},
        "test_recall": 0.7105,
        "all_models": {
            "Boosted_Trees_v2": {"cv_recall": 0.5, "test_recall": 0.25},
            "Other": {"cv_recall": NAN},
        },
    }
    summary = {
        "avg_risk_score": NAN,
        "watchlist_count": NAN,
        "total_short_term_var": -5,
        "risk_distribution": {"MONITOR": 1, "CRITICAL": 0, "HIGH": None, "high": 2},
        "macro_drivers": [
            {"feature": "velocity", "prevalence_pct": 12.25},
            {"label": "x"},
        ],
    }
    old_report = report(
        "2025-12-31",
        make_entry("a"),
        make_entry("b"),
        make_entry(7, None),
        make_entry(None),
        make_entry("gone", **drivers),
    )
    new_report = report(
        "02/05/2026",
        make_entry("a", "CRITICAL"),
        make_entry("a"),
        make_entry("b"),
        make_entry("7", None),
        make_entry("new"),
        model=model,
    )
    file_contents = {
        "ash/payloads/old.json": json.dumps(old_report, indent=2),
        "ash/payloads/new.json": json.dumps(new_report),
        "ash/payloads/archive/same_day.json": json.dumps(
            report("02/05/2026", summary=summary, watchlist=None)
        ),
        "ash/payloads/no_date.json": json.dumps(
            report("31/02/2026", make_entry(1, driver_1_label="z", driver_1_impact=0))
        ),
        "ash/payloads/upper.JSON": json.dumps(new_report),
        "birch/payloads/foreign.json": '{"unrelated": 1}',
        "birch/payloads/cut.json": json.dumps(new_report)[:-9],
        "birch/payloads/trailing.json": json.dumps(new_report) + " x",
        "birch/payloads/list.json": json.dumps([new_report]),
        "cedar/payloads/empty.json": "",
        "cedar/payloads/blank.json": " ",
        "cedar/payloads/braces.json": " {\n} ",
    }
    return [
        (key, at(f"2026-0{index % 3 + 1}-10 {11 + index % 2}:00"), text)
        for index, (key, text) in enumerate(file_contents.items())
    ]


def _build_checkin_rows() -> list[tuple]:
    on_time_checkins = {
        "a": [
            "2026-03-02 00:00",
            "2026-04-01 00:00",
            "2026-04-02 00:00",
            "2026-05-02 00:01",
            "2026-05-31 00:00",
        ],
        "b": [
            "2026-03-08 02:30",
            "2026-04-30 23:59",
            "2026-05-01 00:00",
            "2026-06-01 00:00",
        ],
        "A ": ["2025-11-02 01:30", "2026-05-02 00:00"],
        "": ["2026-04-20 06:00", "2026-04-21 18:00", "2026-05-20 12:00"],
    }
    return [
        *(
            ("ash", member_id, at(time), at(time))
            for member_id, times in on_time_checkins.items()
            for time in times * 2
        ),
        ("ash", "a", at("2026-03-02 00:00"), at("2026-05-20 00:00")),
        ("ash", "7", at("2026-03-30 10:00"), at("2026-03-31 10:00")),
        ("ash", "7", at("2026-03-31 10:00"), at("2026-04-01 10:01")),
        ("ash", "7", at("2026-05-01 00:30"), at("2026-04-30 23:30")),
        ("ash", "7", at("2000-01-01 00:00"), at("2026-01-05 00:00")),
        ("ash", None, at("2026-05-05 10:00"), at("2026-05-05 10:00")),
        ("birch", "a", None, at("2026-05-05 10:00")),
        ("cedar", "a", at("2026-05-05 10:00"), at("2026-05-05 10:00")),
    ]


def _build_membership_rows() -> list[tuple]:
    join_date = day("2025-06-06")
    exported_at = at("2025-06-30")
    corrected_row = (
        2,
        "ash",
        "a",
        "\tMONTHLY ",
        join_date,
        day("2026-05-31"),
        30.0,
        " 30–40",
        "qa1 ",
        at("2026-01-01"),
    )
    return [
        (1, "ash", "a", "Annual", join_date, None, 25.0, "70+", "QA1", exported_at),
        corrected_row,
        corrected_row,
        (9, "ash", "a", "Annual", join_date, None, 1.0, None, None, at("2025-06-01")),
        (3, "ash", "b", "Annual", join_date, None, 20.0, "1234", "", exported_at),
        (
            4,
            "ash",
            "b",
            "Annual",
            join_date,
            day("2026-06-01"),
            20.0,
            None,
            " ",
            exported_at,
        ),
        (
            5,
            "ash",
            "7",
            "Monthly",
            day("2026-04-30"),
            None,
            NAN,
            "not given",
            None,
            exported_at,
        ),
        (6, "ash", None, "Monthly", join_date, None, 20.0, None, None, exported_at),
        (
            7,
            "ash",
            "early",
            "Student",
            join_date,
            day("2025-01-01"),
            0.0,
            "18-30",
            None,
            exported_at,
        ),
        (8, "birch", "a", None, None, None, None, None, None, exported_at),
        (
            10,
            "cedar",
            "a",
            "Monthly",
            day("2026-05-01"),
            None,
            40.0,
            None,
            None,
            exported_at,
        ),
        (
            11,
            "cedar",
            "never",
            "monthly",
            join_date,
            None,
            40.0,
            "18-30",
            None,
            exported_at,
        ),
    ]


def _build_portal_request_rows() -> list[tuple]:
    noon = at("2026-05-01 12:00")
    next_noon = at("2026-05-02 12:00")
    dashboard_views = [
        (" Bo\t", "ash", "new.json"),
        ("bo", "ash", "upper.JSON"),
        ("bo", "ash", None),
        ("bo", None, "new.json"),
        ("bo", "birch", "foreign.json"),
        ("root", "ash", "new.json"),
        ("Émile", "ash", "new.json"),
        (None, "ash", "new.json"),
    ]
    upload_changes = [
        (20, next_noon, "ROOT ", "update", 1, "live"),
        (21, noon, "root", "update", 1, "PENDING"),
        (22, noon, "root", "update", 2, "A"),
        (23, noon, "root", "update", 2, "B"),
        (24, next_noon, "root", "update", 2, None),
        (25, noon, "root", "delete", 3, None),
        (26, next_noon, "root", "update", 3, "LIVE"),
        (27, noon, "bo", "delete", 4, None),
        (28, noon, "shouty", "delete", 4, None),
        (29, noon, "root", "update", 999, "LIVE"),
        (30, noon, "root", "delete", None, None),
    ]
    return 2 * [
        *(
            (request_id, noon, user, "dashboard", client, filename)
            for request_id, (user, client, filename) in enumerate(dashboard_views)
        ),
        *(
            (request_id, time, user, route, None, None, upload_id, status)
            for request_id, time, user, route, upload_id, status in upload_changes
        ),
    ]


def build_edge_case_tables() -> dict[str, list]:
    """Return the edge-case rows for every input table, keyed by table name."""
    noon = at("2026-05-01 12:00")
    return {
        "member_snapshots": _build_member_rows(),
        "linear_models": [
            make_linear_model("ash", velocity=1.0),
            make_linear_model("birch", -3.0, velocity=1.0),
            make_linear_model("cedar", 2.0, age=0.1),
            make_linear_model("gone"),
        ],
        "boosted_trees": _build_tree_rows(),
        "public_holidays": [
            (date(2026, 5, day), None) for day in (2, 4, 4, 5, 6, 7, 8, 11)
        ],
        "raw_files": _build_raw_file_rows(),
        "report_files": _build_report_file_rows(),
        "checkins": _build_checkin_rows(),
        "memberships": _build_membership_rows(),
        "portal_requests": _build_portal_request_rows(),
        "portal_users": [
            ("root", "admin", None, None),
            ("shouty", "Admin", None, []),
            ("bo", None, "Bo", ["ash", "ash", None, "birch", "ASH"]),
            ("Émile", "client", None, ["ash"]),
        ],
        "uploads": [
            (1, "plain.csv", "ash", "pending", noon),
            (2, "plain.csv", "ash", "PENDING", noon),
            (3, "empty.csv", "ash", "PENDING", None),
            (4, "Plain.csv", "ash", "PENDING", noon),
            (5, "numbers.txt", "ash", " PENDING", noon),
            (6, "header_only.csv", "birch", "PENDING", noon),
            (7, "renamed.csv", "birch", "Pending", noon),
            (8, "mail.csv", "cedar", "PENDING", noon),
            (9, "plain.csv", "no_model", "PENDING", noon),
            (12, "plain.csv", "no_model", None, None),
        ],
        "engagements": [
            ("ash", "audit"),
            ("birch", "ongoing", None, None, day("2026-01-01")),
            ("cedar", "ongoing", None, day("2026-05-02"), day("2026-05-03")),
        ],
        "rights_requests": [
            (1, "ash", "export", noon),
            (2, "ash", "export", noon),
            (3, "nothing_held", "export", noon),
            (4, "birch", "export", noon, noon),
            (5, "ash", "access", noon),
            (6, "nothing_held", "access", noon),
            (7, "cedar", "erasure", noon, noon),
            (8, "nothing_held", "erasure", noon),
            (9, "cedar", "restrict", noon),
            (10, "ash", "restrict", noon, noon),
        ],
    }
