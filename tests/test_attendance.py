"""Tests for jobs on raw check-ins: monthly attendance, member signals and churn trigger discovery."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from stayline.operators.attendance import seasonal_attendance
from stayline.operators.triggers import member_months
from stayline.plans.attendance import queries
from stayline.sources.tables import read_tables
from tests.building import at, make_df, make_member, collect_sorted_rows, write_tables


def test_monthly_attendance_deduplicates_visits_and_skips_null_member_or_timestamp(
    spark,
):
    april = at("2026-04-30 23:59")
    may = at("2026-05-01")
    visits = [
        ("ash", "a", april),
        ("ash", "a", may),
        ("ash", "a", at("2026-05-02")),
        ("ash", "a ", may),
    ]
    edge_cases = [
        ("ash", None, may),
        ("ash", "b", None),
        ("birch", None, None),
        ("birch", "", may),
        (None, "a", may),
    ]
    checkins_df = make_df(
        spark,
        "checkins",
        [
            (*row, received_at)
            for received_at in (may, may, at("2026-06-01"))
            for row in visits + edge_cases
        ],
    )
    assert collect_sorted_rows(seasonal_attendance(checkins_df)) == [
        ("ash", date(2026, 4, 1), 1, 1, 1 / 30, None),
        ("ash", date(2026, 5, 1), 3, 2, 3 / 31, 2.0),
        ("birch", date(2026, 5, 1), 1, 1, 1 / 31, None),
        (None, date(2026, 5, 1), 1, 1, 1 / 31, None),
    ]
    assert (
        collect_sorted_rows(seasonal_attendance(make_df(spark, "checkins", []))) == []
    )


def test_member_month_signals_handle_edge_cases(spark, odd_data):
    member_months_df = member_months(
        *read_tables(spark, odd_data, "checkins", "memberships"),
        [date(2026, 4, 1), date(2026, 5, 1)]
    )
    assert collect_sorted_rows(
        member_months_df,
        "member_id",
        "snapshot_date",
        "frequency",
        "time_of_day",
        "churned",
    ) == [
        ("7", date(2026, 5, 1), "lapsed", "unknown", False),
        ("a", date(2026, 4, 1), "starting", "unknown", False),
        ("a", date(2026, 5, 1), "rising", "usual", False),
        ("b", date(2026, 4, 1), "starting", "unknown", False),
        ("b", date(2026, 5, 1), "steady", "shifted", False),
    ]


def test_discovery_finds_injected_trigger_without_false_positives(spark, tmp_path):
    """One client's churners visit less often and later in the day in their last month. The other has no signal."""
    rng = np.random.default_rng(0)
    checkins = []
    memberships = []
    for client in ("planted", "random"):
        for member_no in range(300):
            memberships.append(
                (
                    len(memberships),
                    client,
                    str(member_no),
                    "Monthly",
                    date(2024, 1, 1),
                    None,
                    30.0,
                    None,
                    None,
                    datetime(2024, 1, 1),
                )
            )
            last_month = rng.integers(3, 24)
            for month in range(1, min(last_month, 12) + 1):
                has_churn_signal = client == "planted" and month == last_month
                start = datetime(
                    2025, month, 10, 19 if has_churn_signal or rng.random() < 0.1 else 7
                )
                for day_offset in range(
                    2 if has_churn_signal or rng.random() < 0.1 else 8
                ):
                    checkins.append(
                        (
                            client,
                            str(member_no),
                            start + timedelta(days=day_offset),
                            start + timedelta(days=day_offset),
                        )
                    )
    data_dir = write_tables(tmp_path, checkins=checkins, memberships=memberships)
    result = queries.churn_trigger_discovery(
        spark, data_dir, date(2025, 4, 1), date(2025, 11, 1)
    ).toPandas()

    top_trigger = result.query("client_id == 'planted' and trigger_rank == 1").iloc[0]
    assert (top_trigger.frequency, top_trigger.time_of_day, top_trigger.is_trigger) == (
        "collapsing",
        "shifted",
        True,
    )
    assert top_trigger.lift > 5 and top_trigger.later_lift > 5
    assert not result.query("client_id == 'random'").is_trigger.any()
    for _, frequency_only in result.query(
        "time_of_day == 'any' and season == 'any'"
    ).groupby("client_id"):
        assert (
            frequency_only.churners.sum() / frequency_only.member_months.sum()
            == pytest.approx(frequency_only.base_rate.iloc[0])
        )
