"""Tests for physical plan properties that determine query scalability."""

import re
from datetime import date
from math import ceil
from pathlib import Path

import pytest

from stayline.jobs.audit import get_latest_upload_files
from stayline.models import linear
from stayline.operators import attendance, drivers, skew, triggers
from stayline.plans.attendance import queries as attendance_queries
from stayline.plans.catalogue import discover_queries
from stayline.sources.tables import read_tables
from tests.comparing import assert_same_rows, run_reference_query

QUERIES = discover_queries()
JIT_BYTECODE_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["top_drivers", "member_driver_labels", "linear_contributions"]
)
def test_linear_explanations_avoid_shuffles_windows_and_python_udfs(
    spark, small_data, plan_of, name
):
    assert not re.search(
        r"Exchange hash|Window|Python|InArrow",
        plan_of(QUERIES[name](spark, small_data)),
    )


@pytest.mark.parametrize(
    "name", ["dashboard_kpis", "dashboard_driver_detail", "dashboard_model_card"]
)
def test_dashboards_parse_each_document_once_and_do_not_shuffle(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_scan_pushes_down_time_filters_and_prunes_columns(spark, small_data, plan_of):
    plan = plan_of(QUERIES["daypart_shift"](spark, small_data), "formatted")
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(checkin_at.*LessThan\(checkin_at", plan
    )
    assert "received_at" not in plan


def test_codegen_method_size_is_below_jit_limit(
    spark, small_data, plan_of, session_conf
):
    session_conf("spark.sql.adaptive.enabled", "false")
    tables = read_tables(spark, small_data, "member_snapshots", "linear_models")
    for result_df in (
        linear.explain(*tables).filter("churn_probability >= 70"),
        drivers.labelled_drivers(linear.explain(*tables)),
        drivers.top_drivers(linear.explain(*tables)),
        QUERIES["correlated_linear_contributions"](spark, small_data),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen")
                    ),
                )
            )
            < JIT_BYTECODE_LIMIT
        )


@pytest.mark.parametrize(
    "name",
    [
        "watchlist_with_drivers",
        "stored_model_champion",
        "dashboard_request_outcomes",
        "pending_upload_scoring",
        "watchlist_changes",
        "breach_incident_report",
        "stream_upload_status",
    ],
)
def test_results_match_reference_with_lookup_broadcast_disabled(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    assert_same_rows(
        QUERIES[name](spark, odd_data).toArrow(), run_reference_query(name, odd_data)
    )


def test_latest_upload_selection_does_not_shuffle_file_contents(
    spark, small_data, plan_of, session_conf
):
    session_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    (raw_files_df,) = read_tables(spark, small_data, "raw_files")
    assert "Exchange hash" not in plan_of(get_latest_upload_files(raw_files_df))


@pytest.mark.parametrize(
    "name",
    ["visit_velocity", "daypart_shift", "visit_frequency_decay", "seasonal_attendance"],
)
def test_checkins_are_scanned_once(spark, small_data, monkeypatch, name):
    (checkins_df,), rows_read = read_tables(
        spark, small_data, "checkins"
    ), spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        attendance_queries,
        "read_table",
        lambda *_: checkins_df.mapInArrow(count_rows, checkins_df.schema),
    )
    QUERIES[name](spark, small_data).collect()
    assert rows_read.value == checkins_df.count()


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def test_trigger_visits_are_shuffled_only_by_member_key(spark, odd_data, plan_of):
    tables = read_tables(spark, odd_data, "checkins", "memberships")
    shuffles = extract_shuffle_keys(
        plan_of(triggers.member_months(*tables, [date(2026, 4, 1), date(2026, 5, 1)]))
    )
    assert shuffles and all(
        keys[-2:] == ["client_id", "member_id"] for keys in shuffles
    )


def get_checkins_size_bytes(data_dir: str) -> int:
    return sum(
        file.stat().st_size for file in Path(data_dir, "checkins.parquet").iterdir()
    )


def test_monthly_attendance_skips_map_side_aggregation_and_shuffles_members_once(
    spark, odd_data, plan_of
):
    plan = plan_of(QUERIES["seasonal_attendance"](spark, odd_data))
    member_shuffles = [
        keys for keys in extract_shuffle_keys(plan) if "member_id" in keys
    ]
    assert member_shuffles == [["client_id", "member_id", "month_start"]]
    assert (
        "Aggregate" not in plan.rpartition("Exchange")[2] and "received_at" not in plan
    )


@pytest.mark.parametrize("bytes_per_task", [2, 4])
def test_monthly_attendance_partition_count_scales_with_input_size(
    spark, odd_data, plan_of, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(attendance, "CHECKIN_BYTES_PER_TASK", bytes_per_task)
    num_partitions = ceil(get_checkins_size_bytes(odd_data) / bytes_per_task)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in plan_of(
        QUERIES["seasonal_attendance"](spark, odd_data)
    )
