"""Tests that sketch-based queries stay within their stated error bounds."""

import pandas as pd
import pytest

from stayline.operators import attendance, watchlists
from stayline.plans.attendance.queries import approx_active_members
from stayline.plans.scoring.queries import approx_risk_quantiles
from tests.building import collect_sorted_rows
from tests.comparing import run_reference_query


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_approx_active_members_is_close_to_exact_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    checkins = pd.read_parquet(f"{data_dir}/checkins.parquet").dropna()
    checkins = checkins.assign(
        month=checkins.checkin_at.dt.to_period("M").dt.start_time.dt.date,
        pair=checkins.client_id + "/" + checkins.member_id,
    )
    exact_counts = (
        pd.concat([checkins, checkins.assign(client_id="")])
        .groupby(["client_id", "month"])
        .pair.agg(["size", "nunique"])
    )
    result = approx_active_members(spark, data_dir).collect()
    assert len(result) == len(exact_counts)
    for row in result:
        n_rows, n_members = exact_counts.loc[row.client_id, row.month_start]
        assert (row.scope_name, row.checkin_rows) == (
            "client" if row.client_id else "all",
            n_rows,
        )
        assert row.active_members == pytest.approx(n_members, rel=0.03)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    checkins_df = spark.range(80_000, numPartitions=1).selectExpr(
        "'chain' AS client_id",
        "string(id) AS member_id",
        "TIMESTAMP_NTZ '2026-05-05' AS checkin_at",
    )
    baseline = collect_sorted_rows(
        attendance.approx_active_members(checkins_df), "active_members"
    )
    assert baseline[0][0] == pytest.approx(80_000, rel=0.03)
    assert (
        collect_sorted_rows(
            attendance.approx_active_members(
                checkins_df.union(checkins_df).repartition(7)
            ),
            "active_members",
        )
        == baseline
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_quantiles_are_observed_scores_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores_by_client = (
        run_reference_query("score_members_linear", data_dir)
        .to_pandas()
        .groupby("client_id")
        .churn_probability
    )
    result = approx_risk_quantiles(spark, data_dir).collect()
    assert len(result) == 5 * scores_by_client.ngroups
    for row in result:
        scores = scores_by_client.get_group(row.client_id)
        quantile = row.percentile_no / 100
        assert row.scored_members == len(scores) and row.churn_probability in set(
            scores
        )
        assert (scores <= row.churn_probability).sum() >= (quantile - 0.01) * len(
            scores
        ) - 1
        assert (scores < row.churn_probability).sum() <= (quantile + 0.01) * len(
            scores
        ) + 1


def test_large_client_quantiles_merge_across_partitions(spark):
    scored_df = spark.range(200_000, numPartitions=9).selectExpr(
        "'chain' AS client_id", "id / 2000 AS churn_probability"
    )
    for percentile, score in collect_sorted_rows(
        watchlists.risk_quantiles(scored_df), "percentile_no", "churn_probability"
    ):
        assert score == pytest.approx(percentile, abs=0.2)
