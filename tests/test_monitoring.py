"""Tests that monitoring of stored models flags injected changes without false positives."""

import pytest
from pyspark.sql.functions import col, lit

from stayline.models import monitoring
from stayline.schemas import FEATURES
from tests.building import make_df, make_member, collect_sorted_rows


def test_drift_requires_large_shift_and_sufficient_sample_size(spark):
    baseline_means = [float(make_member(0)[name]) for name in FEATURES]
    models = [
        (client, 0.0, baseline_means, [10.0] * 8, [2.0] * 8)
        for client in ("large", "small")
    ]
    shifted_features = {"age": 40, "tenure_months": 14}
    members = [
        make_member(row_id, "large" if row_id > 4 else "small", **shifted_features)
        for row_id in range(400)
    ]
    drift_df = monitoring.compute_feature_drift(
        make_df(spark, "member_snapshots", members),
        make_df(spark, "linear_models", models),
    )
    assert drift_df.count() == 16
    assert collect_sorted_rows(
        drift_df.filter("has_drifted"), "client_id", "feature", "margin_shift"
    ) == [("large", "age", 1.0)]


def test_calibration_shows_overstated_revenue_at_risk(spark):
    members_df = make_df(
        spark,
        "member_snapshots",
        [make_member(row_id, churned=int(row_id == 0)) for row_id in range(4)],
    )
    scored_df = members_df.withColumns(
        {"model_name": lit("eager"), "churn_probability": 90.0 + col("row_id") % 2 * 10}
    )
    (band,) = monitoring.compute_calibration(scored_df).collect()
    assert (band.band_from, band.members, band.churners, band.overstatement) == (
        90,
        4,
        1,
        70.0,
    )
    assert (band.predicted_monthly_loss, band.observed_monthly_loss) == pytest.approx(
        (114.0, 30.0)
    )
