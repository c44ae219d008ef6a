"""Tests for champion model selection and scoring with the selected model type."""

import json

import numpy as np
import pandas as pd

from stayline.plans.training import queries
from stayline.schemas import FEATURES
from tests.brute_force import roc_auc
from tests.building import (
    make_member,
    make_synthetic_members,
    read_stored_rows,
    write_tables,
)


def test_selects_champion_with_highest_cv_score(spark, sample_data, output):
    result = queries.champion_selection(spark, sample_data, output).toPandas()
    for _, candidates in result.sort_values("model_name", ascending=False).groupby(
        "client_id"
    ):
        assert candidates.model_name.tolist() == [
            "Logistic_Regression",
            "Boosted_Trees",
        ]
        assert candidates.index[candidates.is_champion].tolist() == [
            candidates.cv_score.idxmax()
        ]
    precision = result.test_precision
    recall = result.test_recall
    np.testing.assert_allclose(
        result.test_f1,
        (2 * precision * recall / (precision + recall)).fillna(0),
        atol=2e-4,
    )
    np.testing.assert_allclose(
        result.test_f2,
        (5 * precision * recall / (4 * precision + recall)).fillna(0),
        atol=2e-4,
    )

    champions = result[result.is_champion]
    assert 0.45 < np.average(champions.test_f1, weights=champions.test_rows) < 0.8
    assert all(json.loads(params_json) for params_json in result.best_params)
    for model_name, table in (
        ("Logistic_Regression", "linear_models"),
        ("Boosted_Trees", "boosted_trees"),
    ):
        expected_clients = set(champions[champions.model_name == model_name].client_id)
        assert {
            row["client_id"] for row in read_stored_rows(f"{output}/models", table)
        } == expected_clients
    reports = (
        pd.read_parquet(f"{output}/holdout_reports")
        .query("entry == '1'")
        .merge(champions)
    )
    assert len(reports) == len(champions)
    np.testing.assert_allclose(reports.recall_score, reports.test_recall, atol=1e-4)


def test_each_champion_type_attributes_churn_to_informative_features(spark, tmp_path):
    linear_rows = [
        row | {"churned": row["contract_type"]}
        for row in make_synthetic_members("straight", 200)
    ]
    edge_cases = [
        make_member(900, "crossed", churned=None),
        make_member(901, "crossed"),
        make_member(902, "crossed", age=None),
        make_member(903, "tiny"),
    ]
    rows = (
        linear_rows
        + make_synthetic_members("crossed", 500, 1000, crossed=True)
        + edge_cases
    )
    result = (
        queries.champion_scores_explained(
            spark, write_tables(tmp_path, member_snapshots=rows)
        )
        .toPandas()
        .set_index("row_id")
    )

    assert set(result.index) == {row["row_id"] for row in rows} - {902, 903}
    assert set(zip(result.client_id, result.model_name)) == {
        ("straight", "Logistic_Regression"),
        ("crossed", "Boosted_Trees"),
    }
    assert set(result.groupby("client_id").base_margin.nunique()) == {1}
    contributions = np.stack(result.contributions)
    np.testing.assert_allclose(
        result.base_margin + contributions.sum(axis=1), result.margin, atol=1e-9
    )
    assert result.driver_1.tolist() == [
        FEATURES[7 - reversed_index]
        for reversed_index in np.abs(contributions)[:, ::-1].argmax(axis=1)
    ]
    assert result.driver_1.isin(["contract_type", "velocity"]).mean() > 0.9
    assert list(result.contributions[900]) == list(result.contributions[901])
    labelled = result.join(pd.DataFrame(rows).set_index("row_id").churned).dropna()
    assert roc_auc(labelled.churn_probability, labelled.churned) > 0.95


def test_champions_meet_minimum_auc_on_sample_data(spark, sample_data):
    scores = (
        queries.champion_scores_explained(spark, sample_data)
        .select("row_id", "churn_probability")
        .toPandas()
    )
    labelled = scores.merge(
        pd.DataFrame(read_stored_rows(sample_data, "member_snapshots"))
    ).query("churned in (0, 1)")
    assert roc_auc(labelled.churn_probability, labelled.churned) >= 0.78
