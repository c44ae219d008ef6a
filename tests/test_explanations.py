"""Tests that feature contributions match brute-force Shapley values over all 256 feature subsets."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from stayline.models import linear, trees
from stayline.models.candidates import get_model_kind
from stayline.operators import drivers
from stayline.plans.explanations import queries
from stayline.schemas import FEATURES
from stayline.sources.tables import read_tables
from tests.brute_force import (
    complete,
    shapley_values,
    expected_tree_value,
    to_feature_array,
)
from tests.building import (
    make_df,
    make_leaf,
    make_linear_model,
    make_member,
    make_synthetic_members,
    collect_sorted_rows,
    split,
    read_stored_rows,
)

IMPACT_COLUMNS = [f"{name}_impact" for name in FEATURES]


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def explained_trees(request):
    """Return the data directory and, per client with a tree model, its members, base margin and Shapley values."""
    data_dir = request.getfixturevalue(request.param)
    ensembles, explanations = defaultdict(list), {}
    for tree in read_stored_rows(data_dir, "boosted_trees"):
        ensembles[tree["client_id"]].append(tree["nodes"])
    for client, members in pd.read_parquet(
        f"{data_dir}/member_snapshots.parquet"
    ).groupby("client_id"):
        if client in ensembles:

            def evaluate_coalition(
                coalition,
                ensemble=ensembles[client],
                feature_matrix=to_feature_array(members),
            ):
                return sum(
                    expected_tree_value(nodes, feature_matrix, coalition)
                    for nodes in ensemble
                )

            explanations[client] = (
                members,
                evaluate_coalition(frozenset()),
                shapley_values(evaluate_coalition),
            )
    return data_dir, explanations


def test_tree_contributions_are_exact_shapley_values(spark, explained_trees):
    data_dir, explanations = explained_trees
    result = queries.tree_contributions(spark, data_dir).toPandas().set_index("row_id")
    assert len(result) == sum(len(members) for members, _, _ in explanations.values())
    for members, base_margin, shap_values in explanations.values():
        np.testing.assert_allclose(
            result.loc[members.row_id, IMPACT_COLUMNS],
            shap_values.round(9).round(4),
            atol=1e-12,
        )
        np.testing.assert_allclose(
            result.loc[members.row_id, "base_margin"], base_margin, atol=1e-12
        )


def test_boosted_watchlist_drivers_count_only_watchlist_members(spark, explained_trees):
    data_dir, explanations = explained_trees
    expected = {}
    for client, (_, base_margin, shap_values) in explanations.items():
        watchlist_shap = shap_values[
            np.round(100 / (1 + np.exp(-base_margin - shap_values.sum(axis=1))), 2)
            >= 70
        ].round(9)
        impacts_by_feature = defaultdict(list)
        for values in watchlist_shap:
            for _, feature_index in sorted(zip(np.abs(values), range(len(FEATURES))))[
                -3:
            ]:
                if values[feature_index].round(4) > 0:
                    impacts_by_feature[FEATURES[feature_index]].append(
                        values[feature_index].round(4)
                    )
        for rank, (feature, impacts) in enumerate(
            sorted(
                impacts_by_feature.items(), key=lambda item: (-len(item[1]), item[0])
            )[:5],
            1,
        ):
            expected[client, feature] = pytest.approx(
                (
                    rank,
                    len(impacts),
                    np.mean(impacts),
                    np.round(len(impacts) / len(watchlist_shap) * 100, 1),
                )
            )
    result = queries.boosted_watchlist_drivers(spark, data_dir).collect()
    assert expected
    assert {
        row[:2]: (row.macro_rank, row.members, row.avg_impact, row.prevalence_pct)
        for row in result
    } == expected


def test_boosted_watchlist_ranks_by_exposure_and_reports_top_driver(
    spark, explained_trees
):
    data_dir, explanations = explained_trees
    result = (
        queries.boosted_watchlist(spark, data_dir).toPandas().sort_values("list_rank")
    )
    for client, (members, base_margin, shap_values) in explanations.items():
        scores = np.round(100 / (1 + np.exp(-base_margin - shap_values.sum(axis=1))), 2)
        top_features = np.array(FEATURES)[
            7 - np.abs(shap_values).round(9)[:, ::-1].argmax(axis=1)
        ]
        expected = members.assign(
            exposure=(scores / 100 * members.membership_fee).round(2),
            driver=top_features,
        )[scores >= 70]
        expected = expected.sort_values(["exposure", "row_id"], ascending=[False, True])
        actual = result[result.client_id == client]
        assert list(zip(actual.row_id, actual.driver_1)) == list(
            zip(expected.row_id, expected.driver)
        )


def test_explains_deep_random_trees_with_unreachable_branches(spark):
    rng = np.random.default_rng(3)
    thresholds = [-np.inf, 0.0, 1.0, 1.5, 2.0, np.inf]

    def grow_subtree(nodes, remaining_depth):
        node_index = len(nodes)
        cover = 10 ** rng.uniform(-3, 3)
        nodes.append(make_leaf(rng.normal(), cover))
        if remaining_depth and rng.random() < 0.8:
            feature = str(rng.choice(FEATURES))
            children = (
                grow_subtree(nodes, remaining_depth - 1),
                grow_subtree(nodes, remaining_depth - 1),
            )
            nodes[node_index] = split(
                feature, rng.choice(thresholds), *children, cover, rng.random() < 0.5
            )
        return node_index

    ensemble = [[] for _ in range(5)]
    for nodes in ensemble:
        grow_subtree(nodes, 9)
    rows = [
        make_member(row_id, **{name: rng.choice([None, 0, 1, 2]) for name in FEATURES})
        for row_id in range(60)
    ]
    rows = [row | {"velocity": rng.choice([*thresholds, np.nan])} for row in rows]
    trees_df = make_df(
        spark,
        "boosted_trees",
        [(tree_id, "ash", nodes) for tree_id, nodes in enumerate(ensemble)],
    )
    result = trees.explain(
        make_df(spark, "member_snapshots", rows), trees_df
    ).toPandas()

    def evaluate_coalition(coalition):
        return sum(
            expected_tree_value(nodes, to_feature_array(result), coalition)
            for nodes in ensemble
        )

    assert sum(map(len, ensemble)) > 300
    np.testing.assert_allclose(
        np.stack(result.contributions), shapley_values(evaluate_coalition), atol=1e-12
    )
    np.testing.assert_allclose(
        result.margin, evaluate_coalition(frozenset(range(8))), atol=1e-12
    )


def test_tree_explanations_are_unchanged_by_sharding(spark, small_data, monkeypatch):
    members_df, trees_df = read_tables(
        spark, small_data, "member_snapshots", "boosted_trees"
    )
    columns = ("row_id", "margin", "base_margin", "contributions")
    unsharded_rows = collect_sorted_rows(trees.explain(members_df, trees_df), *columns)
    monkeypatch.setattr(trees, "MAX_SHARD_ROWS", 40)
    assert (
        collect_sorted_rows(
            trees.explain(members_df.repartition(7), trees_df.repartition(3)), *columns
        )
        == unsharded_rows
    )
    assert all(
        base_margin + sum(contributions) == pytest.approx(margin, abs=1e-9)
        for _, margin, base_margin, contributions in unsharded_rows
    )


def compute_regression_shapley_values(
    feature_matrix: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    has_variance = np.ptp(feature_matrix, axis=0) > 0
    standardised = (feature_matrix - feature_matrix.mean(axis=0)) / np.where(
        has_variance, feature_matrix.std(axis=0), np.inf
    )

    def fit_predict(coalition):
        design_matrix = np.column_stack(
            [np.ones(len(feature_matrix)), standardised[:, sorted(coalition)]]
        )
        return design_matrix @ np.linalg.lstsq(design_matrix, margins, rcond=1e-9)[0]

    return shapley_values(fit_predict)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_correlated_contributions_match_regression_shapley_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = (
        queries.correlated_linear_contributions(spark, data_dir)
        .toPandas()
        .set_index("row_id")
    )
    members = complete(pd.read_parquet(f"{data_dir}/member_snapshots.parquet"))
    n_compared = 0
    for model in read_stored_rows(data_dir, "linear_models"):
        client_members = members[members.client_id == model["client_id"]]
        if len(client_members):
            margins = (
                (to_feature_array(client_members) - model["means"])
                / model["scales"]
                @ model["weights"]
            )
            expected = compute_regression_shapley_values(
                to_feature_array(client_members), margins
            )
            np.testing.assert_allclose(
                result.loc[client_members.row_id, IMPACT_COLUMNS],
                expected.round(9).round(4),
                atol=1e-12,
            )
            n_compared += len(client_members)
    assert n_compared == len(result)


@pytest.mark.parametrize("count", [1, 2, 5, 60])
def test_collinear_features_get_equal_contributions(spark, count):
    rows = [
        row | {"visits_prev_30_days": 2 * row["visits_last_30_days"]}
        for row in make_synthetic_members("ash", count)
    ]
    models_df = make_df(
        spark,
        "linear_models",
        [make_linear_model("ash", visits_last_30_days=0.5, velocity=-1.0)],
    )
    result = (
        linear.explain_correlated(make_df(spark, "member_snapshots", rows), models_df)
        .orderBy("row_id")
        .toPandas()
    )
    feature_matrix = to_feature_array(pd.DataFrame(rows))
    actual = np.stack(result.contributions)
    np.testing.assert_allclose(
        actual,
        compute_regression_shapley_values(
            feature_matrix, 0.5 * feature_matrix[:, 2] - feature_matrix[:, 7]
        ),
        atol=1e-8,
    )
    np.testing.assert_allclose(actual[:, 2], actual[:, 3], atol=1e-9)


def test_drivers_rank_by_magnitude_with_ties_broken_by_highest_feature_index(spark):
    contributions = np.random.default_rng(1).choice(
        [-0.5, -0.25, 0.0, 1e-12, 0.00003, 0.25, 0.5], (300, 8)
    )
    explained_df = spark.createDataFrame(
        [
            (row_id, "ash", "m", values)
            for row_id, values in enumerate(contributions.tolist())
        ],
        "row_id int, client_id string, member_id string, contributions array<double>",
    )
    expected = [
        (
            row_id,
            rank,
            FEATURES[feature_index],
            round(values[feature_index], 4),
            values[feature_index] > 0,
        )
        for row_id, values in enumerate(contributions.round(9).tolist())
        for rank, (_, feature_index) in enumerate(
            sorted(zip(np.abs(values), range(8)), reverse=True)[:3], 1
        )
    ]
    actual = collect_sorted_rows(
        drivers.top_drivers(explained_df),
        "row_id",
        "driver_rank",
        "feature",
        "impact",
        "raises_risk",
    )
    assert sorted(actual) == expected


def test_get_model_kind_rejects_unsupported_model():
    with pytest.raises(ValueError, match="no explanation exists for 'Random_Forest'"):
        get_model_kind("Random_Forest")
