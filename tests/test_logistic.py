"""Tests that single-task and distributed logistic regression converge to the unique optimum."""

from datetime import date
from itertools import product
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stayline.models import logistic
from stayline.models.candidates import logistic_candidate
from stayline.models.splits import TrainingSet
from stayline.plans.training import queries
from stayline.schemas import FEATURES
from tests.brute_force import complete, logistic_margins
from tests.building import (
    make_df,
    make_member,
    make_synthetic_members,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def clubs(spark, tmp_path_factory):
    """Create three clubs: typical with edge-case rows, separable with an extreme outlier, and too small to train."""
    typical_rows = make_synthetic_members("ash", 300) + [
        make_member(900, churned=None),
        make_member(901, velocity=float("nan")),
    ]
    separable_rows = [
        row | {"churned": int(row["velocity"] < 0)}
        for row in make_synthetic_members("birch", 60, 1000)
    ]
    separable_rows[0]["membership_fee"] = 1e7
    rows = typical_rows + separable_rows + make_synthetic_members("tiny", 12, 2000)
    return write_tables(
        tmp_path_factory.mktemp("clubs"), member_snapshots=rows
    ), complete(pd.DataFrame(typical_rows + separable_rows))


def test_fit_converges_and_reports_untrainable_clients(spark, clubs, output):
    data_dir, members = clubs
    odds_ratios = (
        queries.logistic_fit(spark, data_dir, output)
        .toPandas()
        .set_index(["client_id", "term"])
    )
    assert len(odds_ratios) == 18
    for client, rows in members.dropna(subset="churned").groupby("client_id"):
        actual = odds_ratios.loc[client].loc[["intercept", *FEATURES]]
        np.testing.assert_allclose(
            np.log(actual.odds_ratio), logistic_margins(rows, 1.0, False)[0], atol=1e-9
        )
        assert actual.odds_ratio["visits_prev_30_days"] == 1
        assert set(actual.n_rows) == {len(rows)}
    assert {
        model["client_id"]
        for model in read_stored_rows(f"{output}/models", "linear_models")
    } == {"ash", "birch"}
    assert pd.read_parquet(f"{output}/untrainable_clients").client_id.tolist() == [
        "tiny"
    ]


def test_balanced_scores_include_unlabelled_rows(spark, clubs):
    data_dir, members = clubs
    scores = (
        queries.logistic_balanced_scores(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .probability
    )
    assert len(scores) == len(members)
    for _, rows in members.groupby("client_id"):
        _, predict_margins = logistic_margins(rows.dropna(subset="churned"), 1.0, True)
        np.testing.assert_allclose(
            scores[rows.row_id], 1 / (1 + np.exp(-predict_margins(rows))), atol=1e-9
        )


def test_grid_search_matches_manual_cross_validation(spark, clubs, output):
    data_dir, members = clubs
    result = (
        queries.logistic_grid_search(spark, data_dir, output)
        .toPandas()
        .sort_values("setting_no")
    )
    training_rows = members.merge(
        queries.stratified_folds(spark, data_dir).select("row_id", "fold").toPandas()
    ).dropna()
    saved_models = {
        model["client_id"]: model
        for model in read_stored_rows(f"{output}/models", "linear_models")
    }
    for client, rows in training_rows.groupby("client_id"):
        cv_results = result[result.client_id == client]
        assert list(zip(cv_results.c, cv_results.class_weight)) == [
            (c, weight) for c in (0.01, 0.1, 1, 10) for weight in ("balanced", "none")
        ]
        for candidate in cv_results.itertuples():
            for fold, validation_rows in rows.groupby("fold"):
                predicted = (
                    logistic_margins(
                        rows[rows.fold != fold],
                        candidate.c,
                        candidate.class_weight == "balanced",
                    )[1](validation_rows)
                    > 0
                )
                f1 = (
                    2
                    * (predicted * validation_rows.churned).sum()
                    / (predicted.sum() + validation_rows.churned.sum())
                )
                assert candidate.fold_scores[int(fold)] == pytest.approx(f1)
            assert candidate.cv_score == pytest.approx(np.mean(candidate.fold_scores))
        best = cv_results.loc[cv_results.cv_score.idxmax()]
        assert cv_results[cv_results.is_best].setting_no.tolist() == [best.setting_no]
        refit_coefs, _ = logistic_margins(rows, best.c, best.class_weight == "balanced")
        np.testing.assert_allclose(
            [saved_models[client]["intercept"], *saved_models[client]["weights"]],
            refit_coefs,
            atol=1e-8,
        )


def test_sharded_training_matches_unsharded_training(spark):
    rows = make_synthetic_members("chain", 400) + make_synthetic_members(
        "club", 60, 1000
    )
    training_set = TrainingSet.split(make_df(spark, "member_snapshots", rows), folds=2)
    param_grid_df = training_set.trainable.select(
        "client_id",
        "train_rows",
        logistic_candidate((0.1, 10), ["balanced"]).settings(),
    )
    folds_df = param_grid_df.selectExpr("*", "explode(array(0, 1)) AS left_out")
    expected = collect_sorted_rows(logistic.evaluate(training_set.train, folds_df))
    assert (
        collect_sorted_rows(
            logistic.evaluate(training_set.train, folds_df, shard_rows=70)
        )
        == expected
    )

    refits_df = param_grid_df.where("setting_no = 2").selectExpr("*", "-1 AS left_out")
    sharded, unsharded = (
        collect_sorted_rows(logistic.train(training_set.train, refits_df, shard_rows))
        for shard_rows in (70, 1000)
    )
    assert [model[0] for model in sharded] == ["chain", "club"]
    for left, right in zip(sharded, unsharded, strict=True):
        np.testing.assert_allclose(np.hstack(left[1:]), np.hstack(right[1:]), atol=1e-9)


def test_batched_fits_match_sequential_fits_with_fewer_solver_calls(monkeypatch):
    rows = pa.Table.from_pylist(
        [
            row | {"fold": row["row_id"] % 3}
            for row in make_synthetic_members("ash", 200)
        ]
    )
    param_grid = enumerate(product((0.01, 0.1, 1.0, 10.0), ("balanced", "none")))
    trials = pa.Table.from_pylist(
        [
            {"setting_no": setting_no, "c": c, "class_weight": weight, "left_out": fold}
            for (setting_no, (c, weight)), fold in product(param_grid, range(3))
        ]
    )
    solve_spy = Mock(wraps=np.linalg.solve)
    monkeypatch.setattr(np.linalg, "solve", solve_spy)

    def fit():
        solve_spy.reset_mock()
        fits = [
            [*result["point"], *result["outcomes"]]
            for result in logistic._fit_in_task(rows, trials)
        ]
        return fits, solve_spy.call_count

    batched_fits, batched_calls = fit()
    monkeypatch.setattr(logistic, "STACKED_ROWS", 1)
    sequential_fits, sequential_calls = fit()
    assert batched_fits == sequential_fits and len(sequential_fits) == 24
    assert 4 * batched_calls < sequential_calls
