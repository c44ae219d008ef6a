"""Tests that holdout sets and folds are exactly sized, pseudo-random and reproducible."""

import numpy as np
import pandas as pd
import pytest

from stayline.models import splits
from stayline.models.splits import TrainingSet, stratify
from stayline.plans.training import queries
from stayline.settings import AuditSettings
from tests.brute_force import complete
from tests.building import (
    make_df,
    make_member,
    make_synthetic_members,
    collect_sorted_rows,
)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_each_class_has_exact_holdout_size_and_balanced_folds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    members = complete(pd.read_parquet(f"{data_dir}/member_snapshots.parquet"))
    assignments = (
        queries.stratified_split(spark, data_dir)
        .toPandas()
        .merge(queries.stratified_folds(spark, data_dir).toPandas())
    )
    assert sorted(assignments.row_id) == sorted(
        members[members.churned.isin([0, 1])].row_id
    )
    assert (assignments.fold.isna() == (assignments.split_name == "test")).all()
    for _, rows in assignments.groupby(["client_id", "churned"]):
        holdout_size = round(len(rows) * 0.2)
        assert (rows.split_name == "test").sum() == holdout_size
        assert set(
            zip(rows.class_rows, rows.class_test_rows, rows.class_train_rows)
        ) == {(len(rows), holdout_size, len(rows) - holdout_size)}
        assert np.ptp(np.bincount(rows.fold.dropna().astype(int), minlength=5)) <= 1


def test_split_depends_only_on_client_rows_and_seed(spark):
    ash_rows = make_synthetic_members("ash", 600)
    baseline = collect_sorted_rows(
        stratify(make_df(spark, "member_snapshots", ash_rows)), "row_id", "fold"
    )
    shuffled_df = make_df(
        spark,
        "member_snapshots",
        make_synthetic_members("birch", 200, 1000) + ash_rows[::-1],
    ).repartition(9)
    assert (
        collect_sorted_rows(
            stratify(shuffled_df).where("client_id = 'ash'"), "row_id", "fold"
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            stratify(shuffled_df, AuditSettings(seed=7)).where("client_id = 'ash'"),
            "row_id",
            "fold",
        )
        != baseline
    )
    assert np.mean(
        [row_id for row_id, fold in baseline if fold is None]
    ) == pytest.approx(300, abs=50)


def test_clients_with_small_class_or_no_labelled_rows_are_untrainable(spark):
    rows = [make_member(row_id, "enough", churned=row_id % 2) for row_id in range(20)]
    rows += [
        make_member(row_id, "short", churned=row_id % 2) for row_id in range(20, 39)
    ]
    training_set = TrainingSet.split(
        make_df(spark, "member_snapshots", [*rows, make_member(50, "blank", age=None)])
    )
    assert collect_sorted_rows(
        training_set.trainable, "client_id", "train_rows", "test_rows"
    ) == [("enough", 16, 4)]
    assert collect_sorted_rows(training_set.untrainable) == [
        ("blank", 0, 0),
        ("short", 9, 10),
    ]


def test_folds_are_assigned_in_hash_order_across_sort_ranges(spark, monkeypatch):
    monkeypatch.setattr(splits, "RANGE_ROWS", 20)
    members_df = make_df(
        spark,
        "member_snapshots",
        make_synthetic_members("chain", 600) + make_synthetic_members("club", 15, 1000),
    )
    assignments = (
        stratify(members_df, AuditSettings(seed=7))
        .selectExpr("*", "xxhash64(row_id, 7L) AS draw")
        .toPandas()
    )
    assert len(assignments) == 615
    for _, rows in assignments.sort_values("draw").groupby(["client_id", "churned"]):
        holdout_size = round(len(rows) * 0.2)
        assert rows.fold.fillna(-1).tolist() == [-1] * holdout_size + [
            index % 5 for index in range(len(rows) - holdout_size)
        ]


def test_training_rows_are_materialized_as_parquet(spark):
    training_set = TrainingSet.split(
        make_df(spark, "member_snapshots", make_synthetic_members("ash", 50))
    )
    assert {file.rpartition(".")[2] for file in training_set.rows.inputFiles()} == {
        "parquet"
    }
    assert training_set.rows.count() == 50
