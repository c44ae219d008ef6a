"""Tests for array-based forest inference and the quality classifier. All low-quality text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm.forest import fit_forest
from stayline.llm.quality_model import fit_quality, score_quality
from stayline.llm.queries import quality_scores
from stayline.llm.tables import read_corpus, training_sample
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    labels,
    generate_text,
    create_documents_with_ids,
)


def make_circle_dataset(seed: int, n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    features = np.random.default_rng(seed).normal(size=(n_samples, 3)).round(1)
    return features, (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(float)


@pytest.fixture(scope="module")
def forest():
    return fit_forest(*make_circle_dataset(1, 3_000), trees=30, depth=4, rate=0.3)


def test_forest_learns_nonlinear_decision_boundary(forest):
    features, y_true = make_circle_dataset(2, 1_000)
    assert np.mean((forest.margins(features) > 0) == y_true) > 0.97


def test_numpy_and_sql_margins_match_reference_traversal(spark, forest):
    def get_leaf_value(tree: int, row: np.ndarray) -> float:
        node = 0
        while node < 15:
            node = 2 * node + (
                1
                if row[forest.features[tree, node]] <= forest.thresholds[tree, node]
                else 2
            )
        return forest.leaves[tree, node - 15]

    features = np.vstack(
        [make_circle_dataset(3, 50)[0], np.full(3, forest.thresholds[0, 0])]
    )
    expected = [
        forest.bias + sum(get_leaf_value(tree, row) for tree in range(30))
        for row in features
    ]
    features_df = spark.createDataFrame(
        pa.table([np.arange(len(features)), *features.T], ["doc_id", "a", "b", "c"])
    )
    assert forest.margins(features) == pytest.approx(expected)
    assert collect_column(features_df, forest.as_sql("abc")) == pytest.approx(expected)


def test_scores_corrupted_and_empty_text_low_and_prose_high(spark):
    def make_text(seed: int) -> str:
        transforms = [
            str,
            str,
            str.upper,
            lambda text: text.replace(" ", " ### "),
            lambda text: text[:20] * 30,
        ]
        return transforms[seed % 5](generate_text(seed, 20 + seed % 300))

    rows = [(seed, make_text(seed)) for seed in range(300)]
    train_df = create_documents_with_ids(
        spark,
        rows
        + rows[:9]
        + [(None, "x")]
        + [(doc_id, None) for doc_id in range(300, 320)],
    )
    model = fit_quality(
        train_df,
        labels(
            spark,
            "quality",
            [int(seed % 5 < 2) for seed in range(300)] + [0] * 19 + [None],
        ),
    )
    scored_df = score_quality(
        documents(spark, [*map(make_text, range(500, 550)), *EDGE_CASE_TEXTS]), model
    )
    scores = collect_column(scored_df, "quality_score")
    assert [score >= 0.3 for score in scores[:52]] == [
        seed % 5 < 2 for seed in range(50)
    ] + [False, False]
    assert scores[50] == scores[51]
    assert all(0 < score < 1 for score in scores)


def test_scores_default_to_half_without_labels(spark):
    model = fit_quality(documents(spark, []), labels(spark, "quality", []))
    assert collect_column(
        score_quality(documents(spark, ["a", None]), model), "quality_score"
    ) == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_deterministic_and_excludes_holdout(spark):
    docs_df = documents(spark, ["x"] * 200)
    labels_df = labels(spark, "quality", [1] * 200)
    sample = collect_sorted_rows(
        training_sample(docs_df, labels_df, "quality", 50), "doc_id"
    )
    assert len(sample) == 50
    assert all(zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in sample)
    assert (
        collect_sorted_rows(
            training_sample(
                docs_df.union(docs_df), labels_df.repartition(5), "quality", 50
            ),
            "doc_id",
        )
        == sample
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    scored_df = quality_scores(spark, sample_data).join(
        read_corpus(spark, sample_data, "labels"), "doc_id"
    )
    assert (
        np.mean(collect_column(scored_df.filter("held_out"), "predicted = quality"))
        >= 0.97
    )
