"""Tests for grammar-based clause scoring and learning toxic terms from labels. All abusive text is synthetic."""

import random
import zlib

import pytest

from stayline.llm.queries import toxicity_scores
from stayline.llm.tables import read_corpus
from stayline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    labels,
    generate_text,
    create_documents_with_ids,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "IDIOT",
    "you're so stupid",
    "I will hurt you.",
    "We're going to kill them",
    "You are not stupid, but you are a moron.",
    "He said no, and you are a loser.",
    "Du bist ein Trottel…",
    f"{EDGE_CASE_TEXTS[-1]}. You moron",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren’t stupid.",
    "I will not hurt you.",
    "She said that you are an idiot.",
    "The note read “you are a moron” in red",
    "Take out the trash.",
    "You came. The weather was ugly.",
    "This will kill the process.",
    "Did you hurt your knee?",
    *EDGE_CASE_TEXTS,
]


def generate_labeled_corpus(n_texts: int) -> tuple[list[str], list[int]]:
    """Return texts and toxicity labels, with an inflection of a synthetic insult in every fourth text."""
    rng = random.Random(4)
    flags = [int(i % 4 == 0) for i in range(n_texts)]
    insults = (
        f"grolx{rng.choice('aeiou')}{rng.choice('nrst')}" * flag for flag in flags
    )
    return [
        f"{generate_text(seed, 30)} {insult} {generate_text(-seed - 1000, 30)}"
        for seed, insult in enumerate(insults)
    ], flags


def test_flags_toxic_clauses_but_not_isolated_negated_or_reported_terms(spark):
    scores = collect_column(
        score_toxicity(
            documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS), ToxicityModel()
        ),
        "toxicity.score",
    )
    assert [score >= 0.5 for score in scores] == [True] * len(TOXIC_TEXTS) + [
        False
    ] * len(NON_TOXIC_TEXTS)
    assert all(0 < score < 1 for score in scores)


def test_target_and_second_clause_each_increase_score(spark):
    scored_df = score_toxicity(
        documents(spark, ["", "idiot", "you idiot", "you idiot! you fool"]),
        ToxicityModel(),
    )
    scores = collect_column(scored_df, "toxicity.score")
    assert scores == sorted(set(scores))
    assert collect_column(scored_df, "toxicity.n_clauses") == [0, 1, 1, 2]


def test_learns_toxic_stem_without_overfitting_to_duplicate_posts(spark):
    texts, flags = generate_labeled_corpus(200)
    texts = texts + ["grolxan about the quiltmaker"] * 20
    flags = flags + [1] * 20
    model = fit_toxicity(documents(spark, texts), labels(spark, "toxic", flags))
    unseen_df = documents(
        spark,
        [f"{generate_text(900, 30)} grolxy", "a kind quiltmaker", generate_text(901)],
    )
    assert collect_column(
        score_toxicity(unseen_df, model), "toxicity.score >= 0.5"
    ) == [True, False, False]


def test_held_out_labels_do_not_leak_into_training(spark):
    texts, flags = generate_labeled_corpus(80)
    flipped_flags = [
        flag ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, flag in enumerate(flags)
    ]
    original_model, flipped_model = (
        fit_toxicity(documents(spark, texts), labels(spark, "toxic", label_values))
        for label_values in (flags, flipped_flags)
    )
    assert original_model == flipped_model


@pytest.mark.parametrize("flags", [[], [None, None, 7]])
def test_fit_returns_untrained_model_without_valid_labels(spark, flags):
    assert (
        fit_toxicity(documents(spark, ["a", None, ""]), labels(spark, "toxic", flags))
        == ToxicityModel()
    )


def test_fits_and_scores_edge_case_rows(spark):
    docs_df = create_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "idiot")]
    )
    model = fit_toxicity(
        docs_df, labels(spark, "toxic", [i % 2 for i in range(len(EDGE_CASE_TEXTS))])
    )
    assert collect_column(
        score_toxicity(docs_df, model), "toxicity.score BETWEEN 0 AND 1"
    ) == [True] * (len(EDGE_CASE_TEXTS) + 2)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    scored_df = toxicity_scores(spark, sample_data).join(
        read_corpus(spark, sample_data, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert sum(row.predicted and row.toxic for row in rows) >= 0.7 * sum(
        row.toxic for row in rows
    )
