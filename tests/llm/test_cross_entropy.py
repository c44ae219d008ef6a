"""Tests that cross-entropy scores match reference n-gram models regardless of block size."""

import math
from collections import Counter

import pytest

from stayline.llm.cross_entropy import cross_entropy_difference
from stayline.llm.queries import target_likeness
from stayline.llm.tables import is_held_out, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    create_documents_with_ids,
)


def iter_ngrams(token_ids: list[int], order: int):
    padded = [None] * (order - 1) + token_ids + [None]
    for end in range(order, len(padded) + 1):
        yield [tuple(padded[end - length : end]) for length in range(1, order + 1)]


def fit_reference_model(corpus: list[list[int]], order: int, uniform_prob: float):
    ngram_counts = Counter(
        ngram
        for token_ids in corpus
        for ngrams in iter_ngrams(token_ids, order)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def compute_cross_entropy(token_ids: list[int]) -> float:
        total_bits = 0
        for ngrams in iter_ngrams(token_ids, order):
            prob = uniform_prob
            for ngram in ngrams:
                prob = (
                    0.9 * ngram_counts[ngram] / context_counts[ngram[:-1]] + 0.1 * prob
                    if context_counts[ngram[:-1]]
                    else prob
                )
            total_bits -= math.log2(prob)
        return total_bits / (len(token_ids) + 1)

    return compute_cross_entropy


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**22), (2, 2**22), (3, 20_000)]
)
def test_scores_match_reference_models(spark, tokenizer, plain_ids, order, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed) for seed in range(20)),
        generate_text(3),
    ]
    target_texts = [None, generate_text(3), generate_text(50, 2_000), "One"]
    input_dfs = documents(spark, texts), documents(spark, target_texts)
    scores = (
        cross_entropy_difference(*input_dfs, tokenizer, order, block_bytes=block_bytes)
        .orderBy("doc_id")
        .collect()
    )
    encoded_texts = list(map(plain_ids, texts))
    uniform_prob = 1 / (tokenizer.vocabulary_size + 1)
    target_model, background_model = (
        fit_reference_model(corpus, order, uniform_prob)
        for corpus in (map(plain_ids, target_texts), encoded_texts)
    )
    assert [row.n_tokens for row in scores] == [
        len(token_ids) + 1 for token_ids in encoded_texts
    ]
    assert [row.target_bits for row in scores] == pytest.approx(
        list(map(target_model, encoded_texts))
    )
    assert [row.background_bits for row in scores] == pytest.approx(
        list(map(background_model, encoded_texts))
    )
    assert all(
        row.difference == row.target_bits - row.background_bits for row in scores
    )


def test_scores_duplicate_rows_and_null_ids_against_empty_target(spark, tokenizer):
    docs_df = create_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, None)])
    scores_df = cross_entropy_difference(docs_df, documents(spark, []), tokenizer)
    assert collect_column(scores_df, "target_bits") == pytest.approx(
        [math.log2(tokenizer.vocabulary_size + 1)] * 3
    )


def test_empty_input_returns_no_scores(spark, tokenizer):
    assert (
        cross_entropy_difference(
            documents(spark, []), documents(spark, ["a"]), tokenizer
        ).count()
        == 0
    )


def test_held_out_high_quality_documents_rank_closer_to_target(spark, sample_data):
    scored_df = target_likeness(spark, sample_data).join(
        read_corpus(spark, sample_data, "labels"), "doc_id"
    )
    rows = scored_df.filter(is_held_out()).collect()
    good_scores, bad_scores = (
        [row.difference for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.9 * len(
        good_scores
    ) * len(bad_scores)
