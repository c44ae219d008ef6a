"""Tests for base quality counts and compression-ratio filtering. All low-quality text is synthetic."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest

from stayline.llm.quality_rules import (
    CompressionBands,
    apply_quality_rules,
    drop_rejected,
    fit_bands,
)
from stayline.llm.queries import quality_verdicts
from stayline.llm.tables import read_corpus
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    create_documents_with_ids,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_base64_noise(n_bytes: int) -> str:
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def generate_variable_length_texts(n_texts: int = 900) -> list[str]:
    return [
        generate_text(seed, round(100 * 8 ** (seed / n_texts)))
        for seed in range(n_texts)
    ]


def generate_padded_text(seed: int, n_words: int) -> str:
    # Synthetic low-quality text that passes the base rules and the default compression limits.
    return "|||| ".join(generate_text(seed, n_words).split())


def test_base_counts_match_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "b ",
        "é ",
        "#",
        "|",
        " ",
        "\n",
        "\r\n",
        " ",
        "\x1c",
        "a b c d e ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)),
    ]
    texts += [
        f"a b c d e {generate_text(1, n_between)} a b c d e" for n_between in (39, 40)
    ]
    verdicts = collect_column(apply_quality_rules(documents(spark, texts)), "verdict")
    assert [tuple(verdict.values())[:6] for verdict in verdicts] == list(
        map(plain_counts, texts)
    )
    assert [verdict["base_failed"] for verdict in verdicts[-2:]] == [True, False]
    assert not any(verdict["kept"] and verdict["base_failed"] for verdict in verdicts)


def test_reports_rejection_reasons_and_keeps_prose_of_any_length(spark):
    boilerplate = "".join(f"status_of_the_item_is_unchanged {i}\n" for i in range(300))
    expected = {
        None: "few_words",
        "buy it right now today " * 40: "repeated_words",
        boilerplate: "repetitive",
        generate_base64_noise(6_000): "incompressible",
        f"{generate_text(1, 1_500)}\n{boilerplate}": "odd_chunks",
        f"{generate_text(2, 1_500)}\n{generate_base64_noise(5_000)}": "odd_chunks",
        f"{generate_text(3, 9_000)}\n{generate_base64_noise(3_000)}": None,
    }
    expected |= {
        generate_text(n_words, n_words): None
        for n_words in (10, 20, 50, 150, 400, 2_000, 60_000)
    }
    verdicts_df = apply_quality_rules(documents(spark, list(expected)))
    assert collect_column(verdicts_df, "verdict.reason") == list(expected.values())
    assert collect_column(verdicts_df, "verdict.kept") == [
        reason is None for reason in expected.values()
    ]


def test_limits_depend_on_length_and_are_inclusive():
    bands = CompressionBands(limits=((100, 0.5, 1.0), (10_000, 0.25, 0.5)))
    ratios = np.array([0.5, 0.4, 0.4, 0.8, 0.8, 0.5])
    lengths = np.array([0, 100, 1_000, 100, 1_000, 10**9])
    assert bands.side(ratios, lengths).tolist() == [0, -1, 0, 0, 1, 0]


def test_fitted_bands_reject_padded_text_and_keep_rare_script(spark):
    padded = " || ".join(generate_text(-1, 250).split())
    cyrillic = generate_text(-2, 200).translate(
        {ord("a") + offset: ord("а") + offset for offset in range(26)}
    )
    docs_df = documents(spark, [padded, cyrillic, *generate_variable_length_texts()])
    assert set(collect_column(apply_quality_rules(docs_df), "verdict.reason")) == {None}
    padded_reason, *other_reasons = collect_column(
        apply_quality_rules(docs_df, fit_bands(docs_df)), "verdict.reason"
    )
    assert padded_reason == "repetitive" and set(other_reasons) == {None}


def test_large_near_duplicate_cluster_does_not_skew_fitted_limits(spark):
    texts = generate_variable_length_texts()
    near_duplicates = [
        f"{generate_text(-1, 100)}\n{generate_base64_noise(900)} {i}"
        for i in range(600)
    ]
    docs_df = documents(spark, texts + near_duplicates)
    bands = fit_bands(docs_df)
    assert all(
        collect_column(apply_quality_rules(docs_df, bands), "verdict.kept")[
            : len(texts)
        ]
    )
    assert fit_bands(docs_df.repartition(7)) == bands


@pytest.mark.parametrize("n_texts", [12, 900])
def test_rejects_padded_text_and_keeps_prose_at_rare_lengths_for_any_corpus_size(
    spark, n_texts
):
    padded_texts = [
        generate_padded_text(-1, n_words) for n_words in (250, 5_000, 50_000)
    ]
    clean_texts = [
        generate_text(-2, n_words) for n_words in (12, 35, 3_000, 20_000, 200_000)
    ]
    docs_df = documents(
        spark, padded_texts + clean_texts + generate_variable_length_texts(n_texts)
    )
    assert all(collect_column(apply_quality_rules(docs_df), "verdict.kept"))
    bands = fit_bands(docs_df)
    reasons = collect_column(apply_quality_rules(docs_df, bands), "verdict.reason")
    assert reasons == ["repetitive"] * len(padded_texts) + [None] * (
        len(clean_texts) + n_texts
    )
    assert min(bands.floors[1]) > 0


def test_near_duplicates_and_rejected_texts_do_not_skew_lower_bound_at_rare_lengths(
    spark,
):
    # The near-duplicates and spam are synthetic test data.
    near_duplicates = [
        f"{generate_text(-1, 1_500)}\n{generate_base64_noise(1_500)} {i}"
        for i in range(100)
    ]
    spam = ["buy it right now today " * repeats for repeats in range(300, 3_000, 100)]
    docs_df = documents(
        spark,
        [
            generate_padded_text(-2, 3_000),
            generate_text(-3, 3_000),
            *near_duplicates,
            *spam,
            *generate_variable_length_texts(),
        ],
    )
    reasons = collect_column(
        apply_quality_rules(docs_df, fit_bands(docs_df)), "verdict.reason"
    )
    assert reasons[:3] == ["repetitive", None, None]


def test_fit_bands_returns_defaults_with_too_few_texts(spark):
    for texts in ([], [None, ""] * 50, EDGE_CASE_TEXTS):
        assert fit_bands(documents(spark, texts)) == CompressionBands()


def test_drop_rejected_preserves_accepted_rows(spark):
    docs_df = create_documents_with_ids(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (None, generate_text(2)),
            (3, None),
            (4, ""),
        ],
    )
    assert collect_sorted_rows(drop_rejected(docs_df)) == collect_sorted_rows(
        docs_df.filter("text <> ''")
    )
    assert drop_rejected(documents(spark, [])).count() == 0


def test_bands_keep_high_quality_documents_in_sample_corpus(spark, sample_data):
    verdicts_df = quality_verdicts(spark, sample_data).join(
        read_corpus(spark, sample_data, "labels"), "doc_id"
    )
    assert set(
        collect_column(verdicts_df.filter("quality = 1 AND NOT base_failed"), "kept")
    ) == {True}
