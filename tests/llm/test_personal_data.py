"""Tests for rule-based PII detection and tree-based classification of ambiguous spans. All PII is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from stayline.llm.personal_data import (
    RULE_BASED_KINDS,
    calibrated_threshold,
    find_personal_data,
    fit_personal_data,
)
from stayline.llm.pii_examples import generate_seed_examples
from stayline.llm.queries import personal_data_findings
from stayline.llm.spans import redact_spans
from tests.building import collect_sorted_rows, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    spans_to_tuples,
    create_documents_with_ids,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(generate_seed_examples(spark))


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(6)
    alphabets = (
        ["a", "@", ".", "_", "b.c", "+", " ", "😀", "1"],
        ["1", "25", "256", "0007", ".", ".", ".", " ", "é", "99999999999999999999"],
        ["4111", "1111", "0", "18", " ", "-", "+", "(", ")", ".", "x", "٣"],
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(alphabet, k=60))
            for alphabet in alphabets
            for _ in range(200)
        ),
    ]
    texts += [
        f"{EDGE_CASE_TEXTS[-1]} a@example.com",
        "é 192.0.2.1 and " * 3_000,
        "1 " * 50_000,
        "a@" + "b." * 50_000,
    ]
    detected_spans = collect_column(
        find_personal_data(documents(spark, texts), model), "personal_data"
    )
    rule_based_spans = [
        [span for span in spans_to_tuples(spans) if span[0] in RULE_BASED_KINDS]
        for spans in detected_spans
    ]
    assert rule_based_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in rule_based_spans for span in spans} == set(
        RULE_BASED_KINDS
    )


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    expected = {
        "Ring (202) 555-0143 today.": "Ring [LOCAL_PHONE] today.",
        "😀 Their phone number is 2025550143.": "😀 Their phone number is [LOCAL_PHONE].",
        "Ring +1 (202) 555-0143 today.": "Ring [PHONE] today.",
        "Ask jo.doe [at] example [dot] com, please": "Ask [SPELLED_EMAIL], please",
        "It came from 2001:db8::8a2e:370:7334 twice": "It came from [LONG_IP] twice",
        "My SSN is 000-12-3456": "My SSN is [NATIONAL_ID]",
        "Pay by 4111 1111 1111 1111 12/30": "Pay by [LOOSE_CARD] 12/30",
    }
    non_pii_texts = [
        "Your order number is 2025550143.",
        "From 2024-05-17 to 18.06.2025, at 12:30:45.",
        "Pi is 3.14159265 and the years 1914-1918 passed.",
        "ISBN 978-3-16-148410-0 costs 1 250 000.",
        "Use std::vector, and look at the dot product.",
    ]
    expected |= dict(zip(non_pii_texts, non_pii_texts))
    detected_df = find_personal_data(documents(spark, list(expected)), model)
    assert collect_column(
        detected_df.withColumn("text", redact_spans("personal_data")), "text"
    ) == list(expected.values())


def test_precision_and_recall_on_unseen_examples(spark, model):
    unseen_df = generate_seed_examples(spark, 10_000).subtract(
        generate_seed_examples(spark)
    )
    rows = find_personal_data(unseen_df, model).collect()
    labeled_spans = {
        (row.text, span.start, span.end) for row in rows for span in row.marked
    }
    detected_spans = {
        (row.text, span.start, span.end): span.kind
        for row in rows
        for span in row.personal_data
    }
    model_spans = {
        span for span, kind in detected_spans.items() if kind not in RULE_BASED_KINDS
    }
    assert len(labeled_spans & detected_spans.keys()) >= 0.95 * len(labeled_spans)
    assert len(labeled_spans & model_spans) >= 0.95 * len(model_spans)


@pytest.mark.parametrize(
    ("precision", "threshold"), [(0.6, 0.0), (0.75, 1.5), (0.9, 2.5)]
)
def test_selects_lowest_threshold_meeting_precision_without_splitting_ties(
    precision, threshold
):
    margins = np.array([-1.0, 1, 2, 2, 3, 4])
    y_true = np.array([1.0, 0, 0, 1, 1, 1])
    assert calibrated_threshold(margins, y_true, precision) == threshold


def test_untrained_model_detects_only_rule_based_spans(spark):
    untrained_model = fit_personal_data(generate_seed_examples(spark, 0))
    docs_df = create_documents_with_ids(
        spark,
        [
            (1, "a@example.com (202) 555-0143"),
            (1, "a@example.com (202) 555-0143"),
            (None, None),
        ],
    )
    assert collect_column(
        find_personal_data(docs_df, untrained_model), "personal_data.kind"
    ) == [["email"], ["email"], []]
    assert find_personal_data(documents(spark, []), untrained_model).collect() == []


def test_sample_corpus_scan_runs_in_jvm_without_shuffle(spark, sample_data):
    summary_df = personal_data_findings(spark, sample_data)
    expected = []
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        summary_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in read_stored_rows(sample_data, "documents"):
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        expected.append(
            (
                row["doc_id"],
                *map(kinds.count, RULE_BASED_KINDS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(summary_df.drop("spans")) == sorted(expected, key=repr)
