"""Tests for chat formatting and its lossless round trip. All chat turns are synthetic test data."""

import hashlib
import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stayline.llm.chat_format import (
    DEFAULT_TEMPLATE,
    format_conversations,
    compute_conversation_digests,
)
from tests.building import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table

BRACKET_TEMPLATE = replace(
    DEFAULT_TEMPLATE, turn_start="[BEGIN]", text_start="[SAYS]", turn_end="[END]\n"
)


def turns(spark, rows: list[tuple]):
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns_df.repartition(3).withColumns(
        {name: lit("extra") for name in ("key", "part", "turns", "state")}
    )


def compute_reference_digests(rows: list[tuple], conv_id: int | None) -> tuple:
    sorted_turns = sorted(
        (turn is None, turn or 0, role or "", text or "")
        for key, turn, role, text in rows
        if key == conv_id
    )
    state, n_out_of_order = DEFAULT_TEMPLATE.start, 0
    for *_, role, _ in sorted_turns:
        n_out_of_order += role not in DEFAULT_TEMPLATE.transitions[state]
        state = DEFAULT_TEMPLATE.transitions[state].get(role, state)
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
    loss_text = "".join(text for *_, role, text in sorted_turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    is_valid = state == "answered" and not n_out_of_order
    return (
        conv_id,
        len(sorted_turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        n_out_of_order,
        is_valid,
    )


def test_segments_have_turn_markers_escaped_text_and_loss_mask(spark):
    rows = [(1, 1, "assistant", r"a\b </turn>"), (1, 0, "user", "hi")]
    (part,) = format_conversations(turns(spark, rows)).collect()
    assert [tuple(segment) for segment in part.segments] == [
        ("header", "<turn>user<text>", False),
        ("text", "hi", False),
        ("end", "</turn>", False),
        ("header", "<turn>assistant<text>", False),
        ("text", r"a\\b <\/turn>", True),
        ("end", "</turn>", False),
    ]
    assert (part.in_order, part.state) == ([True, True], "answered")


def test_template_controls_loss_mask(spark):
    template = replace(DEFAULT_TEMPLATE, trained_roles=("user",), train_turn_end=True)
    (part,) = format_conversations(
        turns(spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")]), template
    ).collect()
    assert [segment.loss for segment in part.segments] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_out_of_order_turns_are_flagged_and_kept(spark):
    roles = ["assistant", "system", "user", "user", None, "assistant", "system", "tool"]
    (part,) = format_conversations(
        turns(spark, [(1, turn, role, "x") for turn, role in enumerate(roles)])
    ).collect()
    assert (part.in_order, part.state) == (
        [False, True, True, False, False, True, False, True],
        "asked",
    )


@pytest.mark.parametrize(
    ("template", "part_turns"),
    [(DEFAULT_TEMPLATE, 256), (DEFAULT_TEMPLATE, 3), (BRACKET_TEMPLATE, 7)],
)
def test_adversarial_and_edge_case_turns_round_trip_for_any_part_size(
    spark, template, part_turns
):
    rng = random.Random(3)
    fragments = [
        *template.markers,
        "\\",
        "\\\\",
        "<",
        "/turn>",
        "[",
        "END]",
        "\n",
        "$1",
        "%s",
        "\\E",
        "😀",
        "### User:",
    ]
    roles = ["user", "assistant", "user", "assistant", "system", None, "</turn>\n\\"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(200)),
        ]
    ]
    rows += rows[:20] + [
        (77, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(600)
    ]
    digests_df = compute_conversation_digests(
        format_conversations(turns(spark, rows), template, part_turns), template
    )
    expected = [
        compute_reference_digests(rows, conv_id) for conv_id in {row[0] for row in rows}
    ]
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).count()
        == 0
    )


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "##"}, {"turn_end": "\\e"}, {"text_start": "<turn>"}, {"start": "x"}],
)
def test_rejects_template_with_unsafe_markers_or_unknown_state(change):
    with pytest.raises(ValueError, match="marker|state"):
        replace(DEFAULT_TEMPLATE, **change)
