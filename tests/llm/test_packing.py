"""Tests that sequence packing preserves every token, leaves no gaps and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
    plan_patterns,
)
from stayline.llm.queries import sequence_packing
from tests.building import collect_sorted_rows, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_with_ids,
)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def get_validated_sequence_lengths(chunks: list) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, then return the length of each sequence."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text("abZ '  sl\n\t1.@[é  　\u0085\x1c漢😀", max_size=20),
        min_size=1,
        max_size=6,
    )
)
def test_distinct_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts), 1)
    assert [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])] == [
        plain_ids(text) + [1] for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(1, rng.choice([6, 20, 65])), k=300)
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        sequence_lengths.sort()
        if sequence_lengths and sequence_lengths[0] + length <= 64:
            sequence_lengths[0] += length
        else:
            sequence_lengths.append(length)
    patterns = plan_patterns(Counter(lengths), 64)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == sorted(sequence_lengths)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    patterns = plan_patterns({length: 10**12 // length for length in range(1, 2049)})
    assert len(patterns) <= 2 * 2048


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_patterns({9: 1}, 8)


def test_packing_round_trips_edge_case_documents(spark, tokenizer, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(60))]
    assigned_df = assign_to_sequences(
        tokenize_and_split(documents(spark, texts), tokenizer, 96), 96
    )
    chunks = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df, 96, 7).collect()
    }
    assert max(get_validated_sequence_lengths(chunks)) == 96
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(
            sequences[chunk.sequence_id].ids
        )[chunk.offset : chunk.offset + chunk.length]
    assert tokens_by_doc == {
        doc_id: plain_ids(text) + [1] for doc_id, text in enumerate(texts)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)


@pytest.mark.parametrize(("text", "padding"), [("a b", [7] * 13), ("a b c", [])])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, tokenizer, plain_ids, text, padding
):
    assigned_df = assign_to_sequences(
        tokenize_and_split(documents(spark, [text]), tokenizer, 16), 16
    )
    assert (
        unpack_token_ids(assemble_sequences(assigned_df, 16, 7).first().ids)
        == plain_ids(text) + [1] + padding
    )


def test_skewed_lengths_with_duplicate_and_null_ids_pack_fully_for_any_partitioning(
    spark, tokenizer
):
    rows = [(doc_id, "a b c") for doc_id in range(996)] + [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c"),
        (None, "a b c"),
    ]
    chunks_df = tokenize_and_split(
        create_documents_with_ids(spark, rows), tokenizer, 16
    )
    assigned_df = assign_to_sequences(chunks_df, 16)
    assert get_validated_sequence_lengths(assigned_df.collect()) == [16] * 250
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        assign_to_sequences(chunks_df.repartition(7), 16)
    )


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert (
        assign_to_sequences(tokenize_and_split(documents(spark, []), tokenizer)).count()
        == 0
    )


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_data, plain_ids):
    tokens_by_doc = {
        row["doc_id"]: plain_ids(row["text"]) + [1]
        for row in read_stored_rows(sample_data, "documents")
    }
    chunks = sequence_packing(spark, sample_data).collect()
    for chunk in chunks:
        expected_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    lengths = get_validated_sequence_lengths(chunks)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(lengths)
    )
