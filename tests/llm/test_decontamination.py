"""Tests that Wu-Manber benchmark decontamination matches a brute-force search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm.decontamination import drop_contaminated, find_benchmark_overlap
from stayline.llm.queries import benchmark_contamination
from stayline.llm.wu_manber import PatternTable
from tests.building import collect_sorted_rows, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    table,
    create_documents_with_ids,
)


def benchmark(spark, items: list[tuple]):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def words_of(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_reference_overlaps(
    texts: list, items: list[tuple], window_words: int = 10
) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window_words]].add(item_id)
    overlaps = []
    widths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        overlaps.append(
            {
                "n_words": len(words),
                "hit_words": sorted(hit_positions),
                "item_ids": sorted(map(str, matched_ids)),
            }
        )
    return overlaps


@pytest.mark.parametrize(("width", "alphabet"), [(1, 50), (2, 9), (5, 3), (10, 2)])
def test_search_finds_all_overlapping_matches(width, alphabet):
    rng = np.random.default_rng(width)
    pattern_words = rng.integers(alphabet, size=40)
    words = rng.integers(alphabet, size=3_000)
    pattern_table, pattern_ids = PatternTable.build(pattern_words, np.arange(30), width)
    id_by_pattern = {
        tuple(pattern_words[start : start + width]): pattern_id
        for start, pattern_id in enumerate(pattern_ids)
    }
    windows = (tuple(words[start : start + width]) for start in range(len(words)))
    expected = [
        (start, id_by_pattern[window])
        for start, window in enumerate(windows)
        if window in id_by_pattern
    ]
    assert sorted(zip(*pattern_table.search(words))) == expected


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(1)
    pattern_table, _ = PatternTable.build(
        rng.integers(5_000, size=2_000), np.arange(1_990), 10
    )
    assert len(pattern_table._stops(rng.integers(5_000, size=100_000))) < 3_000


@pytest.mark.parametrize(
    ("window_words", "part_bytes"), [(10, 2**24), (4, 2**24), (10, 900)]
)
def test_overlaps_match_reference_for_any_part_size(spark, window_words, part_bytes):
    rng = random.Random(2)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 25))))
        for item_id in range(20)
    ]
    items += [
        (100, "ONE"),
        (100, "Émoji"),
        (101, None),
        (102, "?!"),
        (None, "漢字かな"),
        (9, items[3][1]),
    ]
    items.append((103, " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])))
    texts = [
        " ".join(rng.choices(["a", "B,", "c.\n"], k=rng.randint(1, 90)))
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], items[3][1]]
    overlap_df = find_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), window_words, part_bytes
    )
    assert collect_column(overlap_df, "overlap") == compute_reference_overlaps(
        texts, items, window_words
    )
    assert overlap_df.columns == documents(spark, []).columns


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = table(
        spark, [(0, "a b c d e"), (1, "f g h i j")], doc_id=pa.int64(), text=pa.string()
    ).coalesce(1)
    assert (
        drop_contaminated(
            docs_df, benchmark(spark, [(1, "a b c d e f g h i j")])
        ).count()
        == 2
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = create_documents_with_ids(
        spark,
        [
            (1, generate_text(1)),
            (2, generate_text(2)),
            (2, generate_text(2)),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, generate_text(1, 30))]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("NOT doc_id <=> 1")
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(documents(spark, ["a", None]), benchmark(spark, [])).count()
        == 2
    )
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_sample_corpus_summary_matches_reference(spark, sample_data):
    rows = read_stored_rows(sample_data, "documents")
    items = read_stored_rows(sample_data, "benchmark")
    overlaps = compute_reference_overlaps(
        [row["text"] for row in rows],
        [(item["item_id"], item["text"]) for item in items],
    )
    expected = []
    for row, (n_words, hit_positions, matched_ids) in zip(
        rows, map(dict.values, overlaps)
    ):
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_rows(benchmark_contamination(spark, sample_data)) == sorted(
        expected, key=repr
    )
