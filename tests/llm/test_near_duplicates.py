"""Tests that MinHash estimates weighted Jaccard similarity and that clusters match an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import near_duplicates
from stayline.llm.arrays import mix64
from stayline.llm.components import find_connected_components
from stayline.llm.dart_minhash import compute_signatures
from stayline.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    table,
    create_documents_with_ids,
)


def compute_signature(weights: np.ndarray, n_hashes: int = 2048) -> np.ndarray:
    indices = np.flatnonzero(weights)
    return compute_signatures(
        np.zeros(len(indices), int),
        mix64(indices.astype(np.uint64)),
        weights[indices],
        1,
        n_hashes,
    )[0]


def least_reachable(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted([roots[left], roots[right]])
        roots = (
            {node: low if root == high else root for node, root in roots.items()}
            if low < high
            else roots
        )
    return roots


def cluster_by_brute_force(texts: list) -> list[int]:
    def count_shingles(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )

    def is_near_duplicate(left, right):
        if (
            not 0
            < 4 * max(sizes[left], sizes[right])
            <= 5 * min(sizes[left], sizes[right])
        ):
            return (texts[left] or "") == (texts[right] or "")
        return (
            5 * (shingle_counts[left] & shingle_counts[right]).total()
            >= 4 * (shingle_counts[left] | shingle_counts[right]).total()
        )

    shingle_counts = list(map(count_shingles, texts))
    sizes = [counts.total() for counts in shingle_counts]
    nodes = range(len(texts))
    return list(
        least_reachable(
            nodes, (pair for pair in combinations(nodes, 2) if is_near_duplicate(*pair))
        ).values()
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1.0), (3, 0.02), (40, 1.0), (40, 300.0), (30_000, 2.0)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    left = scale * rng.uniform(0.2, 2, size)
    right = left * rng.uniform(0.3, 1.5, size) * (np.arange(size) % 7 < 6)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.isfinite(compute_signature(left)).all()
    assert np.mean(
        compute_signature(left) == compute_signature(right)
    ) == pytest.approx(similarity, abs=0.04)


def test_union_signature_is_elementwise_minimum():
    left = np.array([3.5, 0, 0.25, 40, 0])
    right = np.array([1, 2, 0.75, 0, 0.01])
    assert (
        compute_signature(np.maximum(left, right), 64)
        == np.minimum(compute_signature(left, 64), compute_signature(right, 64))
    ).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 199) for leaf in range(100, 199)),
        (7, 7),
        (250, 250),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots_df = find_connected_components(
        table(spark, edges, node=pa.int64(), root=pa.int64())
    )
    expected_roots = least_reachable(range(400), edges)
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected_roots.items() if node != root
    }


@pytest.mark.parametrize(
    "settings",
    [NearDuplicateSettings(), NearDuplicateSettings(tile_nodes=2, tile_shingles=225)],
)
def test_clusters_match_brute_force_for_any_tile_size(spark, settings):
    texts = [
        apply_random_edits(
            generate_text(seed % 3, 70 + 40 * (seed % 3)), seed, 1 + seed % 4
        )
        for seed in range(90)
    ]
    texts += [apply_random_edits(texts[seed], 100 + seed, 1) for seed in range(30)]
    texts += [
        f"{generate_text(7, 60)} {generate_text(200 + seed, 2 + seed)}"
        for seed in range(25)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "one!",
        "?",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 300),
        generate_text(1, 110).upper(),
    ]
    texts += ["ha ho hu hi he " * repeats for repeats in (3, 40, 44, 200)]
    clusters_df = near_duplicate_classes(documents(spark, texts), settings)
    assert collect_column(clusters_df, "class_id") == cluster_by_brute_force(texts)


def test_similarity_threshold_is_inclusive(spark):
    def make_sequential_text(start: int, n_words: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + n_words))

    texts = [
        make_sequential_text(0, 104),
        make_sequential_text(0, 84),
        make_sequential_text(500, 104),
        make_sequential_text(500, 83),
    ]
    assert collect_column(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3]


@pytest.fixture
def further_seats(monkeypatch) -> list[int]:
    """Record how many rows each `_further_tiles` call assigns to additional tiles for unresolved nodes."""
    row_counts = []
    original_further_tiles = near_duplicates._further_tiles

    def spy_further_tiles(*args):
        tiles_df = original_further_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_further_tiles", spy_further_tiles)
    return row_counts


def test_documents_sharing_only_a_passage_need_no_additional_tiles(
    spark, further_seats
):
    texts = [
        f"{generate_text(1, 100)} {generate_text(10 + seed, 20)}" for seed in range(150)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, texts), NearDuplicateSettings(tile_nodes=16)
    )
    assert (collect_column(clusters_df, "class_id"), further_seats) == (
        list(range(150)),
        [0],
    )


def test_copies_similar_only_to_original_are_clustered_in_initial_tiles(
    spark, further_seats
):
    original = generate_text(1, 60)
    texts = [
        *(apply_random_edits(original, seed, 1) for seed in range(1_000)),
        original,
    ]
    clusters_df = near_duplicate_classes(documents(spark, texts))
    assert (set(collect_column(clusters_df, "class_id")), further_seats) == ({0}, [])


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (4, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(1)),
        (3, apply_random_edits(generate_text(1), 1, 1)),
        (9, None),
        (8, ""),
        (None, "x"),
    ]
    docs_df = create_documents_with_ids(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "row") == [
        (2, generate_text(1), "extra"),
        (8, "", "extra"),
        (None, "x", "extra"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
