"""Cluster near-duplicate documents using LSH over DartMinHash signatures, followed by exact verification.

1. Exact duplicates collapse into one *node*, identified by their minimum ``doc_id``.
2. Nodes that agree in a band share a bucket, whose most central node is its *pivot*. A pivot's *star* contains the
   nodes of all its buckets, so every candidate pair lies within a star and pairs are never materialized.
3. Each star is partitioned into *tiles* of bounded size, with the pivot replicated to each. One task compares a
   tile's shingle sets exactly.
4. If a multi-tile star still contains several clusters, a second pass of tiles compares the nodes outside its
   largest cluster with all others. Nodes with too many exclusive shingles to match any other are pruned, so the
   cost is linear for documents that only share a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    sha2,
    size,
    struct,
    unhex,
    zeroifnull,
)

from stayline.llm.arrays import as_lists, as_structs, combine_hashes, window_hashes
from stayline.llm.components import find_connected_components, replace_with_roots
from stayline.llm.dart_minhash import compute_signatures
from stayline.llm.shingles import (
    FLOAT_TOLERANCE,
    merge_similar_clusters,
    hash_shingle_occurrences,
    find_exclusive_owners,
    weighted_shingles,
)
from stayline.llm.texts import apply_text_udf, sanitized_text
from stayline.operators.skew import get_latest_per_key, prefilter_by_keys
from stayline.session import materialize

# A signature needs a few thousand darts even for a short text, so batches are capped by rows as well as bytes.
SIGNATURE_BATCH_SIZE = 256
SHINGLES_PER_SHARD = 2**17
# The first pass puts each node in one tile, so small tiles parallelize best. The second pass replicates each node
# across many tiles, so it uses larger ones.
FURTHER_TILE_SCALE = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH banding and tiling parameters.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands: 6 in 100,000 at 0.8, and
    3 in 10 million at 0.85. The tile sizes bound per-task memory and do not affect recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_nodes: int = 64
    tile_shingles: int = 2**18


def near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``: the minimum id in its connected component.

    Documents are connected by the count-weighted Jaccard similarity of their word shingles. Texts without words
    match only exact duplicates, and null is treated as empty. Rows with the same id are deduplicated to the text
    with the greatest SHA-256. Rows with a null id are excluded, and empty input gives an empty result.
    """
    docs = documents.filter("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = docs.select("doc_id", _text_digest(), _sketch(settings).alias("sketch"))
    sketches = materialize(get_latest_per_key(sketches, ["doc_id"], ["digest"]))
    nodes = materialize(
        sketches.groupBy("digest").agg(
            expr("min(doc_id) AS node"), expr("first(sketch) sketch")
        )
    )

    stars = _build_candidate_stars(nodes, settings)
    shingle_sets = _shingle_sets(docs, stars, settings)
    roots = find_connected_components(
        _find_merge_edges(_assign_initial_tiles(stars), shingle_sets, settings)
    )
    undecided = _find_unresolved_nodes(stars, roots)
    if not undecided.isEmpty():
        shingle_sets = materialize(_filter_to_members(shingle_sets, undecided, "node"))
        new_edges = _find_merge_edges(
            _further_tiles(
                _prune_by_overlap_bound(undecided, shingle_sets, settings), settings
            ),
            shingle_sets,
            settings,
        )
        if not (new_edges := materialize(new_edges)).isEmpty():
            roots = find_connected_components(roots.unionByName(new_edges))

    doc_to_node = sketches.select("doc_id", "digest").join(
        nodes.selectExpr("digest", "node AS class_id"), "digest"
    )
    return replace_with_roots(doc_to_node.drop("digest"), "class_id", roots)


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate each cluster to one row with its minimum ``doc_id``. All rows with a null id are kept."""
    representatives = near_duplicate_classes(documents, settings).filter(
        "doc_id = class_id"
    )
    rows = documents.select("doc_id", _text_digest(), struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    return (
        get_latest_per_key(rows, ["doc_id"], ["digest"])
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


def _sketch(settings: NearDuplicateSettings) -> Column:
    """Compute a text's ``weight`` (shingle count) and LSH ``buckets``: one per band, or none if it has no words."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        text_idx, shingles, counts = weighted_shingles(texts, settings.shingle_words)
        weights = np.bincount(text_idx, counts, len(texts)).astype(np.int64)
        signatures = compute_signatures(
            text_idx, shingles, counts, len(texts), settings.bands * settings.band_rows
        )
        band_idx = np.flatnonzero(np.repeat(weights > 0, settings.bands))
        hashes = window_hashes(
            signatures.ravel().view(np.uint64),
            band_idx * settings.band_rows,
            settings.band_rows,
        )
        buckets = combine_hashes(hashes, band_idx % settings.bands).view(np.int64)
        return as_structs(
            weight=weights,
            buckets=as_lists(buckets, band_idx // settings.bands, len(texts)),
        )

    def sketch_texts(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), SIGNATURE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                sketch_batch(texts[start : start + SIGNATURE_BATCH_SIZE])
                for start in starts
            ]
        )

    return apply_text_udf(sketch_texts, "weight bigint, buckets array<bigint>")


def _tile_count(
    settings: NearDuplicateSettings, among: str = "true", scale: int = 1
) -> Column:
    """Build an aggregate counting the tiles needed for nodes matching ``among``, at ``scale`` times the tile size."""
    by_nodes = f"count_if({among}) / {settings.tile_nodes}"
    by_shingles = f"sum(IF({among}, weight, 0)) / {settings.tile_shingles}"
    return expr(f"int(ceil(greatest({by_nodes}, {by_shingles}) / {scale}))")


def _with_star_aggregates(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Join per-pivot aggregates to each member. Computing them separately lets AQE split a skewed star."""
    return members.join(materialize(members.groupBy("pivot").agg(*aggregates)), "pivot")


def _build_candidate_stars(
    nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each ``pivot`` with every ``node`` in its star, itself included, and the star's number of ``tiles``.

    The node with the largest buckets is most likely the original that the others were copied from. Using it as the
    pivot connects them all in one pass, even if they are not similar enough to each other.
    """
    members = nodes.select(
        "node", "sketch.weight", explode("sketch.buckets").alias("bucket")
    )
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    candidates = materialize(
        members.join(bucket_sizes, "bucket").withColumn("reach", centrality)
    )
    pivots = materialize(
        candidates.groupBy("bucket").agg(
            expr("min_by(node, struct(-reach, node))").alias("pivot")
        )
    )
    stars = materialize(
        candidates.join(pivots, "bucket").select("pivot", "node", "weight").distinct()
    )
    return materialize(
        _with_star_aggregates(stars, _tile_count(settings).alias("tiles"))
    )


def _filter_to_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is a member's ``node``. Prefiltering avoids shuffling most non-matching wide rows."""
    member_keys = members.select(col("node").alias(key))
    # Use an inner join: the optimizer would push a semi join below the prefilter and shuffle every row.
    return prefilter_by_keys(df, member_keys, [key]).join(member_keys.distinct(), key)


def _shingle_sets(
    docs: DataFrame, stars: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the ``shingles`` of each ``node`` that belongs to a star."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        text_idx, hashes = hash_shingle_occurrences(texts, settings.shingle_words)
        return as_lists(hashes, text_idx, len(texts))

    member_docs = _filter_to_members(docs, stars, "doc_id").select("*", _text_digest())
    columns = col("doc_id").alias("node"), apply_text_udf(
        hash_shingles, "array<bigint>"
    ).alias("shingles")
    return materialize(
        get_latest_per_key(member_docs, ["doc_id"], ["digest"]).select(*columns)
    )


def _assign_initial_tiles(stars: DataFrame) -> DataFrame:
    tile_ids = "IF(node = `pivot`, sequence(0L, tiles - 1L), array(pmod(xxhash64(`pivot`, node), tiles)))"
    return stars.selectExpr(
        "`pivot`", "node", "node AS label", f"explode({tile_ids}) AS tile"
    )


def _find_merge_edges(
    tiles: DataFrame, shingle_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare nodes within each tile and return an edge from each merged cluster's old label to its new one."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy().astype(np.int64)
        new_labels = merge_similar_clusters(
            tile["shingles"].combine_chunks(), labels, settings.threshold
        )
        edges = np.unique(
            np.column_stack([labels, new_labels])[labels != new_labels], axis=0
        )
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    return (
        tiles.join(shingle_sets, "node")
        .groupBy("pivot", "tile")
        .applyInArrow(compare_tile, "node bigint, root bigint")
    )


def _find_unresolved_nodes(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of stars that may have uncompared clusters. ``inside`` flags each star's largest cluster."""
    members = stars.filter("tiles > 1 AND node <> `pivot`").selectExpr(
        "`pivot`", "node", "weight", "node AS label"
    )
    labelled = materialize(replace_with_roots(members, "label", roots))
    clusters = labelled.groupBy("pivot", "label").agg(
        count("*").alias("nodes"), F.min("weight").alias("weight")
    )
    star_stats = clusters.groupBy("pivot").agg(
        expr("max_by(label, struct(nodes, label)) AS largest"),
        F.min("weight").alias("least_weight"),
        count("*").alias("classes"),
    )
    joined = labelled.join(materialize(star_stats.filter("classes > 1")), "pivot")
    return materialize(
        joined.select(
            *labelled.columns, "least_weight", expr("label = largest AS inside")
        )
    )


def _prune_by_overlap_bound(
    undecided: DataFrame, shingle_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop nodes that cannot reach the similarity threshold with any other node in their star.

    At threshold t, similar sets overlap in at least t / (1 + t) of their combined weight. Shingles exclusive to
    one undecided node cannot contribute to that overlap.
    """
    (n_shingles,) = shingle_sets.select(F.sum(size("shingles"))).first()
    exclusive_counts = _count_exclusive_shingles(
        shingle_sets, n_shingles // SHINGLES_PER_SHARD + 1
    )
    weight = col("weight")
    threshold = settings.threshold
    min_overlap = (
        threshold
        / (1 + threshold)
        * (weight + greatest("least_weight", threshold * weight))
    )
    return materialize(
        undecided.join(exclusive_counts, "node", "left").filter(
            weight - zeroifnull("own") + FLOAT_TOLERANCE >= min_overlap
        )
    )


def _count_exclusive_shingles(shingle_sets: DataFrame, n_shards: int) -> DataFrame:
    """Count the shingles exclusive to each ``node``, returned as ``own``.

    Shingles are deduplicated per batch and shuffled as one array per batch and shard. A shingle already shared
    within its batch has a null owner.
    """

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].take(batch["shingles"].value_parent_indices())
            shingles, owners = find_exclusive_owners(
                batch["shingles"].flatten().to_numpy(), nodes
            )
            order = (shingles % n_shards).argsort()
            shards, row_idx = np.unique(shingles[order] % n_shards, return_inverse=True)
            lists = (
                as_lists(values, row_idx, len(shards))
                for values in (shingles[order], owners.take(order))
            )
            yield pa.record_batch([shards, *lists], ["shard", "shingles", "holders"])

    def count_shard(shard: pa.Table) -> pa.Table:
        shingles, owners = (
            shard[name].combine_chunks().flatten() for name in ("shingles", "holders")
        )
        _, owners = find_exclusive_owners(shingles.to_numpy(), owners)
        return pa.table(owners.drop_null().value_counts().flatten(), ["node", "own"])

    sharded = shingle_sets.selectExpr("bigint(node) AS node", "shingles").mapInArrow(
        shard_shingles, "shard bigint, shingles array<bigint>, holders array<bigint>"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_shard, "node bigint, own bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("own").alias("own"))


def _further_tiles(undecided: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Assign nodes to second-pass tiles.

    Nodes inside and outside a star's largest cluster are hashed into separate blocks. There is one tile for each
    pairing of an outside block with any block, including itself.
    """
    n_outer_blocks, n_inner_blocks = (
        _tile_count(settings, among, FURTHER_TILE_SCALE)
        for among in ("NOT inside", "inside")
    )
    with_counts = _with_star_aggregates(
        undecided, n_outer_blocks.alias("outers"), n_inner_blocks.alias("inners")
    )
    block = expr(
        "IF(inside, outers + pmod(xxhash64(node), inners), pmod(xxhash64(node), outers))"
    )
    paired_block = expr("explode(sequence(0, IF(inside, outers, outers + inners) - 1))")
    assignments = (
        with_counts.filter("outers > 0")
        .withColumn("block", block)
        .withColumn("partner", paired_block)
    )
    tile = expr(
        "least(block, partner) * (outers + inners) + greatest(block, partner) AS tile"
    )
    return assignments.select("pivot", "node", "label", tile)
