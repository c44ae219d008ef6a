"""Detect benchmark contamination in documents with word-level Wu-Manber search."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from stayline.llm.arrays import (
    as_lists,
    as_structs,
    sizes_to_offsets,
    coverage_mask,
    expand_row_positions,
    sliding_windows,
)
from stayline.llm.texts import (
    ALPHANUMERIC,
    Words,
    apply_text_udf,
    split_words,
    sanitized_text,
)
from stayline.llm.wu_manber import PatternTable
from stayline.operators.skew import number_rows, with_running_total
from stayline.session import materialize

WINDOW_WORDS = 10
PART_BYTES = 16 * 2**20
ITEM_BYTES = 32
OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    chunk_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct with ``n_words``, sorted match positions (``hit_words``) and sorted ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A word matches if it is part
    of an occurrence of ``window_words`` consecutive words of an item, or of an entire shorter item. Null and empty
    texts have no words in either input. An item with a null id produces matches but is not listed, and duplicate
    ids are listed once. Every row of ``documents`` is preserved.

    Executors hold the pattern tables of one benchmark chunk at a time: at most ``chunk_bytes`` of text, plus one
    item. The first chunk is searched without a shuffle. Each additional chunk needs another scan, whose matches are
    joined back to the documents.
    """
    overlap_cols = (
        _overlap_column(items, window_words)
        for items in _iter_benchmark_chunks(benchmark, chunk_bytes)
    )
    first_overlap = next(overlap_cols)
    text_hash = sha2(sanitized_text(), 256)
    scans = (
        documents.select(text_hash.alias("address"), overlap_col.alias("found"))
        for overlap_col in overlap_cols
    )
    chunk_matches = [
        materialize(
            scan.filter("size(found.hit_words) > 0").dropDuplicates(["address"])
        )
        for scan in scans
    ]
    annotated = documents.withColumn("overlap", first_overlap)
    if not chunk_matches:
        return annotated

    matches = materialize(
        reduce(DataFrame.union, chunk_matches)
        .groupBy("address")
        .agg(collect_list("found").alias("found"))
    )
    annotated = annotated.withColumn(
        "overlap", col("overlap").withField("address", text_hash)
    )
    overlap = annotated["overlap"].dropFields("address")
    for field in ("hit_words", "item_ids"):
        extra_values = coalesce(flatten(matches["found"][field]), array())
        overlap = overlap.withField(
            field, sort_array(array_union(annotated["overlap"][field], extra_values))
        )
    joined = annotated.join(
        matches, annotated["overlap"]["address"] == matches["address"], "left"
    )
    return joined.withColumn("overlap", overlap).drop(
        matches["address"], matches["found"]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that overlap the benchmark and return the rest unchanged."""
    annotated = find_benchmark_overlap(
        documents.select("text", struct("*").alias("row")), benchmark, window_words
    )
    return annotated.filter("size(overlap.hit_words) = 0").select("row.*")


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables, each sized before it is collected to the driver."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    )
    items = items.withColumn(
        "n_bytes", octet_length(concat_ws("", "item_id", "text")) + ITEM_BYTES
    )
    (total_bytes,) = items.select(zeroifnull(F.sum("n_bytes"))).first()
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    numbered = number_rows(items, [], ["item_id", "text"], "number")
    with_totals = materialize(
        with_running_total(numbered, [], "number", "n_bytes", "through")
    )
    for chunk_idx in range(total_bytes // chunk_bytes + 1):
        yield with_totals.filter(f"through DIV {chunk_bytes} = {chunk_idx}").toArrow()


@dataclass(frozen=True)
class _ItemWindows:
    """An inverted index from distinct word windows of one width to the benchmark items that contain them."""

    table: PatternTable
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(
        cls, words: Words, items: np.ndarray, starts: np.ndarray, width: int
    ) -> "_ItemWindows":
        table, pattern_ids = PatternTable.build(words.ids, starts, width)
        return cls(
            table,
            items[pattern_ids.argsort()],
            sizes_to_offsets(np.bincount(pattern_ids)),
        )

    def find(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of matched words and the matching (text, item) index pairs. ``offsets`` delimits the texts."""
        starts, pattern_ids = self.table.search(word_ids)
        text_idx = offsets.searchsorted(starts, "right") - 1
        ends = starts + self.table.width
        within_text = ends <= offsets[text_idx + 1]
        text_idx, pattern_ids = np.unique(
            np.column_stack([text_idx, pattern_ids])[within_text], axis=0
        ).T
        pair_idx, position = expand_row_positions(
            self.bounds[pattern_ids + 1] - self.bounds[pattern_ids]
        )
        matches = np.column_stack(
            [
                text_idx[pair_idx],
                self.items[self.bounds[pattern_ids[pair_idx]] + position],
            ]
        )
        return (
            coverage_mask(starts[within_text], ends[within_text], len(word_ids)),
            matches,
        )


def _tokenize_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _item_windows(words: Words, window_words: int) -> Iterator[_ItemWindows]:
    """Yield one index per window width, so short items do not reduce the shift distance for all other patterns."""
    sizes = np.diff(words.bounds)
    for width in np.unique(np.minimum(sizes[sizes > 0], window_words)).tolist():
        items, starts = sliding_windows(words.bounds, width)
        matches_width = np.minimum(sizes[items], window_words) == width
        yield _ItemWindows.build(
            words, items[matches_width], starts[matches_width], width
        )


def _overlap_column(items: pa.Table, window_words: int) -> Column:
    """Build a column that computes each text's overlap with one benchmark chunk."""
    items = items.sort_by("item_id")
    item_words = _tokenize_words(items["text"].combine_chunks())
    vocabulary = item_words.vocabulary
    window_indexes = list(_item_windows(item_words, window_words))
    item_ids = items["item_id"].combine_chunks().dictionary_encode()
    distinct_ids = item_ids.dictionary
    id_codes = item_ids.indices.fill_null(-1).to_numpy()

    def compute_overlap(texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        word_ids = (
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()[words.ids]
        )
        is_hit = np.zeros(len(word_ids), bool)
        matches = np.empty((0, 2), np.int64)
        for window_index in window_indexes:
            new_hits, new_matches = window_index.find(word_ids, words.bounds)
            is_hit = is_hit | new_hits
            matches = np.vstack([matches, new_matches])
        matches[:, 1] = id_codes[matches[:, 1]]
        matched_text_idx, matched_codes = np.unique(
            matches[matches[:, 1] >= 0], axis=0
        ).T
        hit_positions = np.flatnonzero(is_hit)
        text_idx = words.bounds.searchsorted(hit_positions, "right") - 1
        return as_structs(
            n_words=np.diff(words.bounds),
            hit_words=as_lists(
                (hit_positions - words.bounds[text_idx]).astype(np.int32),
                text_idx,
                len(texts),
            ),
            item_ids=as_lists(
                distinct_ids.take(matched_codes), matched_text_idx, len(texts)
            ),
        )

    return apply_text_udf(compute_overlap, OVERLAP_SCHEMA)
