"""Pack documents into training sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan depends only on the histogram of piece lengths, which has at most ``capacity`` rows for any corpus.
Each piece is then assigned to a sequence by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline_outer

from stayline.llm.arrays import as_binary, as_lists, as_structs, expand_row_positions
from stayline.llm.texts import apply_text_udf
from stayline.llm.tokens import TOKEN_CHUNK_BYTES, ByteTokenizer
from stayline.session import materialize

CAPACITY = 2048
EOS_TOKEN_ID = 1
# Pieces of the same length are ranked in salted slices. These limits bound the slice size and the slice count.
MIN_SLICE_ROWS = 128
MAX_SLICES = 2**18

_RUN_COLUMNS = (
    "run_length",
    "first_rank",
    "n_places",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``filled`` tokens, as ``runs`` of (piece length, piece count)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` of these sequences with one piece of ``length`` tokens appended to each."""
        last_length, n_pieces = self.runs[-1]
        runs = (
            (*self.runs[:-1], (length, n_pieces + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, count)


def plan_patterns(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest packs that have room, opening new packs as needed.

    Identical packs are updated together, so each length splits or opens at most two patterns regardless of its count.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0].filled + length <= capacity:
            pattern = heapq.heappop(heap)
            n_assigned = min(remaining, pattern.count)
            heapq.heappush(heap, pattern.extended(length, n_assigned))
            if n_assigned < pattern.count:
                heapq.heappush(heap, pattern._replace(count=pattern.count - n_assigned))
            remaining -= n_assigned
        while remaining:
            n_pieces = min(remaining, capacity // length)
            count, remaining = divmod(remaining, n_pieces)
            heapq.heappush(
                heap, Pattern(n_pieces * length, ((length, n_pieces),), count)
            )
    return sorted(heap, reverse=True)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    capacity: int = CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian uint32).
    A null or empty text gives one piece containing ``eos_id``. Duplicate rows and null ids are processed normally.
    """

    def split_into_pieces(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts, eos_id)
        sizes = np.diff(offsets)
        text_idx, piece_idx = expand_row_positions(-(-sizes // capacity))
        piece_offsets = np.append(offsets[text_idx] + piece_idx * capacity, len(ids))
        encoded_ids = as_binary(ids.astype("<u4"), piece_offsets).cast(pa.binary())
        pieces = as_structs(
            start=piece_idx * capacity,
            length=np.diff(piece_offsets),
            doc_tokens=sizes[text_idx],
            ids=encoded_ids,
        )
        return as_lists(pieces, text_idx, len(texts))

    return_type = (
        "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
    )
    tokenized = documents.select(
        "doc_id",
        apply_text_udf(split_into_pieces, return_type, TOKEN_CHUNK_BYTES).alias(
            "pieces"
        ),
    )
    return tokenized.select("doc_id", inline_outer("pieces"))


def assign_to_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both contiguous from 0. Other columns are preserved.

    Pieces of equal length are ordered using only ``doc_id`` and ``start``, so the result does not depend on
    partitioning. Duplicate pieces are assigned separately, and empty input gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    rank_ranges = _build_rank_ranges(
        pieces.sparkSession, plan_patterns(histogram, capacity)
    )
    join_condition = expr(
        "length = run_length AND rank >= first_rank AND rank < first_rank + n_places"
    )
    return (
        _rank_within_length(pieces, histogram, capacity)
        .join(broadcast(rank_ranges), join_condition)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and the padded ``ids``.

    A sequence whose length is a power of two has its own batch shape and is not padded.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (earlier, piece) -> concat(earlier, piece))"
    )
    padded_ids = f"rpad({concatenated_ids}, int(4 * {padded_length}), X'{pad_id.to_bytes(4, 'little').hex()}')"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"{padded_ids} AS ids",
    )


def _build_rank_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table of each pattern's rank range per piece length. Its size is bounded by the capacity alone."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    n_pieces * pattern.count,
                    first_sequence,
                    n_pieces,
                    offset,
                )
            )
            next_rank[length] += n_pieces * pattern.count
            offset += n_pieces * length
        first_sequence += pattern.count
    columns = np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), list(_RUN_COLUMNS)))


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each ``piece`` a ``rank`` within its ``length``, salting frequent lengths across slices to avoid skew."""
    slice_rows = max(MIN_SLICE_ROWS, -(-sum(histogram.values()) // MAX_SLICES))
    slice_counts = ", ".join(
        str(histogram.get(length, 0) // slice_rows + 1)
        for length in range(capacity + 1)
    )
    salted = pieces.selectExpr(
        "struct(*) AS piece",
        "length",
        f"pmod(xxhash64(doc_id, start), array({slice_counts})[length]) AS slice",
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .withColumn("earlier", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("piece.doc_id", "piece.start")
    )
    return salted.join(broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "rank", col("earlier") + row_number - 1
    )
