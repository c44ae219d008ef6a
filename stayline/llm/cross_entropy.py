"""Score documents by cross-entropy difference between a target and a background model (Moore and Lewis, 2010).

Both are n-gram models with the same order, interpolation weight and subword vocabulary. There are no
out-of-vocabulary tokens and counts are not pruned, so the models grow with their corpora and stay distributed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from stayline.llm.arrays import as_binary, factorize, from_binary
from stayline.llm.texts import chunks, apply_text_udf, sanitized_text
from stayline.llm.tokens import TOKEN_CHUNK_BYTES, ByteTokenizer
from stayline.session import task_count

# An n-gram is packed into one integer: its length, then 16 bits for each of up to three tokens.
TOKEN_BITS = 16
MAX_ORDER = 3
BOUNDARY_TOKEN = 2**TOKEN_BITS - 1
BLOCK_BYTES = 4 * 2**20
ROW_BYTES = 16
MODELS = ("target", "background")


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    tokenizer: ByteTokenizer,
    order: int = 2,
    interpolation: float = 0.9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both models' bits per token and their ``difference`` for each document row.

    The target model is trained on the ``text`` of ``target``, and the background model on ``documents``. A lower
    difference means a document is closer to the target. Every text ends with a boundary token, so a null or empty
    text has one token. Duplicate rows are counted and scored separately. An empty target gives the uniform model.

    Documents are hash-partitioned into blocks. Each block pre-aggregates its n-gram counts and receives both
    models' global totals. This limits skew: even the most frequent n-gram has at most one row per block.

    Args:
        interpolation: the weight of each order's relative frequency against the next lower order's estimate.
    """
    if (
        not 1 <= order <= MAX_ORDER
        or not 0 < interpolation < 1
        or tokenizer.vocabulary_size > BOUNDARY_TOKEN
    ):
        raise ValueError(
            f"order must be 1 to {MAX_ORDER}, interpolation below 1 and token ids below {BOUNDARY_TOKEN}"
        )
    uniform_prob = 1 / (tokenizer.vocabulary_size + 1)

    def count_target_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch["text"], TOKEN_CHUNK_BYTES):
                yield pa.record_batch(
                    _counts(*tokenizer.encode(texts, BOUNDARY_TOKEN), order)
                )

    def count_block_ngrams(block: pa.Table) -> pa.Table:
        counts = _counts(*_unpack_tokens(block), order)
        return pa.table(
            {"asker": pa.repeat(block["block"][0], len(counts["gram"])), **counts}
        )

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, offsets = _unpack_tokens(block)
        ngrams, ngram_idx = _factorize_ngrams(tokens, offsets, order)
        scores = {"doc_id": block["doc_id"], "n_tokens": np.diff(offsets)}
        for model in MODELS:
            probs = _interpolated_probabilities(
                ngrams,
                order,
                counts["gram"],
                counts[model].to_numpy(),
                uniform_prob,
                interpolation,
            )
            losses = -np.log2(probs)[ngram_idx]
            scores[f"{model}_bits"] = (
                np.add.reduceat(losses, offsets[:-1]) / scores["n_tokens"]
            )
        return pa.table(scores)

    n_partitions = task_count(documents.sparkSession)
    # Counting and scoring reuse this shuffle, so texts are tokenized only once.
    blocks = _tokenize_into_blocks(
        documents, tokenizer, block_bytes, n_partitions
    ).repartitionById(n_partitions, "block")
    block_counts = blocks.groupBy("block").applyInArrow(
        count_block_ngrams, "asker int, gram bigint, n bigint"
    )
    target_counts = target.select(sanitized_text().alias("text")).mapInArrow(
        count_target_ngrams, "gram bigint, n bigint"
    )
    global_counts = (
        block_counts.withColumnRenamed("n", "background")
        .unionByName(
            target_counts.groupBy("gram").agg(F.sum("n").alias("target")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                model: zeroifnull(F.sum(model).over(Window.partitionBy("gram")))
                for model in MODELS
            }
        )
        .filter("asker IS NOT NULL")
        .repartitionById(n_partitions, "asker")
    )
    schema = (
        "doc_id bigint, n_tokens bigint, target_bits double, background_bits double"
    )
    cogrouped = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(global_counts.groupBy("asker"))
    )
    return cogrouped.applyInArrow(score_block, schema).withColumn(
        "difference", expr("target_bits - background_bits")
    )


def _tokenize_into_blocks(
    documents: DataFrame, tokenizer: ByteTokenizer, block_bytes: int, n_partitions: int
) -> DataFrame:
    """Return each row's ``tokens`` and ``block``. Every partition gets the same number of blocks."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts, BOUNDARY_TOKEN)
        return as_binary(ids.astype("<u2"), offsets).cast(pa.binary())

    (n_bytes,) = documents.select(
        zeroifnull(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES))
    ).first()
    n_blocks = n_partitions * (n_bytes // (n_partitions * block_bytes) + 1)
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    tokens = apply_text_udf(encode, "binary", TOKEN_CHUNK_BYTES, reusable=True)
    return documents.select(
        block.alias("block"), col("doc_id").cast("bigint"), tokens.alias("tokens")
    )


def _unpack_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(block["tokens"].combine_chunks(), "<u2")


def _factorize_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of length ``order`` and the index of the n-gram ending at each token.

    Each text is left-padded with boundary tokens.
    """
    ngrams = tokens.astype(np.int64)
    prev_tokens = tokens
    for lag in range(1, order):
        prev_tokens = np.roll(prev_tokens, 1)
        prev_tokens[offsets[:-1]] = BOUNDARY_TOKEN
        ngrams |= prev_tokens.astype(np.int64) << TOKEN_BITS * lag
    return factorize(ngrams)


def _suffix_ngrams(ngrams: np.ndarray | int, length: int) -> np.ndarray:
    """Return the packed key for the last ``length`` tokens of each n-gram."""
    return ngrams % 2 ** (TOKEN_BITS * length) + length * 2 ** (TOKEN_BITS * MAX_ORDER)


def _counts(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> dict[str, np.ndarray]:
    """Count the n-grams of length 0 to ``order``. The empty n-gram holds the total token count."""
    ngrams, ngram_idx = _factorize_ngrams(tokens, offsets, order)
    keys, key_idx = factorize(
        np.concatenate([_suffix_ngrams(ngrams, length) for length in range(order + 1)])
    )
    return {
        "gram": keys,
        "n": np.bincount(key_idx, np.tile(np.bincount(ngram_idx), order + 1)).astype(
            np.int64
        ),
    }


def _interpolated_probabilities(
    ngrams: np.ndarray,
    order: int,
    keys: pa.ChunkedArray,
    counts: np.ndarray,
    uniform_prob: float,
    interpolation: float,
) -> np.ndarray:
    """Return the probability of each n-gram's last token, backing off to the lower order for unseen contexts.

    The context of a text's first token occurs once per text, so the end-of-text boundary count is used for it.
    """

    def lookup_counts(query_keys: np.ndarray) -> np.ndarray:
        return counts[pc.index_in(query_keys, keys).to_numpy()]

    probs = np.full(len(ngrams), uniform_prob)
    contexts = ngrams >> TOKEN_BITS
    is_first = _suffix_ngrams(contexts, 1) == _suffix_ngrams(BOUNDARY_TOKEN, 1)
    for length in range(order):
        context_counts = lookup_counts(
            np.where(
                is_first,
                _suffix_ngrams(contexts, min(length, 1)),
                _suffix_ngrams(contexts, length),
            )
        )
        frequencies = lookup_counts(_suffix_ngrams(ngrams, length + 1)) / np.maximum(
            context_counts, 1
        )
        probs = np.where(
            context_counts > 0,
            interpolation * frequencies + (1 - interpolation) * probs,
            probs,
        )
    return probs
