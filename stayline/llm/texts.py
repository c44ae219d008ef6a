"""Apply vectorised functions to texts in size-bounded chunks, and split texts into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from stayline.llm.arrays import as_binary, from_binary

CHUNK_BYTES = 2**20


def byte_set(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_set(b" \t\n\v\f\r")
# Digits, letters and all non-ASCII characters. Assumes lower-cased UTF-8.
ALPHANUMERIC = byte_set(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def chunks(rows: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``. Oversized rows are not split."""
    _, offsets = from_binary(rows)
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    reusable: bool = False,
) -> Column:
    """Apply ``func`` to chunks of ``sanitized_text`` as an Arrow UDF that returns one value per text.

    The UDF is marked non-deterministic so the optimiser cannot inline it into a downstream filter and run it twice.
    Setting ``reusable`` leaves it deterministic, which lets several consumers reuse a downstream shuffle.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunks(batch, chunk_bytes))

    udf = arrow_udf(process_batches, return_type)
    return (udf if reusable else udf.asNondeterministic())(sanitized_text())


def split_words(
    texts: pa.Array, word_bytes: np.ndarray, punctuation: np.ndarray | None = None
) -> Words:
    """Split texts into maximal runs of ``word_bytes``. Each ``punctuation`` byte becomes a separate word."""
    data, offsets = from_binary(texts)
    in_word = word_bytes.take(data)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    if punctuation is not None:
        is_punctuation = punctuation.take(data)
        in_word = in_word | is_punctuation
        is_start = is_start | is_punctuation
    word_data = data[in_word]
    encoded = as_binary(
        word_data, np.append(np.flatnonzero(is_start[in_word]), len(word_data))
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        np.flatnonzero(is_start).searchsorted(offsets),
    )
