"""Per-text statistics shared by the quality rules and the quality model."""

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import (
    combine_hashes,
    coverage_mask,
    factorize,
    from_binary,
    offsets_to_row_indices,
    window_hashes,
    sliding_windows,
)
from stayline.llm.texts import NON_WHITESPACE, Words, byte_set

REPEAT_WORDS = 5
SYMBOLS = byte_set(b"#*$%&|<>")
# In UTF-8, every character has exactly one byte that is not a continuation byte.
UTF8_START_BYTES = ~byte_set(bytes(range(0x80, 0xC0)))


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return the byte histogram of each text as a matrix of shape ``(len(texts), 256)``."""
    data, offsets = from_binary(texts)
    return np.bincount(
        offsets_to_row_indices(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)


def base_counts(
    encoded_texts: list[bytes], words: Words, byte_histograms: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated 5-grams of each text."""
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": byte_histograms[:, NON_WHITESPACE & UTF8_START_BYTES].sum(axis=1),
        "n_symbols": byte_histograms[:, SYMBOLS].sum(axis=1),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, encoded_texts), np.int64
        ),
        "n_repeat_words": repeated_words(words, REPEAT_WORDS),
    }


def repeated_words(words: Words, width: int) -> np.ndarray:
    """Count, per text, the words covered by an n-gram of ``width`` words that occurs more than once in that text."""
    text_indices, starts = sliding_windows(words.bounds, width)
    _, ngram_ids = factorize(
        combine_hashes(window_hashes(words.ids, starts, width), text_indices)
    )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return np.diff(
        np.flatnonzero(
            coverage_mask(starts, starts + width, len(words.ids))
        ).searchsorted(words.bounds)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
