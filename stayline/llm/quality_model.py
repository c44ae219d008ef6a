"""Score document quality with boosted trees trained on document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayline.llm.arrays import offsets_to_row_indices
from stayline.llm.forest import Forest, fit_forest, sigmoid
from stayline.llm.quality_rules import compression_ratios
from stayline.llm.tables import MAX_TRAINING_ROWS, training_sample
from stayline.llm.text_statistics import (
    UTF8_START_BYTES,
    base_counts,
    byte_counts,
    repeated_words,
)
from stayline.llm.texts import NON_WHITESPACE, byte_set, apply_text_udf, split_words

SHORT_WORD_LENGTH = 3
LONG_WORD_LENGTH = 20
_CHARACTER_CLASSES = {
    "upper_share": byte_set(string.ascii_uppercase.encode()),
    "digit_share": byte_set(string.digits.encode()),
    "punctuation_share": byte_set(string.punctuation.encode()),
    "exclamation_share": byte_set(b"!?"),
    "blank_share": ~NON_WHITESPACE,
}


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model's features, keyed by name. All values are finite; a fraction with a zero denominator is 0."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = split_words(texts, NON_WHITESPACE)
    byte_histogram = byte_counts(texts)
    row_indices = offsets_to_row_indices(words.bounds)
    counts = base_counts(encoded, words, byte_histogram)
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = byte_histogram[:, ord("\n")] + 1
    n_characters = np.maximum(byte_histogram[:, UTF8_START_BYTES].sum(axis=1), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[mask], minlength=len(texts)) / n_words

    return {
        "symbol_share": counts["n_symbols"] / n_characters,
        **{
            name: byte_histogram[:, byte_mask].sum(axis=1) / n_characters
            for name, byte_mask in _CHARACTER_CLASSES.items()
        },
        "stutter_share": compute_word_fraction(
            (np.diff(words.ids, prepend=-1) == 0)
            & (np.diff(row_indices, prepend=-1) == 0)
        ),
        "repeated_word_share": repeated_words(words, 1) / n_words,
        "repeated_window_share": counts["n_repeat_words"] / n_words,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "short_word_share": compute_word_fraction(word_lengths <= SHORT_WORD_LENGTH),
        "long_word_share": compute_word_fraction(word_lengths >= LONG_WORD_LENGTH),
        "word_length": counts["word_chars"] / n_words,
        "log_words_per_line": np.log1p(counts["n_words"] / n_lines),
        "log_words": np.log1p(counts["n_words"]),
        "compression_ratio": compression_ratios(encoded),
    }


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Train on at most ``max_rows`` documents with a ``quality`` label, excluding the holdout set.

    Features are computed on the executors, so no text is collected. With no training data, every score is 0.5.
    """
    features_col = apply_text_udf(
        lambda texts: pa.array(list(_feature_matrix(texts))), "array<double>"
    )
    sample_df = training_sample(documents, labels, "quality", max_rows)
    table = (
        sample_df.select("doc_id", "label", features_col.alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _feature_matrix(pa.array([""])).shape[1])
    )
    return fit_forest(
        features, table["label"].to_numpy(), n_trees, max_depth, learning_rate
    )


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add a ``quality_score`` column with values from 0 to 1.

    The score depends only on the text, and all rows are preserved. Null text is scored as an empty string.
    """
    score = apply_text_udf(
        lambda texts: pa.array(sigmoid(model.margins(_feature_matrix(texts)))), "double"
    )
    return documents.withColumn("quality_score", score)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))
