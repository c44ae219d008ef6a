"""Reject text whose compression ratio is outside the expected range for prose of its length.

Repetitive and templated text compresses much better than prose, and encoded or random data much worse. Short texts
barely compress, so the limits depend on length. Fixed-size chunks catch outliers that a document-level ratio hides.

General-purpose limits are too wide to catch tables and padded text. ``fit_bands`` tightens them for a given corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from stayline.llm.arrays import as_structs
from stayline.llm.text_statistics import base_counts, byte_counts
from stayline.llm.texts import NON_WHITESPACE, apply_text_udf, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks bigint, n_odd_chunks bigint"
)

# A corpus is summarised as a histogram over script width, length step and ratio bin. The steps cover up to 2 GB.
STEPS_PER_DOUBLING = 4
LENGTH_STEPS = np.arange(31 * STEPS_PER_DOUBLING + 1)
RATIO_BINS = 1_000
# A near-duplicate cluster spans at most two adjacent steps, so a five-step median is robust to any single cluster.
SMOOTHED_STEPS = 5
# A full pool includes at least ten steps, so those two steps carry less than a quarter of its weight.
POOLED_STEPS = 10


@dataclass(frozen=True)
class CompressionBands:
    """Allowed ranges for the compression ratio (compressed bytes / raw bytes).

    Each entry in ``limits`` is (length in bytes, minimum ratio, maximum ratio). Limits are interpolated on a log
    scale between entries and clamped beyond them. The defaults allow for prose in scripts of one to three bytes
    per character. A text also fails if more than ``max_odd_share`` of its chunks fall outside their band.

    ``floors`` raises the document-level minimum ratio for each script width (bytes per character) and length step.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.40),
        (256, 0.36, 0.95),
        (1_024, 0.26, 0.74),
        (4_096, 0.20, 0.68),
        (16_384, 0.17, 0.62),
        (262_144, 0.13, 0.56),
    )
    chunk_bytes: int = 2_048
    max_odd_share: float = 0.3
    level: int = 3
    floors: Mapping[int, tuple[float, ...]] = field(default_factory=dict)

    def at(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum ratios that ``limits`` allows at each length."""
        breakpoints, min_ratios, max_ratios = np.transpose(self.limits)
        steps = _length_steps(lengths)
        breakpoints = _length_steps(breakpoints)
        return np.interp(steps, breakpoints, min_ratios), np.interp(
            steps, breakpoints, max_ratios
        )

    def side(self, ratios: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return -1 for each ratio below the band for its length, 1 if above it, and 0 otherwise."""
        min_ratios, max_ratios = self.at(lengths)
        return 1 * (ratios > max_ratios) - (ratios < min_ratios)

    def floor(self, lengths: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return the fitted minimum ratio for each text, or 0 if its script width is not in ``floors``."""
        min_ratios = np.zeros(len(lengths))
        for width, floors in self.floors.items():
            min_ratios[widths == width] = np.interp(
                _length_steps(lengths[widths == width]), LENGTH_STEPS, floors
            )
        return min_ratios

    def chunks(self, text: bytes) -> list[memoryview]:
        """Split a text into full-size chunks; the last two may overlap. Return an empty list if it fits in one."""
        last_start = len(text) - self.chunk_bytes
        view = memoryview(text)
        starts = (
            [*range(0, last_start, self.chunk_bytes), last_start]
            if last_start > 0
            else []
        )
        return [view[start : start + self.chunk_bytes] for start in starts]


def compression_ratios(
    buffers: list[bytes] | list[memoryview], level: int = CompressionBands.level
) -> np.ndarray:
    """Return each buffer's Zstandard compression ratio (compressed / raw size), or 1 for an empty buffer."""
    compress = zstandard.ZstdCompressor(level=level).compress
    return np.array(
        [
            len(compress(buffer)) / len(buffer) if len(buffer) else 1.0
            for buffer in buffers
        ]
    )


def fit_bands(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.08,
    min_texts: int = 30,
) -> CompressionBands:
    """Return ``bands`` with floors fitted to reject low-ratio outliers among texts of similar length and script.

    Each floor is Tukey's outer fence, ``iqr_multiplier`` interquartile ranges below the lower quartile, capped at
    ``1 - min_margin`` times the median. All rows that pass the base rules and ``limits`` are used, including
    duplicates, and no labels are needed. A length step with fewer than ``min_texts`` texts is pooled with its
    neighbours, so a script with at least two texts gets a floor at every length. Only counts are shuffled, and at
    most one row per script width, length step and ratio bin is collected.
    """

    def assign_bins(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        lengths, widths = _sizes(texts)
        ratios = compression_ratios(encoded, bands.level)
        failures = _base_rule_failures(
            base_counts(encoded, split_words(texts, NON_WHITESPACE), byte_counts(texts))
        )
        # Exclude texts that already fail: even a few could skew a pool's quartiles and push its fence below zero.
        is_valid = ~np.any([*failures.values(), bands.side(ratios, lengths)], axis=0)
        steps, ratio_bins = np.rint(
            [_length_steps(lengths), ratios * RATIO_BINS]
        ).astype(np.int64)
        return as_structs(width=widths, step=steps, cell=ratio_bins, passes=is_valid)

    bin_col = apply_text_udf(
        assign_bins, "width bigint, step bigint, cell bigint, passes boolean"
    )
    binned_df = (
        documents.select(bin_col.alias("place")).select("place.*").filter("passes")
    )
    histogram = binned_df.groupBy("width", "step", "cell").count().toArrow()
    sorted_histogram = histogram.sort_by([("step", "ascending"), ("cell", "ascending")])
    widths, steps, ratio_bins, counts = (
        column.to_numpy() for column in sorted_histogram.columns
    )
    # Use the midpoints of the fixed band to rescale ratios from one length to another.
    midpoints = np.mean(bands.at(2 ** (LENGTH_STEPS / STEPS_PER_DOUBLING)), axis=0)

    def compute_lower_fence(width_mask: np.ndarray, step: int) -> float:
        weights = _pool_weights(steps[width_mask], counts[width_mask], step, min_texts)
        ratios = ratio_bins[width_mask] / RATIO_BINS
        q1, median, q3 = _weighted_quartiles(
            ratios * (midpoints[step] / midpoints[steps[width_mask]]), weights
        )
        # The band is steep and imprecise at short lengths, so also apply the margin to the unscaled median.
        _, raw_median, _ = _weighted_quartiles(ratios, weights)
        return min(
            q1 - iqr_multiplier * (q3 - q1), min(median, raw_median) * (1 - min_margin)
        )

    def compute_floors(width: int) -> tuple[float, ...]:
        fences = [compute_lower_fence(widths == width, step) for step in LENGTH_STEPS]
        windows = sliding_window_view(
            np.pad(fences, SMOOTHED_STEPS // 2, "edge"), SMOOTHED_STEPS
        )
        return tuple(np.median(windows, axis=1).tolist())

    eligible_widths = np.flatnonzero(np.bincount(widths, counts) > 1).tolist()
    return replace(
        bands, floors={width: compute_floors(width) for width in eligible_widths}
    )


def apply_quality_rules(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add a ``verdict`` struct with base counts, compression metrics, ``kept`` and the first rejection ``reason``.

    The base rules reject texts with fewer than 10 words (including null and empty texts) or over 20% of their words
    in repeated 5-word windows. Ratio limits are inclusive. All rows are preserved and evaluated independently.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        counts = base_counts(
            encoded, split_words(texts, NON_WHITESPACE), byte_counts(texts)
        )
        ratios = compression_ratios(encoded, bands.level)
        lengths, widths = _sizes(texts)
        min_ratios, max_ratios = bands.at(lengths)
        chunks_per_text = list(map(bands.chunks, encoded))
        n_chunks = np.fromiter(map(len, chunks_per_text), np.int64)
        chunk_ratios = compression_ratios(
            [chunk for chunks in chunks_per_text for chunk in chunks], bands.level
        )
        is_outlier = bands.side(chunk_ratios, bands.chunk_bytes) != 0
        n_outliers = np.bincount(
            np.repeat(np.arange(len(texts)), n_chunks)[is_outlier], minlength=len(texts)
        )
        failures = _base_rule_failures(counts) | {
            "repetitive": ratios < np.maximum(min_ratios, bands.floor(lengths, widths)),
            "incompressible": ratios > max_ratios,
            "odd_chunks": n_outliers > bands.max_odd_share * n_chunks,
        }
        reasons = np.select(list(failures.values()), list(failures), "")
        return as_structs(
            **counts,
            base_failed=failures["few_words"] | failures["repeated_words"],
            kept=reasons == "",
            reason=pa.array(reasons, mask=reasons == ""),
            compression_ratio=ratios,
            n_chunks=n_chunks,
            n_odd_chunks=n_outliers,
        )

    return documents.withColumn(
        "verdict", apply_text_udf(evaluate_rules, _VERDICT_SCHEMA)
    )


def drop_rejected(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged."""
    evaluated_df = apply_quality_rules(
        documents.select("text", struct("*").alias("row")), bands
    )
    return evaluated_df.filter("verdict.kept").select("row.*")


def _base_rule_failures(counts: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        "few_words": counts["n_words"] < MIN_WORDS,
        "repeated_words": 100 * counts["n_repeat_words"]
        > MAX_REPEAT_PERCENT * counts["n_words"],
    }


def _pool_weights(
    steps: np.ndarray, counts: np.ndarray, step: int, min_texts: int
) -> np.ndarray:
    """Return the weight of each histogram row when computing the fence for ``step``.

    A step with at least ``min_texts`` texts is not pooled. Otherwise the nearest steps are added until their weight
    reaches ``min_texts`` or none remain. All their texts contribute, but each step's total weight is capped.
    """
    step_counts = np.bincount(steps, counts, len(LENGTH_STEPS))
    if step_counts[step] >= min_texts:
        return counts * (steps == step)
    step_weights = np.minimum(step_counts, min_texts / POOLED_STEPS)
    radius = (
        np.bincount(abs(LENGTH_STEPS - step), step_weights)
        .cumsum()
        .searchsorted(min_texts)
    )
    return (
        counts
        * step_weights[steps]
        / step_counts[steps]
        * (abs(steps - step) <= radius)
    )


def _weighted_quartiles(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    cumulative_weights = weights[order].cumsum()
    return values[
        order[
            cumulative_weights.searchsorted(
                cumulative_weights[-1] * np.array([0.25, 0.5, 0.75])
            )
        ]
    ]


def _length_steps(lengths: np.ndarray | int) -> np.ndarray:
    return STEPS_PER_DOUBLING * np.log2(np.maximum(lengths, 1))


def _sizes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's length in bytes and its script width (rounded bytes per character, 0 for empty text)."""
    byte_lengths = pc.binary_length(texts).to_numpy()
    char_lengths = pc.utf8_length(texts).to_numpy()
    return byte_lengths, np.rint(byte_lengths / np.maximum(char_lengths, 1)).astype(
        np.int64
    )
