"""Detect PII by generating candidate spans and classifying them with boosted trees and calibrated thresholds.

Addresses and numbers that pass rule-based validation are always accepted. The model scores ambiguous candidates, such
as a phone number without a country code. The trees are compiled to SQL, so a scan is a single projection in the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayline.llm.forest import Forest, fit_forest
from stayline.llm.pii_candidates import (
    RULE_BASED_GENERATORS,
    MODEL_SCORED_GENERATORS,
    FEATURES,
    GENERATORS,
    candidates,
    features,
)
from stayline.llm.spans import in_order, let, sql_string_literals, prefix_scan_sql

RULE_BASED_KINDS = tuple(generator.kind for generator in RULE_BASED_GENERATORS)
MAX_TRAINING_SPANS = 100_000
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PersonalDataModel:
    """A candidate classifier with a minimum margin per PII kind. It never selects kinds that have no threshold."""

    forest: Forest
    thresholds: Mapping[str, float]


def fit_personal_data(
    annotated_df: DataFrame,
    precision: float = 0.98,
    max_spans: int = MAX_TRAINING_SPANS,
    n_trees: int = 30,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> PersonalDataModel:
    """Train on at most ``max_spans`` candidates from texts whose PII is fully annotated in ``marked``.

    A candidate is positive if it exactly matches an annotated span. A quarter of the texts is held out to calibrate
    the lowest threshold per kind that meets ``precision``. With no candidates, only rule-based spans are detected.
    """
    is_annotated = "exists(marked, mark -> mark.start = span.start AND mark.end = span.end AND mark.kind = span.kind)"
    rows = (
        annotated_df.selectExpr(
            "xxhash64(text) AS source",
            "marked",
            f"explode({candidates(MODEL_SCORED_GENERATORS)}) AS span",
        )
        .selectExpr(
            "source",
            "span.start",
            "span.kind",
            f"{features()} AS features",
            f"{is_annotated} IS TRUE AS right",
        )
        .orderBy("source", "start", "kind")
        .take(max_spans)
    )
    feature_matrix = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    labels = np.array([row.right for row in rows], float)
    kinds = np.array([row.kind for row in rows], str)
    held_out = np.array([row.source % CALIBRATION_FOLDS == 0 for row in rows], bool)
    forest = fit_forest(
        feature_matrix[~held_out], labels[~held_out], n_trees, max_depth, learning_rate
    )
    thresholds = {}
    for kind in np.unique(kinds[held_out]).tolist():
        mask = held_out & (kinds == kind)
        if (
            threshold := calibrated_threshold(
                forest.margins(feature_matrix[mask]), labels[mask], precision
            )
        ) is not None:
            thresholds[kind] = threshold
    return PersonalDataModel(forest, thresholds)


def calibrated_threshold(
    margins: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    """Return the lowest non-negative log-odds threshold that meets ``precision``, or None if there is none."""
    order = margins.argsort()
    margins = margins[order]
    true_positives = np.cumsum(labels[order][::-1])[::-1]
    for threshold in np.unique(np.append(margins[margins > 0], 0)):
        cutoff = margins.searchsorted(threshold)
        if cutoff < len(margins) and true_positives[cutoff] >= precision * (
            len(margins) - cutoff
        ):
            return (
                float(max(0, (threshold + margins[cutoff - 1]) / 2)) if cutoff else 0.0
            )
    return None


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add a ``personal_data`` column of PII spans, sorted by start and kind. Use ``spans.redact_spans`` to mask them.

    A span selected by the model is dropped only if another span fully contains it; for identical ranges, the higher
    score wins. Null and empty texts have no spans. All rows are preserved and processed independently.
    """
    is_rule_based = f"span.kind IN ({sql_string_literals(RULE_BASED_KINDS)})"
    margin = let(
        model.forest.as_sql([f"measured[{i}]" for i in range(len(FEATURES))]),
        measured=features(),
    )
    negated_margin = f"IF({is_rule_based}, double('-inf'), -{margin})"
    scored_span = f"struct(span.start AS start, -span.end, {negated_margin} AS doubt, span.end AS end, span.kind AS kind)"
    threshold_checks = [
        f"span.kind = '{kind}' AND -span.doubt >= {threshold:.17e}"
        for kind, threshold in model.thresholds.items()
    ]
    selected_spans = f"filter(transform({candidates()}, span -> {scored_span}), span -> {' OR '.join([is_rule_based, *threshold_checks])})"
    outermost_spans = let(
        f"filter(widest_first, (span, place) -> {is_rule_based} OR span.end > reach[place])",
        widest_first=f"sort_array({selected_spans})",
        reach=prefix_scan_sql("widest_first.end", "greatest(total, item)"),
    )
    return documents.withColumn(
        "personal_data", expr(in_order(outermost_spans, [g.kind for g in GENERATORS]))
    )
