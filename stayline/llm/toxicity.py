"""Score toxicity from the clauses matched by a weighted finite-state grammar.

A clause's weight is the log-odds that it makes its document toxic, and clauses are combined with a noisy-OR.
Training on labels extends the lexicon with abusive terms, in any language, and adjusts the grammar's weights.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, rtrim

from stayline.llm.abuse_grammar import (
    ARC_WEIGHTS,
    INSULT,
    SEED_LEXICON,
    SLIGHT,
    STEM_LENGTHS,
    STEM_WILDCARD,
    Grammar,
    extract_terms,
    tokens,
)
from stayline.llm.arrays import as_lists, as_structs, factorize, offsets_to_row_indices
from stayline.llm.tables import MAX_TRAINING_ROWS, training_sample
from stayline.llm.texts import Words, chunks, apply_text_udf, sanitized_text
from stayline.session import materialize, task_count

# Prior log-odds. Besides the arc weights, ``clause`` applies once per matched clause and ``diluted`` once per
# slight per doubling of the text length. ``background`` accounts for abuse that no clause matches.
PRIOR_WEIGHTS = {
    "insult": 4.0,
    "slight": 2.0,
    "threat": 2.0,
    "negated": -4.0,
    "reported": -3.5,
    "aimed": 3.0,
    "clause": -3.0,
    "diluted": 0.0,
    "background": -4.0,
}
PRIOR_STDDEV = 3.0
TYPICAL_TOKENS = 256
FIT_STEPS = 200

# Thresholds for learning a term: its prominence in toxic documents, and that as a fraction of its total prominence.
MIN_PROMINENCE = 2
MIN_TOXIC_ASSOCIATION = 0.5
MAX_TERMS = 100_000
# A term is an insult rather than a slight if at least this fraction of the documents containing it are toxic.
INSULT_SHARE = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and grammar weights. Defaults to the untrained, hand-written model."""

    lexicon: Mapping[str, int] = field(default_factory=SEED_LEXICON.copy)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` from 0 to 1 and the matched clause count, ``n_clauses``.

    Scores depend only on the text, and row order is preserved. Texts with no match, including null and empty ones,
    get the background score.
    """
    grammar = Grammar.of(model.lexicon)
    weights = np.array([model.weights[name] for name in PRIOR_WEIGHTS])

    def score(texts: pa.Array) -> pa.Array:
        text_idx, features = _cause_features(grammar, texts)
        return as_structs(
            score=_noisy_or(features @ weights, text_idx),
            n_clauses=np.bincount(text_idx) - 1,
        )

    return documents.withColumn(
        "toxicity", apply_text_udf(score, "score double, n_clauses bigint")
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` documents with a ``toxic`` label, excluding the holdout.

    Return the untrained model if there are no such documents.
    """
    sample = training_sample(documents, labels, "toxic", max_rows).withColumn(
        "text", sanitized_text()
    )
    sample = materialize(
        sample.repartition(task_count(documents.sparkSession), "doc_id")
    )
    lexicon = _learn_lexicon(sample, _candidate_terms(sample))
    return ToxicityModel(lexicon, _fit_weights(sample, Grammar.of(lexicon)))


def _cause_features(grammar: Grammar, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature vector of each noisy-OR cause (background or clause), sorted by text."""
    words = tokens(texts)
    text_idx, counts = grammar.matches(words)
    log_length = np.log2(np.diff(words.bounds)[text_idx] / TYPICAL_TOKENS)
    cols = dict(zip(ARC_WEIGHTS, counts.T))
    cols |= {
        "clause": np.ones(len(text_idx)),
        "diluted": cols["slight"] * log_length,
        "background": np.zeros(len(text_idx)),
    }
    background_features = np.tile(
        [float(name == "background") for name in PRIOR_WEIGHTS], (len(texts), 1)
    )
    features = np.vstack(
        [background_features, np.column_stack([cols[name] for name in PRIOR_WEIGHTS])]
    )
    text_idx = np.append(np.arange(len(texts)), text_idx)
    order = text_idx.argsort(kind="stable")
    return text_idx[order], features[order]


def _noisy_or(
    margins: np.ndarray, text_idx: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    return -np.expm1(-np.bincount(text_idx, counts * np.logaddexp(0, margins)))


def _candidate_terms(sample: DataFrame) -> pa.Table:
    """Return the words and stems associated with toxic documents, most predictive first.

    A term's *prominence* in a text is its frequency per ``TYPICAL_TOKENS``, capped at 1, so an isolated use in a
    long text has little effect. Its ``share`` is the smoothed fraction of documents containing it that are toxic.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for words in map(
                    tokens,
                    chunks(batch["text"].filter(pc.equal(batch["label"], label))),
                ):
                    yield from (
                        _term_counts(words, terms, label)
                        for terms in extract_terms(words.vocabulary)
                    )

    return (
        sample.mapInArrow(
            count_terms,
            "term string, label bigint, documents bigint, prominence double",
        )
        .filter(F.length("term") > 2)
        .groupBy("term")
        .agg(
            expr("sum(label * prominence) AS toxic"),
            expr("sum(label * prominence) / (sum(prominence) + 1) AS leaning"),
            expr("sum(label * documents) / (sum(documents) + 1) AS share"),
        )
        .filter(f"toxic >= {MIN_PROMINENCE} AND leaning >= {MIN_TOXIC_ASSOCIATION}")
        .orderBy(
            expr("-toxic * leaning * leaning"),
            -F.length(rtrim("term", lit(STEM_WILDCARD))),
            "term",
        )
        .limit(MAX_TERMS)
        .toArrow()
    )


def _term_counts(words: Words, terms: pa.Array, label: int) -> pa.RecordBatch:
    terms = terms.dictionary_encode(null_encoding="encode")
    pairs, pair_ids = factorize(
        offsets_to_row_indices(words.bounds) * len(terms)
        + terms.indices.to_numpy()[words.ids]
    )
    text_idx, term_idx = np.divmod(pairs, len(terms))
    prominence = np.minimum(
        np.bincount(pair_ids) * TYPICAL_TOKENS / np.diff(words.bounds)[text_idx], 1
    )
    counts = {
        "documents": np.bincount(term_idx),
        "prominence": np.bincount(term_idx, prominence).astype(float),
    }
    return pa.record_batch(
        {
            "term": terms.dictionary,
            "label": np.full(len(terms.dictionary), label),
            **counts,
        }
    )


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop stems that are prefixes of a higher-ranked term: they owe their rank to it and add false positives."""
    redundant_stems, keep_mask = set(), []
    for term in candidates["term"].to_pylist():
        keep_mask.append(term not in redundant_stems)
        redundant_stems.update(term[:length] + STEM_WILDCARD for length in STEM_LENGTHS)
    return candidates.filter(pa.array(keep_mask, pa.bool_()))


def _learn_lexicon(sample: DataFrame, candidates: pa.Table) -> dict[str, int]:
    """Add each toxic document's top-ranked candidate to the seed lexicon, and promote qualifying slights to insults.

    Words that merely co-occur with abuse, as in a heavily duplicated post, are outranked by the abusive terms.
    """
    candidates = _drop_redundant_stems(candidates)
    terms = candidates["term"].combine_chunks()

    def find_best_rank(texts: pa.Array) -> pa.Array:
        words = tokens(texts)
        best = np.full(len(texts), len(terms))
        ranks = [
            pc.index_in(form, terms).fill_null(len(terms)).to_numpy()
            for form in extract_terms(words.vocabulary)
        ]
        np.minimum.at(
            best,
            offsets_to_row_indices(words.bounds),
            np.minimum.reduce(ranks, dtype=np.int64)[words.ids],
        )
        return pa.array(best)

    selected = {
        rank
        for (rank,) in sample.filter("label = 1")
        .select(apply_text_udf(find_best_rank, "bigint"))
        .distinct()
        .collect()
    }
    lexicon = dict(SEED_LEXICON)
    for rank, (term, share) in enumerate(
        zip(terms.to_pylist(), candidates["share"].to_pylist())
    ):
        if rank in selected or lexicon.get(term) == SLIGHT:
            lexicon[term] = max(
                lexicon.get(term, SLIGHT), INSULT if share >= INSULT_SHARE else SLIGHT
            )
    return lexicon


def _fit_weights(sample: DataFrame, grammar: Grammar) -> dict[str, float]:
    """Fit MAP weights by expectation-maximisation, treating the cause of each document's toxicity as latent."""

    def extract_features(texts: pa.Array) -> pa.Array:
        text_idx, features = _cause_features(grammar, texts)
        return as_lists(pa.array(list(features)), text_idx, len(texts))

    causes = sample.select(
        "doc_id",
        "label",
        apply_text_udf(extract_features, "array<array<double>>").alias("causes"),
    )
    exploded = causes.select("doc_id", "label", explode("causes").alias("cause"))
    rows = sorted(exploded.groupBy(*exploded.columns).count().collect())
    if not rows:
        return dict(PRIOR_WEIGHTS)
    doc_ids, labels, features, counts = map(np.array, zip(*rows))
    _, text_idx = np.unique(doc_ids, return_inverse=True)
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    for _ in range(FIT_STEPS):
        margins = features @ weights
        probs = np.exp(-np.logaddexp(0, -margins))
        responsibilities = (
            labels * probs / _noisy_or(margins, text_idx, counts)[text_idx]
        )
        gradient = (
            features.T @ (counts * (responsibilities - probs))
            - (weights - prior) / PRIOR_STDDEV**2
        )
        neg_hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        ) / PRIOR_STDDEV**2
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(1, np.abs(step).max())
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))
