"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stayline.llm.chat_format import format_conversations
from stayline.llm.cross_entropy import cross_entropy_difference
from stayline.llm.decontamination import find_benchmark_overlap
from stayline.llm.near_duplicates import near_duplicate_classes
from stayline.llm.packing import tokenize_and_split, assign_to_sequences
from stayline.llm.personal_data import (
    RULE_BASED_KINDS,
    find_personal_data,
    fit_personal_data,
)
from stayline.llm.pii_examples import generate_seed_examples
from stayline.llm.quality_model import fit_quality, score_quality
from stayline.llm.quality_rules import apply_quality_rules, fit_bands
from stayline.llm.secret_scan import BASE_RULES, find_secrets
from stayline.llm.spans import span_summary
from stayline.llm.tables import is_held_out, read_corpus, training_labels
from stayline.llm.tokens import ByteTokenizer
from stayline.llm.toxicity import fit_toxicity, score_toxicity
from stayline.operators.skew import Lookup
from stayline.session import new_scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token ID checksum."""
    chunks_df = tokenize_and_split(
        read_corpus(spark, data_dir), ByteTokenizer.load(tokenizer_file)
    )
    return assign_to_sequences(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum ``doc_id``."""
    return near_duplicate_classes(read_corpus(spark, data_dir))


def target_likeness(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute each document's cross-entropy difference, using high-quality training documents as the target."""
    documents = read_corpus(spark, data_dir)
    high_quality_ids = (
        training_labels(read_corpus(spark, data_dir, "labels"), "quality")
        .filter("label = 1")
        .select("doc_id")
    )
    target_df = documents.join(
        Lookup.of(high_quality_ids).hinted(), "doc_id", "left_semi"
    )
    return cross_entropy_difference(
        documents, target_df, ByteTokenizer.load(tokenizer_file)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find credentials in each document. Pass the ``ledger_dir`` of an earlier run to scan only new content."""
    scanned_df = find_secrets(
        read_corpus(spark, data_dir),
        ledger_dir or new_scratch_folder(spark, "secret-ledger"),
    )
    return scanned_df.select(
        "doc_id", *span_summary("secrets", [rule.kind for rule in BASE_RULES])
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarise the matching benchmark items."""
    overlap_df = find_benchmark_overlap(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "overlap.n_words",
        "bigint(size(overlap.hit_words)) AS n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "size(overlap.hit_words) > 0 AS contaminated",
    )


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text segments with loss flags, and check its turn order."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the clause grammar model, trained on labels outside the holdout set."""
    documents = read_corpus(spark, data_dir)
    model = fit_toxicity(documents, read_corpus(spark, data_dir, "labels"))
    return _select_predictions(
        score_toxicity(documents, model), col("toxicity.score"), TOXICITY_THRESHOLD
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's verdict and metrics under the base rules and the corpus-fitted compression bands."""
    documents = read_corpus(spark, data_dir)
    return apply_quality_rules(documents, fit_bands(documents)).select(
        "doc_id", "verdict.*"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees trained on labels outside the holdout set."""
    documents = read_corpus(spark, data_dir)
    model = fit_quality(documents, read_corpus(spark, data_dir, "labels"))
    return _select_predictions(
        score_quality(documents, model), col("quality_score"), QUALITY_THRESHOLD
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII in each document: all rule-based spans, plus those selected by a model trained on seed examples."""
    findings_df = find_personal_data(
        read_corpus(spark, data_dir), fit_personal_data(generate_seed_examples(spark))
    )
    return findings_df.select(
        "doc_id", *span_summary("personal_data", RULE_BASED_KINDS)
    )


def _select_predictions(
    scored_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
