"""Incrementally scan all document versions for credentials, processing each distinct text once per rule version.

A *blob* is a text identified by its SHA-256 hash. The ledger is a Parquet table that records which rule versions have
scanned each blob and the offsets of their matches. It stores no text, so it contains no secrets.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from stayline.llm.spans import SPANS_TYPE, in_order
from stayline.llm.texts import chunks, sanitized_text
from stayline.operators.skew import Lookup, prefilter_by_keys
from stayline.session import create_empty_df, materialize
from stayline.sources.paths import exists, literal

LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, kind: string, start: int, end: int>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "rule_version": pa.string(),
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Editing a rule triggers a full rescan and invalidates its earlier findings."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"gh[opsru]_\w{36,}|xox[abprs]-[\w-]{10,}|sk_live_\w{16,}|AIza[\w-]{35}",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
    SecretRule("bearer", r"Bearer (?=[A-Za-z]*[0-9])[\w.~+/=-]{20,}"),
)


def find_secrets(
    documents: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and return ``documents`` with a ``secrets`` column of sorted spans.

    All rows are preserved, including duplicates and rows with null ``key_cols``. Null and empty texts have no
    secrets. An empty input adds nothing to the ledger.

    Args:
        key_cols: the columns that identify a document version, such as repository, commit and file name.
    """
    update_ledger(documents, ledger_dir, rules, key_cols)
    findings_df = Lookup.of(
        read_ledger(documents.sparkSession, ledger_dir)
        .select("blob_id", inline("findings"))
        .filter(col("rule_version").isin([rule.version for rule in rules]))
        .groupBy("blob_id")
        .agg(collect_set(struct("start", "end", "kind")).alias("found"))
        .withColumn("found", expr(in_order("found", [rule.kind for rule in rules])))
    ).hinted()
    # Temporarily store the join key in the output column, so text is not shuffled just to compute its hash.
    hashed_df = documents.withColumn("secrets", _blob_id())
    joined_df = hashed_df.join(
        findings_df, hashed_df["secrets"] == findings_df["blob_id"], "left"
    )
    secrets = coalesce(findings_df["found"], array().cast(SPANS_TYPE))
    return joined_df.withColumn("secrets", secrets).drop(
        findings_df["blob_id"], findings_df["found"]
    )


def update_ledger(
    documents: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    key_cols: Sequence[str] = ("doc_id",),
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results.

    Only hashes are grouped, and each text is read from just one of its document keys, so a blob may have any number
    of duplicates. Rows that also share that key are each scanned, with identical results. Every ledger row is
    self-contained, so after an interruption the next run scans only what is missing.
    """
    ledger_df = read_ledger(documents.sparkSession, ledger_dir).select(
        "blob_id", "rule_versions"
    )
    hashed_df = documents.select(
        _blob_id().alias("blob_id"), xxhash64(*key_cols).alias("path_id"), "text"
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), flatten(collect_list("rule_versions"))
    )
    pending_df = materialize(
        hashed_df.drop("text")
        .unionByName(ledger_df, allowMissingColumns=True)
        .groupBy("blob_id")
        .agg(F.min("path_id").alias("path_id"), pending_versions.alias("rule_versions"))
        .filter("path_id IS NOT NULL AND size(rule_versions) > 0")
    )
    if not pending_df.isEmpty():
        join_keys = ["blob_id", "path_id"]
        blobs_df = prefilter_by_keys(hashed_df, pending_df, join_keys).join(
            pending_df.hint("shuffle_hash"), join_keys
        )
        _scan_blobs(blobs_df, rules).write.mode("append").parquet(ledger_dir)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger (one row per blob per scan), or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, literal(ledger_dir)):
        return create_empty_df(spark, LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(literal(ledger_dir))


def _blob_id() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_text(text: str, versions: list[str]) -> list[tuple]:
        return [
            (version, rules_by_version[version].kind, *span)
            for version in versions
            for span in rules_by_version[version].spans(text)
        ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                text for chunk in chunks(batch["text"]) for text in chunk.to_pylist()
            )
            findings = list(map(scan_text, texts, batch["rule_versions"].to_pylist()))
            yield batch.drop_columns("text").append_column(
                "findings", pa.array(findings, _FINDINGS_TYPE)
            )

    return blobs_df.select(
        "blob_id", "rule_versions", sanitized_text().alias("text")
    ).mapInArrow(scan_batches, LEDGER_SCHEMA)
