"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns. The first stage drops null and empty texts, and empty input produces no chunks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from stayline.llm.decontamination import drop_contaminated
from stayline.llm.near_duplicates import drop_near_duplicates
from stayline.llm.packing import tokenize_and_split, assign_to_sequences
from stayline.llm.quality_rules import drop_rejected, fit_bands
from stayline.llm.secret_scan import find_secrets
from stayline.llm.spans import redact_spans
from stayline.llm.tables import read_corpus
from stayline.llm.tokens import ByteTokenizer
from stayline.session import new_scratch_folder


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible or unusually repetitive. Duplicates get the same result."""
    return drop_rejected(docs, fit_bands(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ``doc_id``. All rows with a null id are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in ``sf_dir``. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with its type name and update ``n_chars``. Rows without secrets are unchanged."""
    scan_input = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    redacted = find_secrets(
        scan_input, new_scratch_folder(spark, "secret-ledger")
    ).withColumn("text", redact_spans("secrets"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(size("secrets") > 0, new_length).otherwise(col("row.n_chars")),
        )
    return redacted.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ``ids`` and their positions in 2,048-token sequences."""
    chunks = tokenize_and_split(docs, ByteTokenizer.load()).withColumn(
        "ids_crc32", crc32("ids")
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return assign_to_sequences(chunks).select(*columns)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``work_dir`` and read back by the next stage. ``work_dir`` must
    not already contain stage output; it defaults to a new folder in the cluster's shared scratch directory.
    """
    work_dir = work_dir or new_scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
