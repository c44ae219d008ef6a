"""Read the corpus tables and select labelled rows for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

HOLDOUT_FOLDS = 5
MAX_TRAINING_ROWS = 20_000


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` falls in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id`` outside the holdout, ignoring values other than 0 and 1."""
    valid_labels = labels.filter(~is_held_out() & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def training_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` training documents, sampled by id hash."""
    sampled_labels = (
        training_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
