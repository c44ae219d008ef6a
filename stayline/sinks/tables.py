"""Write Parquet tables in full or by date partition, optionally bucketed by client.

A table *bucketed by client* has partition directories such as ``client_bucket=3_of_8``, and each file is sorted
by client. Reading one client prunes to a single partition and skips unrelated pages. Partitioning directly by
client would create a tiny file for every small club. ``spark.stayline.clientBuckets`` sets the bucket count
for new tables; readers infer it from the directory names.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from stayline.session import new_scratch_folder

CLIENT_BUCKETS = 8


def date_partition_path(path: str, run_date: date) -> str:
    """Return the path of a table's ``run_date`` partition."""
    return f"{path}/run_date={run_date:%Y-%m-%d}"


def write_table(
    rows: DataFrame, path: str, *partition_by: str, keep_other_partitions: bool = False
) -> None:
    """Overwrite the table at ``path``, or only the partitions present in ``rows`` if ``keep_other_partitions``."""
    rows.write.options(
        **{
            "partitionOverwriteMode": "dynamic" if keep_other_partitions else "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
    ).parquet(path, mode="overwrite", partitionBy=list(partition_by))


def write_by_client(rows: DataFrame, path: str) -> None:
    """Overwrite a table bucketed by client.

    The input is partitioned by file, shard or range, so it is already clustered by client. Each task sorts and
    writes its own partition, which avoids a shuffle and preserves the upstream parallelism for large chains.
    """
    n_buckets = int(
        rows.sparkSession.conf.get("spark.stayline.clientBuckets", str(CLIENT_BUCKETS))
    )
    bucketed = rows.withColumn(
        "client_bucket",
        expr(f"concat(pmod(hash(client_id), {n_buckets}), '_of_{n_buckets}')"),
    )
    write_table(
        bucketed.sortWithinPartitions("client_bucket", "client_id"),
        path,
        "client_bucket",
    )


def read_client(spark: SparkSession, path: str, client_id: str) -> DataFrame:
    """Read one client's rows from a table bucketed by client."""
    n_buckets = expr(
        f"coalesce(try_cast(split_part(client_bucket, '_of_', 2) AS int), {CLIENT_BUCKETS})"
    )
    return (
        spark.read.parquet(path)
        .filter(
            expr("int(split_part(client_bucket, '_of_', 1))")
            == pmod(F.hash(lit(client_id)), n_buckets)
        )
        .filter(col("client_id") == client_id)
        .drop("client_bucket")
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back to avoid recomputation."""
    write_table(rows, path)
    return _read_back(rows, path)


def save_to_scratch(rows: DataFrame, purpose: str) -> DataFrame:
    """Save frequently read rows to the shared scratch directory. Unlike a checkpoint, this allows column pruning."""
    return save(rows, new_scratch_folder(rows.sparkSession, purpose))


def save_by_client(
    rows: DataFrame, path: str, run_date: date | None = None
) -> DataFrame:
    """Like ``save``, but bucketed by client. With ``run_date``, only that date's partition is overwritten."""
    path = date_partition_path(path, run_date) if run_date else path
    write_by_client(rows, path)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
