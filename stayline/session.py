"""Spark session setup and shared storage for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An audit generates more classes than the default 100-entry codegen cache holds, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# In local mode, TCP and per-session class loading add significant overhead to short tasks.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Streaming state grows with the number of members and recent visits, so store it on disk rather than on the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("stayline").config(
        map=defaults | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, default in STREAM_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, default))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), which must be accessible from every cluster node.

    If none is configured, only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stayline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimiser can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"inline(array(CAST(NULL AS struct<{schema}>)))")
        .limit(0)
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which adaptive query execution would size by bytes.

    Spark's default of 200 is too high for one machine, so a local session defaults to its core count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        spark.conf.get(conf_key, "1") if _is_local(spark) else spark.conf.get(conf_key)
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def task_count_by_size(df: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count of one per ``bytes_per_task`` of ``df``'s input files, and at least ``task_count``.

    Sizes come from Spark's file listing, so no data is scanned.
    """
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        scan.relation()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return max(
        task_count(df.sparkSession),
        ceil(sum(rel.sizeInBytes() for rel in relations) / bytes_per_task),
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results, propagating any exception."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
