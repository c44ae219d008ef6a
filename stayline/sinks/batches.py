"""Parquet tables written in numbered batches, so an interrupted job leaves them consistent.

Each batch is a ``batch_no=N`` partition, committed once Spark writes its ``_SUCCESS`` marker. Reusing
a batch number overwrites that batch. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayline.operators.skew import join_lookup, get_latest_per_key, prefilter_by_keys
from stayline.session import create_empty_df
from stayline.sinks.tables import write_table
from stayline.sources.paths import exists, glob_paths

WHOLE_TABLE_EVERY = 24
MERGE_EVERY = 8


@dataclass(frozen=True)
class BatchTable:
    """A table whose batches hold either appended rows (``read``) or full snapshots (``read_last``)."""

    spark: SparkSession
    path: str
    schema: str

    def folder(self, batch_no: int) -> str:
        """Return the partition path for a batch."""
        return f"{self.path}/batch_no={batch_no}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        success_markers = glob_paths(self.spark, f"{self.path}/batch_no=*/_SUCCESS")
        batch_numbers = sorted(
            int(marker.split("/")[-2].removeprefix("batch_no="))
            for marker in success_markers
        )
        return [
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        ]

    def next_batch(self) -> int:
        """Return the batch number following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, including the ``batch_no`` column."""
        return self.read_batches(self.batches(before))

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self.read_batches(self.batches(before)[-1:]).drop("batch_no")

    def read_batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        schema = f"{self.schema}, batch_no bigint"
        if not batch_numbers:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_numbers)).drop("client_bucket")


@dataclass(frozen=True)
class KeyHistory:
    """An index of the ``key`` columns in a table's earlier batches, for jobs that look them up on every batch.

    Uses tiered compaction: eight batches merge into a *run* sorted by ``key``, eight runs into a larger run, and so
    on. Reading a million batches takes under 50 folders, and a filter on the first key column skips most Parquet pages.
    """

    table: BatchTable
    key: Sequence[str]

    def read(self, before: int) -> DataFrame:
        """Read keys from the batches preceding ``before``, which must no longer change. Writes any missing runs."""
        runs, size = [], 1
        while before:
            before, num_runs = divmod(before, MERGE_EVERY)
            runs += [
                self._run((before * MERGE_EVERY + index) * size, size)
                for index in range(num_runs)
            ]
            size *= MERGE_EVERY
        return reduce(
            DataFrame.union, runs, self.table.read_batches([]).select(*self.key)
        )

    def _run(self, first_batch: int, size: int) -> DataFrame:
        spark = self.table.spark
        if size == 1:
            is_committed = exists(spark, f"{self.table.folder(first_batch)}/_SUCCESS")
            return self.table.read_batches(
                [first_batch] if is_committed else []
            ).select(*self.key)
        run_path = (
            f"{self.table.path}_keys/run={first_batch}_to_{first_batch + size - 1}"
        )
        step = size // MERGE_EVERY
        if not exists(spark, f"{run_path}/_SUCCESS"):
            merged = reduce(
                DataFrame.union,
                (
                    self._run(start, step)
                    for start in range(first_batch, first_batch + size, step)
                ),
            )
            write_table(merged.orderBy(*self.key), run_path)
        return spark.read.schema(self.table.schema).parquet(run_path).select(*self.key)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table holding the latest row per non-null ``key``. Batches contain only changed rows.

    Every 24th batch is a full snapshot instead, and reads start from the latest snapshot. Older
    batches are no longer used and may be expired.
    """

    table: BatchTable
    key: Sequence[str]

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert ``df``, whose keys must be unique. Streaming callers pass the micro-batch number as ``batch_no``."""
        batch_no = self.table.next_batch() if batch_no is None else batch_no
        if batch_no > 0 and batch_no % WHOLE_TABLE_EVERY == 0:
            existing = self.table.read_batches(self._in_use(before=batch_no))
            versions = existing.unionByName(df.withColumn("batch_no", lit(batch_no)))
            df = get_latest_per_key(versions, self.key, ["batch_no"]).drop("batch_no")
        write_table(df, self.table.folder(batch_no))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``among`` to keep small updates cheap.

        Only the changes are deduplicated. The much larger snapshot is just anti-joined against their keys.
        """
        batch_numbers = self._in_use()
        key = list(self.key)
        snapshot, changes = self.table.read_batches(
            batch_numbers[:1]
        ), self.table.read_batches(batch_numbers[1:])
        columns = snapshot.drop("batch_no").columns
        if among is not None:
            requested_keys = among.select(*key).distinct()
            # Use an inner join: the optimiser would push a semi join below the prefilter and shuffle the whole table.
            snapshot, changes = (
                df.join(requested_keys, key)
                for df in (prefilter_by_keys(snapshot, among, key), changes)
            )
        latest_changes = (
            get_latest_per_key(changes, key, ["batch_no"])
            if len(batch_numbers) > 2
            else changes
        )
        return (
            snapshot.join(changes.select(*key), key, "left_anti")
            .unionByName(latest_changes)
            .select(*columns)
        )

    def _in_use(self, before: int | None = None) -> list[int]:
        batch_numbers = self.table.batches(before)
        snapshot_batch_no = max(
            (
                batch_no
                for batch_no in batch_numbers
                if batch_no % WHOLE_TABLE_EVERY == 0
            ),
            default=0,
        )
        return [batch_no for batch_no in batch_numbers if batch_no >= snapshot_batch_no]


@dataclass(frozen=True)
class FileLedger(BatchTable):
    """A ledger with one row per ``object_key`` and load. Data tables store the files' rows in matching batches.

    The ledger is written last, so it acts as the commit log. Reloading a file supersedes its
    earlier rows, even if the new version is empty.
    """

    def files(self) -> DataFrame:
        """Return the latest ledger entry for each file, including its ``batch_no``."""
        batch_numbers = self.batches()
        loads = self.read_batches(batch_numbers)
        return (
            get_latest_per_key(loads, ["object_key"], ["batch_no"])
            if len(batch_numbers) > 1
            else loads
        )

    def current_rows(self, table: BatchTable, row_number_col: str) -> DataFrame:
        """Return the rows of ``table`` from each file's latest load."""
        batch_numbers = self.batches()
        df = table.read_batches(batch_numbers)
        if len(batch_numbers) > 1:
            join_keys = ["object_key", "batch_no"]
            df = join_lookup(
                df,
                self.files().select(*join_keys),
                join_keys,
                "left_semi",
                [row_number_col],
            ).select(*df.columns)
        return df.drop("batch_no")
